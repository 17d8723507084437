"""Nearest neighbours against a comparison of all vectors."""

import numpy as np
import pytest

from folio.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<double>, part int, rank string"


def brute_force(rows, queries, k):
    """Neighbours of each query among all rows, by the cosine's definition."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    norms = np.array([np.sqrt(v @ v) for v in vectors])
    found = {}
    for i in queries:
        own = vectors[ids == i][0]
        score = vectors @ own / (norms * np.sqrt(own @ own))
        found[i] = [int(ids[j]) for j in np.lexsort((ids, -np.round(score, 12))) if ids[j] != i][:k]
    return found


def neighbours(table, queries, k=5, **options):
    found = {}
    for r in vs.search_vectors(vs.index_vectors(table, **options), queries, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    return found


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    return [(i, (centres[i % 40] + 0.4 * rng.standard_normal(16)).tolist()) for i in range(4000)]


def test_balanced_parts_follow_the_graph():
    # Eight rings without links between them.
    ring = np.arange(64)
    edges = np.concatenate([64 * c + np.stack([(ring + 1) % 64, (ring + 2) % 64], axis=1) for c in range(8)])
    part = vs.balanced_parts(edges, 8)
    assert np.bincount(part).tolist() == [64] * 8
    assert (part[edges] == part[:, None]).mean() > 0.8


def test_recall_with_few_parts_searched(spark, clustered):
    table = spark.createDataFrame([(*r, 1, "x") for r in clustered], SCHEMA).repartition(4)
    index = vs.index_vectors(table)
    assert len(index.sizes) == 32 and index.probes < 16 and sum(index.sizes) == len(clustered)
    want = brute_force(clustered, range(0, 4000, 50), 5)
    got = neighbours(table, table.where("vec_id % 50 = 0"))
    assert got.keys() == want.keys() and all(len(x) == 5 for x in got.values())
    assert np.mean([len(set(got[i]) & set(want[i])) / 5 for i in want]) > 0.9


def test_blocks_copies_and_unusable_vectors(spark, monkeypatch):
    """With all parts searched the result is exact, in blocks of any size."""
    monkeypatch.setattr(vs, "BLOCK", 37)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 4).tolist()) for i in range(600)]  # many ties
    rows = [r for r in rows if any(r[1])] + [(i, [1, 1, 0, 2]) for i in range(600, 900)]
    unusable = [(1000, None), (1050, [0, 0, 0, 0]), (1100, [1, None, 0, 0]), (1150, [1, float("nan"), 0, 0]), (1200, [float("inf"), 1, 0, 0]), (1250, [1, 2]), (None, [1, 1, 0, 2])]
    scaled = [(i, v and [x if x is None else x * 2.0 ** -(600 * (i or 0) % 3) for x in v]) for i, v in rows + unusable]
    table = spark.createDataFrame([(*r, None, None) for r in scaled + scaled[:20]], SCHEMA)
    queries = [i for i, _ in rows if i % 50 == 0]
    got = neighbours(table, table.where("vec_id % 50 = 0"), recall=1.0)
    want = brute_force(rows, queries, 5)
    vectors = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}

    def scores(found):
        return {i: [round(float(vectors[i] @ vectors[j]), 12) for j in ids] for i, ids in found.items()}

    assert scores(got) == scores(want)
    # Of equal vectors the smallest ids are taken.
    same = [i for i, v in rows if v == [1, 1, 0, 2]]
    assert got[650] == same[:5]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [1.0, 1.0], 1, "x"), (2, [2.0, 0.0], 1, "x")], SCHEMA)
    assert neighbours(table, table) == {0: [2, 1], 1: [0, 2], 2: [0, 1]}
    assert neighbours(table.limit(0), table) == {}
    assert neighbours(table, table.limit(0)) == {}
