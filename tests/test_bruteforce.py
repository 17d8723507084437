"""Queries without a SQL statement, checked against brute force in Python,
exact round trips, error bounds and held-out accuracy."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folio.operators import duplicates, sketches
from folio.operators import wordcount as wc
from folio.plans import catalog, influence, lines, tfidf
from table_checks import sf_dir


@pytest.fixture(scope="module")
def small():
    return sf_dir("sf0.01")


def _edges_local(spark, data_dir):
    return [tuple(r) for r in influence.influence_edges(spark, data_dir).collect()]


def test_pagerank_matches_power_iteration(spark, small):
    edges = _edges_local(spark, small)
    nodes = sorted({a for e in edges for a in e})
    m = len(nodes)
    out = Counter(a for a, _ in edges)
    rank = {v: 1.0 / m for v in nodes}
    for _ in range(1000):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / m + 0.85 * dangling / m for v in nodes}
        for a, b in edges:
            new[b] += 0.85 * rank[a] / out[a]
        delta = sum(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if delta < 1e-12:
            break
    got = {r.author: r["rank"] for r in influence.author_pagerank(spark, small).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in nodes:
        assert got[v] == pytest.approx(rank[v], abs=1e-8)


def test_components_match_union_find(spark, small):
    edges = _edges_local(spark, small)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in {a for e in edges for a in e}:
        members.setdefault(find(v), []).append(v)
    want = {v: min(group) for group in members.values() for v in group}
    got = {r.author: r.component for r in influence.influence_components(spark, small).collect()}
    assert got == want


def test_two_hop_and_hops_match_bfs(spark, small):
    edges = _edges_local(spark, small)
    succ = {}
    for a, b in edges:
        succ.setdefault(a, set()).add(b)
    got = {r.author: (r.reach_1, r.reach_2) for r in influence.two_hop_influence_reach(spark, small).collect()}
    for a, nxt in succ.items():
        two = set(nxt) | {c for b in nxt for c in succ.get(b, ())}
        two.discard(a)
        assert got[a] == (len(nxt), len(two))
    source = "Anonymous"
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for u in frontier:
            for v in succ.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    dist.pop(source)
    got = {r.author: r.hops for r in influence.influence_hop_distance(spark, small).collect()}
    assert got == dist


def test_sketches_within_bounds(spark, small):
    exact_vocab = tfidf.vocabulary_size(spark, small).first()[0]
    est = tfidf.approx_vocabulary_size(spark, small).first()[0]
    assert abs(est - exact_vocab) <= 0.05 * exact_vocab
    authors = catalog.catalog(spark, small).where(F.col("author") != "").select("author").distinct().count()
    est = catalog.approx_distinct_authors(spark, small).first()[0]
    assert abs(est - authors) <= 0.05 * authors
    counts = {r.word: r["count"] for r in lines.word_count(spark, small).collect()}
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    top = {r.word: r.count_estimate for r in lines.approx_top_words(spark, small).collect()}
    assert len(top) == 20
    for word, est in top.items():
        assert abs(est - counts[word]) <= 0.001 * total
        assert counts[word] >= kth - 0.002 * total
    for word, c in counts.items():
        if c > kth + 0.002 * total:
            assert word in top
    n_tokens = sorted(r.n_tokens for r in tfidf.document_statistics(spark, small).collect())
    n = len(n_tokens)
    for r in tfidf.approx_document_length_quantiles(spark, small).collect():
        exact_rank = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(n_tokens) if v == r.n_tokens_estimate]
        assert ranks and min(abs(x - exact_rank) for x in ranks) <= 0.01 * n + 1


def test_heavy_hitters_with_few_counters(spark):
    rows = [("hot",)] * 3000 + [(f"w{i % 97}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "item string").repartition(4)
    top = {r.item: r.estimate for r in sketches.heavy_hitters(df, "item", 1, counters=50).collect()}
    assert set(top) == {"hot"}
    assert 3000 - 6000 / 51 <= top["hot"] <= 3000


def test_minhash_pairs_every_copy(spark):
    rows = [(f"c{i:02}", [f"t{j}" for j in range(30)]) for i in range(12)]
    rows += [("d", [f"t{j}" for j in range(29)]), ("e", ["other"]), ("f", [])]
    sets = spark.createDataFrame(rows, "file_name string, terms array<string>")
    got = {(r.file_a, r.file_b): r.jaccard for r in duplicates.near_duplicate_pairs(sets).collect()}
    copies = [name for name, _ in rows[:12]]
    want = {(a, b): 1.0 for a in copies for b in copies if a < b} | {(a, "d"): 29 / 30 for a in copies}
    assert got == pytest.approx(want)


def test_corpus_lines_split_rules(spark):
    books = spark.createDataFrame([("a", "x\r\ny\rz\n"), ("b", ""), ("c", "one")], "file_name string, text string")
    got = sorted((r.file_name, r.line_no, r.line) for r in wc.text_lines_of_documents(books).collect())
    assert got == [("a", 0, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 0, ""), ("c", 0, "one")]


def test_degrees_sum_to_edge_count(spark, small):
    n = influence.influence_edges(spark, small).count()
    sums = influence.author_degrees(spark, small).agg(F.sum("in_degree"), F.sum("out_degree")).first()
    assert tuple(sums) == (n, n)
