"""Nearest neighbours of vectors through learned partitions.

A sample of the vectors is joined to a graph of nearest neighbours, and the
graph is cut into equal parts with few edges between them.  A small network
learns which parts hold the neighbours of a vector.  It then assigns every
vector to a part and sends every query to its most probable parts, as many as
the sample shows to be needed for the wanted recall.  There all vectors are
compared with the query exactly.

Parts are searched in blocks of bounded size, so that neither a crowded part nor
one with many queries ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.batches import read_table
from folio.workspace import scratch_path

SAMPLE = 8192  # vectors that the partitions are learned from
PARTS = 32  # a power of two
GRAPH_NEIGHBOURS = 10
RECALL = 0.95  # wanted on the sample
BLOCK = 16384  # vectors or queries of one part in a block
NEIGHBOURS = 5
EVERY = 50  # queries are the vectors whose id is a multiple of this


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors divided by powers of two, which is exact and changes no cosine,
    so that no square overflows."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, initial=0))
    return np.ldexp(vectors, -exponents[:, None])


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = scaled(vectors)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def nearest_in_sample(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row, in blocks."""
    found = []
    for at in range(0, len(vectors), 1024):
        near = vectors[at : at + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(edges: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Cut a graph, given as the neighbours of each node, into equal parts.

    Each cut halves a part: nodes are ordered by the slowest wave of the graph,
    which changes little along its edges, and split in the middle; then the
    nodes that gain most by it change sides, in equal numbers.
    """
    rng = np.random.default_rng(seed)
    n, k = edges.shape
    source, target = np.repeat(np.arange(n), k), edges.ravel()
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    part = np.zeros(n, np.int64)
    size = 1
    while size < parts:
        inside = part[source] == part[target]
        x, y = source[inside], target[inside]
        degree = np.maximum(np.bincount(x, minlength=n), 1)
        members = np.maximum(np.bincount(part, weights=degree, minlength=size), 1)
        wave = rng.standard_normal(n)
        for _ in range(100):
            wave = wave + np.bincount(x, wave[y], n) / degree
            wave -= (np.bincount(part, wave * degree, size) / members)[part]
            wave /= np.sqrt(np.bincount(part, wave * wave, size) + 1e-30)[part]
        order = np.lexsort((wave, part))
        starts = np.searchsorted(part[order], np.arange(size + 1))
        upper = np.empty(n, bool)
        upper[order] = np.arange(n) - starts[part[order]] >= (np.diff(starts) // 2)[part[order]]
        for _ in range(20):
            across = np.bincount(x, upper[x] != upper[y], n)
            gain = 2 * across - np.bincount(x, minlength=n)
            moved = 0
            for p in range(size):
                sides = [order[starts[p] : starts[p + 1]][upper[order[starts[p] : starts[p + 1]]] == side] for side in (False, True)]
                low, high = (s[np.argsort(-gain[s], kind="stable")] for s in sides)
                pairs = min(len(low), len(high))
                worth = int(np.sum(gain[low[:pairs]] + gain[high[:pairs]] > 0) * 0.5)
                upper[low[:worth]], upper[high[:worth]] = True, False
                moved += worth
            if not moved:
                break
        part = 2 * part + upper
        size *= 2
    return part


class Router(NamedTuple):
    """A network with one hidden layer that gives the probability of each part."""

    hidden: np.ndarray
    out: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        inner = np.maximum(_with_one(vectors) @ self.hidden, 0)
        scores = _with_one(inner) @ self.out
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([rows, np.ones((len(rows), 1), rows.dtype)], axis=1)


def train_router(vectors: np.ndarray, wanted: np.ndarray, width: int = 128, epochs: int = 40, seed: int = 0) -> Router:
    """Fit a router to the share of each part among a vector's neighbours."""
    rng = np.random.default_rng(seed)
    weights = [
        (rng.standard_normal((vectors.shape[1] + 1, width)) * np.sqrt(2 / vectors.shape[1]) * 4).astype(np.float32),
        (rng.standard_normal((width + 1, wanted.shape[1])) * np.sqrt(1 / width)).astype(np.float32),
    ]
    steps = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    count = 0
    for epoch in range(epochs):
        order = rng.permutation(len(vectors))
        for at in range(0, len(order), 256):
            rows = order[at : at + 256]
            x = _with_one(vectors[rows])
            inner = np.maximum(x @ weights[0], 0)
            error = (Router(*weights).scores(vectors[rows]) - wanted[rows]) / len(rows)
            back = (error @ weights[1][:-1].T) * (inner > 0)
            count += 1
            for w, grad, (mean, square) in zip(weights, (x.T @ back, _with_one(inner).T @ error), steps):
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                rate = 0.003 * (1 - epoch / epochs)
                w -= rate * (mean / (1 - 0.9**count)) / (np.sqrt(square / (1 - 0.999**count)) + 1e-8)
    return Router(*weights)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def fit_router(vectors: np.ndarray, parts: int = PARTS, recall: float = RECALL) -> tuple[Router, int]:
    """A router learned from sampled vectors, and the number of parts that a
    query needs for the wanted recall.  That is measured on an eighth of the
    sample, which the router doesn't learn from.  Small samples get fewer parts,
    down to one."""
    vectors = unit(vectors).astype(np.float32)
    while parts > 1 and len(vectors) < 8 * GRAPH_NEIGHBOURS * parts:
        parts //= 2
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1), np.float32), np.zeros((2, 1), np.float32)), 1
    edges = nearest_in_sample(vectors, GRAPH_NEIGHBOURS)
    part = balanced_parts(edges, parts)
    wanted = np.zeros((len(vectors), parts), np.float32)
    np.add.at(wanted, (np.repeat(np.arange(len(vectors)), GRAPH_NEIGHBOURS), part[edges].ravel()), 1)
    wanted[np.arange(len(vectors)), part] += GRAPH_NEIGHBOURS / 2
    wanted /= wanted.sum(axis=1, keepdims=True)
    known = len(vectors) - len(vectors) // 8
    router = train_router(vectors[:known], wanted[:known])
    scores = router.scores(vectors)
    rank = np.argsort(np.argsort(-scores[known:], axis=1), axis=1)
    needed = np.sort(np.take_along_axis(rank, scores.argmax(axis=1)[edges[known:]], axis=1), axis=None)
    return router, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


class VectorIndex(NamedTuple):
    """Where the vectors of each part lie, and how to find a query's parts."""

    path: str
    router: Router
    probes: int
    dimension: int
    sizes: list[int]


def _with_parts(router: Router, parts: int):
    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = router.scores(unit(_matrix(batch.column(1))).astype(np.float32))
                best = np.argsort(-scores, axis=1, kind="stable")[:, :parts].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, best.size + 1, best.shape[1]), pa.int32()), pa.array(best.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "parts"])

    return route


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that have an id and a direction; one for
    each id."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def index_vectors(vectors: DataFrame, parts: int = PARTS, recall: float = RECALL, sample: int = SAMPLE) -> VectorIndex:
    """Index ``vectors`` (``vec_id``, ``embedding``; other columns are ignored).

    The parts are learned from at most ``sample`` vectors, chosen by a hash of
    their ids; every vector is indexed.  Rows without id, and vectors that are
    null, zero or hold null or non-finite components, are left out, and so are
    those whose length isn't the most frequent one.  Of rows that share an id,
    the one with the least vector is indexed.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    _usable(vectors).write.parquet(f"{path}/usable")
    usable = spark.read.schema("vec_id long, vector array<double>").parquet(f"{path}/usable")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return VectorIndex(f"{path}/parts", Router(np.zeros((1, 1)), np.zeros((2, 1))), 1, 0, [])
    usable = usable.where(F.size("vector") == lengths["n"])
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    router, probes = fit_router(_matrix(chosen.column(0)), parts, recall)
    parts = router.out.shape[1]
    (
        usable.mapInArrow(_with_parts(router, 1), "vec_id long, vector array<double>, parts array<int>")
        .select("vec_id", "vector", F.col("parts")[0].alias("part"))
        .write.parquet(f"{path}/parts")
    )
    counts = dict(spark.read.parquet(f"{path}/parts").groupBy("part").count().collect())
    return VectorIndex(f"{path}/parts", router, probes, lengths["n"], [counts.get(p, 0) for p in range(parts)])


def _fewest_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that ``k + 1`` equal vectors of smaller id precede,
    as these can't be among the ``k`` nearest of anything."""
    _, same = np.unique(np.ascontiguousarray(vectors).view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    same = same[order]
    return order[np.arange(len(ids)) - np.searchsorted(same, same) <= k]


def _compare(k: int):
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            query_ids, ids = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
            asked, rows = scaled(_matrix(queries.column("vector"))), scaled(_matrix(vectors.column("vector")))
            kept = _fewest_copies(ids, rows, k)
            ids, rows = ids[kept], rows[kept]
            asked_norms, norms = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (asked, rows))
            for at in range(0, len(asked), 256):
                part = slice(at, at + 256)
                near = (asked[part] / asked_norms[part, None]) @ (rows / norms[:, None]).T
                near[query_ids[part, None] == ids] = -np.inf
                least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                # Products of matrices differ in the last bits, so near ties are
                # settled by the cosine itself.
                q, v = np.nonzero((near >= least[:, None] - 1e-12) & (near > -np.inf))
                q += at
                score = np.einsum("ij,ij->i", asked[q], rows[v]) / (asked_norms[q] * norms[v])
                order = np.lexsort((ids[v], -score, q))
                q, v, score = q[order], v[order], score[order]
                first = np.arange(len(q)) - np.searchsorted(q, q) < k
                found.append(pa.table({"query_id": query_ids[q[first]], "vec_id": ids[v[first]], "score": score[first]}))
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        return pa.concat_tables(found) if found else schema.empty_table()

    return compare


def search_vectors(index: VectorIndex, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors found for
    each of ``queries`` (``vec_id``, ``embedding``), from the nearest on.

    The score is the cosine in double precision; of equally near vectors the
    smaller id comes first.  A vector with the query's own id is no neighbour.
    Queries that couldn't be indexed have no rows.
    """
    spark = queries.sparkSession
    schema = "vec_id long, vector array<double>, parts array<int>"
    # Where the emptiest parts might not hold k others, all are searched.
    probes = index.probes if sum(sorted(index.sizes)[: index.probes]) > k else max(1, len(index.sizes))
    path = scratch_path(spark, "queries")
    asked = _usable(queries).where(F.size("vector") == index.dimension)
    asked.mapInArrow(_with_parts(index.router, probes), schema).write.parquet(path)
    asked = spark.read.schema(schema).parquet(path).select("vec_id", "vector", F.explode("parts").alias("part"))
    counts = dict(asked.groupBy("part").count().collect())
    query_blocks = F.lit([max(1, -(-counts.get(p, 0) // BLOCK)) for p in range(max(1, len(index.sizes)))])
    vector_blocks = F.lit([max(1, -(-n // BLOCK)) for n in index.sizes or [0]])

    def blocks(table: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        """Each row in one block of its part, once for each block of the other side."""
        at = F.col("part") + 1
        return table.select(
            "vec_id",
            "vector",
            "part",
            F.pmod(F.xxhash64("vec_id"), F.element_at(own_blocks, at)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.element_at(other_blocks, at) - 1)).alias(other),
        )

    keys = ["part", "query_block", "vector_block"]
    vectors = spark.read.schema("vec_id long, vector array<double>, part int").parquet(index.path) if index.sizes else asked.limit(0)
    found = (
        blocks(asked, "query_block", query_blocks, "vector_block", vector_blocks)
        .groupBy(keys)
        .cogroup(blocks(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(keys))
        .applyInArrow(_compare(k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_vectors(index_vectors(vectors), vectors.where(F.col("vec_id") % EVERY == 0))
