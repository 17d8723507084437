"""Documents that share most of their word n-grams.

The join has three steps.  Documents with equal sets of n-grams form classes,
so copies cost nothing further.  Classes then meet by MinHash banding: each
tree hashes a run of minima into one node, and classes with the same run share
it.  The runs have one length, the longest that finds pairs at the threshold
with the wanted probability.  Last, the classes that meet are compared exactly.

Every class's n-grams travel once, to the cluster of nodes that it belongs to.
Clusters are compared in blocks of bounded size, and a block returns sums and
a spanning forest of its links, never a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.batches import read_table, task_ids, text_slices
from folio.llm.contamination import words_of
from folio.workspace import scratch_path

WORDS = 5
THRESHOLD = 0.8
TREES = 20
LONGEST_PREFIX = 8
RECALL = 0.999  # of pairs just at the threshold
BLOCK = 1000  # classes of one cluster in a block

_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float, trees: int = TREES, recall: float = RECALL, longest: int = LONGEST_PREFIX) -> int:
    """The longest run of minima with which ``trees`` bands find a pair at the
    threshold with probability ``recall``; 1 if none does."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` words of each text, text after
    text, and their number in each.  A text with fewer words, but not none, is
    one run."""
    found, counts = words_of(texts)
    coded = pc.dictionary_encode(found)
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    hashed = hashes[coded.indices.to_numpy()] if len(found) else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashed)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    runs = np.zeros(len(hashed), np.uint64)
    for i in range(words):
        inside = np.flatnonzero(left > i)
        runs[inside] = (runs[inside] ^ hashed[inside + i]) * _MIX
        runs[inside] ^= runs[inside] >> np.uint64(29)
    real = (left >= words) | (place == 0)
    runs, owner = runs[real], owner[real]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[fresh], np.bincount(owner[fresh], minlength=len(counts))


def _signed(words: int, trees: int, length: int):
    """Fingerprint of each text's set, and its node in each tree."""
    factors = np.random.default_rng(7).integers(1, 2**63, (trees, length), dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = task_ids()
        for batch in text_slices(batches):
            runs, counts = shingles(batch.column("text"), words)
            some = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[some]
            nodes = np.zeros((len(counts), trees), np.uint64)
            sums = np.zeros((2, len(counts)), np.uint64)
            if len(some):
                mixed = (runs ^ (runs >> np.uint64(32))) * _MIX
                sums[0, some], sums[1, some] = np.add.reduceat(mixed, first), np.bitwise_xor.reduceat(mixed, first)
                for tree in range(trees):
                    for factor in factors[tree]:
                        least = np.minimum.reduceat(runs * factor, first)
                        nodes[some, tree] = (nodes[some, tree] ^ least) * _MIX
                        nodes[some, tree] ^= nodes[some, tree] >> np.uint64(31)
            ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, trees, 0))])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([next(numbers) for _ in counts], pa.int64()),
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.array(counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes[some].view(np.int64).ravel())),
                ],
                ["row", "doc_id", "text_hash", "sum", "xor", "n", "nodes"],
            )

    return sign


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for the nodes of ``edges`` (``a, b``, longs): the least
    node that can be reached.

    Large-star and small-star steps alternate until nothing changes; each
    round is written to shared storage, and no neighbourhood is collected.
    """
    spark = edges.sparkSession
    path = scratch_path(spark, "components")

    def starred(pairs: DataFrame, small: bool) -> DataFrame:
        both = pairs if small else pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        moved = both.join(least, "a")
        if not small:
            moved = moved.where("b > a")
        new = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
        if small:
            new = new.unionByName(least.select("a", F.col("root").alias("b")))
        return new.where("a > b").distinct()

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, turn = None, 0
    while True:
        current.write.parquet(f"{path}/{turn}")
        current = spark.read.schema("a long, b long").parquet(f"{path}/{turn}")
        key = F.xxhash64("a", "b")
        found = current.agg(F.count("*"), F.sum(key % 1_000_003), F.sum(key % 998_244_353)).first()
        if found == state:
            break
        state, turn = found, turn + 1
        current = starred(starred(current, small=False), small=True)
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _compare(threshold: float):
    """Exact comparison of the classes of one block, or of two."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        classes, sizes, block = (table.column(c).to_numpy() for c in ("class", "size", "block"))
        sets = [x.values.to_numpy().view(np.uint64) for x in table.column("shingles")]
        lengths = np.array([len(x) for x in sets])
        alone = table.column("i")[0] == table.column("j")[0]
        index = np.arange(len(sets)) if alone else np.flatnonzero(block == table.column("j")[0].as_py())
        probes = index if alone else np.flatnonzero(block == table.column("i")[0].as_py())
        owner = np.repeat(index, lengths[index])
        held = np.concatenate([sets[i] for i in index]) if len(index) else np.empty(0, np.uint64)
        order = np.argsort(held, kind="stable")
        held, owner = held[order], owner[order]
        links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
        for probe in probes if len(index) else ():
            low, high = np.searchsorted(held, sets[probe]), np.searchsorted(held, sets[probe], side="right")
            n = high - low
            hits = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
            shared = np.bincount(owner[hits], minlength=len(sets))
            like = (shared > 0) & (shared >= threshold * (lengths + lengths[probe] - shared))
            like[probe] = False
            near = np.flatnonzero(like)
            if len(near):
                links[probe] += sizes[near].sum()
                if not alone:
                    links[near] += sizes[probe]
                joined = np.unique(root[np.append(near, probe)])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        return pa.table({"class": classes, "links": links, "root": classes[root]})

    return compare


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, text_hash, class_id, n_links,
    copies, stays``; ``text_hash`` is Spark's ``xxhash64`` of the text.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word runs is at least ``threshold``.  ``class_id`` is the least
    ``doc_id`` that links lead to, ``n_links`` the number of other documents
    linked to this one, ``copies`` how many have the same set (itself
    included), and ``stays`` is true for one row of each class.  Documents
    without words are copies of each other, repeated rows too.  Other columns
    are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    texts.mapInArrow(
        _signed(words, TREES, prefix_length(threshold)),
        "row long, doc_id long, text_hash long, sum long, xor long, n long, nodes array<long>",
    ).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")
    same = ["sum", "xor", "n"]
    signed.groupBy(*same).agg(
        F.min("row").alias("class"), F.count("*").alias("size"), F.any_value("nodes").alias("nodes")
    ).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    meeting = Window.partitionBy("tree", "node")
    met = classes.select("class", F.posexplode("nodes").alias("tree", "node")).withColumn("first", F.min("class").over(meeting))
    clusters = components(met.select(F.col("class").alias("a"), F.col("first").alias("b")))
    blocks = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (
        clusters.join(blocks, "root")
        .withColumnRenamed("node", "class")
        .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    )
    members = (
        signed.select(F.col("row").alias("class"), "doc_id", "text_hash")
        .join(placed, "class")
        .join(classes.select("class", "size"), "class")
        .dropDuplicates(["doc_id", "text_hash"])
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs, counts = shingles(batch.column("text"), words)
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            kept = [batch.column(c) for c in ("class", "size", "root", "blocks", "block")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.ListArray.from_arrays(ends, pa.array(runs.view(np.int64)))],
                ["class", "size", "root", "blocks", "block", "shingles"],
            )

    members = members.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same_row = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    sets = (
        texts.join(members, same_row)
        .select("class", "size", "root", "blocks", "block", "text")
        .mapInArrow(cut, "class long, size long, root long, blocks int, block int, shingles array<long>")
        .dropDuplicates(["class"])
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    compared = (
        sets.select("*", other)
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .select("root", "i", "j", "class", "size", "block", "shingles")
        .groupBy("root", "i", "j")
        .applyInArrow(_compare(threshold), "class long, links long, root long")
    )
    compared.write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    roots = components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("class").agg(F.sum("links").alias("links"))
    known = (
        classes.select(*same, "class", "size")
        .join(linked, "class", "left")
        .join(roots.withColumnRenamed("node", "class"), "class", "left")
        .select(*same, "size", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "class").alias("root"))
    )
    rows = signed.select("row", "doc_id", "text_hash", *same).join(known, same)
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.join(first, "root").select(
        "doc_id",
        "text_hash",
        F.col("first.doc_id").alias("class_id"),
        (F.col("links") + F.col("size") - 1).alias("n_links"),
        F.col("size").alias("copies"),
        (F.col("first.row") == F.col("row")).alias("stays"),
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")
