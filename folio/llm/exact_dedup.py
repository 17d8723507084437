"""Exact duplicates by merging sorted runs of digests in a tree.

Each partition becomes a run of text digests.  In every round, groups of runs
are merged into one, and of equal digests only the identifier that stays and
the count travel on.  A group of copies is thus reduced at every level, and no
task ever sees all of its rows.  Runs stay spread over tasks by digest, so the
last, single run has no single owner either.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import read_table
from folio.workspace import scratch_path

#: Runs that are merged into one in each round.
FAN_IN = 16
_KEY = ["digest", "bytes", "check"]


def write_runs(documents: DataFrame, path: str) -> DataFrame:
    """Write each partition's digests, sorted, with ``run`` as its number.

    Texts are compared after lower-casing A-Z only; null counts as empty.  Two
    more fingerprints (length and a second hash) verify the digest.
    """
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id",
        F.sha2("text", 256).alias("digest"),
        F.octet_length("text").alias("bytes"),
        F.xxhash64("text").alias("check"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows.sortWithinPartitions(*_KEY).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def merge_runs(runs: DataFrame, keep_largest: bool = False, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: ``digest, bytes, check, stays`` (the
    ``doc_id`` and ``row`` that stay) and ``group_size``."""
    best = F.max if keep_largest else F.min
    merged = runs.select("run", *_KEY, F.struct("doc_id", "row").alias("stays"), F.lit(1).cast("long").alias("group_size"))
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", *_KEY)
            .agg(best("stays").alias("stays"), F.sum("group_size").alias("group_size"))
        )
        left = -(-left // fan_in)
        if left == 1:
            return merged.drop("run")


def exact_duplicates(documents: DataFrame, keep_largest: bool = False) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.

    Of equal texts the row with the smallest (or largest) ``doc_id`` stays.
    Rows that repeat an id are rows of their own: exactly one row of a group
    is kept.  Missing ids rank lowest.  An empty table gives no rows.
    """
    path = scratch_path(documents.sparkSession, "digests")
    runs = write_runs(documents, path)
    groups = merge_runs(runs, keep_largest).where("group_size > 1")
    stays = F.col("stays")
    return runs.join(groups, _KEY, "left").select(
        "doc_id",
        F.when(stays.isNull(), F.col("doc_id")).otherwise(stays["doc_id"]).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (stays.isNull() | (stays["row"] == F.col("row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of all ``documents``; the largest ``doc_id`` stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep_largest=True)
