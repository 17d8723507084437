"""Duplicate and near-duplicate documents.

Exact duplicates group documents by a SHA-256 digest of the normalized body
(plus its length), so only 40-byte keys are shuffled, never the bodies.
Near duplicates use MinHash signatures with locality-sensitive banding:
documents meet only in a band bucket they share, candidate pairs are
verified with their exact Jaccard similarity, and nothing compares all
pairs of the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from folio.workspace import scratch_path

_WS = " \t\n\x0b\f\r"


def normalized_body(body):
    """Body with CRLF and CR turned into LF and outer white space removed."""
    unified = F.regexp_replace(body, r"\r\n|\r", "\n")
    return F.btrim(unified, F.lit(_WS))


def duplicate_bodies(bodies: DataFrame) -> DataFrame:
    """``file_name, group_file`` for every document whose non-empty
    normalized body equals another's; ``group_file`` is the smallest file
    name of its group.

    Groups are found by an aggregation on the digest (partially aggregated
    map-side, so a very large group costs one row per task), then joined
    back to their members.
    """
    keyed = bodies.select(
        "file_name", normalized_body(F.col("body")).alias("_b")
    ).where(F.col("_b") != "").select(
        "file_name", F.sha2("_b", 256).alias("_digest"), F.length("_b").alias("_len")
    )
    groups = (
        keyed.groupBy("_digest", "_len")
        .agg(F.min("file_name").alias("group_file"), F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
    )
    return keyed.join(groups, ["_digest", "_len"]).select("file_name", "group_file")


def _signature_udf(num_hashes: int, seed: int = 11):
    rng = np.random.default_rng(seed)
    # Multiply-shift hashing: odd 64-bit multipliers and offsets, top 32 bits.
    mult = (rng.integers(0, 2**63, num_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)).reshape(-1, 1)
    add = rng.integers(0, 2**63, num_hashes, dtype=np.uint64).reshape(-1, 1)

    @pandas_udf("array<bigint>")
    def signatures(hashes: pd.Series) -> pd.Series:
        out = []
        for values in hashes:
            x = np.asarray(values, dtype=np.int64).view(np.uint64).reshape(1, -1)
            out.append(((mult * x + add) >> np.uint64(32)).min(axis=1).astype(np.int64))
        return pd.Series(out)

    return signatures


def near_duplicate_pairs(
    term_sets: DataFrame, threshold: float = 0.5, bands: int = 8, rows: int = 4
) -> DataFrame:
    """``file_a, file_b, jaccard`` for document pairs whose term sets
    (column ``terms``, distinct, non-empty) have Jaccard similarity at least
    ``threshold``, found by MinHash banding (``bands`` x ``rows`` hashes).

    With 8 bands of 4 rows a pair of Jaccard 0.8 becomes a candidate with
    probability 1 - (1 - 0.8^4)^8 > 0.985.  Candidates are verified
    exactly, so no returned pair is below the threshold.

    Documents with equal sets form one class, and only classes are compared;
    their members are paired in the result alone.  Terms are hashed once, and
    sets of hashes stand for them from then on.  A set travels once for each
    bucket that it shares, not for each candidate, and pairs are verified there.
    """
    spark = term_sets.sparkSession
    path = scratch_path(spark, "term-sets")
    hashes = F.array_sort(F.transform("terms", lambda t: F.xxhash64(t)))
    same = [F.xxhash64("terms").alias("k1"), F.hash("terms").alias("k2"), F.size("terms").alias("n")]
    term_sets.where(F.size("terms") > 0).select("file_name", hashes.alias("terms")).select("*", *same).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    key = ["k1", "k2", "n"]
    (
        sets.groupBy(*key)
        .agg(F.min("file_name").alias("class"), F.count("*").alias("copies"), F.any_value("terms").alias("terms"))
        .withColumn("sig", _signature_udf(bands * rows)("terms"))
        .write.parquet(f"{path}/classes")
    )
    classes = spark.read.parquet(f"{path}/classes")
    bands_of = F.array(*[F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
    buckets = classes.select("class", F.explode(bands_of).alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1").select("bucket")
    met = buckets.join(crowded, "bucket").groupBy("class").agg(F.collect_list("bucket").alias("buckets"))
    held = classes.join(met, "class").select(F.explode("buckets").alias("bucket"), "class", "terms")
    inter = F.size(F.array_intersect("ta", "tb"))
    near = (
        held.toDF("bucket", "class_a", "ta")
        .join(held.toDF("bucket", "class_b", "tb"), "bucket")
        .where("class_a < class_b")
        .select("class_a", "class_b", (inter / (F.size("ta") + F.size("tb") - inter)).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
        .distinct()
    )
    equal = classes.where("copies > 1").select(
        F.col("class").alias("class_a"), F.col("class").alias("class_b"), F.lit(1.0).alias("jaccard")
    )
    members = sets.select(*key, "file_name").join(classes.select(*key, "class"), key)
    return (
        near.unionByName(equal)
        .join(members.select(F.col("class").alias("class_a"), F.col("file_name").alias("a")), "class_a")
        .join(members.select(F.col("class").alias("class_b"), F.col("file_name").alias("b")), "class_b")
        .where("class_a < class_b or a < b")
        .select(F.least("a", "b").alias("file_a"), F.greatest("a", "b").alias("file_b"), "jaccard")
    )
