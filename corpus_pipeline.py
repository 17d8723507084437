"""From raw documents to packed training sequences.

``run(spark, data_dir)`` sends the ``documents`` of a data folder through all
``STAGES``.  Each stage takes what the one before it kept, reread from Parquet
in the shared scratch folder, so that a lost executor never costs more than
the stage at hand.

Rows with a null or empty text have no language and go in the first stage.
Rows that repeat both id and text are one document from the near-duplicate
stage on.  Further columns of ``documents`` are kept, whatever their names, and
an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import read_table
from folio.llm.contamination import contamination
from folio.llm.language import UNDETERMINED, fit_languages, predict_languages
from folio.llm.line_dedup import deduplicate_lines
from folio.llm.near_duplicates import near_duplicates
from folio.llm.packing import pack_documents
from folio.workspace import scratch_path

#: Documents that look less like every known language than this are rejected.
LEAST_LANGUAGE_SCORE = 0.2
#: Columns that the stages know; all others are set aside while they run.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keeps_columns(stage: Stage) -> Stage:
    """A stage that returns the columns it gets, also those with names that the
    operators use themselves."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        known = [c for c in docs.columns if c in COLUMNS]
        if not others:
            return stage(spark, docs, data_dir).select(known)
        aside = F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns")
        kept = stage(spark, docs.select(*known, aside), data_dir)
        return kept.select(*(c if c in known else F.col("other_columns")[c].alias(c) for c in docs.columns))

    return run_stage


def _matching(docs: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` with (``left_semi``) or without (``left_anti``) a
    partner of the same id and text."""
    keys = chosen.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    return docs.join(keys, same, how)


@_keeps_columns
def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters or in no known language; fills in a
    missing ``lang``."""
    found = predict_languages(docs, fit_languages(docs))
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred"))


@_keeps_columns
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps every document, without the lines that an earlier one has."""
    return deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


@_keeps_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    stays = near_duplicates(docs).where("stays")
    return _matching(docs, stays, "left_semi").withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"])


@_keeps_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents contaminated with items of ``benchmark``."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _matching(docs, found.where("contaminated"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass every stage."""
    path = scratch_path(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
