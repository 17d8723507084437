"""Readers for the corpus, line and request tables kept as Parquet.

The raw tables come from crawlers and readers that may deliver the same row
more than once; the functions here turn them into clean relations:

* ``ebooks`` (path, file_name, text, size_bytes, modified_at, ingested_at):
  one row per listed file, copies of a listing identical in every column.
* ``text_lines`` (file_name, byte_offset, line): one row per line read, a
  re-read line identical to the first reading.
* ``similarity_requests`` (request_id, target_file, k, requested_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_visible(file_name_col: str = "file_name"):
    """True for files that are not hidden: names not starting with '_' or '.'."""
    name = F.col(file_name_col)
    return ~(name.startswith("_") | name.startswith("."))


def visible_files(ebooks: DataFrame, columns=("file_name", "text")) -> DataFrame:
    """Distinct visible files of an ebook listing, one row per file name.

    Repeated listings are identical rows, so keeping one row per file name
    is exact.  The deduplication hash-partitions the rows by ``file_name``,
    which every later per-document step (tokenizing, term counts, norms)
    reuses without another shuffle; map-side partial aggregation collapses
    repeated listings before they are shuffled, so a file listed very often
    does not overload one task.
    """
    cols = list(dict.fromkeys(["file_name", *columns]))
    return ebooks.where(is_visible()).select(*cols).dropDuplicates(["file_name"])


def read_corpus(ebooks: DataFrame) -> DataFrame:
    """The corpus: one (file_name, text) row per distinct visible file.

    Zero-byte files are kept with text ''; text is returned as stored.
    """
    return visible_files(ebooks, ("file_name", "text")).select(
        "file_name", F.coalesce("text", F.lit("")).alias("text")
    )


def duplicate_file_names(ebooks: DataFrame) -> DataFrame:
    """File names shared by more than one distinct path among visible files.

    Reads only the two name columns, so checking a large archive is cheap.
    """
    return (
        ebooks.where(is_visible())
        .select("path", "file_name")
        .distinct()
        .groupBy("file_name")
        .agg(F.count("*").alias("paths"))
        .where(F.col("paths") > 1)
    )


def check_unique_file_names(ebooks: DataFrame) -> int:
    """Raise ``ValueError`` if two distinct visible files share a name, and
    return the number of distinct visible files.

    Documents are keyed by file name, so a clash would silently merge two
    books.  One aggregation over the two name columns gives both answers.
    """
    per_name = (
        ebooks.where(is_visible())
        .select("path", "file_name")
        .distinct()
        .groupBy("file_name")
        .agg(F.count("*").alias("paths"))
    )
    row = per_name.agg(
        F.count("*").alias("files"),
        F.max_by("file_name", "paths").alias("name"),
        F.max("paths").alias("paths"),
    ).first()
    if row["paths"] is not None and row["paths"] > 1:
        raise ValueError(f"file name {row['name']!r} names more than one file")
    return int(row["files"])


def read_lines(text_lines: DataFrame) -> DataFrame:
    """Distinct lines of a line table: one row per (file_name, byte_offset).

    Re-read lines are identical rows, so a plain ``distinct`` is exact; it
    pre-aggregates map-side before the shuffle.
    """
    return text_lines.select("file_name", "byte_offset", "line").distinct()


def corpus_size(corpus: DataFrame) -> DataFrame:
    """One row, ``n_books``: the number of corpus documents."""
    return corpus.agg(F.count("*").alias("n_books"))
