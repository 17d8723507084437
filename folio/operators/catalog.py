"""Header metadata: extraction into a catalog and summary statistics.

The catalog holds one row per document with the first value of each header
field ('' when absent) and the release year read from the release date.
Every statistic below is a single aggregation over the narrow catalog, so
the text is scanned once, by ``extract_metadata``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.headers import HEADER_FIELDS, header_field, normalize_space, person_name, release_year
from folio.sources.tables import is_visible

CATALOG_COLUMNS = ["file_name", "title", "author", "release_date", "language", "encoding", "release_year"]

# Fields whose absence the completeness report counts (author is not one).
REPORTED_FIELDS = ("title", "release_date", "language", "encoding")


def extract_metadata(corpus: DataFrame, fields=HEADER_FIELDS, text_col: str = "text", keep=()) -> DataFrame:
    """Catalog of a corpus: ``file_name``, one column per (column, label)
    field, ``release_year`` and any ``keep`` columns.  The text is dropped."""
    values = [header_field(F.col(text_col), label).alias(name) for name, label in fields]
    catalog = corpus.select("file_name", *keep, *values)
    names = [name for name, _ in fields]
    if "release_date" in names:
        catalog = catalog.withColumn("release_year", release_year(F.col("release_date")))
    return catalog.select("file_name", *names, *(["release_year"] if "release_date" in names else []), *keep)


def listing_catalog(ebooks: DataFrame, fields=HEADER_FIELDS) -> DataFrame:
    """Catalog of an ``ebooks`` listing, one row per distinct visible file.

    Repeated listings are removed after the headers are read, so that only
    the short fields are shuffled and never a book's text.
    """
    files = ebooks.where(is_visible()).withColumn("text", F.coalesce("text", F.lit("")))
    return extract_metadata(files, fields).dropDuplicates(["file_name"])


def books_per_year(catalog: DataFrame) -> DataFrame:
    """``release_year, count`` for documents with a known year."""
    return catalog.where(F.col("release_year").isNotNull()).groupBy("release_year").agg(
        F.count("*").alias("count")
    )


def language_counts(catalog: DataFrame) -> DataFrame:
    """``language, count`` for non-empty languages, compared exactly; most
    frequent first, then by language."""
    return (
        catalog.where(F.col("language") != "")
        .groupBy("language")
        .agg(F.count("*").alias("count"))
        .orderBy(F.desc("count"), "language")
    )


def encoding_counts(catalog: DataFrame) -> DataFrame:
    """``encoding, count`` for non-empty declared encodings, compared exactly."""
    return catalog.where(F.col("encoding") != "").groupBy("encoding").agg(F.count("*").alias("count"))


def average_title_length(catalog: DataFrame) -> DataFrame:
    """One row: mean length in code points of non-empty titles (NULL if none)."""
    return catalog.agg(
        F.avg(F.when(F.col("title") != "", F.char_length("title"))).cast("double").alias("average_title_length")
    )


def missing_metadata(catalog: DataFrame, fields=REPORTED_FIELDS) -> DataFrame:
    """``field, missing``: documents whose field is NULL or '', one pass."""
    counts = catalog.agg(
        *[F.count_if(F.col(f).isNull() | (F.col(f) == "")).alias(f) for f in fields]
    )
    return counts.unpivot([], list(fields), "field", "missing").select(
        "field", F.col("missing").cast("bigint").alias("missing")
    )


def books_per_year_language(catalog: DataFrame) -> DataFrame:
    """Counts per (release_year, language) with per-year subtotals and a
    grand total, from one ROLLUP aggregation.

    ``level`` is 0 for detail rows, 1 for a year's subtotal and 2 for the
    grand total.
    """
    return (
        catalog.where(F.col("release_year").isNotNull())
        .rollup("release_year", "language")
        .agg(F.count("*").alias("count"), F.grouping_id().alias("_gid"))
        .select(
            "release_year",
            "language",
            F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
            "count",
        )
    )


def author_book_counts(catalog: DataFrame) -> DataFrame:
    """``author, books, first_year, last_year`` per non-empty author string."""
    return (
        catalog.where(F.col("author") != "")
        .groupBy("author")
        .agg(
            F.count("*").alias("books"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )


def author_aliases(book_counts: DataFrame) -> DataFrame:
    """``author, preferred, name_books`` for ``author, books`` rows.

    Spellings that differ in white space, case or the order of 'Last, First'
    are one name; the one with the most books is preferred, ties by author.
    """
    named = book_counts.select("author", "books", person_name(F.col("author")).alias("name"))
    names = named.groupBy("name").agg(
        F.min(F.struct(-F.col("books"), "author")).getField("author").alias("preferred"), F.sum("books").alias("name_books")
    )
    return named.join(names, "name").select("author", "preferred", "name_books")


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog with white space normalized, '' as NULL, language and encoding
    lower-cased and the release year recomputed from the normalized date."""
    norm = {c: normalize_space(F.col(c)) for c in ("title", "author", "release_date", "language", "encoding")}
    norm["language"] = F.lower(norm["language"])
    norm["encoding"] = F.lower(norm["encoding"])
    out = catalog.select("file_name", *[v.alias(k) for k, v in norm.items()])
    return out.withColumn("release_year", release_year(F.col("release_date"))).select(*CATALOG_COLUMNS)


def header_problems(catalog: DataFrame) -> DataFrame:
    """``file_name, problems`` for documents lacking a title, an author or a
    release year, problems listed in that order."""
    problems = F.filter(
        F.array(
            F.when(F.col("title") == "", F.lit("no_title")),
            F.when(F.col("author") == "", F.lit("no_author")),
            F.when(F.col("release_year").isNull(), F.lit("no_year")),
        ),
        lambda p: p.isNotNull(),
    )
    return catalog.select("file_name", problems.alias("problems")).where(F.size("problems") > 0)


def valid_author_books(catalog: DataFrame) -> DataFrame:
    """``file_name, author, release_year`` of documents with both an author
    and a release year."""
    return catalog.where((F.col("author") != "") & F.col("release_year").isNotNull()).select(
        "file_name", "author", "release_year"
    )


def late_arrivals(files: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Files ingested more than ``threshold_hours`` after their last
    modification, with the lag in hours."""
    lag = (F.unix_micros("ingested_at") - F.unix_micros("modified_at")) / F.lit(3_600_000_000.0)
    return files.select("file_name", "modified_at", "ingested_at", lag.alias("lag_hours")).where(
        F.col("lag_hours") > threshold_hours
    )
