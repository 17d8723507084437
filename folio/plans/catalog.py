"""Corpus and header-metadata jobs over an ``ebooks`` table.

Each public function takes ``(spark, data_dir)``, reads
``<data_dir>/ebooks.parquet`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over a view named
``ebooks``; the tests run them in DuckDB to cross-check the Spark plans.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import catalog as cat
from folio.operators import sketches
from folio.sources.tables import check_unique_file_names, corpus_size as _corpus_size
from folio.sources.tables import read_corpus as _read_corpus, read_table, visible_files
from folio.workspace import scratch_path

log = logging.getLogger("folio")

# ---------------------------------------------------------------- SQL statements of the same results
CORPUS_CTE = """corpus AS (
  SELECT DISTINCT file_name, coalesce(text, '') AS text FROM ebooks
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
)"""


def _field_sql(label: str, column: str) -> str:
    pattern = r"(?i)(?:^|[\r\n])" + label + r":[\t\n\x0B\f\r ]*([^\r\n]+)"
    return f"trim(regexp_extract(text, '{pattern}', 1), ' ') AS {column}"


CATALOG_CTE = (
    CORPUS_CTE
    + """,
raw_catalog AS (
  SELECT file_name, """
    + ",\n    ".join(
        _field_sql(label, column)
        for column, label in (
            ("title", "Title"),
            ("author", "Author"),
            ("release_date", "Release Date"),
            ("language", "Language"),
            ("encoding", "Character set encoding"),
        )
    )
    + """
  FROM corpus
),
catalog AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(release_date, '([0-9]{4})', 1), '') AS INTEGER) AS release_year
  FROM raw_catalog
)"""
)

READ_CORPUS_SQL = f"WITH {CORPUS_CTE} SELECT file_name, text FROM corpus"
CORPUS_SIZE_SQL = f"WITH {CORPUS_CTE} SELECT count(*)::BIGINT AS n_books FROM corpus"
CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"
BOOKS_PER_YEAR_SQL = (
    f"WITH {CATALOG_CTE} SELECT release_year, count(*)::BIGINT AS count FROM catalog "
    "WHERE release_year IS NOT NULL GROUP BY release_year"
)
LANGUAGE_COUNTS_SQL = (
    f"WITH {CATALOG_CTE} SELECT language, count(*)::BIGINT AS count FROM catalog "
    "WHERE language <> '' GROUP BY language"
)
ENCODING_COUNTS_SQL = (
    f"WITH {CATALOG_CTE} SELECT encoding, count(*)::BIGINT AS count FROM catalog "
    "WHERE encoding <> '' GROUP BY encoding"
)
AVERAGE_TITLE_LENGTH_SQL = (
    f"WITH {CATALOG_CTE} SELECT avg(length(title))::DOUBLE AS average_title_length FROM catalog WHERE title <> ''"
)
MISSING_METADATA_SQL = f"""WITH {CATALOG_CTE}
SELECT 'title' AS field, count_if(title IS NULL OR title = '')::BIGINT AS missing FROM catalog
UNION ALL SELECT 'release_date', count_if(release_date IS NULL OR release_date = '')::BIGINT FROM catalog
UNION ALL SELECT 'language', count_if(language IS NULL OR language = '')::BIGINT FROM catalog
UNION ALL SELECT 'encoding', count_if(encoding IS NULL OR encoding = '')::BIGINT FROM catalog"""
BOOKS_PER_YEAR_LANGUAGE_SQL = f"""WITH {CATALOG_CTE}
SELECT release_year, language,
       CASE grouping(release_year, language) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
       count(*)::BIGINT AS count
FROM catalog WHERE release_year IS NOT NULL
GROUP BY ROLLUP (release_year, language)"""
AUTHOR_BOOK_COUNTS_SQL = f"""WITH {CATALOG_CTE}
SELECT author, count(*)::BIGINT AS books, min(release_year) AS first_year, max(release_year) AS last_year
FROM catalog WHERE author <> '' GROUP BY author"""
AUTHOR_ALIASES_SQL = f"""WITH {CATALOG_CTE},
books AS (SELECT author, count(*)::BIGINT AS books FROM catalog WHERE author <> '' GROUP BY author),
spaced AS (
  SELECT *, trim(regexp_replace(author,
    '[\\s\\x0B\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g')) AS s
  FROM books
),
named AS (SELECT author, books, lower(regexp_replace(s, '^ *([^,]*[^, ]) *, *([^, ][^,]*)$', '\\2 \\1')) AS name FROM spaced)
SELECT author, first_value(author) OVER (PARTITION BY name ORDER BY books DESC, author COLLATE "C") AS preferred,
       (sum(books) OVER (PARTITION BY name))::BIGINT AS name_books
FROM named"""
HEADER_QUARANTINE_SQL = f"""WITH {CATALOG_CTE}
SELECT file_name, list_filter([CASE WHEN title = '' THEN 'no_title' END,
                               CASE WHEN author = '' THEN 'no_author' END,
                               CASE WHEN release_year IS NULL THEN 'no_year' END], lambda x: x IS NOT NULL) AS problems
FROM catalog WHERE title = '' OR author = '' OR release_year IS NULL"""
VALID_AUTHOR_BOOKS_SQL = f"""WITH {CATALOG_CTE}
SELECT file_name, author, release_year FROM catalog WHERE author <> '' AND release_year IS NOT NULL"""
STREAMING_CATALOG_SQL = f"""WITH {CATALOG_CTE},
arrivals AS (SELECT DISTINCT file_name, ingested_at FROM ebooks)
SELECT c.*, a.ingested_at FROM catalog c JOIN arrivals a USING (file_name)"""
DAILY_NEW_BOOKS_SQL = f"""WITH {CORPUS_CTE},
files AS (SELECT DISTINCT file_name, modified_at FROM ebooks
          WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')))
SELECT CAST(modified_at AS DATE) AS day, count(*)::BIGINT AS books FROM files GROUP BY 1"""
LATE_ARRIVALS_SQL = """SELECT DISTINCT file_name, modified_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(modified_at)) / 3600000000.0 AS lag_hours
FROM ebooks
WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
  AND (epoch_us(ingested_at) - epoch_us(modified_at)) / 3600000000.0 > 24.0"""


# ---------------------------------------------------------------- queries
def ebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``ebooks`` listing."""
    return read_table(spark, data_dir, "ebooks")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visible files as ``file_name, text`` (no eager checks)."""
    return _read_corpus(ebooks(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header catalog of the corpus, one row per document."""
    return cat.listing_catalog(ebooks(spark, data_dir))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole files, one row per distinct visible file; fails if two files
    share a name."""
    listing = ebooks(spark, data_dir)
    check_unique_file_names(listing)
    return _read_corpus(listing)


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_books``: documents in the corpus."""
    return _corpus_size(visible_files(ebooks(spark, data_dir), ("file_name",)))


def metadata_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole metadata job: read every visible file, extract the catalog,
    write it with its summary tables, log the statistics and return the
    catalog as written.

    Writes ``catalog``, ``books_per_year``, ``language_counts``,
    ``average_title_length`` and ``missing_metadata`` under ``output_dir``
    (a fresh workspace folder by default).
    """
    return report_metadata(ebooks(spark, data_dir), output_dir)


def report_metadata(listing: DataFrame, output_dir: str | None = None) -> DataFrame:
    """``metadata_report`` for any listing with ``path, file_name, text``."""
    spark = listing.sparkSession
    out = output_dir or scratch_path(spark, "metadata-report")
    log.info("documents: %d", check_unique_file_names(listing))
    cat.listing_catalog(listing).write.mode("errorifexists").parquet(f"{out}/catalog")
    written = spark.read.parquet(f"{out}/catalog")
    tables = {
        "books_per_year": cat.books_per_year(written),
        "language_counts": cat.language_counts(written),
        "average_title_length": cat.average_title_length(written),
        "missing_metadata": cat.missing_metadata(written),
    }
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{out}/{name}")
        log.info("%s written to %s/%s", name, out, name)
    return written


def books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.books_per_year(catalog(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.language_counts(catalog(spark, data_dir))


def encoding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.encoding_counts(catalog(spark, data_dir))


def average_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.average_title_length(catalog(spark, data_dir))


def missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.missing_metadata(catalog(spark, data_dir))


def books_per_year_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.books_per_year_language(catalog(spark, data_dir))


def author_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.author_book_counts(catalog(spark, data_dir))


def author_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author, preferred, name_books``: the preferred spelling of every
    author's name, and the books under all its spellings."""
    return cat.author_aliases(author_book_counts(spark, data_dir))


def catalog_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.normalize_catalog(catalog(spark, data_dir))


def header_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Documents unusable for the influence graph, with their problems,
    written to a quarantine table apart from the catalog."""
    out = output_dir or scratch_path(spark, "header-quarantine")
    cat.header_problems(catalog(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def valid_author_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with an author and a release year.

    Their number is reported as the observed metric ``valid_books`` of the job
    that reads the result.
    """
    valid = cat.valid_author_books(catalog(spark, data_dir))
    return valid.observe("valid_books", F.count(F.lit(1)).alias("rows"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    files = visible_files(ebooks(spark, data_dir), ("file_name", "modified_at", "ingested_at"))
    return cat.late_arrivals(files)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty authors (HyperLogLog++)."""
    authors = catalog(spark, data_dir).where(F.col("author") != "").select("author")
    return sketches.approx_distinct(authors, "author", "authors_estimate")
