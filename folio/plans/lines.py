"""Word-count jobs over a ``text_lines`` table (and over whole books).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in SQL over a view named
``text_lines`` (or ``ebooks``) and serve as DuckDB cross-checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import sketches
from folio.operators import wordcount as wc
from folio.plans.catalog import CORPUS_CTE, corpus
from folio.sources import files
from folio.sources.tables import read_lines, read_table
from folio.workspace import scratch_path

log = logging.getLogger("folio")

# ---------------------------------------------------------------- SQL statements of the same results
LINE_TOKENS_CTE = r"""lines AS (SELECT DISTINCT file_name, byte_offset, line FROM text_lines),
pieces AS (
  SELECT file_name, byte_offset, line,
         string_split_regex(lower(line), '[\t\n\x0B\f\r ]+') AS parts
  FROM lines
),
tokens AS (
  SELECT file_name, byte_offset, CAST(pos - 1 AS INTEGER) AS position, parts[pos] AS word
  FROM (SELECT *, generate_subscripts(parts, 1) AS pos FROM pieces)
  WHERE parts[pos] <> '' OR (pos = 1 AND (line = '' OR regexp_matches(line, '[^\t\n\x0B\f\r ]')))
)"""

WORD_COLLOCATIONS_SQL = f"""WITH {LINE_TOKENS_CTE},
pairs AS (
  SELECT word AS word_1, lead(word) OVER (PARTITION BY file_name, byte_offset ORDER BY position) AS word_2
  FROM tokens WHERE word <> ''
),
counts AS (SELECT word_1, word_2, count(*)::BIGINT AS count FROM pairs WHERE word_2 IS NOT NULL GROUP BY 1, 2)
SELECT word_1, word_2, count,
       count::DOUBLE * (sum(count) OVER ())
         / ((sum(count) OVER (PARTITION BY word_1))::DOUBLE * (sum(count) OVER (PARTITION BY word_2))) AS lift
FROM counts"""
READ_TEXT_LINES_SQL = "SELECT DISTINCT file_name, byte_offset, line FROM text_lines"
REREAD_LINE_REPORT_SQL = """SELECT file_name, byte_offset, count(*)::BIGINT AS copies
FROM text_lines GROUP BY file_name, byte_offset HAVING count(*) > 1"""
WHITESPACE_TOKENS_SQL = f"WITH {LINE_TOKENS_CTE} SELECT file_name, byte_offset, position, word FROM tokens"
WORD_COUNT_SQL = f"WITH {LINE_TOKENS_CTE} SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word"
WORD_COUNT_PER_FILE_SQL = (
    f"WITH {LINE_TOKENS_CTE} SELECT file_name, word, count(*)::BIGINT AS count FROM tokens GROUP BY file_name, word"
)
TOP_WORDS_SQL = f"""WITH {LINE_TOKENS_CTE},
counts AS (SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word COLLATE "C") AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word COLLATE "C" LIMIT 20"""
CORPUS_WORD_COUNT_SQL = f"""WITH {CORPUS_CTE},
split AS (
  SELECT string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS ls FROM corpus
),
text_lines AS (SELECT 'doc' AS file_name, 0 AS byte_offset, unnest(ls) AS line FROM split),
pieces AS (SELECT line, string_split_regex(lower(line), '[\\t\\n\\x0B\\f\\r ]+') AS parts FROM text_lines),
tokens AS (
  SELECT parts[pos] AS word FROM (SELECT *, generate_subscripts(parts, 1) AS pos FROM pieces)
  WHERE parts[pos] <> '' OR (pos = 1 AND (line = '' OR regexp_matches(line, '[^\\t\\n\\x0B\\f\\r ]')))
)
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word"""


# ---------------------------------------------------------------- queries
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(read_table(spark, data_dir, "text_lines"))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines, one row per (file_name, byte_offset)."""
    return _lines(spark, data_dir)


def reread_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once, with the number of copies."""
    raw = read_table(spark, data_dir, "text_lines")
    return (
        raw.groupBy("file_name", "byte_offset")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.whitespace_tokens(_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` over the distinct lines (no output written)."""
    return wc.word_count(wc.whitespace_tokens(_lines(spark, data_dir)))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word_1, word_2, count, lift``: neighbouring words of a line, and how
    much more often they stand together than by chance."""
    return wc.collocations(_lines(spark, data_dir))


def word_count_job(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Whole word-count job: count the tokens of ``lines`` and write the
    sorted ``word<TAB>count`` listing to ``output_path`` (which must not
    exist).  Returns the counts themselves, kept from the same run; a text
    reader would drop a byte-order mark that starts a word."""
    counts = wc.word_count(wc.whitespace_tokens(lines, keys=())).persist()
    files.write_counts_tsv(counts, output_path)
    return counts


def word_count_tsv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Word count of the distinct lines of ``text_lines``, written as a
    sorted TSV listing; returns the counts."""
    out = output_path or scratch_path(spark, "word-count")
    return word_count_job(spark, _lines(spark, data_dir), out)


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The word-count job over loose text files under ``input_path``."""
    return word_count_job(spark, files.read_lines(spark, input_path), output_path)


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.word_count_per_file(wc.whitespace_tokens(_lines(spark, data_dir)))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return wc.top_words(word_count(spark, data_dir), k)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` words from per-task Misra-Gries summaries (bounded memory,
    each count under-estimated by at most 0.0002 of all tokens)."""
    tokens = wc.whitespace_tokens(_lines(spark, data_dir))
    top = sketches.heavy_hitters(tokens, "word", k)
    return top.select(F.col("item").alias("word"), F.col("estimate").alias("count_estimate"))


def corpus_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line word count applied to the corpus books split into lines."""
    lines = wc.text_lines_of_documents(corpus(spark, data_dir))
    return wc.word_count(wc.whitespace_tokens(lines, keys=()))
