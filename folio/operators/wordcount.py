"""Word count over lines of text.

Tokens are the lower-cased pieces of a line split on runs of ASCII white
space, with punctuation kept.  An empty line is one empty token, an indented
line starts with one, and a line of only white space has none; there is
never a trailing empty token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import keeps_leading_empty, split_lines, whitespace_split
from folio.workspace import checkpoint_every


def whitespace_tokens(lines: DataFrame, line_col: str = "line", keys=("file_name", "byte_offset")) -> DataFrame:
    """One row per token of each line: ``*keys, position, word``.

    ``position`` is the 0-based index of the token within its line.  The
    split, explode and filter all stay inside one code-generated stage.
    """
    keys = list(keys)
    return (
        lines.select(
            *keys,
            whitespace_split(F.col(line_col)).alias("_pieces"),
            keeps_leading_empty(F.col(line_col)).alias("_lead"),
        )
        .select(*keys, "_lead", F.posexplode("_pieces").alias("position", "word"))
        .where((F.col("word") != "") | ((F.col("position") == 0) & F.col("_lead")))
        .select(*keys, F.col("position").cast("int").alias("position"), "word")
    )


def word_count(tokens: DataFrame) -> DataFrame:
    """``word, count`` over all tokens; partial counts are combined map-side."""
    return tokens.groupBy("word").agg(F.count("*").alias("count"))


def word_count_per_file(tokens: DataFrame) -> DataFrame:
    """``file_name, word, count``: word counts kept separate per file."""
    return tokens.groupBy("file_name", "word").agg(F.count("*").alias("count"))


def collocations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word_1, word_2, count, lift`` for all pairs of neighbouring tokens of
    a line, empty tokens aside.

    ``lift`` compares the count with the one expected if second words did not
    depend on first words.
    """
    words = lines.select(F.filter(whitespace_split(F.col(line_col)), lambda w: w != "").alias("w")).where(F.size("w") > 1)
    first, second = (F.slice("w", F.lit(start), F.size("w") - 1) for start in (1, 2))
    pairs = words.select(F.inline(F.arrays_zip(first, second))).toDF("word_1", "word_2")
    counts = checkpoint_every(pairs.groupBy("word_1", "word_2").agg(F.count("*").alias("count")), 0)
    firsts = counts.groupBy("word_1").agg(F.sum("count").alias("_first"))
    seconds = counts.groupBy("word_2").agg(F.sum("count").alias("_second"))
    total = counts.agg(F.sum("count").cast("double")).scalar()
    lift = F.col("count") * total / (F.col("_first").cast("double") * F.col("_second"))
    return counts.join(firsts, "word_1").join(seconds, "word_2").select("word_1", "word_2", "count", lift.alias("lift"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in byte order, ranked 1..k.

    A top-k over an aggregated table: Spark keeps a bounded heap per task
    (``TakeOrderedAndProject``) and merges k rows per task.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def text_lines_of_documents(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """Split whole documents into ``file_name, line_no, line`` rows at CRLF,
    CR or LF, so that line-based tokenizers apply to them."""
    return corpus.select(
        "file_name", F.posexplode(split_lines(F.col(text_col))).alias("line_no", "line")
    )
