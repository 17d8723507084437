"""Passages that books of different authors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.workspace import checkpoint_every

#: Authors of one passage that stand in one row while pairs are counted.
AUTHORS_PER_BLOCK = 1000


def passages(books: DataFrame, length: int = 10) -> DataFrame:
    """``author, release_year, passage``: a 128-bit digest of every run of
    ``length`` tokens of books with ``author, release_year, tokens``."""
    starts = F.sequence(F.lit(1), F.size("tokens") - F.lit(length - 1))
    digests = F.transform(starts, lambda start: F.unhex(F.md5(F.concat_ws(" ", F.slice("tokens", start, F.lit(length))))))
    runs = F.when(F.size("tokens") >= length, digests)
    return books.select("author", "release_year", F.explode(runs).alias("passage"))


def repeated_passages(found: DataFrame) -> DataFrame:
    """``passage, author, first, last``: the years of each author's books with a
    passage that books of several authors and years hold.

    Most passages have one author and go here, so ``found``, which is far larger
    than the texts, is shuffled once and read once.
    """
    alike = Window.partitionBy("passage")
    ends = {f"_{end.__name__}_{c}": end(c).over(alike) for c in ("author", "release_year") for end in (F.min, F.max)}
    return (
        found.withColumns(ends)
        .where("_min_author != _max_author and _min_release_year < _max_release_year")
        .groupBy("passage", "author")
        .agg(F.min("release_year").alias("first"), F.max("release_year").alias("last"))
    )


def quotation_counts(found: DataFrame) -> DataFrame:
    """``author1, author2, passages``: distinct passages in a book of
    ``author1`` and in a later book of ``author2``.

    Passages with the same authors and years, such as all those of one licence
    text, are counted together, so that their authors are paired once.  The
    authors of a passage are paired in blocks, each pair of blocks by itself.
    """
    held = checkpoint_every(repeated_passages(found), 0)
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "author", "first", "last")).alias(f"mark{seed}") for seed in (1, 2)]
    alike = (
        held.groupBy("passage")
        .agg(F.count("*").alias("authors"), *marks)
        .groupBy("authors", "mark1", "mark2")
        .agg(F.min("passage").alias("passage"), F.count("*").alias("passages"))
    )
    block = F.pmod(F.xxhash64("author"), F.ceil(F.col("authors") / AUTHORS_PER_BLOCK))
    blocks = (
        held.join(alike.select("passage", "authors", "passages"), "passage")
        .groupBy("passage", "passages", block.alias("block"))
        .agg(F.collect_list(F.struct("author", "first", "last")).alias("holders"))
    )
    later = blocks.select("passage", F.col("block").alias("block2"), F.col("holders").alias("holders2"))
    return (
        blocks.join(later, "passage")
        .repartition("passage", "block", "block2")
        .select("passages", F.explode("holders").alias("a"), "holders2")
        .select("passages", "a", F.explode("holders2").alias("b"))
        .where((F.col("a.author") != F.col("b.author")) & (F.col("a.first") < F.col("b.last")))
        .groupBy(F.col("a.author").alias("author1"), F.col("b.author").alias("author2"))
        .agg(F.sum("passages").alias("passages"))
    )
