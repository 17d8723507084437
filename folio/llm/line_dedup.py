"""Lines that repeat across documents, exactly or with a few edits.

Of equal lines only the first occurrence stays.  A line also goes when an
earlier one nearly equals it.  Edits cut two lines into one more shared segment
than there are edits, so lines that are close enough share a segment of some
length.  Only hashes of segments are shuffled; lines meet, and are compared by a
banded edit distance, only where a segment occurs in different lines.

Lines are compared by characters, with a fixed number of edits and their
segments at known places.  With ``by_words``, long lines are compared by words
instead, with edits in proportion to their length; Arrow kernels hash their words.
That finds lines with changed words, but compares all lines that share a run of
words: thousands of altered copies of one line take very long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import read_table, text_slices
from folio.workspace import scratch_path

EDITS = 1
#: Shorter lines are only compared exactly: one edit may make another word.
LEAST_CHARS = 20
#: Edited words allowed in long lines: one for every so many words.
WORDS_PER_EDIT = 10
#: Long lines that are close enough share at least 7 words in a row.  Of every
#: ``RUN`` neighbouring words, the run of ``RUN`` words that starts at the one with
#: the least hash is indexed, so that such lines share an indexed run.
RUN = 4
SLICE_BYTES = 1 << 20  # hashing takes some forty times the text's memory
#: Keys of segments or lines up to which they are sent to every task (16 bytes each).
BROADCAST_KEYS = 2_000_000


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Place (from 0) and length of segment ``i`` of a line of that length;
    the last ones take the characters left over."""
    base, short = F.floor(length / (edits + 1)).cast("int"), (edits + 1 - length % (edits + 1)).cast("int")
    return base * i + F.greatest(F.lit(0), i - short), base + (short <= i).cast("int")


def _segments(line: Column, length: Column, edits: int) -> Column:
    """Hashes of the substrings that may equal a segment of an equal or shorter
    line, each with whether it is a segment of this line itself."""
    found = []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            place, size = _segment(length - shorter, i, edits)
            least, most = max(-i, shorter - (edits - i)), min(i, shorter + edits - i)
            for shift in range(least, most + 1):
                key = F.xxhash64(F.lit(i), length - shorter, F.substring(line, place + shift + 1, size))
                found.append(F.struct(key.alias("key"), F.lit(shorter == 0 and shift == 0).alias("own")))
    return F.array(*found)


def long_words(edits: int) -> int:
    """Words from which lines are compared by words: ``2 * edits`` of them can be
    edited, as many as ``edits`` characters can touch, and 7 in a row stay."""
    return 14 * max(edits, 1) + 7


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _checked(keys: DataFrame) -> DataFrame:
    """Written keys, marked for broadcast if they are few enough."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def _word_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of non-empty lines, which single spaces divide, and the
    number of the first word of each line."""
    lines = pa.concat_arrays([lines.cast(pa.large_binary())])
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
    letters = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    first = np.zeros(len(letters), bool)
    first[1:] = letters[:-1] == ord(" ")
    first[offsets[:-1] - offsets[0]] = True
    starts = np.flatnonzero(first)
    sizes = np.diff(starts, append=len(letters))
    powers = np.full(sizes.max(), 0x100000001B3, np.uint64).cumprod(dtype=np.uint64)
    values = powers[np.arange(len(letters)) - np.repeat(starts, sizes)]
    values *= np.where(letters == ord(" "), 0, letters)
    return _mixed(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets[:-1] - offsets[0])


def _indexed_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, place, hash, n_words`` of the indexed runs of long lines."""
    for part in (p for b in batches for p in text_slices([b], "line", SLICE_BYTES)):
        if not part.num_rows:
            continue
        words, firsts = _word_hashes(part.column("line"))
        sizes = np.diff(firsts, append=len(words))
        line = np.repeat(np.arange(len(sizes)), sizes)
        windows = len(words) - RUN + 1
        least = np.arange(windows)
        for i in range(1, RUN):
            other = np.arange(i, windows + i)
            least = np.where(words[other] < words[least], other, least)
        # Neither the windows nor the runs go past the end of a line.
        least = np.unique(least[line[:windows] == line[RUN - 1 :]])
        least = least[least < windows]
        least = least[line[least] == line[least + RUN - 1]]
        key = np.zeros(len(least), np.uint64)
        for i in range(RUN):
            key = _mixed(key + words[least + i])
        rows = pa.array(line[least])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key.view(np.int64)),
                pa.array((least - firsts[line[least]]).astype(np.int32)),
                part.column("hash").take(rows),
                part.column("n_words").take(rows),
            ],
            names=["key", "place", "hash", "n_words"],
        )


def _word_codes(words: Column) -> Column:
    """A text with one character for each word, so that its edits are edits of
    words; one in a million pairs of different words share a character."""
    code = F.transform(words, lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(0xF0000)) + 0x10000), 8, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-32")


def _near_long_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``hash, length`` of the long lines that nearly equal an earlier one."""
    long = lines.where(F.col("n_words") >= long_words(edits))
    found = long.select("line", "hash", "n_words").mapInArrow(_indexed_runs, "key long, place int, hash long, n_words int")
    shared = found.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("key")
    met = _written(found.join(_checked(_written(shared, "segments")), "key", "left_semi").distinct(), "met")
    most = f"greatest({2 * edits}, least(x.n_words, y.n_words) div {WORDS_PER_EDIT})"
    fits = f"x.key = y.key and x.hash != y.hash and abs(x.n_words - y.n_words) <= {most}"
    fits += f" and abs(x.place - y.place) <= {most}"
    met = _written(met.alias("x").join(met.alias("y"), F.expr(fits), "left_semi"), "candidates")
    codes = (
        long.join(_checked(_written(met.select("hash").distinct(), "hashes")), "hash", "left_semi")
        .groupBy("hash", "length")
        .agg(F.any_value("line").alias("line"), F.min(F.struct("doc_id", "text_hash", "at")).alias("first"))
        .select("hash", "length", "first", _word_codes(F.split("line", " ")).alias("codes"))
    )
    met = _written(met.join(codes, "hash"), "lines")
    near = F.expr(f"{fits} and x.first > y.first and levenshtein(x.codes, y.codes, cast({most} as int)) >= 0")
    return met.alias("x").join(met.alias("y"), near, "left_semi").select("hash", "length").distinct()


def _near_lines(lines: DataFrame, edits: int, least_chars: int) -> DataFrame:
    """``hash, length`` of the lines within ``edits`` of an earlier one."""
    found = lines.where(F.col("length") >= least_chars).select("*", F.inline(_segments(F.col("line"), F.col("length"), edits)))
    shared = (
        found.groupBy("key")
        .agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.max("own").alias("own"))
        .where("low < high and own")
        .select("key")
    )
    shared = _checked(_written(shared, "segments"))
    met = (
        found.join(shared, "key", "left_semi")
        .groupBy("key", "hash", "length")
        .agg(F.any_value("line").alias("line"), F.min(F.struct("doc_id", "text_hash", "at")).alias("first"), F.max("own").alias("own"))
    )
    met = _written(met, "lines")

    def later(x: DataFrame, y: DataFrame) -> DataFrame:
        x, y = x.alias("x"), y.alias("y")
        near = F.levenshtein(F.col("x.line"), F.col("y.line"), edits) >= 0
        return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.first") > F.col("y.first")) & near, "left_semi")

    # Pairs stop at the first earlier line that is near enough.
    own = met.where("own")
    return later(met, own).unionByName(later(own, met)).select("hash", "length").distinct()


def deduplicate_lines(
    documents: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS, by_words: bool = False
) -> DataFrame:
    """``documents`` without repeated lines, with ``n_lines`` and ``n_removed``.

    Lines end with a line feed and are compared without outer white space.  Of
    equal lines the first stays, in order of ``doc_id`` and then of place; a
    line of at least ``least_chars`` characters also goes if an earlier one is
    within ``edits`` insertions, deletions or replacements of characters.  With
    ``by_words``, lines of ``long_words(edits)`` words also go if an earlier one is within one edited word for
    every ten of the shorter line, or twice ``edits`` if that is more.  Blank
    lines stay.
    All rows and columns stay too: a document made of repeated lines becomes
    empty, and null stays null.  Rows that repeat both id and text are treated
    alike.
    """
    text_hash = F.xxhash64("text")
    line = F.btrim(F.col("raw"), F.lit(" \t\r"))
    lines = (
        documents.select("doc_id", text_hash.alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "raw"))
        .select("doc_id", "text_hash", "at", line.alias("line"))
        .withColumns({"hash": F.xxhash64("line"), "length": F.length("line")})
        .withColumn("n_words", F.col("length") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    )
    place = F.struct("doc_id", "text_hash", "at")
    if by_words:
        short = lines.where(F.col("n_words") < long_words(edits) + edits)
        near = _near_lines(short, edits, least_chars).union(_near_long_lines(lines, edits)).distinct()
    else:
        near = _near_lines(lines, edits, least_chars)
    near = near.withColumn("near", F.lit(True))
    repeated = (
        lines.where("length > 0")
        .groupBy("hash", "length")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .join(near, ["hash", "length"], "left")
        .where("n > 1 or near")
        .select("hash", "length", F.when(F.col("near").isNull(), F.col("first")).alias("first"), F.lit(True).alias("again"))
    )
    stays = F.col("again").isNull() | F.coalesce(F.col("first") == place, F.lit(False))
    edited = (
        lines.drop("line", "n_words")
        .join(repeated, ["hash", "length"], "left")
        .select("doc_id", "text_hash", F.struct("at", stays.alias("stays")).alias("line"))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("line")).alias("lines"), F.min("line.stays").alias("whole"))
        .where("not whole")
        .select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("lines.stays").alias("_stays"))
    )
    kept = F.zip_with(F.split("text", "\n"), "_stays", lambda text, stay: F.when(stay, text))
    joined = documents.drop("n_lines", "n_removed").join(
        edited, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (text_hash == F.col("_text_hash")), "left"
    )
    return joined.withColumns(
        {
            "n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)),
            "n_removed": F.coalesce(F.size(F.filter("_stays", lambda s: ~s)), F.lit(0)),
            "text": F.when(F.col("_stays").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        }
    ).drop("_doc_id", "_text_hash", "_stays")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the lines that an earlier one has."""
    cleaned = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")
