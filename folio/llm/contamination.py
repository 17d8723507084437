"""Passages of benchmark items inside training documents.

The training texts are stored as a positional inverted index: for runs of
documents of a few megabytes, the sorted positions of every word.  A phrase is
looked up from its rarest word on: that word's positions, less its offset in
the phrase, are the candidates, and each further word's list, less its own
offset, must hold them too.  With a tolerance, the words may stand that far
from their places, which finds altered passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import read_table, task_ids, text_slices, write_large_rows
from folio.workspace import scratch_path

WINDOW = 13
#: A document is contaminated when one word in so many lies in a match.
WORDS_PER_HIT = 20
#: Characters of benchmark text that are searched for in one pass.
BLOCK_CHARS = 8_000_000
#: Bytes of text in a row of the index, which a task takes into memory whole.
SEGMENT_BYTES = 1 << 20

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX = (
    "segment long, doc_ids array<long>, text_hashes array<long>, doc_words array<int>, "
    "terms array<string>, term_counts array<int>, positions array<int>"
)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each.

    A-Z are lower-cased; digits, a-z and all characters beyond ASCII form
    words.  Null has none.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN_WORDS)
    words, of = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    return words.filter(real), np.bincount(of.filter(real).to_numpy(), minlength=len(texts))


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = task_ids()
    for batch in text_slices(batches, max_bytes=SEGMENT_BYTES):
        words, doc_words = words_of(batch.column("text"))
        coded = pc.dictionary_encode(words)
        codes = coded.indices.to_numpy()
        columns = {
            "segment": next(numbers),
            "doc_ids": batch.column("doc_id"),
            "text_hashes": batch.column("text_hash"),
            "doc_words": doc_words.astype(np.int32),
            "terms": coded.dictionary,
            "term_counts": np.bincount(codes, minlength=len(coded.dictionary)).astype(np.int32),
            "positions": np.argsort(codes, kind="stable").astype(np.int32),
        }
        lists = [pa.array([columns.pop("segment")], pa.int64())]
        for values in columns.values():
            values = values if isinstance(values, pa.Array) else pa.array(values)
            lists.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
        yield pa.RecordBatch.from_arrays(lists, ["segment", *columns])


def write_index(documents: DataFrame, path: str) -> None:
    """Store the word positions of all ``documents`` (``doc_id``, ``text``).

    Repeated rows are indexed each; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    write_large_rows(rows.mapInArrow(_index, _INDEX), path)


class _Phrases:
    """The windows of some items, as codes into their common vocabulary."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.names = [name for name, _ in items]
        words, counts = words_of(pa.array([text for _, text in items], pa.string()))
        coded = pc.dictionary_encode(words)
        self.vocabulary = coded.dictionary
        codes = coded.indices.to_numpy()
        by_length = defaultdict(list)
        for item, (end, n) in enumerate(zip(np.cumsum(counts), counts)):
            if n:
                length = min(window, n)
                windows = np.lib.stride_tricks.sliding_window_view(codes[end - n : end], length)
                by_length[length].append((np.full(len(windows), item), windows))
        self.windows = [tuple(map(np.concatenate, zip(*found))) for found in by_length.values()]


def _matches(segment: dict, phrases: _Phrases, tolerance: int) -> tuple[np.ndarray, ...]:
    """``(document, item, start, end)`` of every window's occurrences."""
    ends = np.cumsum(segment["doc_words"])
    counts = np.append(segment["term_counts"], 0)
    first = np.cumsum(counts) - counts
    positions = segment["positions"]
    term = pc.fill_null(pc.index_in(phrases.vocabulary, value_set=segment["terms"]), len(counts) - 1).to_numpy()
    found = []
    for items, windows in phrases.windows:
        terms = term[windows]
        frequency = counts[terms]
        length = windows.shape[1]
        for at in np.flatnonzero(frequency.min(axis=1) > 0):
            order = np.argsort(frequency[at], kind="stable")
            starts = None
            for offset in order:
                t = terms[at, offset]
                listed = positions[first[t] : first[t] + counts[t]] - offset
                if starts is None:
                    starts = listed[listed >= 0]
                else:
                    nearest = np.searchsorted(listed, starts - tolerance)
                    near = listed[np.minimum(nearest, len(listed) - 1)]
                    starts = starts[(nearest < len(listed)) & (near <= starts + tolerance)]
                if not len(starts):
                    break
            document = np.searchsorted(ends, starts, side="right")
            whole = document == np.searchsorted(ends, starts + length - 1, side="right")
            if whole.any():
                starts = starts[whole]
                found.append((document[whole], np.full(len(starts), items[at]), starts, starts + length))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    document, item, start, end = map(np.concatenate, zip(*found))
    order = np.lexsort((start, item, document))
    document, item, start, end = document[order], item[order], start[order], end[order]
    # Windows that overlap or touch form one passage.
    fresh = np.ones(len(start), bool)
    fresh[1:] = (document[1:] != document[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    last = np.append(np.flatnonzero(fresh)[1:] - 1, len(start) - 1)
    before = (ends - segment["doc_words"])[document[fresh]]
    return document[fresh], item[fresh], start[fresh] - before, end[last] - before


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW, tolerance: int = 0) -> DataFrame:
    """``segment, document, item_id, start, end``: the passages of indexed
    documents made of windows of an item's words, in word positions.

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter one.  ``tolerance`` is how far each word may stand from its place;
    0 finds exact phrases.  ``items`` needs ``item_id`` and ``text``; items
    without words match nothing.  The items are searched for in blocks of a
    bounded size, each against the whole index.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1

    def search(phrases: _Phrases) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = pa.array(phrases.names, pa.string())
            for batch in batches:
                for row in range(batch.num_rows):
                    number = batch.column("segment")[row].as_py()
                    segment = {c: batch.column(c)[row].values for c in ("doc_words", "terms", "term_counts", "positions")}
                    segment |= {c: v.to_numpy() for c, v in segment.items() if c != "terms"}
                    document, item, start, end = _matches(segment, phrases, tolerance)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(document), number)), pa.array(document.astype(np.int32))]
                        + [names.take(pa.array(item)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                        ["segment", "document", "item_id", "start", "end"],
                    )

        return index.drop("doc_ids", "text_hashes").mapInArrow(run, "segment long, document int, item_id string, start int, end int")

    parts = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b) for b in range(blocks))
    return reduce(DataFrame.unionByName, (search(_Phrases([tuple(r) for r in part.collect()], window)) for part in parts))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, text_hash, n_words, n_hit,
    item_ids, contaminated``; ``text_hash`` is Spark's ``xxhash64`` of the text.

    ``n_hit`` counts the words inside an occurrence of any window of an item,
    ``item_ids`` lists the items with occurrences, and a document is
    contaminated when at least one word in 20 is hit.  Null and empty texts
    have no words and are clean, as is everything if there are no items.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "postings")
    write_index(documents, path)
    index = spark.read.schema(_INDEX).parquet(path)
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("to")),
        lambda so_far, span: F.struct(
            (so_far["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["to"]))).alias("words"),
            F.greatest(so_far["to"], span["end"]).alias("to"),
        ),
        lambda total: total["words"],
    )
    hits = (
        find_passages(index, benchmark, window)
        .groupBy("segment", "document")
        .agg(covered.cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "text_hashes", "doc_words")).alias("document", "row"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        rows.join(hits, ["segment", "document"], "left")
        .select(
            F.col("row.doc_ids").alias("doc_id"),
            F.col("row.text_hashes").alias("text_hash"),
            F.col("row.doc_words").cast("long").alias("n_words"),
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` held against all items of ``benchmark``."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
