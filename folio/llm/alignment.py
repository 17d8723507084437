"""How the tokens of two tokenizers correspond, in each document and overall.

Both tokenizers cut the same text.  Wherever a token of each ends at the same
byte, the text falls into groups, and the tokens of a group belong together.
Single spaces between words always end such a group, whatever the context, so
every distinct word is encoded and aligned once for a block of documents.

The work inside a block is a chain of Arrow kernels: word lists are flattened
with the indices of their documents, running sums give the byte at which each
token ends, hash joins on those bytes find the common ends and then the tokens
that share a group, and grouped counts say how many documents hold each pair.
Spark adds up the counts of all blocks.  A block gets back only the counts of
the pairs that it holds, so no table of all pairs is ever sent to a task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.batches import read_table, task_ids, text_slices, write_large_rows
from folio.workspace import scratch_path

BLOCK_BYTES = 6 << 20  # of text whose words are encoded and aligned together
WORDS_AT_ONCE = 1 << 13  # distinct words encoded in one go

#: A space with white space, a control character or nothing beside it.
_UNSAFE_SPACE = r"(^|[\s\pZ\pC]) | ([\s\pZ\pC]|$)"
_EDGED_WORD = r"^$|^[\s\pZ\pC]|[\s\pZ\pC]$"
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: Where byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DOCUMENTS = "block long, doc_ids array<long>, counts binary, digests array<string>, sizes binary, places binary, weights binary"
_BLOCKS = _DOCUMENTS + ", pairs array<struct<a: int, b: int, documents: long>>"
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("documents", pa.int64())])
_BLOCK_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.binary()),
        ("digests", pa.list_(pa.string())),
        ("sizes", pa.binary()),
        ("places", pa.binary()),
        ("weights", pa.binary()),
        ("pairs", pa.list_(_PAIR)),
    ]
)
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class TokenizerPair:
    """A byte-level tokenizer A and a sentencepiece model B, with the bytes of
    every token.

    A runs on ranks taken from its definition, which must number tokens in the
    order of its merges.  That gives the same ids several times faster.
    """

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken

        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        # Byte-level vocabularies write each byte as one visible character.
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        stated = json.loads(definition)["model"]
        ids = stated["vocab"]
        merges = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in stated["merges"]]
        if merges != sorted(merges):
            raise ValueError("the tokenizer doesn't number its tokens in the order of its merges")
        merged = set(merges)
        ranks = {bytes(byte_of[c] for c in t): i for t, i in ids.items() if len(t) == 1 or i in merged}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ids.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = pa.array([bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces])
        self.numbers = pa.array([str(i) for i in range(max(len(self.a_sizes), len(pieces)))])

    def encode(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of each word with a space before it.  A gets all words as one
        text, but for those with white space at an end."""
        edged = pc.match_substring_regex(words, _EDGED_WORD)
        plain = words.filter(pc.invert(edged))
        joined = " ".join(["", *plain.to_pylist()]) if len(plain) else ""
        ids = self.a.encode_to_numpy(joined, disallowed_special=())
        ends = np.cumsum(self.a_sizes[ids])
        words_end = np.cumsum(pc.binary_length(plain).to_numpy() + 1, dtype=np.int64)
        offsets = np.concatenate([[0], np.searchsorted(ends, words_end, side="right")])
        a = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
        others = _lists([self.a.encode_ordinary(" " + w) for w in words.filter(edged).to_pylist()])
        return _in_order(edged, a, others), _lists(self.b.encode(words.to_pylist(), num_threads=1))


def _in_order(second: pa.BooleanArray, first_rows: pa.Array, second_rows: pa.Array) -> pa.Array:
    """The rows of two arrays, with those of the second where ``second`` is true."""
    order = np.argsort(np.argsort(second.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
    return pa.concat_arrays([first_rows, second_rows]).take(pa.array(order))


def _lists(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))


@lru_cache(maxsize=2)
def _tokenizers(definition: str, model: bytes) -> TokenizerPair:
    """One pair for all tasks that a Python worker runs."""
    return TokenizerPair(definition, model)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _joined(values: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """Runs of strings, each joined to one."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values), separator)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Texts cut at single spaces between two other characters; both tokenizers
    treat what lies between two cuts alike in any context."""
    unsafe = pc.match_substring_regex(texts, _UNSAFE_SPACE)
    plain = pc.split_pattern(texts.filter(pc.invert(unsafe)), " ")
    if plain.type != pa.list_(pa.string()):
        plain = plain.cast(pa.list_(pa.string()))
    others = pa.array([_SAFE_SPACE.split(t) for t in texts.filter(unsafe).to_pylist()], pa.list_(pa.string()))
    return _in_order(unsafe, plain, others)


class AlignedWords(NamedTuple):
    """The alignment of distinct words.

    ``sizes`` has for each word the tokens of A and of B, the groups and the
    links; ``shown`` its groups as text; ``links`` the linked id pairs of the
    ``word``, as ``a << 32 | b``, and how often each is linked, in order of
    words.  ``lost`` marks words whose bytes B does not give back.
    """

    sizes: np.ndarray
    shown: pa.Array
    links: pa.Table
    lost: np.ndarray


def align_words(words: pa.Array, tokenizers: TokenizerPair) -> AlignedWords:
    a, b = tokenizers.encode(words)
    b_bytes = tokenizers.b_bytes.take(b.flatten())
    spaced = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"")
    back = _joined(b_bytes, _offsets(pc.list_value_length(b).to_numpy()), b"")
    lost = pc.not_equal(back, spaced).to_numpy(zero_copy_only=False)

    a_word, b_word = pc.list_parent_indices(a).to_numpy(), pc.list_parent_indices(b).to_numpy()
    kept_a, kept_b = ~lost[a_word], ~lost[b_word]
    a_ids, a_word = a.flatten().to_numpy()[kept_a], a_word[kept_a]
    b_ids, b_word = b.flatten().to_numpy()[kept_b], b_word[kept_b]
    # Without the lost words, both running sums count the same bytes.
    a_ends = np.cumsum(tokenizers.a_sizes[a_ids])
    b_ends = np.cumsum(pc.binary_length(b_bytes).to_numpy()[kept_b], dtype=np.int64)
    common = pa.table({"end": a_ends}).join(pa.table({"end": b_ends}), "end", join_type="inner", use_threads=False)
    ends = np.sort(common.column("end").to_numpy())
    a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
    a_offsets = np.searchsorted(a_group, np.arange(len(ends) + 1))
    b_offsets = np.searchsorted(b_group, np.arange(len(ends) + 1))
    word_of_group = a_word[a_offsets[:-1]]

    links = _counted(a_group, a_ids, "a").join(_counted(b_group, b_ids, "b"), "group", join_type="inner", use_threads=False)
    links = pa.table(
        {
            "word": word_of_group[links.column("group").to_numpy()],
            "pair": links.column("a").to_numpy().astype(np.int64) << 32 | links.column("b").to_numpy(),
            "links": links.column("n_a").to_numpy() * links.column("n_b").to_numpy(),
        }
    )
    links = links.group_by(["word", "pair"], use_threads=False).aggregate([("links", "sum")]).sort_by("word")

    def by_word(found: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(found, weights, minlength=len(words)).astype(np.int64)

    groups = by_word(word_of_group)
    n_links = by_word(links.column("word").to_numpy(), links.column("links_sum").to_numpy())
    left = _joined(tokenizers.numbers.take(pa.array(a_ids)), a_offsets, ",")
    right = _joined(tokenizers.numbers.take(pa.array(b_ids)), b_offsets, ",")
    shown = _joined(pc.binary_join_element_wise(left, right, "|"), _offsets(groups), ";")
    return AlignedWords(np.stack([by_word(a_word), by_word(b_word), groups, n_links]), shown, links, lost)


def _counted(group: np.ndarray, ids: np.ndarray, name: str) -> pa.Table:
    """How often each id occurs in each group."""
    table = pa.table({"group": group, name: ids}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")])
    return table.rename_columns(["group", name, f"n_{name}"])


def _align_block(doc_ids: pa.Array, texts: pa.Array, tokenizers: TokenizerPair, block: int) -> pa.RecordBatch:
    lists = split_words(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    offsets = _offsets(pc.list_value_length(lists).to_numpy())
    starts = range(0, len(coded.dictionary), WORDS_AT_ONCE)
    words = [align_words(coded.dictionary.slice(at, WORDS_AT_ONCE), tokenizers) for at in starts]
    word_sizes, shown_words = np.concatenate([w.sizes for w in words], axis=1), pa.concat_arrays([w.shown for w in words])
    n_links = np.concatenate([np.bincount(w.links.column("word").to_numpy(), minlength=len(w.lost)) for w in words])
    first_link = _offsets(n_links)
    linked = pa.chunked_array([c for w in words for c in w.links.column("pair").chunks], pa.int64()).combine_chunks().dictionary_encode()
    pairs, link_pair = linked.dictionary.to_numpy(), linked.indices.to_numpy()
    link_weight = np.concatenate([w.links.column("links_sum").to_numpy() for w in words])
    # An empty text is one empty word; it has no tokens.
    lost = np.add.reduceat(np.concatenate([w.lost for w in words])[codes], offsets[:-1], dtype=np.int64) > 0
    lost |= pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    counts = np.stack([np.add.reduceat(sizes[codes], offsets[:-1]) for sizes in word_sizes]) * ~lost

    digests: list[str] = []
    sizes, places, weights = [], [], []
    documents = np.zeros(len(pairs), np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 8 * WORDS_AT_ONCE, side="right")) - 1)
        part = codes[offsets[at] : offsets[to]]
        shown = _joined(shown_words.take(pa.array(part)), offsets[at : to + 1] - offsets[at], ";")
        digests += ["" if x else hashlib.sha256(s.as_buffer()).hexdigest() for s, x in zip(shown, lost[at:to])]
        first, n = first_link[part], n_links[part]
        link = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
        document = np.repeat(np.repeat(np.arange(to - at), np.diff(offsets[at : to + 1])), n)
        used = ~lost[at:to][document]
        held = (
            pa.table({"key": (document[used] << 32) | link_pair[link[used]], "links": link_weight[link[used]]})
            .group_by("key", use_threads=False)
            .aggregate([("links", "sum")])
        )
        key = held.column("key").to_numpy()
        order = np.argsort(key)
        key = key[order]
        place = (key & 0xFFFFFFFF).astype("<i4")
        documents += np.bincount(place, minlength=len(documents))
        sizes.append(np.bincount(key >> 32, minlength=to - at).astype("<i8"))
        places.append(place)
        weights.append(held.column("links_sum").to_numpy()[order].astype("<i8"))
        at = to
    # Words of texts that have no tokens may leave pairs that no document holds.
    columns = [pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(documents)]
    row = [
        pa.array([block]),
        _one(doc_ids),
        pa.array([counts.astype("<i8").tobytes()]),
        _one(pa.array(digests, pa.string())),
        *(pa.array([b"".join(x.tobytes() for x in column)], pa.binary()) for column in (sizes, places, weights)),
        _one(pa.StructArray.from_arrays(columns, fields=list(_PAIR))),
    ]
    return pa.RecordBatch.from_arrays(row, schema=_BLOCK_SCHEMA)


def _one(values: pa.Array) -> pa.ListArray:
    """All values as the list of a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _align(definition: str, model: bytes, block_bytes: int):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, numbers = _tokenizers(definition, model), task_ids()
        held: list[pa.RecordBatch] = []
        size = 0

        def block() -> pa.RecordBatch:
            texts = pa.concat_arrays([pc.fill_null(b.column(1), "").cast(pa.string()) for b in held])
            return _align_block(pa.concat_arrays([b.column(0) for b in held]), texts, tokenizers, next(numbers))

        for batch in text_slices(batches):
            held.append(batch)
            size += pc.sum(pc.binary_length(batch.column(1))).as_py() or 0
            if size >= block_bytes:
                yield block()
                held, size = [], 0
                # Several workers and Spark share an executor's memory.
                pa.default_memory_pool().release_unused()
        if held:
            yield block()
        held = []
        # The Python worker lives on and may next run work that needs the memory.
        pa.default_memory_pool().release_unused()

    return align


def _weigh(block: pa.Table, corpus: pa.Table) -> pa.Table:
    """The documents of a block, with the corpus's counts of their pairs."""
    row = block.to_pylist()[0]
    counts = np.frombuffer(row["counts"], "<i8").reshape(4, -1)
    place = corpus.column("place").to_numpy()
    corpus_count, best = np.zeros(len(place) and place.max() + 1, np.int64), np.zeros(len(place) and place.max() + 1, bool)
    corpus_count[place] = corpus.column("documents").to_numpy()
    best[place] = corpus.column("best").to_numpy(zero_copy_only=False)
    places, weights = np.frombuffer(row["places"], "<i4"), np.frombuffer(row["weights"], "<i8")
    ends = _offsets(np.frombuffer(row["sizes"], "<i8"))
    sums = [_offsets(weights * x[places])[ends] for x in (best, corpus_count)]
    columns = [pa.array(row["doc_ids"], pa.int64()), *map(pa.array, counts), *(pa.array(np.diff(s)) for s in sums)]
    return pa.table([*columns, pa.array(row["digests"], pa.string())], names=[c.split()[0] for c in _RESULT.split(", ")])


def align_tokenizers(
    documents: DataFrame,
    byte_tokenizer: str | None = None,
    piece_model: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """The alignment of each document, and the corpus's table of id pairs.

    The first has a row for every row of ``documents`` (``doc_id``, ``text``;
    other columns are ignored): ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``.  Links are all pairs of tokens in one group.
    ``n_best`` counts those whose id pair is in as many documents as any other
    pair of the same A id, and ``count_sum`` adds up the documents of all links.
    The digest covers the groups as ``a1,a2|b1;a3|b2,b3``.  Texts that are null,
    empty or changed by tokenizer B (which may normalise) have no tokens: zeros
    and an empty digest.  Repeated rows count as documents of their own.

    The second has ``a, b, documents, best`` for every linked id pair; it is
    the map from one vocabulary to the other.  Empty tables give empty results.
    """
    spark = documents.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    with open(piece_model or f"{folder}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    path = scratch_path(spark, "alignment")
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    write_large_rows(rows.mapInArrow(_align(definition, model, block_bytes), _BLOCKS), path)
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    partial = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    # At most one row for each id of B in a window.
    most = F.max("documents").over(Window.partitionBy("a"))
    pairs = (
        partial.groupBy("a", "b")
        .agg(F.sum("documents").alias("documents"))
        .where("documents > 0")
        .withColumn("best", F.col("documents") == most)
    )
    of_block = partial.drop("documents").join(pairs, ["a", "b"]).select("block", "place", "documents", "best")
    held = spark.read.schema(_DOCUMENTS).parquet(path)
    aligned = held.groupBy("block").cogroup(of_block.groupBy("block")).applyInArrow(_weigh, _RESULT)
    return aligned, pairs


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` aligned between the two vocabularies."""
    return align_tokenizers(read_table(spark, data_dir, "documents"))[0]
