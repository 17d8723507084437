"""Token ids of a corpus in files that give access to any single token.

Ids are stored as directly addressable codes.  The lowest eight bits of every
id form the first level; a bitmap marks the ids that go on, whose next eight
bits form the second level, and so on.  A directory with the number of marks
before each block turns a position on one level into the position on the next
by counting a few bits, so a token is read without decoding its neighbours.

Documents lie in ascending order of ``doc_id``, in segments of about a million
tokens.  A segment is one row of a Parquet table, which Spark writes
atomically and reads from any file system.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import read_table, text_slices
from folio.llm.tokens import ID_BYTES, encoder, load_definition
from folio.workspace import scratch_path

END_ID = 1
SEGMENT_TOKENS = 1 << 20
BLOCK = 512  # positions for each entry of a rank directory

_SEGMENTS = (
    "part int, segment int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of directly addressable codes for unsigned 32-bit ids."""
    levels = []
    while True:
        more = ids > 0xFF
        ranks = np.concatenate([[0], np.cumsum(more)])[: max(1, len(ids)) : BLOCK].astype("<u4")
        chunks = (ids & 0xFF).astype(np.uint8)
        levels.append({"chunks": chunks.tobytes(), "more": np.packbits(more).tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        ids = ids[more] >> 8


def from_levels(levels: Sequence[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    above = np.empty(0, "<u4")
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids)).astype(bool)
        ids[more] |= above << 8
        above = ids
    return above


def token_at(levels: Sequence[dict[str, bytes]], position: int) -> int:
    """One id, from one byte and a rank on each level that it reaches."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * depth)
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> (7 - bit) & 1:
            break
        block = position // BLOCK
        marks = int.from_bytes(level["more"][block * BLOCK // 8 : byte + 1], "big") >> (8 - bit)
        position = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + marks.bit_count()
    return value


def _write_segments(definition: str, segment_tokens: int):
    schema = pa.schema(
        [("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())]
        + [("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL))]
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(definition)
        end = np.array([END_ID], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        segment = start = held = 0
        doc_ids: list[int | None] = []
        packed: list[bytes] = []

        def closed() -> pa.RecordBatch:
            row = {
                "part": part,
                "segment": segment,
                "start": start,
                "n_tokens": held,
                "doc_ids": doc_ids,
                "lengths": [len(p) // ID_BYTES for p in packed],
                "levels": to_levels(np.frombuffer(b"".join(packed), "<u4")),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in text_slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts.encode(batch.column(1))):
                doc_ids.append(doc_id)
                packed.append(ids + end)
                held += len(ids) // ID_BYTES + 1
                if held >= segment_tokens:
                    yield closed()
                    segment, start, held, doc_ids, packed = segment + 1, start + held, 0, [], []
        if doc_ids:
            yield closed()

    return write


def write_tokens(
    documents: DataFrame, path: str, tokenizer_file: str | None = None, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) and write them to ``path``.

    Every row is written, repeated ones too; null and empty texts are the end
    id alone, rows without ``doc_id`` come first, and an empty table gives an
    empty store.  Other columns are ignored.
    """
    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    ordered.mapInArrow(_write_segments(load_definition(tokenizer_file), segment_tokens), _SEGMENTS).write.parquet(path)


def _segments(spark: SparkSession, path: str) -> tuple[DataFrame, dict[int, int]]:
    """The segments, and the number of tokens before each written part; that
    is one number for each task that wrote."""
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    before, starts = 0, {}
    for part, n in segments.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect():
        starts[part] = before
        before += n
    return segments, starts


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32`` and,
    if wanted, ``ids``.  ``start`` counts the ids of all documents before it;
    the checksum covers the ids as little-endian unsigned 32-bit integers."""
    segments, starts = _segments(spark, path)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                ids = from_levels(segment["levels"])
                lengths = np.array(segment["lengths"], np.int64)
                ends = np.cumsum(lengths)
                parts = np.split(ids, ends[:-1])
                columns = {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": pa.array(starts[segment["part"]] + segment["start"] + ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([p.astype(np.int64) for p in parts], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return segments.mapInArrow(read, schema)


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The id at a position of the whole corpus, from the one segment that
    holds it."""
    segments, starts = _segments(spark, path)
    part = max((p for p, s in starts.items() if s <= position), default=-1)
    at = position - starts.get(part, 0)
    row = segments.where((F.col("part") == part) & (F.col("start") <= at) & (F.col("start") + F.col("n_tokens") > at)).first()
    if position < 0 or row is None:
        raise IndexError(f"no token at {position}")
    return token_at(row["levels"], at - row["start"])


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token ids and return what the files hold."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path)
    return read_tokens(spark, path, with_ids=False)
