"""Best-fit packing of documents into training sequences of a fixed length.

Each task packs the pieces of its own partition by best fit, longest first.
Nearly full sequences are final.  The others become items of the next round,
in which fewer tasks, each taking over several partitions, pack them again,
until one task is left or merging no longer pays.  Only the rare underfull
sequences travel, never texts or token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.batches import read_table, task_ids, text_slices
from folio.llm.tokens import ID_BYTES, encoder, load_definition
from folio.workspace import scratch_path

SEQUENCE_TOKENS = 4096
END_ID = 1
#: A sequence with at most this many free places is final.
SLACK = 8
#: Partitions that one task takes over in the next round.
FAN_IN = 8
#: Underfull sequences that one task may hold.
SEQUENCES_PER_TASK = 100_000

_PIECE = pa.struct(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("offset", pa.int64()),
    ]
)
_SCHEMA = (
    "sequence_id long, used long, pieces array<struct<doc_id: long, piece: int, start: long, "
    "length: long, ids_crc32: long, offset: long>>"
)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by bin: longest first, each into the fullest bin that has room.

    ``free`` has bit ``n`` set while a bin with ``n`` free places is open, so
    the fullest bin with room is the lowest set bit from the item's size on.
    """
    bins: list[list[int]] = []
    by_free: dict[int, list[int]] = {}
    free = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        room = free >> size
        if room:
            left = size + (room & -room).bit_length() - 1
            at = by_free[left].pop()
            if not by_free[left]:
                free ^= 1 << left
            bins[at].append(item)
        else:
            left, at = capacity, len(bins)
            bins.append([item])
        left -= size
        if left:
            if not by_free.setdefault(left, []):
                free |= 1 << left
            by_free[left].append(at)
    return bins


def _merged(used: np.ndarray, pieces: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Pack items, each a list of pieces, and shift the pieces' offsets."""
    bins = best_fit(used, capacity)
    order = np.array([i for b in bins for i in b], dtype=np.int64)
    first = np.cumsum([0] + [len(b) for b in bins])
    sizes = used[order]
    before = np.cumsum(sizes) - sizes
    before -= np.repeat(before[first[:-1]], np.diff(first))
    lists = pieces.take(pa.array(order))
    flat, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    columns = flat.flatten()
    columns[-1] = pc.add(columns[-1], pa.array(np.repeat(before, counts)))
    ends = np.concatenate([[0], np.cumsum(counts)])[first]
    numbers = task_ids()
    return pa.RecordBatch.from_arrays(
        [
            pa.array([next(numbers) for _ in bins], pa.int64()),
            pa.array(np.add.reduceat(sizes, first[:-1])),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_PIECE))),
        ],
        ["sequence_id", "used", "pieces"],
    )


def _pack_texts(definition: str, capacity: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(definition)
        end = np.array([END_ID], "<u4").tobytes()
        rows: list[tuple] = []
        for batch in text_slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts.encode(batch.column(1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    part = ids[at : at + capacity * ID_BYTES]
                    rows.append((doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part), 0))
        if rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)]
            items = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_PIECE))
            )
            yield _merged(columns[3].to_numpy(), items, capacity)

    return pack


def _pack_again(capacity: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            pieces = table.column("pieces").combine_chunks()
            pieces = pieces.combine_chunks() if isinstance(pieces, pa.ChunkedArray) else pieces
            yield _merged(table.column("used").to_numpy(), pieces.cast(pa.list_(_PIECE)), capacity)

    return pack


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    slack: int = SLACK,
) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    A document's ids end with ``END_ID``; null and empty texts are that id
    alone.  Only documents longer than ``capacity`` are cut, every
    ``capacity`` ids.  Repeated rows are packed once each.  ``start`` counts
    the document's ids before the piece and ``offset`` the ids before it in
    its sequence, without gaps.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "packing")
    definition = load_definition(tokenizer_file)
    packed = documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        _pack_texts(definition, capacity), _SCHEMA
    )
    tasks = None
    levels: list[DataFrame] = []
    while True:
        packed.write.parquet(f"{folder}/{len(levels)}")
        level = spark.read.schema(_SCHEMA).parquet(f"{folder}/{len(levels)}")
        levels.append(level)
        underfull = level.where(F.col("used") < capacity - slack)
        if tasks == 1:
            break
        before = tasks or level.rdd.getNumPartitions()
        left = underfull.count()
        tasks = max(1, -(-before // FAN_IN), -(-left // SEQUENCES_PER_TASK))
        if left < 2 or len(levels) > 1 and tasks >= before:
            break
        levels[-1] = level.where(F.col("used") >= capacity - slack)
        packed = underfull.coalesce(tasks).mapInArrow(_pack_again(capacity), _SCHEMA)
    numbered = [
        level.select((F.col("sequence_id") + F.lit(i << 58)).alias("sequence_id"), F.inline("pieces"))
        for i, level in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, numbered).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
