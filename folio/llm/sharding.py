"""Shards of nearly equal size through a fixed set of virtual slots.

Records are hashed into a fixed number of slots.  A small table maps slots to
shards; it is made from the bytes in each slot and kept in versions.  To
rebalance, only the map is edited, and only the slots that it moves are copied.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.batches import read_table
from folio.workspace import scratch_path

SLOTS = 4096
SHARDS = 40
ROW_BYTES = 16  # overhead of a stored row besides its text


def with_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every row.  A null text
    counts as empty; the slot depends on ``doc_id`` and on the text's
    checksum, so that rows that share an id or lack one spread too."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_loads(slotted: DataFrame) -> dict[int, int]:
    """Bytes by virtual slot; as many entries as there are slots at most."""
    return dict(slotted.groupBy("virtual_slot").agg(F.sum("size")).collect())


def balanced_map(
    loads: dict[int, int], shards: int = SHARDS, current: dict[int, int] | None = None, slots: int = SLOTS
) -> dict[int, int]:
    """Shard by slot, for every slot: rows that come later may fall into slots
    that are empty now.

    Without a current map, the largest slots are dealt first, each to the
    smallest shard.  With one, slots stay where they are, except those of
    shards that no longer exist and those that must leave shards above the
    mean.
    """
    current = current or {}
    mean = sum(loads.values()) / shards
    totals: dict[int, int] = defaultdict(int)
    placed, moving = {}, []
    for slot, size in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        shard = current.get(slot, shards)
        if shard < shards and totals[shard] + size <= mean:
            placed[slot] = shard
            totals[shard] += size
        else:
            moving.append((slot, size))
    smallest = [(totals[s], s) for s in range(shards)]
    heapq.heapify(smallest)
    for slot, size in moving:
        total, placed[slot] = smallest[0]
        heapq.heapreplace(smallest, (total + size, placed[slot]))
    empty = [slot for slot in range(slots) if slot not in placed]
    for i, slot in enumerate(empty):
        placed[slot] = current[slot] if current.get(slot, shards) < shards else i % shards
    return placed


def save_map(spark: SparkSession, path: str, slot_map: dict[int, int], version: int) -> DataFrame:
    """Write one version of the map below ``path`` and return it."""
    folder = f"{path}/version={version}"
    spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int").coalesce(1).write.parquet(folder)
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def assign_shards(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard, counted from
    0 without gaps.

    Places are counted within each virtual slot and moved up by the rows of
    the shard's earlier slots, so no task has to order a whole shard.
    """
    counts = slotted.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base")
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    # One row for each virtual slot, so small enough to send to every task.
    return (
        slotted.withColumn("place", place)
        .join(F.broadcast(bases), "virtual_slot")
        .withColumn("slot", (F.col("base") + F.col("place") - 1).cast("long"))
        .drop("base", "place")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards of nearly equal bytes."""
    path = scratch_path(spark, "shards")
    with_slots(read_table(spark, data_dir, "documents")).write.parquet(f"{path}/rows")
    slotted = spark.read.parquet(f"{path}/rows")
    slot_map = save_map(spark, f"{path}/map", balanced_map(slot_loads(slotted)), version=1)
    return assign_shards(slotted, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
