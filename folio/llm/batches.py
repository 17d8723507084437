"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 4 << 20
#: Rows in a Parquet row group where each holds megabytes.
LARGE_ROWS = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_large_rows(rows: DataFrame, path: str) -> None:
    """Write rows of up to some megabytes each as Parquet.

    Readers take the rows of a row group into memory together, and Parquet
    fills a group with 100 rows before it first looks at their size.  Groups of
    a few rows keep memory independent of the size of a partition.
    """
    rows.write.option("parquet.block.row.count.limit", LARGE_ROWS).parquet(path)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows holding at most ``max_bytes`` of
    text and ``max_rows`` rows each (one longer text is a slice of its own), so
    that working memory doesn't depend on the size of a partition."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            to = min(to, at + max_rows)
            yield batch.slice(at, to - at)
            at = to


def task_ids() -> Iterator[int]:
    """Numbers that no other task of the same stage hands out, in order of
    partition and then of use."""
    at = TaskContext.get().partitionId() << 33
    while True:
        yield at
        at += 1
