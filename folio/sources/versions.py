"""Result tables that are replaced as a whole while others read them.

Each version is written to a folder of its own.  Only then is it listed in a
small table of versions, which Spark commits in one step, so a reader gets the
old result or the new one and never a part.  Folders of earlier versions stay
for readers that still use them; remove them when none does.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_VERSIONS = "version long, folder string, published timestamp"


def publish(table: DataFrame, path: str, version: int) -> None:
    """Make ``table`` the content of ``path``.  Higher versions win, and of
    equal ones the last published."""
    spark = table.sparkSession
    folder = f"{version}-{uuid.uuid4().hex[:12]}"
    table.write.parquet(f"{path}/data/{folder}")
    entry = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"), F.current_timestamp().alias("published"))
    entry.write.mode("append").parquet(f"{path}/versions")


def newest_version(spark: SparkSession, path: str) -> Row | None:
    """``version, folder, published`` of the current content; None before the
    first."""
    try:
        listed = spark.read.schema(_VERSIONS).parquet(f"{path}/versions")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return listed.orderBy(F.desc("version"), F.desc("published")).first()


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The current content of ``path``."""
    newest = newest_version(spark, path)
    if newest is None:
        raise FileNotFoundError(f"nothing was published to {path}")
    return spark.read.parquet(f"{path}/data/{newest.folder}")
