"""Shared scratch space for checkpoints, streaming state and written tables.

Jobs that cut lineage, keep streaming state or write intermediate tables use
the folder the cluster names in ``spark.checkpoint.dir``; it must be on a
file system every executor can reach.  Only a local-mode session (tests, a
laptop) falls back to a fresh temporary folder when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CHECKPOINT_INTERVAL = 4


def workspace_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises ``RuntimeError`` on a cluster where it is not configured.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if context.getCheckpointDir() is None:
        if not path:
            if not context.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
            path = tempfile.mkdtemp(prefix="folio-checkpoints-")
        context.setCheckpointDir(path)
    return path or context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the workspace for one run."""
    return os.path.join(workspace_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint_every(df: DataFrame, step: int, interval: int = CHECKPOINT_INTERVAL) -> DataFrame:
    """Reliably checkpoint ``df`` every ``interval`` steps (and at step 0),
    otherwise keep it in executor memory with disk spill.

    Checkpoints go to the shared workspace, so a lost executor costs at most
    ``interval`` steps of recomputation and the plan never grows without
    bound.
    """
    if step % interval == 0:
        workspace_dir(df.sparkSession)
        # Cache first: the checkpoint write then reads the cached blocks
        # instead of running the plan a second time.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        saved = cached.checkpoint(eager=True)
        cached.unpersist()
        return saved
    return df.persist(StorageLevel.MEMORY_AND_DISK)
