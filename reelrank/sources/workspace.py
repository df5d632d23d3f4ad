"""Where jobs write: a fresh folder under the session's shared checkpoint folder.

On a cluster every executor must see the output, so the folder comes from
``spark.checkpoint.dir``, which a cluster points at shared storage. Only a
local session without that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import gc
import tempfile
import time

from pyspark.sql import SparkSession

from reelrank.sources.snapshots import new_version

# What has just ended is still referred to for a moment, by Python and by Spark's own listeners.
RELEASE_SECONDS = 0.5


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A folder name no earlier run used; nothing is created until a job writes."""
    return f"{shared_root(spark)}/reelrank/{label}-{new_version()}"


def checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds an action and further work, so the work before
    it is not repeated and a lost executor does not send recovery back to the
    start of the plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def clean_up(spark: SparkSession) -> None:
    """Let Spark delete shuffle files of finished work now.

    Spark deletes them when the driver's garbage collector finds that nothing
    refers to them any more, which by default happens every half an hour or so.
    What refers to finished work goes in steps, so one collection finds nothing to delete.
    """
    for _ in range(2):
        gc.collect()
        time.sleep(RELEASE_SECONDS)
        spark.sparkContext._jvm.System.gc()
