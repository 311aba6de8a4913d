"""Where jobs keep state and published files.

On a cluster every executor must see the same folder, so jobs store their
tables under the checkpoint folder the cluster names in
``spark.checkpoint.dir``. Only when a local session has none (a laptop or a test)
is a fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local one only if unset."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cropcast-")
        spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder (not created here)."""
    return "/".join([checkpoint_root(spark), "cropcast", *parts])


def snapshot(df: DataFrame) -> DataFrame:
    """``df`` as it is now, computed once and kept in the checkpoint folder.

    Unlike a cached table, a later query over the same files never picks it
    up, so new files always show in new results.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """A snapshot of ``df`` for the smaller side of a join, broadcast only when it has at most ``max_rows`` rows."""
    kept = snapshot(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API when the session exposes it."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
    except Exception:
        return os.path.exists(path)
