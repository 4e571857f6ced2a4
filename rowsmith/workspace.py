"""Working folders for outputs, stream checkpoints and lineage cuts.

Everything a job writes for itself goes under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local temporary folder, so a
lost executor or a restarted driver still finds it. Only a local-mode session
without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowsmith-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs and checkpoints")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root (created by its first writer)."""
    return f"{checkpoint_root(spark).rstrip('/')}/rowsmith/{label}-{uuid.uuid4().hex[:16]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back.

    For a derived table that is measured or read more than once.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
