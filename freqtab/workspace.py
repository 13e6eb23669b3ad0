"""Shared folders for materialised intermediate results.

Intermediate tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A folder of our own
is chosen only in local mode; a cluster without the setting is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not re.fullmatch(r"local(\[[^-]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="freqtab-checkpoints-"))
        current = sc.getCheckpointDir()
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/freqtab-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows once to the reliable checkpoint folder and cut lineage.

    Partitioning and the order of rows inside each partition are kept, and a
    lost executor re-reads the files instead of recomputing the plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
