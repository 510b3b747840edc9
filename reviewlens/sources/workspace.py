"""Where jobs keep their outputs and intermediate tables.

Jobs never use a machine-local temporary folder: everything goes under the
shared folder the cluster names in ``spark.checkpoint.dir``, which every
executor can read, so a lost executor's work can be recomputed or re-read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``); fails when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/reviewlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed (reliably) under the shared folder.

    Uses the context's checkpoint folder, taking it from ``spark.checkpoint.dir``
    when the context has none yet.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_dir(spark)}/reviewlens/checkpoints")
    return df.checkpoint(eager=True)
