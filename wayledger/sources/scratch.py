"""Scratch storage that is shared by all executors and survives executor loss.

An application's scratch directories are under `<spark.checkpoint.dir>/wayledger/<application id>`.
Like Spark's own checkpoints, they remain until cluster cleanup removes them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder below the shared one in `spark.checkpoint.dir`.

    A session without a checkpoint folder gets `_scratch` in its warehouse, which is shared as well.
    """
    sc = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    )
    return f"{root.rstrip('/')}/wayledger/{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike a checkpoint,
    it supports column pruning and has a known size, which Spark uses to choose join strategies.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
