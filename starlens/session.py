"""Session conventions: UTC time, and where durable intermediate data lives."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All month, week, day and hour buckets in this library are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Streaming checkpoints, snapshot tables written to cut lineage and the
    outputs of the incremental jobs all live below it, so they survive the loss
    of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared, durable folder"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/starlens/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise an iterative intermediate to reliable storage (``checkpoint()``).

    Iterative jobs (PageRank, components, label propagation) call this every few
    rounds so the plan does not grow without bound and a lost executor does not
    force a recomputation from the first round.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
