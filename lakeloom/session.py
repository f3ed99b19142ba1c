"""Session defaults and shared storage locations."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "lakeloom", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here assumes (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    Jobs that need scratch space, streaming progress or a lineage cut write
    below it.  It is read from ``spark.checkpoint.dir`` (or the context's
    checkpoint folder); when neither is set, a ``_checkpoints`` folder below
    the warehouse directory is used, which is shared storage wherever the
    warehouse is.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Persisting first lets the checkpoint write reuse the computed partitions
    instead of computing them a second time.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the lake's tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job, below ``base`` or the checkpoint root."""
    root = base or checkpoint_root(spark)
    return f"{root}/{job}/{uuid.uuid4().hex}"


def in_parallel(tasks: list[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run independent Spark actions from several driver threads; results keep the task order.

    Spark schedules jobs from different threads side by side, so small
    independent writes overlap instead of queueing.  The first failure is
    raised after all tasks have finished.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
