"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job over these tables benefits from; callers own the session.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a
    cluster the library never invents a folder: a job that needs durable
    intermediate storage fails loudly when none is configured. A local-mode
    session without the setting (a single machine, as in tests) gets a fresh
    scratch folder, which also becomes its checkpoint dir.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        _ensure_context_dir(spark, conf)
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="bazaar-shared-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder all executors share"
    )


def _ensure_context_dir(spark: SparkSession, path: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/bazaar/{job}/{run_id or uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within, Spark deletes a query's shuffle files as soon as it ends, so those of a job's steps do not add up on disk."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
