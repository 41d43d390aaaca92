"""Committed read positions per topic partition, kept as an append-only log.

Each run appends the greatest offset it processed per (topic, partition) as new
files in the log folder; the committed position of a partition is the greatest
offset recorded for it. Positions are recorded only after the messages were
processed, so a stop in between makes the next run process them again and
never skips any.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.schemas import FACT_TOPIC_SCHEMAS
from bazaar.session import checkpointed
from bazaar.sources import topics

COMMIT_SCHEMA = "topic string, partition int, committed bigint"


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Current committed offset per (topic, partition); empty when nothing is recorded."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return (
        spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/*")
        .groupBy("topic", "partition")
        .agg(F.max("committed").alias("committed"))
    )


def record_commits(read: DataFrame, path: str) -> None:
    """Append the greatest offset read per (topic, partition) to the log."""
    (
        read.groupBy("topic", "partition")
        .agg(F.max("offset").alias("committed"))
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{path}/{uuid.uuid4().hex}")
    )


def process_new_messages(
    messages: DataFrame,
    path: str,
    process: Callable[[DataFrame], None],
    topic_names: Iterable[str] = tuple(FACT_TOPIC_SCHEMAS),
) -> None:
    """Hand the messages after the committed positions to ``process``, then record the new positions.

    The messages are checkpointed first, so what is recorded is exactly what
    was processed even if the topic grows meanwhile. After a stop ``process``
    may get messages again and has to bear that.
    """
    spark = messages.sparkSession
    read = checkpointed(topics.resume_topic_read(messages, read_commits(spark, path), topic_names))
    process(read)
    record_commits(read, path)
