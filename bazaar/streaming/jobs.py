"""Streaming jobs: source, sink, checkpoint and the final result table.

Each job reads the message topics as a stream, writes to a sink with a
checkpoint so a restart resumes after the last committed micro-batch, and
returns the job's result as a batch DataFrame over what the sink holds.

* Append-only results go to Spark's Parquet file sink, whose metadata log
  makes every micro-batch visible exactly once, even when one is replayed.
* ``stream_approx_hourly_buyers`` and ``stream_order_status_counts`` keep
  streaming aggregates in the state store and write each epoch's complete
  result to its own folder; readers take the latest complete epoch.
* ``stream_order_upserts`` merges each micro-batch into a current-state
  table (``bazaar.sources.upserts``); a replay is idempotent.
* Results that must count late messages however late read the landed fact
  stream and merge at read time (``bazaar.streaming.merge``).

A job called with ``(spark, root)`` reads ``{root}/topic_messages.parquet``
as a file stream and works in a fresh folder under the cluster's shared
folder; ``run_*`` functions take any message stream and folder, so the same
code runs on Kafka with a processing-time trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bazaar.schemas import MESSAGES, ORDERS
from bazaar.session import RECOMMENDED_CONF, job_dir
from bazaar.sources.files import read_table, table_path
from bazaar.sources.topics import decode_topic
from bazaar.sources.upserts import append_changes, current_rows
from bazaar.streaming import merge, transforms


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


# --- sources and sinks -------------------------------------------------------


def message_stream(
    spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The message topics as a stream, from the earliest message.

    ``fmt="kafka"`` subscribes with the given options; otherwise ``path`` is a
    folder of landed message files, or one file of it.
    """
    if fmt == "kafka":
        return (
            spark.readStream.format("kafka").options(**(options or {})).option("startingOffsets", "earliest").load()
        )
    reader = spark.readStream.schema(MESSAGES).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).load(hpath.getParent().toString())
    return reader.load(path)


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state lies in RocksDB on disk, unless the session names another store.

    Spark's default keeps all keys in executor memory, which streams that must remember
    every key outgrow. A query keeps the store that it was first started with.
    """
    if spark.conf.get(STATE_STORE, None):
        return writer.start()
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE)


def run_append(
    df: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Append a stream to a Parquet file sink with exactly-once output."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    q = _start(df.sparkSession, writer)
    if wait:
        q.awaitTermination()
    return q


def run_complete_epochs(
    df: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Write a streaming aggregate's complete result of each epoch to its own folder.

    Folders are named ``epoch=<id>-<attempt>``; an attempt is complete when
    Spark's success marker is present, so a replayed epoch never mixes with
    a failed attempt and nothing is deleted.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{sink}/epoch={epoch:012d}-{uuid.uuid4().hex[:8]}")

    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    q = _start(df.sparkSession, writer)
    if wait:
        q.awaitTermination()
    return q


def latest_complete(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The last subfolder by name in which ``marker`` exists, or None."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    found = (s.getPath() for s in fs.listStatus(root) if s.isDirectory())
    return max((p.toString() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, marker))), default=None)


def latest_epoch(spark: SparkSession, sink: str) -> DataFrame:
    """The most recent complete epoch written by ``run_complete_epochs``."""
    latest = latest_complete(spark, sink)
    if latest is None:
        raise RuntimeError(f"no complete epoch under {sink}")
    return spark.read.parquet(latest)


# --- jobs --------------------------------------------------------------------


def _folders(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    base = work or job_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def run_stream(
    spark: SparkSession, messages: DataFrame, transform: Callable[[DataFrame], DataFrame], work: str
) -> DataFrame:
    """Append ``transform(messages)`` to ``{work}/sink`` and return what the sink holds."""
    sink, ckpt = f"{work}/sink", f"{work}/checkpoint"
    run_append(transform(messages), sink, ckpt)
    return spark.read.parquet(sink)


def _append_job(name: str, transform: Callable[[DataFrame], DataFrame]):
    def job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
        base = work or job_dir(spark, name)
        return run_stream(spark, message_stream(spark, table_path(root, "topic_messages")), transform, base)

    job.__name__ = name
    job.__doc__ = f"Run the ``{name}`` stream over the landed topic messages and return its output."
    return job


stream_clean_orders = _append_job("stream_clean_orders", transforms.clean_orders)
stream_high_value_alerts = _append_job("stream_high_value_alerts", transforms.high_value_alerts)
stream_late_message_audit = _append_job("stream_late_message_audit", transforms.late_messages)
stream_dedupe_payments = _append_job("stream_dedupe_payments", transforms.dedupe_payments)


def stream_approx_hourly_buyers(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Estimated distinct buyer records per purchase hour, kept as one sketch per hour."""
    sink, ckpt = _folders(spark, "stream_approx_hourly_buyers", work)
    run_complete_epochs(
        transforms.hourly_buyers(message_stream(spark, table_path(root, "topic_messages"))), sink, ckpt
    )
    return latest_epoch(spark, sink)


def land_facts(spark: SparkSession, root: str, work: str | None = None, name: str = "landed_facts") -> DataFrame:
    """Land decoded order and item messages with exactly-once output; return everything landed so far."""
    base = work or job_dir(spark, name)
    return run_stream(spark, message_stream(spark, table_path(root, "topic_messages")), transforms.landed_facts, base)


def stream_order_status_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running order-message and distinct-order counts per status.

    Two streaming aggregates keep the answer continuously: message counts
    per status, and distinct orders per status behind an exact streaming
    deduplication. Each writes its complete result per epoch; the read joins
    the two latest epochs, a handful of rows.
    """
    base = work or job_dir(spark, "stream_order_status_counts")
    path = table_path(root, "topic_messages")
    run_complete_epochs(
        transforms.status_message_counts(message_stream(spark, path)), f"{base}/messages", f"{base}/ckpt_messages"
    )
    run_complete_epochs(
        transforms.status_order_counts(message_stream(spark, path)), f"{base}/orders", f"{base}/ckpt_orders"
    )
    msgs = latest_epoch(spark, f"{base}/messages")
    orders = latest_epoch(spark, f"{base}/orders").withColumnRenamed("order_status", "_s")
    return msgs.join(orders, msgs["order_status"].eqNullSafe(orders["_s"]), "left").select(
        "order_status", "n_messages", F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders")
    )


def stream_order_status_transitions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Orders per status transition, statuses in first-seen order."""
    return merge.status_transitions(land_facts(spark, root, work, "stream_order_status_transitions"))


def run_order_upserts(
    messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Merge every micro-batch of order messages into the current-state table at ``table``.

    A batch replayed after a stop adds copies of its rows, which change no current row.
    """
    query = (
        decode_topic(messages, "orders")
        .writeStream.foreachBatch(lambda batch, _: append_changes(batch, table, ORDERS))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def stream_order_upserts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The current state of every order on the topic, kept by merging each micro-batch."""
    base = work or job_dir(spark, "stream_order_upserts")
    run_order_upserts(message_stream(spark, table_path(root, "topic_messages")), f"{base}/orders", f"{base}/checkpoint")
    return current_rows(spark, f"{base}/orders", ORDERS, ["order_id"])


def stream_category_hourly_sales(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Hourly item sales per category from the items and orders topics."""
    facts = land_facts(spark, root, work, "stream_category_hourly_sales")
    return merge.category_sales(facts, read_table(spark, root, "products"))


def stream_sliding_category_sales(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Category sales over one-hour windows sliding every fifteen minutes."""
    facts = land_facts(spark, root, work, "stream_sliding_category_sales")
    return merge.category_sales(facts, read_table(spark, root, "products"), "1 hour", "15 minutes")


def stream_seller_hourly_items(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Items and item value per seller and purchase hour from the items and orders topics."""
    return merge.seller_hourly_items(land_facts(spark, root, work, "stream_seller_hourly_items"))


def stream_customer_hourly_value(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Item value plus freight per buyer record and purchase hour from the topics."""
    return merge.customer_value(land_facts(spark, root, work, "stream_customer_hourly_value"))


def stream_rapid_repeat_purchases(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Orders within an hour of the same person's previous order, from the orders topic."""
    facts = land_facts(spark, root, work, "stream_rapid_repeat_purchases")
    return merge.rapid_repeats(facts, read_table(spark, root, "customers"))


def stream_hourly_sales(spark: SparkSession, root: str, work: str | None = None, delay: str = "2 hours") -> DataFrame:
    """Closed purchase hours of category sales from the orders and items streams, with bounded state.

    An hour is emitted once the watermark passes it; messages behind the
    watermark are dropped (see ``hourly_sales_watermarked``).
    """
    sink, ckpt = _folders(spark, "stream_hourly_sales", work)
    stream = transforms.hourly_sales_watermarked(
        message_stream(spark, table_path(root, "topic_messages")), read_table(spark, root, "products"), delay=delay
    )
    run_append(stream, sink, ckpt)
    return spark.read.parquet(sink)
