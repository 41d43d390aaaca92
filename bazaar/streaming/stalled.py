"""Alerts on orders that stay in one status for too long, kept current from the orders topic."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.schemas import LIVE_STATUSES
from bazaar.session import job_dir
from bazaar.sources.files import table_path
from bazaar.sources.topics import decode_topic
from bazaar.streaming.jobs import latest_epoch, message_stream

LIMIT = timedelta(days=14)


def first_appearances(orders: DataFrame) -> DataFrame:
    """Per order and status its earliest message, and the latest time of any message.

    Of the same messages read twice, or in another order, the least and greatest values stay the same.
    """
    arrival = F.struct("message_timestamp", "partition", "offset")
    return orders.groupBy("order_id", "order_status").agg(F.min(arrival).alias("first"), F.max("message_timestamp").alias("latest"))


def stalled_orders(appearances: DataFrame, limit: timedelta = LIMIT) -> DataFrame:
    """Statuses that lasted longer than ``limit``; those still going on have a null ``until``.

    The topic's latest message tells the time, so an order stalls without a further
    message of its own. Delivered, canceled and unavailable orders have ended.
    """
    now = appearances.agg(F.max("latest")).scalar()
    known = appearances.where("order_id is not null and order_status is not null").groupBy("order_id", "order_status").agg(
        F.min("first").alias("first"))
    following = F.lead("first").over(Window.partitionBy("order_id").orderBy("first"))
    lasted = known.select("order_id", "order_status", F.col("first.message_timestamp").alias("since"),
                          following["message_timestamp"].alias("until"))
    ongoing = F.col("order_status").isin([s for s in LIVE_STATUSES if s != "delivered"])
    end = F.coalesce("until", F.when(ongoing, now))
    return lasted.where(F.unix_micros(end) - F.unix_micros("since") > limit // timedelta(microseconds=1))


def run_stalled_orders(messages: DataFrame, work: str, limit: timedelta = LIMIT, trigger: dict | None = None) -> StreamingQuery:
    """After every micro-batch, write all current alerts to a folder of their own under ``{work}/alerts``.

    A batch adds one narrow row per order and status it mentions to ``{work}/statuses``.
    An alert opens once the limit has passed, and gets its ``until`` when the order moves on.
    """
    spark = messages.sparkSession

    def publish(batch: DataFrame, epoch: int) -> None:
        first_appearances(batch).write.mode("append").parquet(f"{work}/statuses")
        alerts = stalled_orders(spark.read.parquet(f"{work}/statuses"), limit)
        alerts.write.parquet(f"{work}/alerts/epoch={epoch:012d}-{uuid.uuid4().hex[:8]}")

    orders = decode_topic(messages, "orders").select("partition", "offset", "message_timestamp", "order_id", "order_status")
    writer = orders.writeStream.foreachBatch(publish).option("checkpointLocation", f"{work}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_stalled_orders(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Orders that stayed in one status for more than 14 days, from the orders topic read as a stream."""
    work = work or job_dir(spark, "stream_stalled_orders")
    run_stalled_orders(message_stream(spark, table_path(root, "topic_messages")), work).awaitTermination()
    return latest_epoch(spark, f"{work}/alerts")
