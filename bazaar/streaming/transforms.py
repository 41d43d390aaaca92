"""Streaming-safe transformations of a message stream.

Every function takes a DataFrame with the message columns (``topic,
partition, offset, timestamp, value``), streaming or not, and returns a
DataFrame; the same code runs on a Kafka stream, a file stream or a batch.

Stateless streams (clean orders, alerts, late messages) emit one row per
message. ``dedupe_payments`` keeps one state entry per payment key.
``hourly_buyers`` keeps one HyperLogLog sketch per hour;
``status_message_counts`` one counter per status and ``status_order_counts``
one entry per (status, order) pair. ``hourly_sales_watermarked`` joins the
orders and items streams under watermarks, so its state stays bounded and
hours are emitted once closed. ``landed_facts`` projects decoded orders and
items into one narrow table; results that must include messages however
late they arrive are computed from it at read time (see
``bazaar.streaming.merge``), which needs no watermark and no unbounded
in-memory state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import hour_window, round2, seconds_between
from bazaar.operators import rules
from bazaar.schemas import ORDER_ITEMS, ORDERS
from bazaar.sources.topics import decode_topic


def clean_orders(messages: DataFrame) -> DataFrame:
    """Decoded order messages that pass the status filter, with the delivery delay.

    ``Delivery_delay`` and ``Is_Late`` follow ``delivery_delay`` and are null
    when either delivery date is missing.
    """
    decoded = rules.filter_orders(decode_topic(messages, "orders"))
    both = F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    delay = F.when(both, rules.delivery_days()).cast("bigint")
    return decoded.select(
        "partition",
        "offset",
        *rules.ORDER_COLUMNS,
        delay.alias("Delivery_delay"),
        F.when(both, F.when(delay > 0, "Yes").otherwise("No")).alias("Is_Late"),
    )


def high_value_alerts(messages: DataFrame, threshold: float = 1000.0, excluded: str = "not_defined") -> DataFrame:
    """Payment messages of at least ``threshold`` with a defined type."""
    return (
        decode_topic(messages, "orderPayments")
        .filter(
            (F.col("payment_value") >= threshold)
            & F.col("payment_type").isNotNull()
            & (F.col("payment_type") != excluded)
        )
        .select("partition", "offset", "message_timestamp", "order_id", "payment_type", "payment_value")
    )


def late_messages(messages: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Order messages arriving more than ``threshold_seconds`` after the latest milestone they report."""
    event = F.greatest(
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"
    )
    return (
        decode_topic(messages, "orders")
        .withColumn("event_time", event)
        .withColumn("lateness_seconds", seconds_between("message_timestamp", "event_time"))
        .filter(F.col("event_time").isNotNull() & (F.col("lateness_seconds") > threshold_seconds))
        .select("partition", "offset", "order_id", "order_status", "event_time", "message_timestamp", "lateness_seconds")
    )


PAYMENT_STREAM_COLUMNS = [
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
    "partition",
    "offset",
]


def dedupe_payments(messages: DataFrame) -> DataFrame:
    """One payment message per (order_id, payment_sequential), the first to arrive."""
    return (
        decode_topic(messages, "orderPayments")
        .filter(F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull())
        .dropDuplicates(["order_id", "payment_sequential"])
        .select(*PAYMENT_STREAM_COLUMNS)
    )


def hourly_buyers(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyer records per purchase hour (one sketch per hour)."""
    return (
        decode_topic(messages, "orders")
        .filter(F.col("order_purchase_timestamp").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(hour_window("order_purchase_timestamp").alias("w"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "approx_customers"
        )
    )


def status_message_counts(messages: DataFrame) -> DataFrame:
    """Running count of order messages per decoded status (null a group): one counter per status."""
    return decode_topic(messages, "orders").groupBy("order_status").agg(F.count(F.lit(1)).alias("n_messages"))


def status_order_counts(messages: DataFrame) -> DataFrame:
    """Running count of distinct orders per status: one state entry per (status, order) pair."""
    return (
        decode_topic(messages, "orders")
        .filter(F.col("order_id").isNotNull())
        .dropDuplicates(["order_status", "order_id"])
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


FACT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "message_timestamp",
    *[f.name for f in ORDERS.fields],
    *[f.name for f in ORDER_ITEMS.fields if f.name not in {"order_id"}],
]


def landed_facts(messages: DataFrame) -> DataFrame:
    """Decoded order and item messages in one narrow table, tagged with their topic."""
    orders = decode_topic(messages, "orders").withColumn("topic", F.lit("orders"))
    items = decode_topic(messages, "orderItems").withColumn("topic", F.lit("orderItems"))
    return orders.unionByName(items, allowMissingColumns=True).select(*FACT_COLUMNS)


def hourly_sales_watermarked(
    messages: DataFrame,
    products: DataFrame | None = None,
    by: str = "category",
    delay: str = "2 hours",
    item_window: str = "2 days",
) -> DataFrame:
    """Hourly sales from the orders and items streams with bounded state.

    Both streams carry a watermark (orders on purchase time, items on message
    time) and are deduplicated within it. An item joins its order when its
    message arrives no earlier than the purchase and at most ``item_window``
    after it; that bound lets Spark drop join state once the watermark
    passes. Sums per event-time purchase hour are emitted in append mode
    once the watermark passes the hour's end, and messages behind the
    watermark are dropped: this is the low-latency, bounded-state form; the
    read-time merge in ``bazaar.streaming.merge`` is the late-inclusive one.
    ``by="category"`` sums price per product category (null and 'NULL'
    categories dropped); ``by="customer"`` sums price plus freight per buyer
    record.
    """
    orders = (
        decode_topic(messages, "orders")
        .filter(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .withWatermark("order_purchase_timestamp", delay)
        .dropDuplicatesWithinWatermark(["order_id"])
    )
    items = (
        decode_topic(messages, "orderItems")
        .filter(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
        .select(
            F.col("order_id").alias("_item_order"),
            "order_item_id",
            "product_id",
            "price",
            "freight_value",
            F.col("message_timestamp").alias("_item_ts"),
        )
        .withWatermark("_item_ts", delay)
        .dropDuplicatesWithinWatermark(["_item_order", "order_item_id"])
    )
    if by == "category":
        items = items.join(
            products.select("product_id", "product_category_name").filter(
                F.col("product_category_name").isNotNull() & (F.col("product_category_name") != "NULL")
            ),
            "product_id",
        )
        keys, value, out = ["product_category_name"], F.col("price"), "Total_Selling_Value"
    elif by == "customer":
        orders = orders.filter(F.col("customer_id").isNotNull())
        keys, value, out = ["customer_id"], F.col("price") + F.col("freight_value"), "Total_Order_Value"
    else:
        raise ValueError(f"unknown grouping {by!r}")
    joined = orders.join(
        items,
        (F.col("_item_order") == F.col("order_id"))
        & (F.col("_item_ts") >= F.col("order_purchase_timestamp"))
        & (F.col("_item_ts") <= F.col("order_purchase_timestamp") + F.expr(f"INTERVAL {item_window}")),
    )
    return (
        joined.groupBy(*keys, hour_window("order_purchase_timestamp").alias("w"))
        .agg(round2(F.sum(value)).alias(out))
        .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), out)
    )
