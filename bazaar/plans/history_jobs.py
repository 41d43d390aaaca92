"""Jobs over the histories of products, customers and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import history
from bazaar.schemas import ENTITY_KEYS, ENTITY_SCHEMAS, ENTITY_TOPICS
from bazaar.session import job_dir
from bazaar.sources.files import read_table
from bazaar.sources.topics import decode_topic, latest_rows

DIMENSIONS = ("products", "customers", "sellers")


def _history(spark: SparkSession, root: str, entity: str) -> DataFrame:
    decoded = decode_topic(read_table(spark, root, "dimension_messages"), ENTITY_TOPICS[entity])
    return history.versions(decoded, *ENTITY_KEYS[entity])


def dimension_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write ``{location}/{topic}_history`` for each dimension topic; return all versions, read back from there."""
    location = location or job_dir(spark, "dimension_history")
    written = {}
    for entity in DIMENSIONS:
        path = f"{location}/{ENTITY_TOPICS[entity]}_history"
        _history(spark, root, entity).write.parquet(path)
        written[ENTITY_TOPICS[entity]] = (spark.read.parquet(path), *ENTITY_KEYS[entity])
    return history.history_summary(written)


def items_as_of_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Items of the topic with buyer and seller places as of their purchase."""
    messages = read_table(spark, root, "topic_messages")
    orders, items = (
        latest_rows(decode_topic(messages, ENTITY_TOPICS[e]), ENTITY_KEYS[e]).select(*ENTITY_SCHEMAS[e].names)
        for e in ("shop_orders", "order_items")
    )
    return history.items_as_of_purchase(orders, items, _history(spark, root, "customers"), _history(spark, root, "sellers"))
