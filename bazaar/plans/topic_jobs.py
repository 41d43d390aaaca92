"""Jobs over the message topics and the landing CSV lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bazaar.schemas import ORDERS
from bazaar.sources import drift, landing, topics, upserts
from bazaar.sources.commits import process_new_messages
from bazaar.sources.files import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def decode_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """The orders topic decoded against the orders schema, with message positions."""
    return topics.decode_topic(_messages(spark, root), "orders")


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable messages of the three fact topics, with a reason."""
    return topics.quarantine_bad_messages(_messages(spark, root))


def topic_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Extent of each topic partition."""
    return topics.topic_partition_offsets(_messages(spark, root))


def republished_message_audit(spark: SparkSession, root: str) -> DataFrame:
    """Values published more than once on a topic."""
    return topics.republished_message_audit(_messages(spark, root))


def resume_topic_read(spark: SparkSession, root: str) -> DataFrame:
    """Fact-topic messages after the committed positions (none committed: all)."""
    return topics.resume_topic_read(_messages(spark, root), topics.commits_frame(spark, None))


def merge_order_updates(spark: SparkSession, root: str) -> DataFrame:
    """The orders table with the latest state of each order on the orders topic."""
    return topics.merge_order_updates(
        read_table(spark, root, "shop_orders"), topics.decode_topic(_messages(spark, root), "orders")
    )


def landing_csv_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """Typed customers rows parsed from the landing CSV lines."""
    return landing.landing_csv_to_tables(read_table(spark, root, "csv_lines"))["customers"]


def csv_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Line classes per landing CSV file."""
    return landing.csv_line_audit(read_table(spark, root, "csv_lines"))


def merge_order_updates_in_place(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Load the orders table at ``table`` if it is absent, merge the topic into it, read it back."""
    jvm = spark.sparkContext._jvm
    loaded = jvm.org.apache.hadoop.fs.Path(f"{table}/landed/_SUCCESS")
    if not loaded.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(loaded):
        upserts.append_landed(read_table(spark, root, "shop_orders"), f"{table}/landed")
    upserts.append_changes(topics.decode_topic(_messages(spark, root), "orders"), f"{table}/changes", ORDERS)
    return upserts.current_rows(spark, f"{table}/*", ORDERS, ["order_id"])


def resume_topic_read_committed(spark: SparkSession, root: str, commit_log: str, store: str) -> DataFrame:
    """Store the fact-topic messages after the positions in ``commit_log``, then record the new positions.

    Returns the messages this run stored, in a folder of their own under ``store``.
    """
    target = f"{store.rstrip('/')}/{uuid.uuid4().hex}"
    process_new_messages(_messages(spark, root), commit_log, lambda read: read.write.parquet(target))
    return spark.read.parquet(target)


def write_quarantine(spark: SparkSession, root: str, database: str, location: str) -> DataFrame:
    """Write bad messages and orphan items to quarantine tables; return the bad messages."""
    from bazaar.operators import reports
    from bazaar.sources.tables import ensure_database, replace_sorted

    ensure_database(spark, database, location)
    bad = topics.quarantine_bad_messages(_messages(spark, root))
    replace_sorted(bad, f"`{database}`.`bad_messages`", ["topic", "partition", "offset"], f"{location}/bad_messages")
    orphans = reports.orphan_item_audit(
        read_table(spark, root, "order_items"), read_table(spark, root, "shop_orders"),
        read_table(spark, root, "products"), read_table(spark, root, "sellers"),
    )
    replace_sorted(orphans, f"`{database}`.`orphan_items`", "order_id", f"{location}/orphan_items")
    return spark.table(f"`{database}`.`bad_messages`")


def write_landing_tables(spark: SparkSession, root: str, database: str, location: str) -> dict[str, DataFrame]:
    """Create the landed customers and sellers tables, and the line quarantine, only if absent."""
    from bazaar.sources.tables import ensure_database

    ensure_database(spark, database, location)
    parts = landing.landing_csv_to_tables(read_table(spark, root, "csv_lines"))
    out = {}
    for name, df in parts.items():
        table = f"`{database}`.`landed_{name}`"
        df.write.mode("ignore").option("path", f"{location}/landed_{name}").saveAsTable(table)
        out[name] = spark.table(table)
    return out


def topic_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that the messages of all six topics carry, against their schemas."""
    return drift.topic_schema_drift(_messages(spark, root).unionByName(read_table(spark, root, "dimension_messages")))
