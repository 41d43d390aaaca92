"""Jobs that leave their result in a table, topic or log, and return the rows they wrote.

Every run writes to a database or folder of its own under the shared folder, so
a rerun never doubles rows and a run that was cut off leaves earlier results
whole. The rows returned are read back from what was written, and sorted again
where an order is promised, since a table's files are read in any order: nothing is
computed twice. To add to a lasting table, give the jobs in ``rule_jobs`` a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import settlement
from bazaar.operators.profiles import column_profiles
from bazaar.plans import metric_jobs, pipeline, rule_jobs, topic_jobs
from bazaar.schemas import ENTITY_TOPICS, RESULT_TABLES
from bazaar.session import checkpointed, job_dir
from bazaar.sources import tables, topics
from bazaar.sources.files import load_datasets, read_table


def _appended(rows: DataFrame, table: str) -> DataFrame:
    database, location = tables.run_database(rows.sparkSession, table)
    tables.table_append(rows, f"`{database}`.`{table}`", path=f"{location}/{table}")
    return tables.table_scan(rows.sparkSession, f"`{database}`.`{table}`")


def _replaced(rows: DataFrame, table: str, key: str | list[str]) -> DataFrame:
    database, location = tables.run_database(rows.sparkSession, table)
    tables.replace_sorted(rows, f"`{database}`.`{table}`", key, path=f"{location}/{table}")
    return tables.table_scan(rows.sparkSession, f"`{database}`.`{table}`")


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """Live orders, appended to ``filtered_orders``."""
    return _appended(rule_jobs.filter_orders(spark, root), "filtered_orders")


def enrich_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Items with buyer and seller places, appended to ``enriched_orders_items``."""
    return _appended(rule_jobs.enrich_order_items(spark, root), "enriched_orders_items")


def customer_hourly_value(spark: SparkSession, root: str) -> DataFrame:
    """Value per buyer record and purchase hour, appended to ``customer_score_data``; highest first."""
    rows = _appended(rule_jobs.customer_hourly_value(spark, root), "customer_score_data")
    return rows.orderBy(F.desc("Total_Order_Value"), "customer_id", "window_start")


def delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Delivery delay per delivered order, appended to ``delivery_stat``."""
    return _appended(rule_jobs.delivery_delay(spark, root), "delivery_stat")


def high_value_payments(spark: SparkSession, root: str) -> DataFrame:
    """The highest payments of each type, appended to ``high_value_order_stat``."""
    return _appended(rule_jobs.high_value_payments(spark, root), "high_value_order_stat")


def category_hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category and purchase hour, appended to ``top_selling_product_category``; by category."""
    rows = _appended(rule_jobs.category_hourly_sales(spark, root), "top_selling_product_category")
    return rows.orderBy("product_category_name", "window_start")


def payment_discount(spark: SparkSession, root: str) -> DataFrame:
    """Items with discounted card payments, appended to ``credit_card_dscns``."""
    return _appended(rule_jobs.payment_discount(spark, root), "credit_card_dscns")


def dedupe_payments(spark: SparkSession, root: str) -> DataFrame:
    """One payment per order and sequence number, appended to ``order_pymnts_dedup``."""
    return _appended(rule_jobs.dedupe_payments(spark, root), "order_pymnts_dedup")


def fill_product_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Products with default weight and length, written as ``products_cleaned``."""
    return _replaced(rule_jobs.fill_product_defaults(spark, root), "products_cleaned", "product_id")


def payment_totals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Payments and amount per type, written as ``total_payment_by_type``."""
    return _replaced(metric_jobs.payment_totals_by_type(spark, root), "total_payment_by_type", "payment_type")


def top_transactions_overall(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest payments, written as ``overall_top_transactions``."""
    return _replaced(metric_jobs.top_transactions_overall(spark, root), "overall_top_transactions", "rank")


def orphan_item_audit(spark: SparkSession, root: str) -> DataFrame:
    """Items pointing at missing rows, set aside in ``orphan_items``."""
    return _replaced(rule_jobs.orphan_item_audit(spark, root), "orphan_items", "order_id")


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable messages with the reason, set aside in ``bad_messages``."""
    return _replaced(topic_jobs.quarantine_bad_messages(spark, root), "bad_messages", ["topic", "partition", "offset"])


def landing_csv_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """Landed customers and sellers as typed tables and their bad lines as a third; returns the customers."""
    database, location = tables.run_database(spark, "landing")
    return topic_jobs.write_landing_tables(spark, root, database, location)["customers"]


def resume_topic_read(spark: SparkSession, root: str) -> DataFrame:
    """Every fact message of a first read, stored before its positions are committed."""
    base = job_dir(spark, "resume_topic_read")
    return topic_jobs.resume_topic_read_committed(spark, root, f"{base}/commits", f"{base}/messages")


def merge_order_updates(spark: SparkSession, root: str) -> DataFrame:
    """A current-state orders table created from the landed orders, with the topic's updates merged in."""
    return topic_jobs.merge_order_updates_in_place(spark, root, f"{job_dir(spark, 'merge_order_updates')}/orders")


def publish_entities_to_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every entity row published to its entity's topic, here a folder each, and read back."""
    location = job_dir(spark, "publish_entities")
    pipeline.publish_entities(spark, root, fmt="parquet", path=location)
    published = topics.topic_read(spark, ENTITY_TOPICS.values(), fmt="parquet", path=location)
    return published.select(F.col("topic").cast("string").alias("topic"), "key", "value")


def sink_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Append the nine rules' results to empty tables, columns in reverse order; profile what is read back.

    Shows that appends match columns by name and that every table is stored by its sort key.
    """
    database, location = tables.run_database(spark, "sink_round_trip")
    results = pipeline.nine_rules(*load_datasets(spark, root).values())
    read_back = {}
    for name, rows in results.items():
        table = f"`{database}`.`{name}`"
        tables.table_append(rows.limit(0), table, path=f"{location}/{name}")
        tables.append_sorted(rows.select(*reversed(rows.columns)), table, RESULT_TABLES[name])
        read_back[name] = tables.table_scan(spark, table)
    keys = F.create_map(*[F.lit(x) for pair in RESULT_TABLES.items() for x in pair])
    is_key = keys[F.col("table_name")] == F.col("column_name")
    return column_profiles(read_back).select(
        "table_name", "column_name", "position", is_key.alias("is_sort_key"), "n_rows", "n_filled", "n_distinct"
    )


def seller_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Payout per seller and month; the share of every order and seller is kept in ``order_seller_shares``.

    Delivered orders that cannot be shared are set aside in ``unshared_orders``.
    """
    read = [read_table(spark, root, name) for name in ("shop_orders", "order_items", "order_payments")]
    weighed = checkpointed(settlement.weigh_sellers(*read))
    _appended(settlement.unshared_orders(weighed), "unshared_orders")
    return settlement.seller_settlement(_appended(settlement.order_shares(weighed), "order_seller_shares"))
