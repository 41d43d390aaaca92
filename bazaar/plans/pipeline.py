"""End-to-end jobs: publish entities to topics, and the nine-rule batch to result tables.

The nine rules never read each other's results, so the batch is one
function composition per table. Decoded topic frames are shared by several
rules and persisted once; every table is written range-partitioned and
sorted by its key, replacing what an earlier run wrote, so a rerun leaves
the same rows. The returned frame lists each table with the rows now in it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import rules
from bazaar.schemas import ENTITY_TOPICS, RESULT_TABLES
from bazaar.session import job_dir
from bazaar.sources import topics
from bazaar.sources.files import load_datasets, read_table
from bazaar.sources.tables import ensure_database, replace_sorted


def entity_messages(datasets: dict[str, DataFrame]) -> DataFrame:
    """Every row of every entity as one keyless JSON message on its entity's topic."""
    frames = [topics.json_encode(df, ENTITY_TOPICS[name]) for name, df in datasets.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_entities_to_topics(spark: SparkSession, root: str) -> DataFrame:
    """Messages for the six landed entity tables, read with their fixed schemas."""
    return entity_messages(load_datasets(spark, root))


def publish_entities(
    spark: SparkSession, root: str, fmt: str = "kafka", options: dict[str, str] | None = None, path: str | None = None
) -> None:
    """Publish the six entities in one write; the ``topic`` column routes each message."""
    msgs = publish_entities_to_topics(spark, root)
    writer = msgs.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").partitionBy("topic").save(path)


def nine_rules(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    clean_first: bool = False,
) -> dict[str, DataFrame]:
    """The nine rule results keyed by result table, in write order.

    With ``clean_first`` the order-reading rules get live orders only and the
    payment-reading rules get whole-row-distinct payments.
    """
    live = rules.filter_orders(orders)
    rule_orders = live if clean_first else orders
    rule_payments = rules.dedupe_payments_whole_row(payments) if clean_first else payments
    return {
        "filtered_orders": live,
        "enriched_orders_items": rules.enrich_order_items(items, rule_orders, customers, sellers),
        "customer_score_data": rules.customer_hourly_value(items, rule_orders),
        "delivery_stat": rules.delivery_delay(rule_orders),
        "high_value_order_stat": rules.high_value_payments(rule_payments),
        "top_selling_product_category": rules.category_hourly_sales(items, products, rule_orders),
        "credit_card_dscns": rules.payment_discount(rule_payments, items),
        "order_pymnts_dedup": rules.dedupe_payments(payments),
        "products_cleaned": rules.fill_product_defaults(products),
    }


def write_result_tables(
    spark: SparkSession, results: dict[str, DataFrame], database: str, location: str, parallel: int = 9
) -> DataFrame:
    """Write each result as a sorted table in ``database``; return ``table_name, row_count``.

    The rules are independent, so up to ``parallel`` tables are written at
    once: Spark runs jobs submitted from different threads side by side, and
    the small stages of one table no longer leave the rest of the cluster
    idle. Rows are listed in the given table order.
    """
    ensure_database(spark, database, location)

    def write(table: str) -> tuple[str, int]:
        name = f"`{database}`.`{table}`"
        replace_sorted(results[table], name, RESULT_TABLES[table], path=f"{location}/{table}")
        return table, spark.table(name).count()

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(results)))) as pool:
        counts = list(pool.map(write, results))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _location(spark: SparkSession, job: str, location: str | None) -> str:
    return location or job_dir(spark, job)


def topics_to_result_tables(
    spark: SparkSession, root: str, database: str | None = None, location: str | None = None
) -> DataFrame:
    """Decode the three fact topics, apply the nine rules with the dimension tables, write nine tables."""
    messages = read_table(spark, root, "topic_messages")
    decoded = {
        t: topics.decode_topic(messages, t).drop("partition", "offset", "message_timestamp").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        for t in ("orders", "orderItems", "orderPayments")
    }
    try:
        results = nine_rules(
            decoded["orders"],
            decoded["orderItems"],
            decoded["orderPayments"],
            read_table(spark, root, "products"),
            read_table(spark, root, "customers"),
            read_table(spark, root, "sellers"),
        )
        return write_result_tables(
            spark, results, database or f"bazaar_topics_{uuid.uuid4().hex[:8]}",
            _location(spark, "topics_to_result_tables", location),
        )
    finally:
        for df in decoded.values():
            df.unpersist()


def clean_first_result_tables(
    spark: SparkSession, root: str, database: str | None = None, location: str | None = None
) -> DataFrame:
    """The nine-rule batch over the landed tables with cleaning applied first."""
    d = load_datasets(spark, root)
    results = nine_rules(
        d["shop_orders"], d["order_items"], d["order_payments"], d["products"], d["customers"], d["sellers"],
        clean_first=True,
    )
    return write_result_tables(
        spark, results, database or f"bazaar_clean_{uuid.uuid4().hex[:8]}",
        _location(spark, "clean_first_result_tables", location),
    )

