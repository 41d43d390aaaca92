"""Keep the nine result tables current from six entity topics.

One stream reads all topics. Every micro-batch makes a new version, a folder with

* ``state/<entity>``: the current row of every key, which is the previous
  version's row or that of a later message in the batch;
* ``tables/<name>``: the nine rules' results on these rows, sorted by their keys;
* ``summary``: rows and a control total per table, written last.

A version counts from the moment its summary is complete, so the nine tables
change together. A stop at any point leaves the last complete version in place;
the batch is then read again and merged into it, and since a key's row is that of
its latest message, a batch merged twice changes nothing. Neither the order of
arrival nor lateness matters. State and tables are rewritten whole, as Parquet has
no row updates: choose a trigger interval that is worth that, and let the storage's
lifecycle rules delete old versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.plans.pipeline import nine_rules
from bazaar.schemas import ENTITY_KEYS, ENTITY_SCHEMAS, ENTITY_TOPICS, RESULT_TABLES
from bazaar.session import job_dir
from bazaar.sources.files import table_path
from bazaar.sources.tables import write_sorted
from bazaar.sources.topics import decode_topic, latest_rows
from bazaar.streaming.jobs import latest_complete, message_stream

# The column whose sum shows at a glance whether a table changed.
CONTROL_COLUMNS: dict[str, str | None] = {
    "filtered_orders": None,
    "enriched_orders_items": "price",
    "customer_score_data": "Total_Order_Value",
    "delivery_stat": "Delivery_delay",
    "high_value_order_stat": "payment_value",
    "top_selling_product_category": "Total_Selling_Value",
    "credit_card_dscns": "discount_price",
    "order_pymnts_dedup": "payment_value",
    "products_cleaned": "product_weight_g",
}
PARALLEL = 6  # small writes that run side by side


def _each(work: Callable[[str], object], names: Iterable[str]) -> dict[str, object]:
    names = list(names)
    with ThreadPoolExecutor(PARALLEL) as pool:
        return dict(zip(names, pool.map(work, names)))


def _merge_state(spark: SparkSession, batch: DataFrame, previous: str | None, version: str) -> dict[str, DataFrame]:
    """Write every entity's current rows and return them without their positions."""

    def merge(entity: str) -> DataFrame:
        rows = decode_topic(batch, ENTITY_TOPICS[entity])
        if previous:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{previous}/state/{entity}"))
        latest_rows(rows, ENTITY_KEYS[entity]).write.parquet(f"{version}/state/{entity}")
        return spark.read.schema(rows.schema).parquet(f"{version}/state/{entity}").select(*ENTITY_SCHEMAS[entity].names)

    return _each(merge, ENTITY_SCHEMAS)


def summarise(name: str, rows: DataFrame) -> DataFrame:
    """``table_name``, ``row_count`` and ``control_total`` of one result table."""
    column = CONTROL_COLUMNS[name]
    total = F.sum(column) if column else F.lit(None)
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        total.cast("double").alias("control_total"),
    )


def publish_version(batch: DataFrame, folder: str) -> None:
    """Merge a batch of messages into the latest version under ``folder`` and publish the next one."""
    spark = batch.sparkSession
    previous = latest_complete(spark, folder, marker="summary/_SUCCESS")
    number = int(previous.rsplit("=", 1)[1].split("-")[0]) + 1 if previous else 0
    version = f"{folder}/version={number:012d}-{uuid.uuid4().hex[:8]}"
    batch = batch.persist()
    try:
        state = _merge_state(spark, batch, previous, version)
    finally:
        batch.unpersist()
    results = nine_rules(*[state[entity] for entity in ENTITY_SCHEMAS])

    def write(name: str) -> DataFrame:
        write_sorted(results[name], f"{version}/tables/{name}", RESULT_TABLES[name])
        return summarise(name, spark.read.schema(results[name].schema).parquet(f"{version}/tables/{name}"))

    parts = list(_each(write, RESULT_TABLES).values())
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    summary.coalesce(1).write.parquet(f"{version}/summary")


def read_result_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Result table ``name`` as of the latest complete version."""
    return spark.read.parquet(f"{latest_complete(spark, folder, marker='summary/_SUCCESS')}/tables/{name}")


def run_result_tables(
    messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Publish a new version of the result tables for every micro-batch of a stream of all six topics."""
    query = (
        messages.writeStream.foreachBatch(lambda batch, _: publish_version(batch, folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def stream_result_tables(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Rows and control total of each result table after everything on the six topics was read."""
    base = work or job_dir(spark, "stream_result_tables")
    facts, dimensions = (
        message_stream(spark, table_path(root, name)) for name in ("topic_messages", "dimension_messages")
    )
    run_result_tables(facts.unionByName(dimensions), f"{base}/versions", f"{base}/checkpoint")
    return spark.read.parquet(f"{latest_complete(spark, f'{base}/versions', marker='summary/_SUCCESS')}/summary")
