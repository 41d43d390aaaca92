"""Laws of the dashboard tables, the drift of topic formats, and tables read back from their sinks."""

from __future__ import annotations

import glob
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaar.operators import dashboards
from bazaar.plans import metric_jobs, pipeline, topic_jobs, written_jobs
from bazaar.schemas import RESULT_TABLES, TOPIC_SCHEMAS
from bazaar.sources.drift import topic_schema_drift
from bazaar.sources.files import load_datasets, read_table


def test_every_level_of_the_cube_adds_up_to_the_total(spark, data_dir):
    rows = metric_jobs.sales_cube(spark, os.path.join(data_dir, "sf0.01")).collect()
    items = defaultdict(int)
    for row in rows:
        items[row.level] += row.n_items
    assert len(items) == 8 and len(set(items.values())) == 1
    assert sum(r.level == "total" for r in rows) == 1


def test_a_share_met_exactly_needs_no_further_day(spark):
    # 20 made-up orders of one lane, delivered after 1 to 20 days.
    orders = spark.range(1, 21).selectExpr(
        "cast(id as string) order_id", "'c' customer_id", "timestamp '2023-01-01 10:00:00' order_purchase_timestamp",
        "timestamp '2023-01-01 09:00:00' + make_dt_interval(id) order_delivered_customer_date",
        "cast(null as timestamp) order_estimated_delivery_date",
    )
    items = orders.selectExpr("order_id", "'s' seller_id")
    customers = spark.createDataFrame([("c", None)], "customer_id string, customer_state string")
    sellers = spark.createDataFrame([("s", "AA")], "seller_id string, seller_state string")
    for share, days in ((0.95, 19), (0.951, 20), (0.05, 1), (1.0, 20)):
        row = dashboards.delivery_promise_by_lane(orders, items.union(items), customers, sellers, share).first()
        assert tuple(row) == ("AA", None, 20, days, None)


def expected_drift(messages) -> dict[tuple, list]:
    found, topics = defaultdict(list), set()
    for row in messages.collect():
        try:
            fields = json.loads(bytes(row.value).decode())
        except ValueError:
            continue
        if isinstance(fields, dict):
            topics.add(row.topic)
            for name, value in fields.items():
                kinds = ((type(None), "null"), (bool, "boolean"), (str, "string"), (dict, "object"), (list, "array"))
                kind = next((n for t, n in kinds if isinstance(value, t)), "number")
                found[row.topic, name, kind].append(row.timestamp)
    carried = {key[:2] for key in found}
    missing = [(t, c, "absent") for t in topics for c in TOPIC_SCHEMAS[t].names if (t, c) not in carried]
    return found | {key: [] for key in missing}


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_drift_equals_a_plain_count_of_fields(spark, data_dir, part):
    root = os.path.join(data_dir, part)
    messages = read_table(spark, root, "topic_messages").unionByName(read_table(spark, root, "dimension_messages"))
    got = {tuple(r[:3]): tuple(r[3:6]) for r in topic_jobs.topic_schema_drift(spark, root).collect()}
    want = expected_drift(messages)
    assert got == {k: (len(v), min(v, default=None), max(v, default=None)) for k, v in want.items()}


def test_findings_of_made_up_messages(spark):
    values = ['{"seller_id": "a", "seller_zip_code": "1", "seller_city": null}', '{"Seller_Id": [1], "seller_id": {}}', "[1]", "{}"]
    rows = spark.createDataFrame([(v.encode(), "sellers") for v in values] + [(b"{}", "products")], "value binary, topic string")
    got = topic_schema_drift(rows.withColumn("timestamp", F.lit("2023-01-01").cast("timestamp"))).collect()
    assert {(r.field_name, r.json_type): r.finding for r in got if r.topic == "sellers"} == {
        ("seller_id", "string"): "expected", ("seller_id", "object"): "wrong_type", ("Seller_Id", "array"): "unknown_field",
        ("seller_zip_code", "string"): "wrong_type", ("seller_city", "null"): "expected", ("seller_state", "absent"): "missing_field",
    }
    assert {r.finding for r in got if r.topic == "products"} == {"missing_field"}
    assert {r.topic for r in got} == {"sellers", "products"}


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_result_tables_read_back_as_they_were_computed(spark, data_dir, part):
    root = os.path.join(data_dir, part)
    got = written_jobs.sink_round_trip(spark, root)
    rows = {(r.table_name, r.column_name): tuple(r[2:]) for r in got.collect()}
    want = {}
    for name, result in pipeline.nine_rules(*load_datasets(spark, root).values()).items():
        values = result.toPandas()
        for i, column in enumerate(values.columns, 1):
            filled = values[column].dropna()
            want[name, column] = (i, column == RESULT_TABLES[name], len(values), len(filled), filled.nunique())
    assert rows == want


def test_stored_tables_are_sorted(spark, data_dir):
    written_jobs.sink_round_trip(spark, os.path.join(data_dir, "sf0.001")).collect()
    newest = max((row.namespace for row in spark.sql("SHOW DATABASES").collect() if "sink_round_trip" in row.namespace),
                 key=lambda d: os.path.getmtime(spark.catalog.getDatabase(d).locationUri.removeprefix("file:")))
    folder = spark.catalog.getDatabase(newest).locationUri.removeprefix("file:")
    for name, key in RESULT_TABLES.items():
        for file in glob.glob(f"{folder}/{name}/*.parquet"):
            values = pq.read_table(file)[key].to_pylist()
            assert values == sorted(values, key=lambda v: (v is not None, v if v is not None else 0))
