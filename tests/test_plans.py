"""Physical plans: built-in expressions only, pushed-down filters, pruned scans and early top-k."""

from __future__ import annotations

import os

import pytest

from bazaar.plans import metric_jobs, rule_jobs
from bazaar.sources import topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


RULES = [
    rule_jobs.filter_orders,
    rule_jobs.enrich_order_items,
    rule_jobs.customer_hourly_value,
    rule_jobs.delivery_delay,
    rule_jobs.high_value_payments,
    rule_jobs.category_hourly_sales,
    rule_jobs.payment_discount,
    rule_jobs.dedupe_payments,
    rule_jobs.fill_product_defaults,
    metric_jobs.rapid_repeat_purchases,
    metric_jobs.seller_scorecard,
]


@pytest.mark.parametrize("job", RULES, ids=[j.__name__ for j in RULES])
def test_no_python_evaluation_or_cartesian_product(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_top_k_per_type_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(rule_jobs.high_value_payments(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in plan


def test_status_filter_and_columns_reach_the_scan(spark, data_dir):
    df = rule_jobs.filter_orders(spark, os.path.join(data_dir, "sf0.01")).select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [In(order_status" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan


def test_items_are_summed_per_order_before_the_join(spark, data_dir):
    plan = _plan(rule_jobs.customer_hourly_value(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<order_id:string,price:double,freight_value:double>" in plan
    assert plan.count("HashAggregate") >= 4


def test_corrupt_column_keeps_undecodable_values(spark):
    # Made-up messages: one good object, one truncated, one JSON array.
    msgs = spark.createDataFrame(
        [(b'{"a":"x"}',), (b'{"a":',), (b"[1]",)], "value binary"
    )
    from pyspark.sql.types import StructField, StructType, StringType

    out = topics.json_decode(msgs, StructType([StructField("a", StringType())]), corrupt_column="_bad").collect()
    assert [(r.a, r._bad) for r in out] == [("x", None), (None, '{"a":'), (None, "[1]")]


def test_micros_encoding_keeps_microseconds(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 10, 0, 0, 123456),)], "t timestamp")
    v = topics.json_encode(df, micros=True).select("value").first()[0].decode()
    assert v == '{"t":"2020-01-01T10:00:00.123456Z"}'


def test_a_filter_on_decoded_fields_parses_each_message_once(spark, data_dir):
    from bazaar.operators import rules
    from bazaar.sources.files import read_table

    msgs = read_table(spark, os.path.join(data_dir, "sf0.01"), "topic_messages")
    plan = _plan(rules.filter_orders(topics.decode_topic(msgs, "orders")))
    assert plan.count("parseJson(") == 1
    audit = _plan(topics.bad_message_reasons(msgs, "orders"))
    assert audit.count("parseJson(") == 1


def test_a_hot_buyer_is_spread_over_several_tasks(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from bazaar.operators.sequences import previous_within

    start = dt.datetime(2023, 1, 1)
    # Made-up orders: one buyer places 480 orders, one every 50 minutes; twenty others one each.
    rows = [("hot", f"h{i}", start + dt.timedelta(minutes=50 * i)) for i in range(480)]
    rows += [(f"p{i}", f"o{i}", start) for i in range(20)]
    df = spark.createDataFrame(rows, "person string, order_id string, t timestamp")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = previous_within(df, "person", "t", "order_id", 3600.0)
        parts = out.filter(F.col("person") == "hot").groupBy(F.spark_partition_id()).count().collect()
        linked = out.filter((F.col("person") == "hot") & F.col("_prev_ts").isNotNull()).count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(parts) >= 4
    assert linked == 479


def test_items_are_deduplicated_and_summed_per_order_with_one_shuffle(spark, data_dir):
    from bazaar.operators import metrics
    from bazaar.sources.files import read_table

    items = read_table(spark, os.path.join(data_dir, "sf0.01"), "order_items")
    plan = metrics._order_values(items)._jdf.queryExecution().sparkPlan().toString()
    exchanges = _plan(metrics._order_values(items)).count("Exchange hashpartitioning")
    assert exchanges == 1, plan
