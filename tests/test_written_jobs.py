"""Jobs that write: the rows returned are those in the table, and equal the rule's own."""

from __future__ import annotations

import os

import pytest

from bazaar.plans import metric_jobs, pipeline, rule_jobs, topic_jobs, written_jobs

PAIRS = [
    (written_jobs.filter_orders, rule_jobs.filter_orders, "filtered_orders"),
    (written_jobs.enrich_order_items, rule_jobs.enrich_order_items, "enriched_orders_items"),
    (written_jobs.customer_hourly_value, rule_jobs.customer_hourly_value, "customer_score_data"),
    (written_jobs.delivery_delay, rule_jobs.delivery_delay, "delivery_stat"),
    (written_jobs.high_value_payments, rule_jobs.high_value_payments, "high_value_order_stat"),
    (written_jobs.category_hourly_sales, rule_jobs.category_hourly_sales, "top_selling_product_category"),
    (written_jobs.payment_discount, rule_jobs.payment_discount, "credit_card_dscns"),
    (written_jobs.dedupe_payments, rule_jobs.dedupe_payments, "order_pymnts_dedup"),
    (written_jobs.fill_product_defaults, rule_jobs.fill_product_defaults, "products_cleaned"),
    (written_jobs.payment_totals_by_type, metric_jobs.payment_totals_by_type, "total_payment_by_type"),
    (written_jobs.top_transactions_overall, metric_jobs.top_transactions_overall, "overall_top_transactions"),
    (written_jobs.orphan_item_audit, rule_jobs.orphan_item_audit, "orphan_items"),
    (written_jobs.quarantine_bad_messages, topic_jobs.quarantine_bad_messages, "bad_messages"),
    (written_jobs.landing_csv_to_tables, topic_jobs.landing_csv_to_tables, "landed_customers"),
    (written_jobs.merge_order_updates, topic_jobs.merge_order_updates, "merge_order_updates"),
    (written_jobs.resume_topic_read, topic_jobs.resume_topic_read, None),
    (written_jobs.publish_entities_to_topics, pipeline.publish_entities_to_topics, "publish_entities"),
]


@pytest.mark.parametrize("written, computed, target", PAIRS, ids=[w.__name__ for w, _, _ in PAIRS])
def test_job_writes_its_rows_and_returns_them(spark, data_dir, written, computed, target):
    root = os.path.join(data_dir, "sf0.001")
    got, want = written(spark, root), computed(spark, root)
    assert got.dtypes == want.dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    if target:
        assert all(target in path for path in got.inputFiles())


@pytest.mark.parametrize("job", [written_jobs.customer_hourly_value, written_jobs.category_hourly_sales])
def test_rows_keep_their_order_over_several_files(spark, data_dir, job):
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # one file per sorted partition, each read by itself
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))
    try:
        got = job(spark, os.path.join(data_dir, "sf0.01"))
        rows = got.collect()
        assert len(got.inputFiles()) > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if job is written_jobs.customer_hourly_value:
        values = [r.Total_Order_Value for r in rows]
        assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))
    else:
        assert [r.product_category_name for r in rows] == sorted(r.product_category_name for r in rows)
