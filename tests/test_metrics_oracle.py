"""Each metric against its DuckDB statement, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from bazaar.operators import dashboards, metrics
from bazaar.plans import metric_jobs
from tests.oracle import assert_same, duck

CASES = [
    (metric_jobs.payment_totals_by_type, metrics.PAYMENT_TOTALS_BY_TYPE_SQL),
    (metric_jobs.top_transactions_overall, metrics.TOP_TRANSACTIONS_OVERALL_SQL),
    (metric_jobs.average_delivery_delay, metrics.AVERAGE_DELIVERY_DELAY_SQL),
    (metric_jobs.average_delivery_delay_by_state, metrics.AVERAGE_DELIVERY_DELAY_BY_STATE_SQL),
    (metric_jobs.order_fulfilment_times, metrics.ORDER_FULFILMENT_TIMES_SQL),
    (metric_jobs.average_order_value, metrics.AVERAGE_ORDER_VALUE_SQL),
    (metric_jobs.customer_lifetime_value, metrics.CUSTOMER_LIFETIME_VALUE_SQL),
    (metric_jobs.daily_sales_trend, metrics.DAILY_SALES_TREND_SQL),
    (metric_jobs.basket_size_distribution, metrics.BASKET_SIZE_DISTRIBUTION_SQL),
    (metric_jobs.seller_scorecard, metrics.SELLER_SCORECARD_SQL),
    (metric_jobs.freight_share_by_category, metrics.FREIGHT_SHARE_BY_CATEGORY_SQL),
    (metric_jobs.category_price_outliers, metrics.CATEGORY_PRICE_OUTLIERS_SQL),
    (metric_jobs.top_sellers_per_state, metrics.TOP_SELLERS_PER_STATE_SQL),
    (metric_jobs.regional_sales, metrics.REGIONAL_SALES_SQL),
    (metric_jobs.monthly_cohort_retention, metrics.MONTHLY_COHORT_RETENTION_SQL),
    (metric_jobs.rapid_repeat_purchases, metrics.RAPID_REPEAT_PURCHASES_SQL),
    (metric_jobs.customer_purchase_sessions, metrics.CUSTOMER_PURCHASE_SESSIONS_SQL),
    (metric_jobs.top_categories, metrics.TOP_CATEGORIES_SQL),
    (metric_jobs.fraud_alerts, metrics.FRAUD_ALERTS_SQL),
    (metric_jobs.order_status_funnel, metrics.ORDER_STATUS_FUNNEL_SQL),
    (metric_jobs.payment_installment_profile, metrics.PAYMENT_INSTALLMENT_PROFILE_SQL),
    (metric_jobs.sales_cube, dashboards.SALES_CUBE_SQL),
    (metric_jobs.delivery_promise_by_lane, dashboards.DELIVERY_PROMISE_BY_LANE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0].__name__ in {
    "daily_sales_trend", "monthly_cohort_retention", "average_delivery_delay", "order_status_funnel", "sales_cube"}],
    ids=lambda c: getattr(c, "__name__", "sql"))
def test_dates_do_not_depend_on_session_time_zone(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_same(job(spark, root), duck(root), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
