"""Each rule and report against its DuckDB statement, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from bazaar.operators import reports, rules
from bazaar.plans import rule_jobs
from tests.oracle import assert_same, duck

CASES = [
    (rule_jobs.filter_orders, rules.FILTER_ORDERS_SQL),
    (rule_jobs.enrich_order_items, rules.ENRICH_ORDER_ITEMS_SQL),
    (rule_jobs.customer_hourly_value, rules.CUSTOMER_HOURLY_VALUE_SQL),
    (rule_jobs.delivery_delay, rules.DELIVERY_DELAY_SQL),
    (rule_jobs.high_value_payments, rules.HIGH_VALUE_PAYMENTS_SQL),
    (rule_jobs.category_hourly_sales, rules.CATEGORY_HOURLY_SALES_SQL),
    (rule_jobs.payment_discount, rules.PAYMENT_DISCOUNT_SQL),
    (rule_jobs.dedupe_payments, rules.DEDUPE_PAYMENTS_SQL),
    (rule_jobs.dedupe_payments_whole_row, rules.DEDUPE_PAYMENTS_WHOLE_ROW_SQL),
    (rule_jobs.fill_product_defaults, rules.FILL_PRODUCT_DEFAULTS_SQL),
    (rule_jobs.order_status_counts, reports.ORDER_STATUS_COUNTS_SQL),
    (rule_jobs.payment_type_counts, reports.PAYMENT_TYPE_COUNTS_SQL),
    (rule_jobs.payment_duplicate_audit, reports.PAYMENT_DUPLICATE_AUDIT_SQL),
    (rule_jobs.product_null_audit, reports.PRODUCT_NULL_AUDIT_SQL),
    (rule_jobs.cleaned_product_count, reports.CLEANED_PRODUCT_COUNT_SQL),
    (rule_jobs.orphan_item_audit, reports.ORPHAN_ITEM_AUDIT_SQL),
    (rule_jobs.payment_reconciliation, reports.PAYMENT_RECONCILIATION_SQL),
    (rule_jobs.order_milestone_violations, reports.ORDER_MILESTONE_VIOLATIONS_SQL),
    (rule_jobs.city_name_normalize, reports.CITY_NAME_NORMALIZE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rule_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duck(root), sql)
