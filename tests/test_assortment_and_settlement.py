"""Seller payouts, product classes, category alerts and order features against SQL, and their laws on small rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bazaar.operators import assortment, itemsets, order_features, settlement
from bazaar.plans import analytics_jobs, metric_jobs, written_jobs
from bazaar.sources.files import read_table
from tests.oracle import assert_same, duck

CASES = [
    (written_jobs.seller_settlement, settlement.SELLER_SETTLEMENT_SQL),
    (metric_jobs.product_abc_classes, assortment.PRODUCT_ABC_CLASSES_SQL),
    (metric_jobs.category_sales_alerts, assortment.CATEGORY_SALES_ALERTS_SQL),
    (analytics_jobs.order_training_features, order_features.ORDER_TRAINING_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duck(root), sql)


def orders_of(spark, rows):
    """Delivered orders from (order_id, day of purchase), all by one buyer record."""
    day = dt.datetime(2023, 1, 1, 12)
    return spark.createDataFrame(
        [(i, "c", "delivered", day + dt.timedelta(n), day + dt.timedelta(n + 2), day + dt.timedelta(n + 1)) for i, n in rows],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")


def items_of(spark, rows):
    """Items from (order_id, order_item_id, product_id, seller_id, price, freight_value)."""
    return spark.createDataFrame(
        rows, "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double")


def test_payouts_add_up_to_what_shared_orders_were_paid(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    weighed = settlement.weigh_sellers(*[read_table(spark, root, n) for n in ("shop_orders", "order_items", "order_payments")])
    shares = settlement.order_shares(weighed)
    paid = weighed.where("paid_cents is not null and total_weight > 0").select("order_id", "paid_cents").distinct()
    assert shares.agg(F.sum("share_cents")).first()[0] == paid.agg(F.sum("paid_cents")).first()[0]
    aside = settlement.unshared_orders(weighed)
    assert aside.count() + paid.count() == weighed.select("order_id").distinct().count()


def test_left_over_cents_go_to_the_largest_fractions(spark):
    orders = orders_of(spark, [("thirds", 0), ("unpaid", 0), ("empty", 0), ("free", 0)])
    items = items_of(spark, [("thirds", n, "p", s, 1.0, 0.0) for n, s in enumerate("cab", 1)]
                     + [("thirds", 1, "p", "c", 1.0, 0.0), ("unpaid", 1, "p", "a", 1.0, 1.0), ("free", 1, "p", "a", None, 5.0)])
    payments = spark.createDataFrame(
        [("thirds", 1, 1.01), ("unpaid", 1, None), ("empty", 1, 2.0), ("free", 1, 2.0)],
        "order_id string, payment_sequential int, payment_value double")
    weighed = settlement.weigh_sellers(orders, items, payments)
    assert {r.seller_id: r.share_cents for r in settlement.order_shares(weighed).collect()} == {"a": 34, "b": 34, "c": 33}
    reasons = {r.order_id: r.reason for r in settlement.unshared_orders(weighed).collect()}
    assert reasons == {"unpaid": "no payment", "empty": "no items", "free": "items without value"}


def test_classes_at_their_exact_limits(spark):
    orders = orders_of(spark, [("o", 0)])
    prices = {"a": 80.0, "b": 15.0, "c": 5.0}
    items = items_of(spark, [("o", n, p, "s", v, 0.0) for n, (p, v) in enumerate(prices.items(), 1)] * 2)
    products = spark.createDataFrame([(p,) for p in "dcba"], "product_id string")
    got = [tuple(r) for r in assortment.product_abc_classes(orders, items, products).orderBy("revenue_rank").collect()]
    assert got == [("a", 8000, 1, 0.8, "A"), ("b", 1500, 2, 0.95, "B"), ("c", 500, 3, 1.0, "C"), ("d", 0, 4, 1.0, "C")]
    unsold = assortment.product_abc_classes(orders, items.limit(0), products).collect()
    assert {(r.cumulative_share, r.abc_class) for r in unsold} == {(None, "C")} and len(unsold) == 4
    assert assortment.product_abc_classes(orders, items, products.limit(0)).count() == 0


def test_a_day_at_the_limit_raises_no_alert(spark):
    # 28 days with one item each, then a day with 4 (three more: the limit) or 5.
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string")
    for n, alerts in ((4, []), (5, [("toys", dt.date(2023, 1, 29), 5, 1.0, 0.0, "spike")])):
        orders = orders_of(spark, [(str(day), day) for day in range(29)])
        items = items_of(spark, [(str(day), 1, "p", "s", 1.0, 0.0) for day in range(28)] + [("28", k, "p", "s", 1.0, 0.0) for k in range(n)])
        assert [tuple(r) for r in assortment.category_sales_alerts(orders, items, products).collect()] == alerts


def test_later_orders_change_no_earlier_features(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    orders, items, customers = [read_table(spark, root, n) for n in ("shop_orders", "order_items", "customers")]
    cut = "order_purchase_timestamp < timestamp '2023-06-01'"
    early = order_features.order_training_features(orders.where(cut), items.union(items), customers)
    every = order_features.order_training_features(orders, items, customers)
    early_ids = orders.where(cut).select("order_id")
    seen = {(r.order_id, r.seller_id): r for r in every.join(early_ids, "order_id", "left_semi").collect()}
    # Orders without a purchase time count as deliveries only, and the cut leaves them out.
    timeless = orders.where("order_purchase_timestamp is null and order_delivered_customer_date is not null").count()
    for row in early.collect():
        other = seen.pop((row.order_id, row.seller_id))
        assert row[:4] == other[:4] and row[6:] == other[6:]
        assert 0 <= other.seller_delivered - row.seller_delivered <= timeless
    assert not seen


def test_large_baskets_give_the_same_pairs_in_parts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    orders, items = read_table(spark, root, "shop_orders"), read_table(spark, root, "order_items")
    assert_same(itemsets.product_co_purchases(orders, items, part_size=2), duck(root), itemsets.PRODUCT_CO_PURCHASES_SQL)
