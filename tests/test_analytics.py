"""Segmentation, sketches, itemsets and models: exact oracles, error bounds and held-out checks."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bazaar.operators import itemsets, segments, sketches
from bazaar.plans import analytics_jobs as A
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_rfm_matches_sql(spark, root):
    assert_same(A.customer_rfm_segments(spark, root), duck(root), segments.CUSTOMER_RFM_SEGMENTS_SQL)


def test_co_purchases_match_sql(spark, root):
    assert_same(A.product_co_purchases(spark, root), duck(root), itemsets.PRODUCT_CO_PURCHASES_SQL)


def test_daily_buyers_within_five_percent(spark, root):
    exact = dict(
        duck(root)
        .execute(
            """SELECT (DATE '1970-01-01' + CAST(floor(epoch(o.order_purchase_timestamp) / 86400) AS INTEGER)),
                      count(DISTINCT c.customer_unique_id)
               FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
               WHERE o.order_status IN ('shipped','approved','invoiced','created','delivered','processing')
                 AND o.order_purchase_timestamp IS NOT NULL GROUP BY 1"""
        )
        .fetchall()
    )
    got = {r[0]: r[1] for r in A.approx_daily_unique_buyers(spark, root).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_price_quantiles_within_two_percent(spark, root):
    exact = {r[0]: r[1:] for r in duck(root).execute(sketches.APPROX_CATEGORY_PRICE_QUANTILES_EXACT_SQL).fetchall()}
    got = {r[0]: r[1:] for r in A.approx_category_price_quantiles(spark, root).collect()}
    assert set(got) == set(exact)
    for c, (n, *qs) in exact.items():
        assert got[c][0] == n
        for g, e in zip(got[c][1:], qs):
            assert abs(g - e) <= 0.02 * abs(e)


def test_top_sellers_bounds(spark, root):
    counts = dict(duck(root).execute("SELECT seller_id, count(*) FROM order_items GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in A.approx_top_sellers(spark, root).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * n


def _brute_itemsets(root):
    rows = duck(root).execute(
        """SELECT i.order_id, list(DISTINCT i.product_id) FROM order_items i
           WHERE i.order_id IN (SELECT order_id FROM shop_orders
                                WHERE order_status IN ('shipped','approved','invoiced','created','delivered','processing'))
           GROUP BY 1"""
    ).fetchall()
    baskets = [sorted(r[1]) for r in rows]
    min_count = max(2, math.ceil(len(baskets) / 10000))
    singles = Counter(p for b in baskets for p in b)
    counts: Counter = Counter()
    for b in baskets:
        b = [p for p in b if singles[p] >= min_count]
        for k in range(1, len(b) + 1):
            for combo in itertools.combinations(b, k):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= min_count}


def test_frequent_itemsets_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    want = _brute_itemsets(root)
    got = {tuple(r["items"]): r["n_orders"] for r in A.frequent_itemsets(spark, root).collect()}
    assert got == want
    assert all(len(k) >= 1 for k in got)


def test_late_delivery_model_ranks_held_out_orders(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    root = os.path.join(data_dir, "sf0.1")
    scored = A.late_delivery_model(spark, root)
    test = scored.filter(F.col("split") == "test")
    assert test.count() > 0
    assert scored.filter((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="is_late").evaluate(test)
    assert auc > 0.7
    labelled = scored.filter(F.col("is_late").isNotNull()).count()
    assert scored.filter(F.col("split") == "unlabeled").filter(F.col("is_late").isNotNull()).count() == 0
    assert labelled == scored.filter(F.col("split") != "unlabeled").count()


def test_kmeans_assigns_every_person(spark, root):
    out = A.customer_kmeans_segments(spark, root)
    persons = A.customer_rfm_segments(spark, root).count()
    assert out.count() == persons
    assert out.select("customer_unique_id").distinct().count() == persons
    assert {r[0] for r in out.select("segment").distinct().collect()} <= set(range(5))


def test_forecast_back_test_beats_zero(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = A.category_sales_forecast(spark, root).filter(F.col("actual_next_day").isNotNull()).collect()
    assert rows
    err_model = sum((r.forecast_next_day - r.actual_next_day) ** 2 for r in rows)
    err_zero = sum(r.actual_next_day**2 for r in rows)
    assert err_model < err_zero


def test_anomaly_scores_cover_every_distinct_payment(spark, root):
    out = A.payment_anomaly_scores(spark, root)
    n = duck(root).execute("SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)").fetchall()[0][0]
    assert out.count() == n
    assert out.filter(F.col("anomaly_score").isNull() | (F.col("anomaly_score") < 0)).count() == 0


def test_anomaly_score_flags_an_outlier_payment(spark):
    from bazaar.operators import models
    from bazaar.schemas import ORDER_ITEMS, ORDER_PAYMENTS

    # Made-up payments: fifty ordinary card payments matching their baskets, one far too large.
    pays = [(f"o{i}", 1, "credit_card", 2, 100.0 + i % 5) for i in range(50)] + [("big", 1, "credit_card", 2, 9000.0)]
    items = [(f"o{i}", 1, "p", "s", None, 90.0 + i % 5, 10.0) for i in range(50)] + [("big", 1, "p", "s", None, 95.0, 5.0)]
    out = models.payment_anomaly_scores(
        spark.createDataFrame(pays + [pays[0]], ORDER_PAYMENTS), spark.createDataFrame(items, ORDER_ITEMS)
    ).collect()
    assert len(out) == 51
    top = max(out, key=lambda r: r.anomaly_score)
    assert top.order_id == "big" and top.paid_ratio == 90.0


def test_forecast_of_a_constant_series_is_exact(spark):
    import datetime as dt

    from bazaar.operators import models
    from bazaar.schemas import ORDER_ITEMS, ORDERS, PRODUCTS

    start = dt.datetime(2023, 1, 1)
    # Made-up sales: one 10.0 item every hour for ten days in one category.
    orders = [(f"o{h}", "c", "delivered", start + dt.timedelta(hours=h, minutes=7)) + (None,) * 4 for h in range(240)]
    items = [(f"o{h}", 1, "p", "s", None, 10.0, 1.0) for h in range(240)]
    products = [("p", "toys") + (None,) * 7]
    out = models.category_sales_forecast(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, ORDER_ITEMS), spark.createDataFrame(products, PRODUCTS)
    ).collect()
    assert len(out) == 240
    for r in out:
        h = int((r.window_start - start).total_seconds() // 3600)
        if h >= 167:
            assert r.forecast_next_hour == pytest.approx(10.0) and r.forecast_next_day == pytest.approx(240.0)
        if r.actual_next_day is not None:
            assert r.actual_next_day == pytest.approx(240.0) and h + 24 <= 239


def test_payments_without_type_or_spread_are_scored(spark):
    from bazaar.operators import models
    from bazaar.schemas import ORDER_ITEMS, ORDER_PAYMENTS

    # Made-up payments: two groups of equal amounts with one outlier each, one group without a type.
    pays = [(f"{t}{i}", 1, t, 1, 5000.0 if i == 0 else 50.0) for t in (None, "voucher") for i in range(20)]
    out = models.payment_anomaly_scores(spark.createDataFrame(pays, ORDER_PAYMENTS), spark.createDataFrame([], ORDER_ITEMS))
    assert {r.order_id for r in out.collect() if r.robust_z > 3} == {"None0", "voucher0"}


def test_a_category_that_stopped_selling_has_a_current_forecast(spark):
    import datetime as dt

    from bazaar.operators import models
    from bazaar.schemas import ORDER_ITEMS, ORDERS, PRODUCTS

    start = dt.datetime(2023, 1, 1)
    # Made-up sales: toys sell at hours 0 and 30, books only at hour 20.
    sold = [(0, "toys"), (20, "books"), (30, "toys")]
    orders = [(f"o{h}", "c", "delivered", start + dt.timedelta(hours=h)) + (None,) * 4 for h, _ in sold]
    items = [(f"o{h}", 1, c, "s", None, 24.0, 1.0) for h, c in sold]
    out = models.category_sales_forecast(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, ORDER_ITEMS),
        spark.createDataFrame([(c, c) + (None,) * 7 for c in ("toys", "books")], PRODUCTS),
    )
    now = out.filter(F.col("actual_next_hour").isNull()).collect()
    assert {(r.product_category_name, r.sales, r.forecast_next_hour) for r in now} == {("toys", 24.0, 1.0), ("books", 0.0, 1.0)}


def test_top_sellers_skip_empty_partitions(spark):
    from bazaar.schemas import ORDER_ITEMS

    # Made-up items in eight partitions, most of them empty.
    rows = [("o", i, "p", "hot" if i % 3 else f"s{i}", None, 1.0, 1.0) for i in range(30)]
    items = spark.createDataFrame(rows, ORDER_ITEMS).repartition(8, "order_id")
    got = {r.seller_id: r.approx_items for r in sketches.approx_top_sellers(items).collect()}
    assert got["hot"] == 20.0


def test_kmeans_recovers_separated_groups(spark):
    import datetime as dt

    from bazaar.operators import segments
    from bazaar.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS

    end = dt.datetime(2024, 6, 1)
    # Made-up persons in three clear groups: recent big spenders with many orders,
    # old one-off small buyers, and mid-term mid buyers.
    orders, items, customers = [], [], []
    groups = {"big": (5, 6, 900.0), "old": (700, 1, 10.0), "mid": (200, 3, 100.0)}
    for g, (days_ago, n, price) in groups.items():
        for p in range(12):
            person = f"{g}{p}"
            customers.append((person, person, 1, None, None))
            for k in range(n):
                oid = f"{person}-{k}"
                orders.append((oid, person, "delivered", end - dt.timedelta(days=days_ago + k)) + (None,) * 4)
                items.append((oid, 1, "p", "s", None, price, 1.0))
    out = segments.customer_kmeans_segments(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, ORDER_ITEMS),
        spark.createDataFrame(customers, CUSTOMERS), k=3,
    ).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.customer_unique_id.rstrip("0123456789"), set()).add(r.segment)
    assert all(len(s) == 1 for s in by_group.values())
    assert len(set.union(*by_group.values())) == 3
