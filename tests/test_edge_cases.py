"""Rules and sources on small made-up rows that carry each edge case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bazaar.functions.text import city_key
from bazaar.operators import metrics, reports, rules
from bazaar.schemas import CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDERS, PRODUCTS, SELLERS
from bazaar.sources import topics

T = dt.datetime


def _orders(spark, rows):
    full = [r + (None,) * (8 - len(r)) for r in rows]
    return spark.createDataFrame(full, ORDERS)


def test_filter_orders_is_exact(spark):
    df = _orders(spark, [("a", "c", "delivered"), ("b", "c", "Delivered"), ("c", "c", "canceled"),
                         ("d", "c", "cancelled"), ("e", "c", None), ("f", "c", "delivered ")])
    assert [r.order_id for r in rules.filter_orders(df).collect()] == ["a"]


def test_enrich_keeps_repeats_and_drops_orphans(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p", "s1", None, 10.0, 1.0), ("o1", 1, "p", "s1", None, 10.0, 1.0), ("o1", 2, "p", "s9", None, 5.0, 1.0)],
        ORDER_ITEMS,
    )
    orders = _orders(spark, [("o1", "c1", "delivered")])
    customers = spark.createDataFrame([("c1", "u1", 1, "city", "ST")], CUSTOMERS)
    sellers = spark.createDataFrame([("s1", 2, "scity", "SS")], SELLERS)
    assert rules.enrich_order_items(items, orders, customers, sellers).count() == 2


def test_customer_hourly_value_windows_and_nulls(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p", "s", None, 10.0, 1.0), ("o2", 1, "p", "s", None, 20.0, 2.0), ("o3", 1, "p", "s", None, 5.0, None),
         ("o4", 1, "p", "s", None, 7.0, 1.0), ("o5", 1, "p", "s", None, 9.0, 1.0)],
        ORDER_ITEMS,
    )
    orders = _orders(spark, [("o1", "c", "x", T(2020, 1, 1, 10, 0, 0)), ("o2", "c", "x", T(2020, 1, 1, 10, 59, 59)),
                             ("o3", "c", "x", T(2020, 1, 1, 10, 30)), ("o4", "c", "x", T(2020, 1, 1, 11, 0, 0)),
                             ("o5", "c", "x", None)])
    out = rules.customer_hourly_value(items, orders).collect()
    assert [(r.window_start.hour, r.Total_Order_Value) for r in out] == [(10, 33.0), (11, 8.0)]


def test_delivery_delay_calendar_days(spark):
    est = T(2020, 1, 10)
    delivered = [T(2020, 1, 7, 15), T(2020, 1, 9, 23, 59, 59), T(2020, 1, 10, 23, 59, 59), T(2020, 1, 12, 0, 0, 1), None]
    df = _orders(spark, [(f"o{i}", "c", "delivered", None, None, None, d, est) for i, d in enumerate(delivered)])
    out = sorted((r.order_id, r.Delivery_delay, r.Is_Late) for r in rules.delivery_delay(df).collect())
    assert out == [("o0", 3, "Yes"), ("o1", 1, "Yes"), ("o2", 0, "No"), ("o3", -2, "No")]


def test_high_value_payments_dense_rank_with_ties_and_nulls(spark):
    rows = [(f"o{v}", 1, "card", 1, float(v)) for v in range(1, 13)] + [("o12b", 1, "card", 1, 12.0),
            ("x", 1, "not_defined", 1, 99.0), ("y", 1, None, 1, 98.0), ("z1", 1, "slip", 1, 5.0), ("z2", 1, "slip", 1, None)]
    out = rules.high_value_payments(spark.createDataFrame(rows, ORDER_PAYMENTS)).collect()
    card = sorted(r.payment_value for r in out if r.payment_type == "card")
    assert card == [3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0, 12.0]
    assert sorted((r.payment_value is None, r.rank) for r in out if r.payment_type == "slip") == [(False, 1), (True, 2)]


def test_category_sales_drop_null_and_text_null(spark):
    items = spark.createDataFrame([("o", i, p, "s", None, 1.0, 9.0) for i, p in enumerate(["a", "b", "c"])], ORDER_ITEMS)
    products = spark.createDataFrame(
        [("a", "toys") + (None,) * 7, ("b", "NULL") + (None,) * 7, ("c", None) + (None,) * 7], PRODUCTS
    )
    orders = _orders(spark, [("o", "c", "x", T(2020, 1, 1, 10))])
    out = rules.category_hourly_sales(items, products, orders).collect()
    assert [(r.product_category_name, r.Total_Selling_Value) for r in out] == [("toys", 1.0)]


def test_payment_discount_rounds_on_shortest_text(spark):
    items = spark.createDataFrame([("o1", 1, "p", "s", None, 100.0, 0.0), ("o2", 1, "p", "s", None, 0.70, 0.0)], ORDER_ITEMS)
    pays = spark.createDataFrame(
        [("o1", 1, "credit_card", 1, 1.0), ("o1", 2, "voucher", 1, 1.0), ("o2", 1, "credit_card", 1, 1.0)], ORDER_PAYMENTS
    )
    out = sorted((r.order_id, r.payment_type, r.discount_price) for r in rules.payment_discount(pays, items).collect())
    assert out == [("o1", "credit_card", 95.0), ("o1", "voucher", 100.0), ("o2", "credit_card", 0.66)]


def test_dedupe_payments_keeps_smallest_value(spark):
    pays = spark.createDataFrame(
        [("a", 1, "t", 1, 10.0), ("a", 1, "t", 1, 10.0), ("a", 1, "t", 1, 12.0), ("a", 2, "t", 1, 5.0)], ORDER_PAYMENTS
    )
    out = sorted(tuple(r) for r in rules.dedupe_payments(pays).collect())
    assert out == [("a", 1, 10.0, 1), ("a", 2, 5.0, 1)]


def test_fill_product_defaults_leaves_zero(spark):
    products = spark.createDataFrame(
        [("p1", "c", 1, 1, 1, None, None, None, None), ("p2", "c", 1, 1, 1, 0, 0, 3, None)], PRODUCTS
    )
    out = sorted((r.product_id, r.product_weight_g, r.product_length_cm, r.product_height_cm)
                 for r in rules.fill_product_defaults(products).collect())
    assert out == [("p1", 100, 20, None), ("p2", 0, 0, 3)]
    audit = reports.product_null_audit(products).collect()
    assert sorted((r.null_column, r.product_id) for r in audit) == [("product_length_cm", "p1"), ("product_weight_g", "p1")]


def test_decode_follows_field_rules(spark):
    schema = "a string, n int, d double"
    # Made-up message values: a good one, a misnamed field with a fraction for an int, and junk.
    msgs = spark.createDataFrame(
        [(b'{"a":"x","n":1,"d":2}', "t", 0, 1), (b'{"A":"x","n":1.5,"d":1}', "t", 0, 2), (b"bad", "t", 0, 3)],
        "value binary, topic string, partition int, offset bigint",
    ).withColumn("timestamp", F.current_timestamp())
    from pyspark.sql.types import _parse_datatype_string

    out = topics.json_decode(msgs, _parse_datatype_string(schema), keep=("offset",)).orderBy("offset").collect()
    assert [tuple(r)[1:] for r in out] == [("x", 1, 2.0), (None, None, 1.0), (None, None, None)]


def test_encode_omits_nulls_and_truncates_to_millis(spark):
    df = spark.createDataFrame([("o1", None, T(2020, 1, 1, 10, 0, 0, 123456))], "order_id string, customer_id string, t timestamp")
    v = topics.json_encode(df).select(F.col("value").cast("string")).first()[0]
    assert v == '{"order_id":"o1","t":"2020-01-01T10:00:00.123Z"}'


def test_city_key_folds_case_blanks_and_accents(spark):
    names = ["São Paulo", "SAO PAULO", "  sao   paulo ", "São Paulo", "são paulo"]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    assert {r[0] for r in df.select(city_key(F.col("c"))).collect()} == {"sao paulo"}


def test_rapid_repeat_across_bucket_edges(spark):
    customers = spark.createDataFrame([("c1", "u", 1, None, None), ("c2", "u", 1, None, None)], CUSTOMERS)
    times = [T(2020, 1, 1, 9, 59, 59), T(2020, 1, 1, 10, 59, 59), T(2020, 1, 1, 11, 0, 0), T(2020, 1, 1, 11, 0, 0),
             T(2020, 1, 1, 13, 0, 1)]
    orders = _orders(spark, [(f"o{i}", "c1" if i % 2 else "c2", "delivered", t) for i, t in enumerate(times)])
    out = sorted((r.order_id, r.previous_order_id, r.gap_seconds) for r in metrics.rapid_repeat_purchases(orders, customers).collect())
    assert out == [("o1", "o0", 3600.0), ("o2", "o1", 1.0), ("o3", "o2", 0.0)]


def test_csv_cells_of_any_length_and_form(spark):
    from bazaar.sources.landing import split_cells

    long = "x" * 50_000
    lines = {
        f'"{long}","b"': [long, "b"],
        ",a,b,c,d": [None, "a", "b", "c", "d"],
        "a,,": ["a", None, None],
        'abc"x"y,z': ['abc"x"y', "z"],
        '"say ""hi"", you",2': ['say "hi", you', "2"],
    }
    rows = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_cells(F.col("line")).alias("cells"))
    assert {r.line: r["cells"] for r in rows.collect()} == lines
