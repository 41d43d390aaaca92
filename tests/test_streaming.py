"""Streams: final results against brute force over the same messages, and restarts with new input."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bazaar.operators import rules
from bazaar.sources import topics
from bazaar.sources.files import read_table
from bazaar.streaming import jobs, transforms

LIVE = set(rules.LIVE_STATUSES)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def any_root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="bazaar-stream-")


def _decoded(spark, root, topic):
    return topics.decode_topic(read_table(spark, root, "topic_messages"), topic).collect()


def _arr(r):
    return (r.message_timestamp, r.partition, r.offset)


def _items_and_orders(spark, root):
    items = {}
    for r in _decoded(spark, root, "orderItems"):
        if r.order_id is None or r.order_item_id is None:
            continue
        k = (r.order_id, r.order_item_id)
        if k not in items or _arr(r) < _arr(items[k]):
            items[k] = r
    purchase, buyer = {}, {}
    for r in _decoded(spark, root, "orders"):
        if r.order_id is None:
            continue
        if r.order_purchase_timestamp is not None:
            cur = purchase.get(r.order_id)
            purchase[r.order_id] = r.order_purchase_timestamp if cur is None else min(cur, r.order_purchase_timestamp)
        if r.customer_id is not None and (r.order_id not in buyer or _arr(r) < buyer[r.order_id][0]):
            buyer[r.order_id] = (_arr(r), r.customer_id)
    return items, purchase, {k: v[1] for k, v in buyer.items()}


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def _r2(x):
    return None if x is None else round(x + 0.0, 2)


def test_clean_orders_survive_restart_with_new_input(spark, root, work):
    src = tempfile.mkdtemp(prefix="bazaar-src-")
    table = pq.read_table(os.path.join(root, "topic_messages.parquet"))
    cut = pc.less_equal(table["offset"], 60)
    os.makedirs(f"{src}/topic_messages.parquet")
    pq.write_table(table.filter(cut), f"{src}/topic_messages.parquet/a.parquet")
    first = jobs.stream_clean_orders(spark, src, work).count()
    pq.write_table(table.filter(pc.invert(cut)), f"{src}/topic_messages.parquet/b.parquet")
    out = jobs.stream_clean_orders(spark, src, work)
    want = transforms.clean_orders(read_table(spark, root, "topic_messages"))
    assert 0 < first < out.count()
    assert out.count() == out.select("partition", "offset").distinct().count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    again = jobs.stream_clean_orders(spark, src, work)
    assert again.count() == out.count()
    shutil.rmtree(src)


def test_high_value_alerts_and_late_messages_match_batch(spark, root, work):
    msgs = read_table(spark, root, "topic_messages")
    a = jobs.stream_high_value_alerts(spark, root, work + "/a")
    assert a.exceptAll(transforms.high_value_alerts(msgs)).count() == 0
    assert a.count() == transforms.high_value_alerts(msgs).count()
    assert all(r.payment_value >= 1000.0 for r in a.collect())
    late = jobs.stream_late_message_audit(spark, root, work + "/l").collect()
    want = 0
    for r in _decoded(spark, root, "orders"):
        ts = [t for t in (r.order_purchase_timestamp, r.order_approved_at, r.order_delivered_carrier_date,
                          r.order_delivered_customer_date) if t is not None]
        if ts and (r.message_timestamp - max(ts)).total_seconds() > 3600:
            want += 1
    assert len(late) == want


def test_dedupe_payments_keeps_one_message_per_key(spark, any_root, work):
    out = jobs.stream_dedupe_payments(spark, any_root, work).collect()
    by_key = defaultdict(list)
    for r in _decoded(spark, any_root, "orderPayments"):
        if r.order_id is not None and r.payment_sequential is not None:
            by_key[(r.order_id, r.payment_sequential)].append(r)
    got = Counter((r.order_id, r.payment_sequential) for r in out)
    assert set(got) == set(by_key) and max(got.values()) == 1
    for r in out:
        assert any((m.partition, m.offset) == (r.partition, r.offset) for m in by_key[(r.order_id, r.payment_sequential)])


def test_state_is_kept_on_disk_and_the_session_unchanged(spark, root, work):
    jobs.stream_dedupe_payments(spark, root, work)
    with open(os.path.join(work, "checkpoint", "offsets", "0")) as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert spark.conf.get(jobs.STATE_STORE, None) is None


def test_hourly_buyers_within_five_percent(spark, root, work):
    exact = defaultdict(set)
    for r in _decoded(spark, root, "orders"):
        if r.order_purchase_timestamp is not None and r.customer_id is not None:
            exact[_hour(r.order_purchase_timestamp)].add(r.customer_id)
    got = {r.window_start: r.approx_customers for r in jobs.stream_approx_hourly_buyers(spark, root, work).collect()}
    assert set(got) == set(exact)
    for h, s in exact.items():
        assert abs(got[h] - len(s)) <= 0.05 * len(s)


def test_status_counts_and_transitions_match_brute_force(spark, any_root, work):
    rows = _decoded(spark, any_root, "orders")
    msgs, orders = Counter(), defaultdict(set)
    for r in rows:
        msgs[r.order_status] += 1
        if r.order_id is not None:
            orders[r.order_status].add(r.order_id)
    got = {r.order_status: (r.n_messages, r.n_orders) for r in jobs.stream_order_status_counts(spark, any_root, work + "/c").collect()}
    assert got == {s: (n, len(orders[s])) for s, n in msgs.items()}
    first = {}
    for r in rows:
        if r.order_id is None or r.order_status is None:
            continue
        k = (r.order_id, r.order_status)
        first[k] = min(first.get(k, _arr(r)), _arr(r))
    seq = defaultdict(list)
    for (o, s), a in first.items():
        seq[o].append((a, s))
    want = Counter()
    for o, lst in seq.items():
        lst.sort()
        for (_, x), (_, y) in zip(lst, lst[1:]):
            want[(x, y)] += 1
    got_t = {(r.from_status, r.to_status): r.n_orders for r in jobs.stream_order_status_transitions(spark, any_root, work + "/t").collect()}
    assert got_t == dict(want)


def test_upserts_equal_merge_into_empty_table(spark, any_root, work):
    out = jobs.stream_order_upserts(spark, any_root, work)
    empty = read_table(spark, any_root, "shop_orders").limit(0)
    want = topics.merge_order_updates(empty, topics.decode_topic(read_table(spark, any_root, "topic_messages"), "orders"))
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_category_and_customer_hourly_match_brute_force(spark, any_root, work):
    items, purchase, buyer = _items_and_orders(spark, any_root)
    cats = {r.product_id: r.product_category_name for r in read_table(spark, any_root, "products").collect()}
    sales, sliding, value = defaultdict(list), defaultdict(list), defaultdict(list)
    for (o, _), it in items.items():
        t = purchase.get(o)
        if t is None:
            continue
        c = cats.get(it.product_id)
        if c is not None and c != "NULL" and it.product_id in cats:
            sales[(c, _hour(t))].append(it.price)
            base = t.replace(second=0, microsecond=0, minute=(t.minute // 15) * 15)
            import datetime as dt

            for k in range(4):
                sliding[(c, base - dt.timedelta(minutes=15 * k))].append(it.price)
        if o in buyer:
            v = None if it.price is None or it.freight_value is None else it.price + it.freight_value
            value[(buyer[o], _hour(t))].append(v)

    def total(vals):
        vals = [v for v in vals if v is not None]
        return _r2(math.fsum(vals)) if vals else None

    got = {(r[0], r[1]): r[3] for r in jobs.stream_category_hourly_sales(spark, any_root, work + "/c").collect()}
    assert got == {k: total(v) for k, v in sales.items()}
    got_s = {(r[0], r[1]): r[3] for r in jobs.stream_sliding_category_sales(spark, any_root, work + "/s").collect()}
    assert got_s == {k: total(v) for k, v in sliding.items()}
    got_v = {(r[0], r[1]): r[3] for r in jobs.stream_customer_hourly_value(spark, any_root, work + "/v").collect()}
    assert got_v == {k: total(v) for k, v in value.items()}


def test_stream_rapid_repeats_match_brute_force(spark, any_root, work):
    _, purchase, buyer = _items_and_orders(spark, any_root)
    person = {r.customer_id: r.customer_unique_id for r in read_table(spark, any_root, "customers").collect()}
    per = defaultdict(list)
    for o, t in purchase.items():
        c = buyer.get(o)
        if c in person:
            per[person[c]].append((t, o))
    want = {}
    for p, lst in per.items():
        lst.sort()
        for (t0, o0), (t1, o1) in zip(lst, lst[1:]):
            if (t1 - t0).total_seconds() <= 3600:
                want[o1] = (p, o0, (t1 - t0).total_seconds())
    got = {r.order_id: (r.customer_unique_id, r.previous_order_id, r.gap_seconds)
           for r in jobs.stream_rapid_repeat_purchases(spark, any_root, work).collect()}
    assert got == want


def test_watermarked_hourly_sales_on_made_up_messages(spark, work):
    import datetime as dt
    import json

    from bazaar.schemas import MESSAGES, PRODUCTS

    t0 = dt.datetime(2023, 5, 1, 10, 15)

    def msg(topic, off, ts, body):
        return (None, json.dumps(body).encode(), topic, 0, off, ts, 0)

    def order(oid, minutes):
        t = t0 + dt.timedelta(minutes=minutes)
        return {"order_id": oid, "customer_id": "c", "order_status": "created",
                "order_purchase_timestamp": t.strftime("%Y-%m-%dT%H:%M:%S.000Z")}

    def item(oid, n, price):
        return {"order_id": oid, "order_item_id": n, "product_id": "p", "seller_id": "s", "price": price, "freight_value": 1.0}

    # Made-up topic: two orders in the 10:00 hour, one republished, one item
    # republished, a third order at 11:30, and a far later order and item that
    # move both watermarks, less the join's two-day range, past those hours.
    rows = [
        msg("orders", 0, t0, order("a", 0)),
        msg("orders", 1, t0, order("a", 0)),
        msg("orders", 2, t0, order("b", 30)),
        msg("orders", 3, t0, order("c", 75)),
        msg("orderItems", 0, t0 + dt.timedelta(minutes=1), item("a", 1, 10.0)),
        msg("orderItems", 1, t0 + dt.timedelta(minutes=1), item("a", 1, 10.0)),
        msg("orderItems", 2, t0 + dt.timedelta(minutes=31), item("b", 1, 2.5)),
        msg("orderItems", 3, t0 + dt.timedelta(minutes=80), item("c", 1, 4.0)),
        msg("orders", 4, t0, order("z", 4320)),
        msg("orderItems", 4, t0 + dt.timedelta(minutes=4321), item("z", 1, 1.0)),
    ]
    src = tempfile.mkdtemp(prefix="bazaar-src-")
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{src}/topic_messages.parquet")
    spark.createDataFrame([("p", "toys") + (None,) * 7], PRODUCTS).write.parquet(f"{src}/products.parquet")
    out = sorted((r.window_start.hour, r.Total_Selling_Value) for r in jobs.stream_hourly_sales(spark, src, work).collect())
    assert out == [(10, 12.5), (11, 4.0)]
    shutil.rmtree(src)


def test_a_late_order_is_dropped_by_the_watermark_but_counted_by_the_merge(spark, work):
    import datetime as dt
    import json

    from bazaar.schemas import MESSAGES, PRODUCTS

    t0 = dt.datetime(2023, 5, 1, 10, 15)

    def msg(topic, off, ts, body):
        return (None, json.dumps(body).encode(), topic, 0, off, ts, 0)

    def order(oid, minutes):
        t = t0 + dt.timedelta(minutes=minutes)
        return {"order_id": oid, "customer_id": "c", "order_status": "created",
                "order_purchase_timestamp": t.strftime("%Y-%m-%dT%H:%M:%S.000Z")}

    def item(oid, price):
        return {"order_id": oid, "order_item_id": 1, "product_id": "p", "seller_id": "s", "price": price, "freight_value": 1.0}

    # Made-up topic: an order at 10:15 and one three days later, which closes the 10:00 hour.
    first = [
        msg("orders", 0, t0, order("a", 0)),
        msg("orderItems", 0, t0 + dt.timedelta(minutes=1), item("a", 10.0)),
        msg("orders", 1, t0, order("z", 4320)),
        msg("orderItems", 1, t0 + dt.timedelta(minutes=4321), item("z", 1.0)),
    ]
    # Then a late order for the 10:00 hour arrives, far behind the watermark.
    late = [
        msg("orders", 2, t0 + dt.timedelta(days=3), order("late", 20)),
        msg("orderItems", 2, t0 + dt.timedelta(minutes=21), item("late", 5.0)),
    ]
    import pyarrow as pa

    def arrow(rows):
        cols = list(zip(*rows))
        types = [pa.binary(), pa.binary(), pa.string(), pa.int32(), pa.int64(), pa.timestamp("us", tz="UTC"), pa.int32()]
        return pa.table({f.name: pa.array(c, t) for f, c, t in zip(MESSAGES.fields, cols, types)})

    src = tempfile.mkdtemp(prefix="bazaar-src-")
    spark.createDataFrame([("p", "toys") + (None,) * 7], PRODUCTS).write.parquet(f"{src}/products.parquet")
    os.makedirs(f"{src}/topic_messages.parquet")
    pq.write_table(arrow(first), f"{src}/topic_messages.parquet/a.parquet")
    bounded = jobs.stream_hourly_sales(spark, src, work + "/w")
    merged = jobs.stream_category_hourly_sales(spark, src, work + "/m")
    assert [(r.window_start.hour, r.Total_Selling_Value) for r in bounded.collect()] == [(10, 10.0)]
    pq.write_table(arrow(late), f"{src}/topic_messages.parquet/b.parquet")

    def hour_ten(df):
        return sorted(r.Total_Selling_Value for r in df.collect() if r.window_start == dt.datetime(2023, 5, 1, 10))

    # The file source reads new files under the folder; both jobs restart from their checkpoints.
    assert hour_ten(jobs.stream_hourly_sales(spark, src, work + "/w")) == [10.0]
    assert hour_ten(jobs.stream_category_hourly_sales(spark, src, work + "/m")) == [15.0]
    # A result read before the late files landed is a snapshot of what had landed then.
    assert hour_ten(merged) == [10.0]
    shutil.rmtree(src)


def test_seller_hourly_items_match_brute_force(spark, any_root, work):
    items, purchase, _ = _items_and_orders(spark, any_root)
    want = defaultdict(list)
    for (o, _), it in items.items():
        t = purchase.get(o)
        if t is not None and it.seller_id is not None:
            want[(it.seller_id, _hour(t))].append(it.price)
    got = {(r.seller_id, r.window_start): (r.n_items, r.total_price)
           for r in jobs.stream_seller_hourly_items(spark, any_root, work).collect()}
    expected = {}
    for k, prices in want.items():
        vals = [p for p in prices if p is not None]
        expected[k] = (len(prices), _r2(math.fsum(vals)) if vals else None)
    assert got == expected
