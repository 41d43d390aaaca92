"""Topic decoding, quarantine, positions, merge and landing CSV, against brute force and SQL."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from bazaar.plans import topic_jobs as J
from bazaar.schemas import FACT_TOPIC_SCHEMAS, ORDERS
from bazaar.sources import landing, topics
from bazaar.sources.files import read_table
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _obj(value: bytes):
    try:
        o = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return o if isinstance(o, dict) else None


def _ts(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _fits(v, typ: str):
    if v is None:
        return True, None
    if typ == "string":
        return isinstance(v, str), v if isinstance(v, str) else None
    if typ == "int":
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        return ok, v if ok else None
    if typ == "double":
        ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        return ok, float(v) if ok else None
    t = _ts(v)
    return t is not None, t


def _type(f) -> str:
    return {"StringType()": "string", "IntegerType()": "int", "DoubleType()": "double"}.get(str(f.dataType), "ts")


def test_decode_matches_brute_force(spark, root):
    msgs = duck(root).execute(
        "SELECT partition, \"offset\", value FROM topic_messages WHERE topic = 'orders'"
    ).fetchall()
    want = {}
    for p, o, v in msgs:
        obj = _obj(bytes(v))
        row = []
        for f in ORDERS.fields:
            row.append(None if obj is None else _fits(obj.get(f.name), _type(f))[1])
        want[(p, o)] = row
    got = {(r["partition"], r["offset"]): list(r)[3:] for r in J.decode_topic_messages(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, row in want.items():
        for f, g, w in zip(ORDERS.fields, got[k], row):
            assert g == w, (k, f.name, g, w)


def test_quarantine_matches_brute_force(spark, root):
    rows = duck(root).execute("SELECT topic, partition, \"offset\", value FROM topic_messages").fetchall()
    want = {}
    for t, p, o, v in rows:
        if t not in FACT_TOPIC_SCHEMAS:
            continue
        obj = _obj(bytes(v))
        if obj is None:
            want[(t, p, o)] = "malformed"
        elif not isinstance(obj.get("order_id"), str):
            want[(t, p, o)] = "missing_key"
        elif any(not _fits(obj.get(f.name), _type(f))[0] for f in FACT_TOPIC_SCHEMAS[t].fields):
            want[(t, p, o)] = "bad_type"
    got = {(r[0], r[1], r[2]): r[3] for r in J.quarantine_bad_messages(spark, root).collect()}
    assert got == want


# Made up for the test: values that a lenient parser would accept.
STRICT_CASES = [
    ('{"order_id": "a", "order_status": "x"}', "a", None),
    ('\n {"order_id": "a"} \n', "a", None),
    ('{"order_id": 123}', None, "missing_key"),
    ('{"order_id": "a", "order_status": 5}', "a", "bad_type"),
    ('{"order_id": "a", "order_status": {"b": 1}}', "a", "bad_type"),
    ('{"order_id": "a", "order_purchase_timestamp": 1700000000}', "a", "bad_type"),
    ('{"order_id": "a", "order_purchase_timestamp": "T10:00"}', "a", "bad_type"),
    ('{"order_id": "a", "order_purchase_timestamp": "2024-02-30 10:00:00"}', "a", "bad_type"),
    ('{"order_id": "a", "order_purchase_timestamp": null}', "a", None),
    ('{"order_id": "a"} trailing', None, "malformed"),
    ('{"order_id": "a"}, {"order_id": "b"}', None, "malformed"),
    ('{"order_id": "a", "order_id": "b"}', None, "malformed"),
    ('["order_id"]', None, "malformed"),
    ("null", None, "malformed"),
    ("", None, "malformed"),
]


def test_values_that_do_not_fit_are_neither_decoded_nor_passed(spark):
    rows = [("orders", 0, i, bytearray(v.encode())) for i, (v, _, _) in enumerate(STRICT_CASES)]
    rows.append(("orders", 0, len(rows), None))
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    msgs = msgs.withColumn("timestamp", F.current_timestamp())
    decoded = {r["offset"]: r for r in topics.decode_topic(msgs, "orders").collect()}
    reasons = {r["offset"]: r["reason"] for r in topics.bad_message_reasons(msgs, "orders").collect()}
    for i, (value, order_id, reason) in enumerate([*STRICT_CASES, (None, None, "malformed")]):
        assert (decoded[i]["order_id"], reasons.get(i)) == (order_id, reason), value
        if reason == "bad_type":
            assert [v for v in list(decoded[i])[3:] if v is not None] == ["a"], value


def test_numbers_are_taken_by_their_json_type_and_times_in_utc(spark):
    values = ['{"order_id":"a","price":"NaN","order_item_id":1.5}', '{"order_id":"a","price":3,"order_item_id":2}',
              '{"order_id":"a","price":2.5,"order_item_id":3000000000,"shipping_limit_date":"2024-01-01 10:00:00.5+02:00"}']
    rows = [("orderItems", 0, i, bytearray(v.encode())) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = topics.json_decode(msgs, FACT_TOPIC_SCHEMAS["orderItems"], keep=["offset"]).orderBy("offset").collect()
    assert [(r["price"], r["order_item_id"]) for r in got] == [(None, None), (3.0, 2), (2.5, None)]
    assert got[2]["shipping_limit_date"] == dt.datetime.fromtimestamp(1704096000.5)


def test_offsets_and_republished_match_sql(spark, root):
    con = duck(root)
    assert_same(J.topic_partition_offsets(spark, root), con, topics.TOPIC_PARTITION_OFFSETS_SQL)
    assert_same(J.republished_message_audit(spark, root), con, topics.REPUBLISHED_MESSAGE_AUDIT_SQL)


def test_resume_reads_every_message_once(spark, root):
    msgs = read_table(spark, root, "topic_messages")
    fact = msgs.filter(F.col("topic").isin(list(FACT_TOPIC_SCHEMAS)))
    cut = fact.groupBy("topic", "partition").agg(F.percentile_approx("offset", 0.5).alias("cut"))
    early = fact.join(cut, ["topic", "partition"]).filter(F.col("offset") <= F.col("cut")).drop("cut")
    none = topics.commits_frame(spark, None)
    first = topics.resume_topic_read(early, none)
    commits = topics.next_commits(first, none)
    second = topics.resume_topic_read(msgs, commits)
    keys = ["topic", "partition", "offset"]
    total = first.select(keys).unionByName(second.select(keys))
    assert total.count() == fact.count()
    assert total.distinct().count() == fact.select(keys).distinct().count()
    assert total.groupBy(keys).count().filter("count > 1").count() == 0


def test_merge_is_idempotent_and_keeps_one_row_per_order(spark, root):
    orders = read_table(spark, root, "shop_orders")
    decoded = topics.decode_topic(read_table(spark, root, "topic_messages"), "orders")
    once = topics.merge_order_updates(orders, decoded)
    twice = topics.merge_order_updates(once, decoded)
    assert once.count() == once.select("order_id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    latest = decoded.filter(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    kept = orders.join(decoded.select("order_id"), "order_id", "left_anti").count()
    assert once.count() == latest + kept


def test_landing_matches_sql(spark, root):
    con = duck(root)
    assert_same(J.csv_line_audit(spark, root), con, landing.CSV_LINE_AUDIT_SQL)
    assert_same(J.landing_csv_to_tables(spark, root), con, landing.LANDING_CUSTOMERS_SQL)


def test_landing_odd_lines(spark):
    # Made-up landing lines covering each dirt the files may carry.
    lines = [
        ("landing/customers/a.csv", 1, '﻿"customer_id","customer_unique_id","customer_zip_code_prefix","customer_city","customer_state"'),
        ("landing/customers/a.csv", 2, '"c1","u1","01037","são paulo","SP"\r'),
        ("landing/customers/a.csv", 3, ""),
        ("landing/customers/a.csv", 4, '"c2","u2","","NULL","n/a"'),
        ("landing/customers/a.csv", 5, '"c3","u3","123","x"'),
        ("landing/customers/a.csv", 6, '"customer_id","customer_unique_id","customer_zip_code_prefix","customer_city","customer_state"'),
        ("landing/customers/a.csv", 7, '"c4","u4","12a","say ""hi""","RJ"'),
        ("landing/sellers/b.csv", 1, '"seller_id","seller_zip_code_prefix","seller_city","seller_state"'),
        ("landing/sellers/b.csv", 2, '"s1","04","rio","rj"'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_number bigint, line string")
    out = landing.landing_csv_to_tables(df)
    cust = {r.line_number: tuple(r)[2:] for r in out["customers"].collect()}
    assert cust == {
        2: ("c1", "u1", 1037, "são paulo", "SP"),
        4: ("c2", "u2", None, "NULL", "n/a"),
        7: ("c4", "u4", None, 'say "hi"', "RJ"),
    }
    assert [tuple(r)[2:] for r in out["sellers"].collect()] == [("s1", 4, "rio", "rj")]
    assert [r.line_number for r in out["quarantine"].collect()] == [5]
    audit = {r.file_name: tuple(r)[1:] for r in landing.csv_line_audit(df).collect()}
    assert audit == {"landing/customers/a.csv": (7, 2, 1, 1, 3), "landing/sellers/b.csv": (2, 1, 0, 0, 1)}


def test_json_encode_round_trips(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    orders = read_table(spark, root, "shop_orders")
    enc = topics.json_encode(orders, "orders").withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()
    ).withColumn("timestamp", F.current_timestamp())
    back = topics.decode_topic(enc, "orders").drop("partition", "offset", "message_timestamp")
    trunc = orders.select(
        *[
            F.timestamp_micros(F.floor(F.unix_micros(c) / 1000) * 1000).alias(c) if c.startswith("order_") and c not in ("order_id", "order_status") else F.col(c)
            for c in orders.columns
        ]
    )
    assert back.exceptAll(trunc).count() == 0 and trunc.exceptAll(back).count() == 0
    sample = enc.select(F.col("value").cast("string")).first()[0]
    assert "null" not in sample and sample.count(".") >= 1 and "Z" in sample
