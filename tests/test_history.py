"""Versions of entities and joins as of a time, against plain replays of the messages."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from bazaar.operators import history
from bazaar.plans import history_jobs
from bazaar.schemas import ENTITY_KEYS, ENTITY_SCHEMAS, ENTITY_TOPICS
from bazaar.sources.files import read_table
from bazaar.sources.topics import decode_topic


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def replay(spark, root: str, entity: str) -> dict[str, list[tuple]]:
    """Per key its versions as (valid_from, row, changed columns), in order."""
    (key,), names = ENTITY_KEYS[entity], ENTITY_SCHEMAS[entity].names
    counted = defaultdict(dict)
    rows = decode_topic(read_table(spark, root, "dimension_messages"), ENTITY_TOPICS[entity]).collect()
    for row in sorted(rows, key=lambda r: (r.message_timestamp, r.partition, r.offset)):
        if row[key] is not None:
            counted[row[key]][row.message_timestamp] = {c: row[c] for c in names}
    found = {}
    for entity_id, by_time in counted.items():
        found[entity_id] = kept = []
        before = None
        for time, row in sorted(by_time.items()):
            changed = sorted(c for c in names if before and row[c] != before[c])
            if before is None or changed:
                kept.append((time, row, changed))
            before = row
    return found


def test_versions_equal_a_plain_replay(spark, root):
    got = history_jobs.dimension_history(spark, root)
    want = set()
    for entity in history_jobs.DIMENSIONS:
        for entity_id, found in replay(spark, root, entity).items():
            ends = [v[0] for v in found[1:]] + [None]
            want |= {
                (ENTITY_TOPICS[entity], entity_id, i, start, end, tuple(changed))
                for i, ((start, _, changed), end) in enumerate(zip(found, ends), 1)
            }
    rows = got.collect()
    assert len(rows) == len(want)
    assert {(*r[:5], tuple(r.changed_columns)) for r in rows} == want
    assert max(r.version for r in rows) > 1


def test_written_history_holds_whole_rows(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    history_jobs.dimension_history(spark, root, str(tmp_path))
    sellers = spark.read.parquet(f"{tmp_path}/sellers_history").collect()
    want = replay(spark, root, "sellers")
    assert len(sellers) == sum(map(len, want.values()))
    assert all(want[r.seller_id][r.version - 1][1] == {c: r[c] for c in ENTITY_SCHEMAS["sellers"].names} for r in sellers)


def test_items_keep_the_places_of_their_purchase(spark, root):
    messages = read_table(spark, root, "topic_messages")
    current = {}
    for entity in ("shop_orders", "order_items"):
        current[entity] = {}
        rows = decode_topic(messages, ENTITY_TOPICS[entity]).collect()
        for row in sorted(rows, key=lambda r: (r.message_timestamp, r.partition, r.offset)):
            key = tuple(row[k] for k in ENTITY_KEYS[entity])
            if None not in key:
                current[entity][key] = row
    buyers, sellers = replay(spark, root, "customers"), replay(spark, root, "sellers")

    def valid(found: list[tuple], time) -> dict:
        before = [row for start, row, _ in found if time is not None and start <= time]
        return before[-1] if before else found[0][1]

    want = []
    for (order_id, number), item in current["order_items"].items():
        order = current["shop_orders"].get((order_id,))
        if order and order.customer_id in buyers and item.seller_id in sellers:
            time = order.order_purchase_timestamp
            buyer, seller = valid(buyers[order.customer_id], time), valid(sellers[item.seller_id], time)
            want.append((
                order_id, number, item.product_id, item.price, time, order.customer_id, buyer["customer_city"],
                buyer["customer_state"], item.seller_id, seller["seller_city"], seller["seller_state"],
            ))
    got = history_jobs.items_as_of_purchase(spark, root).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert want


def test_join_at_the_edges_of_versions_and_spans(spark):
    start = dt.datetime(1970, 1, 1)
    days = [0, 1, 30, 31, 90, 400]  # 0, 30 and 90 begin a span of 30 days
    rows = [("k", start + dt.timedelta(days=d), 0, i, f"v{d}") for i, d in enumerate(days)]
    found = history.versions(
        spark.createDataFrame(rows, "id string, message_timestamp timestamp, partition int, offset long, place string"), "id"
    )
    times = [None, *[start + dt.timedelta(days=d, microseconds=u) for d in range(-40, 500, 10) for u in (-1, 0, 1)]]
    events = spark.createDataFrame([("k", t) for t in times] + [("other", start), (None, start)], "id string, at timestamp")
    got = history.join_valid(events, found, "id", "at", ["place"]).collect()
    assert len(got) == len(times)
    for row in got:
        past = [d for d in days if row.at is not None and start + dt.timedelta(days=d) <= row.at]
        assert row.place == f"v{past[-1] if past else 0}"
