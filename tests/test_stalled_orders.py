"""Alerts on stalled orders against a plain Python version, and across restarts."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest

from bazaar.schemas import LIVE_STATUSES
from bazaar.sources.files import read_table
from bazaar.sources.topics import decode_topic
from bazaar.streaming import stalled
from bazaar.streaming.jobs import latest_epoch, message_stream


def expected(messages, limit):
    first, now = defaultdict(dict), None
    for r in decode_topic(messages, "orders").collect():
        now = max(now or r.message_timestamp, r.message_timestamp)
        if r.order_id is not None and r.order_status is not None:
            at = (r.message_timestamp, r.partition, r.offset)
            first[r.order_id][r.order_status] = min(at, first[r.order_id].get(r.order_status, at))
    found = set()
    for order, statuses in first.items():
        steps = sorted((at, status) for status, at in statuses.items())
        for (at, status), after in zip(steps, [*steps[1:], None]):
            until = after and after[0][0]
            end = until or (now if status in LIVE_STATUSES and status != "delivered" else at[0])
            if end - at[0] > limit:
                found.add((order, status, at[0], until))
    return found


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_alerts_match_a_plain_version(spark, data_dir, part):
    root = os.path.join(data_dir, part)
    rows = [tuple(r) for r in stalled.stream_stalled_orders(spark, root).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(read_table(spark, root, "topic_messages"), stalled.LIMIT)


def test_alerts_open_and_close_across_restarts(spark, data_dir):
    messages = read_table(spark, os.path.join(data_dir, "sf0.01"), "topic_messages")
    middle = messages.selectExpr("percentile_approx(unix_micros(timestamp), 0.5) m").first().m
    landed, work = tempfile.mkdtemp(prefix="bazaar-landed-"), tempfile.mkdtemp(prefix="bazaar-stalled-")
    limit, seen = timedelta(days=5), []
    for part in (f"unix_micros(timestamp) < {middle}", f"unix_micros(timestamp) >= {middle}", "offset % 7 = 0"):
        messages.where(part).coalesce(1).write.mode("append").parquet(landed)
        stalled.run_stalled_orders(message_stream(spark, landed, max_files_per_trigger=1), work, limit).awaitTermination()
        seen.append({tuple(r) for r in latest_epoch(spark, f"{work}/alerts").collect()})
    assert seen[0] == expected(messages.where(f"unix_micros(timestamp) < {middle}"), limit)
    assert seen[1] == seen[2] == expected(messages, limit)
    assert any(until is None for *_, until in seen[0] - seen[1])
