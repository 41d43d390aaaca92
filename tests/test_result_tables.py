"""The nine result tables kept from six topics: a plain replay of the messages, any arrival order, and stops."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bazaar.plans.pipeline import nine_rules
from bazaar.schemas import ENTITY_KEYS, ENTITY_SCHEMAS, ENTITY_TOPICS, RESULT_TABLES
from bazaar.sources import topics
from bazaar.sources.files import read_table
from bazaar.streaming import result_tables


def expected(spark, root: str) -> dict[str, tuple[int, float | None]]:
    """Row counts and control totals of the rules on the rows that a plain replay of the messages leaves."""
    messages = read_table(spark, root, "topic_messages").unionByName(read_table(spark, root, "dimension_messages"))
    current = []
    for entity, schema in ENTITY_SCHEMAS.items():
        latest = {}
        rows = topics.decode_topic(messages, ENTITY_TOPICS[entity]).collect()
        for row in sorted(rows, key=lambda r: (r.message_timestamp, r.partition, r.offset)):
            key = tuple(row[k] for k in ENTITY_KEYS[entity])
            if None not in key:
                latest[key] = tuple(row[c] for c in schema.names)
        current.append(spark.createDataFrame(list(latest.values()), schema))
    out = {}
    for name, rows in nine_rules(*current).items():
        column = result_tables.CONTROL_COLUMNS[name]
        values = [r[column] for r in rows.collect() if column and r[column] is not None]
        out[name] = (rows.count(), math.fsum(values) if values else None)
    return out


def totals(summary) -> dict[str, tuple[int, float | None]]:
    return {r.table_name: (r.row_count, r.control_total) for r in summary.collect()}


def same(got: dict, want: dict) -> bool:
    return set(got) == set(want) and all(
        got[n][0] == want[n][0] and (got[n][1] is None) == (want[n][1] is None)
        and math.isclose(got[n][1] or 0, want[n][1] or 0, abs_tol=1e-4) for n in want
    )


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_tables_equal_a_plain_replay(spark, data_dir, part):
    root = os.path.join(data_dir, part)
    work = tempfile.mkdtemp(prefix="bazaar-results-")
    got = totals(result_tables.stream_result_tables(spark, root, work))
    assert list(got) == list(RESULT_TABLES)
    assert same(got, expected(spark, root))
    stored = result_tables.read_result_table(spark, f"{work}/versions", "order_pymnts_dedup")
    assert stored.count() == got["order_pymnts_dedup"][0]


def test_late_arrival_and_stops_change_nothing(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    want = expected(spark, root)
    source, work = tempfile.mkdtemp(prefix="bazaar-src-"), tempfile.mkdtemp(prefix="bazaar-results-")
    names = ("topic_messages", "dimension_messages")
    messages = {name: pq.read_table(f"{root}/{name}.parquet") for name in names}

    def land(file: str, pick) -> None:
        for name, rows in messages.items():
            os.makedirs(f"{source}/{name}.parquet", exist_ok=True)
            pq.write_table(rows.filter(pa.array([pick(i) for i in range(len(rows))])), f"{source}/{name}.parquet/{file}")

    land("a.parquet", lambda i: i % 3 == 2)
    result_tables.stream_result_tables(spark, source, work)
    land("b.parquet", lambda i: i % 3 < 2)  # older and newer messages alike
    whole = result_tables.write_sorted
    for allowed in (0, 4, 8):  # writes of result tables before the stop
        left = [allowed]

        def stopping(rows, path, key, left=left):
            left[0] -= 1
            if left[0] < 0:
                raise RuntimeError("stopped")
            whole(rows, path, key)

        monkeypatch.setattr(result_tables, "write_sorted", stopping)
        before = totals(spark.read.parquet(sorted(glob.glob(f"{work}/versions/*/summary"))[-1]))
        with pytest.raises(Exception, match="stopped"):
            result_tables.stream_result_tables(spark, source, work)
        assert len(glob.glob(f"{work}/versions/*/summary")) == 1
        assert result_tables.read_result_table(spark, f"{work}/versions", "filtered_orders").count() == before["filtered_orders"][0]
    monkeypatch.setattr(result_tables, "write_sorted", whole)
    assert same(totals(result_tables.stream_result_tables(spark, source, work)), want)
    batch = spark.read.parquet(f"{source}/*.parquet/b.parquet")
    result_tables.publish_version(batch, f"{work}/versions")  # a batch that is replayed after its version was complete
    last = sorted(glob.glob(f"{work}/versions/*/summary"))[-1]
    assert same(totals(spark.read.parquet(last)), want)
