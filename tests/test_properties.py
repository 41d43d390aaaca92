"""Property tests: the custom operators against brute force on random small inputs."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.operators.ranking import count_below
from bazaar.operators.sequences import previous_within, sessionize
from bazaar.sources.landing import split_cells

START = dt.datetime(2023, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Random orders: a few persons, minute offsets clustered so that gaps sit near the horizon.
orders = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=600)),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows):
    data = [(p, f"o{i:03d}", START + dt.timedelta(minutes=m)) for i, (p, m) in enumerate(rows)]
    return data, spark.createDataFrame(data, "person string, order_id string, t timestamp")


@SETTINGS
@given(rows=orders, horizon=st.sampled_from([30, 60, 90]))
def test_previous_within_matches_brute_force(spark, rows, horizon):
    data, df = _frame(spark, rows)
    want = {}
    for p in {r[0] for r in data}:
        mine = sorted((t, o) for q, o, t in data if q == p)
        for (t0, o0), (t1, o1) in zip(mine, mine[1:]):
            if (t1 - t0).total_seconds() <= horizon * 60:
                want[o1] = o0
    got = {r.order_id: r._prev_tie for r in previous_within(df, "person", "t", "order_id", horizon * 60.0).collect()
           if r._prev_tie is not None}
    assert got == want


@SETTINGS
@given(rows=orders, gap=st.sampled_from([20, 45, 120]))
def test_sessions_match_brute_force(spark, rows, gap):
    data, df = _frame(spark, rows)
    want = {}
    for p in {r[0] for r in data}:
        mine = sorted((t, o) for q, o, t in data if q == p)
        start = None
        for i, (t, o) in enumerate(mine):
            if i == 0 or (t - mine[i - 1][0]).total_seconds() > gap * 60:
                start = t
            want[o] = start
    got = {r.order_id: r.session_start for r in sessionize(df, "person", "t", "order_id", gap * 60.0).collect()}
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=1, max_size=60))
def test_count_below_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.n for r in count_below(df, "v", "n", ranges=4).collect()}
    for i, v in enumerate(values):
        want = None if v is None else sum(1 for w in values if w is not None and w < v)
        assert got[i] == want


# Random cells: text with commas, quotes, blanks and accents, or empty.
cells = st.lists(
    st.one_of(st.just(""), st.text(alphabet='ab ,"éç1', min_size=1, max_size=6)), min_size=1, max_size=6
)


@SETTINGS
@given(rows=st.lists(cells, min_size=1, max_size=8))
def test_split_cells_round_trips_quoted_csv(spark, rows):
    lines = []
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_ALL, lineterminator="").writerow(r)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.c for r in df.select("i", split_cells(F.col("line")).alias("c")).collect()}
    for i, r in enumerate(rows):
        assert got[i] == [c if c != "" else None for c in r]
