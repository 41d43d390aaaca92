"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm.hard_negatives import Mining, coordinate_ranges, mine_hard_negatives

SCHEMA = "vec_id long, label string, vector array<double>, rank string"


def made_up_rows(rng: random.Random, n: int, width: int = 12) -> list[tuple]:
    """Vectors around a few centres, of several lengths, some equal, with odd rows at the end."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        length = rng.choice([0.2, 1.0, 1.0, 3.0])
        spread = rng.choice([0.0, 0.05, 0.4])
        vector = [length * (x + rng.gauss(0, spread)) for x in rng.choice(centres)]
        rows.append((i, rng.choice("abc"), vector, "mine"))
    rows += [(n, None, [1.0] * width, None), (n + 1, "a", None, None), (None, "a", [1.0] * width, None)]
    rows += [(n + 2, "a", [math.nan] * width, None), (n + 3, "b", [math.inf] * width, None), (n + 4, "b", [None] * width, None)]
    return rows + [(n + 5, "c", [0.0] * width, None), (n + 10, "a", [2.0], None), (n + 20, "b", [], None)]


def expected(rows: list[tuple], every: int, how: Mining) -> list[tuple]:
    good = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = {r[0]: [math.floor(how.scale * x) for x in r[2]] for r in good}
    out = []
    for anchor, label, *_ in (r for r in good if r[0] % every == 0):
        scores = sorted((-sum(x * y for x, y in zip(whole[anchor], whole[i])), i, own == label) for i, own, *_ in good if i != anchor)
        for positive, partner, _ in [s for s in scores if s[2]][: how.positives]:
            hard = [s for s in scores if not s[2] and how.least_percent * -positive <= -100 * s[0] <= how.most_percent * -positive]
            out += [(anchor, partner, k, i, -positive, -s) for k, (s, i, _) in enumerate(hard[: how.negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("how", [Mining(), Mining(positives=2, negatives=3, least_percent=95, focus=2, block=20)])
def test_results_equal_a_comparison_of_all_pairs(spark, how):
    rows = made_up_rows(random.Random(how.positives), 1500)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, how)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10, how)


def test_ranges_hold_every_direction_within_the_angle():
    rng = np.random.default_rng(5)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (rng.normal(size=(4000, 3)), rng.normal(size=(4000, 3))))
    low, high = coordinate_ranges(a, (a * b).sum(axis=1))
    assert ((low <= b) & (b <= high)).all()


def test_repeated_rows_take_ranks_and_empty_tables_give_none(spark):
    rows = [(0, "a", [1.0], "")] * 2 + [(1, "a", [1.0], "")] * 2 + [(3, "b", [1.0], "")] * 2
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(frame, F.col("vec_id") == 0).collect()
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in got) == [(1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3)]
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame.where("label = 'b'"), F.lit(True)).count() == 0
