"""Targets by hand-made water filling, and what the drawn copies add up to."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bazaar.llm.mixing import choose_copies, document_mix, document_sizes, mix, source_targets
from tests.llm.rows import BLANK_WORD, ODD_TEXTS, prose

SCHEMA = "doc_id long, text string, source string, _key int"


def expected_targets(sizes: dict) -> dict:
    """Share out by weight; cap; share the excess among the others; repeat."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def corpus(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    names = ["a", "b", "ü", "Z", "tiny", None, "é"]
    rows = [(i, prose(rng, min(3000, int(rng.paretovariate(1.1) * 20))), rng.choice(names[:4] * 9 + names), 1) for i in range(n)]
    return rows + [(n + i, t, "a", 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id here", None, 1), rows[0], (n + 50, "", "blank", 1)]


@pytest.mark.parametrize("n", [40, 1500])
def test_words_taken_come_near_the_targets(spark, n):
    docs = spark.createDataFrame(corpus(n, n), SCHEMA)
    sizes = document_sizes(docs)
    out = choose_copies(sizes, source_targets(sizes)).collect()
    assert len(out) == docs.count()
    text = {r.doc_id: r.text for r in docs.collect()}
    size, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in out:
        assert r["size"] == len(BLANK_WORD.findall(text[r.doc_id] or "")) and 0 <= r.copies <= 3
        size[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        largest[r.source] = max(largest[r.source], r["size"])
    want = expected_targets(size)
    for r in out:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == size[r.source]
    for s in size:
        assert abs(taken[s] - want[s]) <= max(largest[s] / 2, 1)
        if n > 1000 and s in ("a", "b", "ü", "Z"):
            assert abs(taken[s] - want[s]) < 0.005 * want[s]


def test_reruns_agree_and_chances_are_fair(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 40 + 1), "ab"[i % 2], 1) for i in range(4000)], SCHEMA)
    sizes = document_sizes(docs)
    runs = [choose_copies(x, source_targets(x)) for x in (sizes, sizes.repartition(7))]
    first, second = ({r.doc_id: r.copies for r in x.collect()} for x in runs)
    assert first == second
    # Source b has twice the weight of a: its documents appear 4/3 times on average, whatever their size.
    for small in (True, False):
        group = [c for i, c in first.items() if i % 2 and (i % 40 < 20) == small]
        assert 1.27 < sum(group) / len(group) < 1.4


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(corpus(2, 60), SCHEMA)
    out = mix(docs)
    assert out.columns == docs.columns
    assert out.exceptAll(docs.unionAll(docs).unionAll(docs)).count() == 0
    assert mix(docs.limit(0)).count() == 0


def test_query_columns(spark, data_dir):
    out = document_mix(spark, f"{data_dir}/sf0.001")
    assert dict(out.dtypes) == {"doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"}
    assert out.where("taken > 3 * size").count() == 0


def test_a_document_under_two_sources_is_two_documents(spark):
    rows = [(i, f"one {i} " * (i % 30 + 1), source, 1) for i in range(500) for source in ("a", "b")]
    rows += [(1000, None, "x", 1), (1000, "x", None, 1)]
    sizes = document_sizes(spark.createDataFrame(rows, SCHEMA))
    assert choose_copies(sizes, source_targets(sizes)).count() == len(rows)
