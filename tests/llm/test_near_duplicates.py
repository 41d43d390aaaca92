"""Groups of near-duplicates against comparing all pairs; components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from bazaar.llm.components import connected_components
from bazaar.llm.near_duplicates import Similarity, document_groups, find_components, keep_one_of_each_group
from tests.llm.rows import BLANK_WORD, FOLD, ODD_TEXTS, prose

SCHEMA = "doc_id long, text string, best string"


def roots(nodes: list, links: list[tuple]) -> dict:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def shingles(text: str | None, width: int) -> frozenset:
    words = BLANK_WORD.findall((text or "").translate(FOLD))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [f"new{rng.random()}"], [words[at], "more"]])
    return " ".join(words)


def corpus(seed: int) -> list[tuple]:
    """Families of copies with few to many changes, some of them copies of copies, and odd texts."""
    rng = random.Random(seed)
    texts = [t for t in ODD_TEXTS if len(t or "") < 9999] * 2
    for size in (1, 2, 5, 120):
        for _ in range(12 if size < 99 else 2):
            family = [prose(rng, rng.randrange(40, 250), vocabulary=5000)]
            for _ in range(size - 1):
                family.append(edited(rng, rng.choice(family[:3]), rng.randrange(0, 14)))
            texts += family
    rng.shuffle(texts)
    return [(i, t, None) for i, t in enumerate(texts)]


@pytest.mark.parametrize("how", [Similarity(), Similarity(width=5, percent=80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, how):
    rows = corpus(how.percent)
    sets = {i: shingles(t, how.width) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= how.percent * len(sets[a] | sets[b])]
    want = roots(list(sets), links)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = find_components(docs, how).collect()
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.best.doc_id for r in got} == want
    kept = keep_one_of_each_group(docs, how)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_repeated_rows_and_missing_ids(spark):
    text, other = prose(random.Random(1), 80), prose(random.Random(2), 80)
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (None, other, "c"), (None, other, "c"), (7, None, "d")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.best.doc_id or 0) for r in find_components(docs).collect()) == [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (7, 7)]
    assert sorted(r.best for r in keep_one_of_each_group(docs).collect()) == ["a", "c", "d"]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_components_equal_union_find(spark):
    rng = random.Random(4)
    path = [(i, i + 1) for i in range(1000, 1130)]
    links = path + [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(500, 500 + i) for i in range(1, 90)]
    want = roots(sorted({x for link in links for x in link}), links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {n: c for n, c in want.items() if any(n in x and x[0] != x[1] for x in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_query_columns(spark, data_dir):
    out = document_groups(spark, f"{data_dir}/sf0.001")
    assert dict(out.dtypes) == {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint", "kept": "boolean"}
    assert 0 < out.where("not kept").count() < out.count()
