"""Benchmark matches against a search for every window in every text."""

from __future__ import annotations

import hashlib
import random

import pytest

from bazaar.llm import decontamination
from bazaar.llm.decontamination import SuffixAutomaton, decontaminate, find_benchmark_passages, is_contaminated, n_hit
from tests.llm.rows import ALNUM_WORD, FOLD, ODD_TEXTS, prose

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(text: str | None) -> list[str]:
    return ALNUM_WORD.findall((text or "").translate(FOLD))


def expected(text: str | None, items: list[tuple], window: int) -> tuple[int, int, str]:
    doc, hit, ids = words(text), set(), set()
    for item, content in items:
        w = words(content)
        size = min(window, len(w))
        for i in range(len(w) - size + 1) if w else ():
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == w[i : i + size]:
                    hit |= set(range(j, j + size))
                    ids.add("" if item is None else str(item))
    return len(doc), len(hit), ",".join(sorted(ids))


def made_up(rng: random.Random, vocabulary: int) -> tuple[list[tuple], list[tuple]]:
    items = [(i % 12, prose(rng, rng.randrange(0, 60), vocabulary)) for i in range(14)] + [(None, "Short one."), (99, None)]
    docs = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    for i in range(30):
        parts = [prose(rng, 30, vocabulary)]
        for _ in range(rng.randrange(3)):
            w = (rng.choice(items)[1] or "").split(" ")
            a = rng.randrange(len(w))
            parts += [" ".join(w[a : a + rng.randrange(5, 40)]).upper(), prose(rng, 10, vocabulary)]
        docs.append((i, " ".join(parts)))
    return docs + docs[:3], items


@pytest.mark.parametrize(("vocabulary", "block_words"), [(500, None), (4, None), (500, 300)])
def test_hits_equal_a_search_for_every_window(spark, monkeypatch, vocabulary, block_words):
    if block_words:  # several blocks, and items cut into pieces
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        monkeypatch.setattr(decontamination, "PIECE_WORDS", 20)
    docs, items = made_up(random.Random(vocabulary), vocabulary)
    found = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window=7)
    got = found.select("text", "found.n_words", n_hit().alias("n_hit"), "found.items").collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row.n_words, row.n_hit, ",".join(row["items"])) == expected(row.text, items, 7)


def test_automaton_matches_the_longest_runs():
    automaton = SuffixAutomaton(3)
    for part in ([1, 2, 3, 4], [2, 3, 5], [1, 2, 3]):
        automaton.add(part)
    for name, part in (("a", [1, 2, 3, 4]), ("b", [2, 3, 5]), ("c", [1, 2, 3])):
        automaton.mark(name, part)
    found: set[str] = set()
    assert automaton.match([9, 1, 2, 3, 5, 9], found) == [(1, 4), (2, 5)]
    assert found == {"a", "b", "c"}


def test_contaminated_documents_go_and_stray_passages_are_cut(spark):
    item = " ".join(f"q{i}" for i in range(20))
    clean = prose(random.Random(1), 600)
    docs = [(1, clean, "x"), (2, f"{clean} Before. {item}! After.", "x"), (3, f"few words {item}", "x"), (4, None, None)]
    table = spark.createDataFrame(docs, DOCS + ", found string")
    out = decontaminate(table, spark.createDataFrame([(1, item)], ITEMS))
    assert out.columns == table.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: clean, 2: f"{clean} Before. ! After.", 4: None}
    nothing = spark.createDataFrame([], ITEMS)
    assert decontaminate(table, nothing).count() == 4
    assert decontaminate(table.limit(0), nothing).count() == 0
    hits = find_benchmark_passages(table, nothing).where(is_contaminated())
    assert hits.count() == 0


def test_item_digest_is_the_hash_of_joined_ids(spark, data_dir):
    row = decontamination.document_contamination(spark, f"{data_dir}/sf0.001").where("n_items = 0").first()
    assert row.items_sha256 == hashlib.sha256(b"").hexdigest()


def test_repeated_items_are_held_once(spark, monkeypatch):
    held = []
    build = decontamination.build_block
    monkeypatch.setattr(decontamination, "build_block", lambda rows, window: held.append(len(rows)) or build(rows, window))
    item = " ".join(f"w{i}" for i in range(40))
    benchmark = spark.createDataFrame([("q", item)] * 500, "item_id string, text string")
    docs = spark.createDataFrame([(1, f"before {item} after")], "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).first()["found"]
    assert held == [1] and found["items"] == ["q"]
