"""Runs and collapsed texts against a search of every period at every word."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from bazaar.llm.periodic_runs import RunSize, find_runs, run_digests
from tests.llm.rows import BLANK_WORD, ODD_TEXTS, prose


def expected(text: str | None, least: int = 24, repeats: int = 3) -> tuple[list[tuple[int, int, int]], str]:
    words = BLANK_WORD.findall(text or "")
    runs: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, repeats * q):
                runs.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = j + 1
    found = sorted((start, length, q) for (start, length), q in runs.items())
    dropped = {i for start, length, q in found for i in range(start + q, start + length)}
    return found, " ".join(w for i, w in enumerate(words) if i not in dropped)


def looping(rng: random.Random) -> str:
    """Made-up text of loops within loops, with prose between."""
    out: list[str] = []
    for _ in range(rng.randrange(1, 5)):
        out += prose(rng, rng.randrange(0, 30), vocabulary=rng.choice([2, 5, 300])).split()
        unit = [f"u{rng.randrange(3)}" for _ in range(rng.randrange(1, 14))] * rng.randrange(1, 9)
        unit += [rng.choice(["u0", "x"])] * rng.randrange(0, 3)
        out += (unit * rng.randrange(1, 7))[: rng.randrange(1, 400)]
    return rng.choice([" ", "\n", " \t "]).join(out)


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(11)
    texts = ODD_TEXTS + [looping(rng) for _ in range(300)] + ["la " * 5000, "a b c " * 8, "a b c " * 7 + "a b"]
    rows = [(i, t) for i, t in enumerate(texts)] * 2
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for row in got:
        runs, collapsed = expected(row.text) if len(row.text or "") < 12_000 else ([(0, 5000, 1)], "la") if row.text[0] == "l" else ([], row.text)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == collapsed


def test_a_very_long_loop_is_found_in_one_text(spark):
    unit = [f"w{i}" for i in range(70_000)]
    text = " ".join(["start", *unit * 4, "end"])
    row = find_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 280_000, 70_000)]
    assert row.collapsed == " ".join(["start", *unit, "end"])


def test_other_sizes_of_runs(spark):
    rows = [("a b " * 5 + "c " * 6,)]
    out = find_runs(spark.createDataFrame(rows, "text string"), RunSize(words=6, repeats=5)).first()
    assert [tuple(r) for r in out.runs] == expected(rows[0][0], 6, 5)[0] == [(0, 10, 2), (10, 6, 1)]
    with pytest.raises(ValueError):
        RunSize(repeats=2)


def test_digests_report_the_most_repeated_run(spark):
    text = "x y " * 12 + "middle " + "a b c d e f " * 12
    rows = [(1, text, "mine"), (2, None, "mine"), (3, "plain words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in run_digests(docs).collect()}
    assert got[1][1:6] == (2, 0, 24, 2, 12000)
    assert got[1].runs_sha256 == sha256(b"0,24,2\n25,72,6\n").hexdigest()
    assert got[1].collapsed_sha256 == sha256(b"x y middle a b c d e f").hexdigest()
    assert got[2][1:] == (0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
    assert got[3].collapsed_sha256 == sha256(b"plain words").hexdigest()
    assert run_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["a b c a b c a b c", "a", " "])
def test_a_short_text_alone_has_no_runs(spark, text):
    row = find_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.runs, row.collapsed) == ([], text.strip())
