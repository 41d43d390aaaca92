"""Quality counts against plain definitions, and what the line rules keep."""

from __future__ import annotations

import random
from collections import Counter

from bazaar.llm.quality_rules import RESULT, Rules, apply_rules, keep_good_documents, line_fails
from tests.llm.rows import BLANK_WORD, ODD_TEXTS, prose

SCHEMA = "doc_id long, text string, source string"


def expected(text: str | None) -> dict:
    text = text or ""
    words = BLANK_WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if BLANK_WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words),
    }


def test_counts_equal_their_definitions(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [prose(rng, rng.randrange(1, 400), vocabulary=rng.choice([3, 30, 3000])) for _ in range(60)]
    rows = [(i % 65, t, None) for i, t in enumerate(texts)] * 2
    got = apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for row in got:
        want = expected(row.text)
        assert {k: row[k] for k in want} == want
        assert not (row.base_failed and row.kept)


def test_failing_lines_go_and_good_documents_stay(spark):
    good = "\n".join(prose(random.Random(k), 30).replace("\n", " ") + "." for k in range(5))
    menu = "Home | Products | About us | Contact"
    noisy = "\n".join([good, *(["buy### now$$$ here%%% best*** deal&&&"] * 60)])
    rows = [(1, good, "a"), (2, f"{menu}\n{good}\nAll rights reserved.", "a"), (3, noisy, None), (None, good, "a"), (5, None, "a")]
    kept = {r.doc_id: r for r in keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(kept) == {1, 2, None}
    assert kept[1].text == kept[2].text == good


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, prose(random.Random(1), 90), "mine", 7)], "doc_id long, text string, kept string, row int")
    assert apply_rules(docs.limit(0)).columns == ["doc_id", "text", "row", *RESULT.names]
    out = keep_good_documents(docs)
    assert out.columns == docs.columns
    assert out.collect() == docs.collect()
    assert keep_good_documents(docs.where("doc_id > 5")).count() == 0


def test_sentences_of_other_scripts_end_too():
    hindi, arabic, chinese = "यह एक वाक्य है " * 4 + "।", "هل هذه جملة طويلة " * 4 + "؟", "这 是 一 句 话 " * 4 + "！"
    for line in (hindi, arabic, chinese):
        assert not line_fails(line.encode(), Rules())
        assert line_fails(line[:-1].encode(), Rules())
