"""Held-out accuracy of the learned rules, the statistics, and odd input."""

from __future__ import annotations

import random

import pytest

from bazaar.llm.quality_classifier import STATISTICS, Rule, RuleModel, Training, document_scores, measure, score_documents
from tests.llm.rows import BLANK_WORD, ODD_TEXTS, prose


def test_statistics_equal_their_definitions():
    rng = random.Random(5)
    texts = ODD_TEXTS + [prose(rng, rng.randrange(1, 200), vocabulary=rng.choice([2, 500])) for _ in range(20)]
    got = measure([None if t is None else t.encode() for t in texts])
    assert list(got) == list(STATISTICS)
    for i, text in enumerate(texts):
        words = BLANK_WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        assert got["words"][i] == len(words)
        assert got["longest_word"][i] == max((len(w.encode()) for w in words), default=0)
        assert got["characters_per_word"][i] == pytest.approx(sum(map(len, words)) / max(1, len(words)))
        assert got["stutter_share"][i] == pytest.approx(sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words)))
        assert got["distinct_share"][i] == pytest.approx(len(set(words)) / len(words) if words else 1)
        assert got["repeated_share"][i] == pytest.approx((len(windows) - len(set(windows))) / max(1, len(windows)))


def test_held_out_documents_are_told_apart(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").where("quality is not null")
    scored = document_scores(spark, f"{data_dir}/sf0.01")
    assert scored.count() == spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50
    for quality in (0, 1):
        own = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(own) >= 0.9 * len(own)


def test_odd_texts_and_repeated_rows_get_a_score(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 60), "x") for i in range(30)] + [(i, "buy$$ now## " * 30, "x") for i in range(30, 60)]
    rows += [(100 + i, t, None) for i, t in enumerate(ODD_TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)] + [(100, None), (None, 1)], "doc_id long, label int")
    got = score_documents(docs, labels, Training(trees=5))
    assert got.columns == ["doc_id", "score"]
    scores = got.collect()
    assert len(scores) == len(rows)
    assert all(0 <= r.score <= 1 for r in scores)
    assert min(r.score for r in scores if r.doc_id < 30) > 0.5 > max(r.score for r in scores if 30 <= r.doc_id < 60)
    assert len({(r.doc_id, r.score) for r in scores if r.doc_id >= 100}) == len(ODD_TEXTS)


def test_without_labels_or_with_equal_ones(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert [r.score for r in score_documents(docs, labels.limit(0)).collect()] == [0.5, 0.5]
    assert [round(r.score, 6) for r in score_documents(docs, labels).collect()] == [0.666667] * 2
    assert score_documents(docs.limit(0), labels).count() == 0


def test_a_rule_is_a_conjunction_of_limits(spark):
    rule = Rule((("words", 1.0, 5.0), ("bar_share", float("-inf"), 0.5)))
    rows = spark.createDataFrame([(1.0, 0.1), (2.0, 0.5), (5.0, 0.6), (6.0, 0.0)], "words double, bar_share double")
    scores = [r[0] for r in rows.select(RuleModel(0.0, ((rule, 50.0),)).score()).collect()]
    assert [s > 0.9 for s in scores] == [False, True, False, False]
