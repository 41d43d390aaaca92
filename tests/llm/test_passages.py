"""Repeated passages: windows against brute force, planted passages, copies and odd texts."""

from __future__ import annotations

import random

import numpy as np

from bazaar.llm import passages
from bazaar.llm.passages import _shared, compact_windows, find_repeated_passages
from tests.llm.rows import ODD_TEXTS


def test_compact_windows_cover_every_run_once():
    rng = np.random.default_rng(1)
    for length in (1, 3, 7):
        for top in (4, 1000):
            hashes = rng.integers(0, top, 40).astype(np.uint64)
            found = compact_windows(hashes, length)
            for low in range(len(hashes)):
                for high in range(low + length - 1, len(hashes)):
                    least = hashes[low : high + 1].min()
                    holding = [w for w in found if w[1] <= low and high <= w[2] and hashes[w[0]] == least]
                    assert len(holding) == 1, (length, low, high)
            assert compact_windows(hashes[: length - 1], length) == []


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(2)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    common, edited, brief = fresh(60), fresh(80), fresh(40)
    changed = [*edited[:40], "changed", *edited[41:]]
    copy = fresh(70)
    rows, want = [], {}
    for i in range(40):  # one passage that many documents share, at different places
        before = rng.randrange(200)
        rows.append((i, " ".join(fresh(before) + common + fresh(rng.randrange(200)))))
        want[i] = [(before, before + 60)]
    rows += [(100, " ".join(fresh(9) + edited)), (101, " ".join(changed + fresh(30)).upper())]
    want |= {100: [(9, 89)], 101: [(0, 80)]}
    rows += [(200 + i, " ".join(fresh(50) + brief + fresh(50))) for i in range(3)]
    rows += [(300, " ".join(copy)), (301, " ".join(copy)), (301, " ".join(copy))]
    want |= {300: [(0, 70)], 301: [(0, 70)] * 2}
    rows += [(400, "again and " * 5000), *[(500 + i, text) for i, text in enumerate(ODD_TEXTS)]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, text_key int")
    got: dict = {}
    for row in find_repeated_passages(docs).collect():
        got.setdefault(row["doc_id"], []).append((row["start"], row["end"]))
    assert got == want
    assert find_repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_is_found_though_shorter_texts_hold_all_its_phrases(spark):
    rng = random.Random(3)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    passage = fresh(50)
    rows = [(1, " ".join(fresh(100) + passage + fresh(90))), (2, " ".join(fresh(70) + passage + fresh(150)))]
    rows += [(10 + i, " ".join(fresh(45) + passage[i % 46 : i % 46 + 5] + fresh(45))) for i in range(460)]
    found = find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 100, 150), (2, 70, 120)]


def test_similar_passages_are_found_though_shorter_texts_hold_their_phrases(spark):
    rng = random.Random(4)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    for share in (0.0, 0.85, 1.0):
        rows, pairs = [], 60
        for i in range(pairs):  # 60 words, one of them changed
            passage = fresh(60)
            changed = [*passage[:30], "changed", *passage[31:]]
            rows += [(2 * i, " ".join(fresh(90) + passage + fresh(90))), (2 * i + 1, " ".join(fresh(90) + changed + fresh(90)))]
            phrases = [passage[k : k + 5] for k in range(56) if rng.random() < share]
            rows += [(-1, " ".join(fresh(45) + phrase + fresh(45))) for phrase in phrases]
        found = find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id for r in found if r.doc_id < 0} == set()
        assert len({r.doc_id // 2 for r in found}) >= 0.9 * pairs, share


def common_passages(texts: dict[int, str]) -> set[tuple[int, int]]:
    """(doc_id, word) of the words in passages similar to one of another text, from its first shingle to its last, by comparing all pairs."""
    shingles = {i: [tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)] for i, text in texts.items()}
    found = set()
    for i, one in shingles.items():
        for j, other in shingles.items():
            if i == j or len(set(one) & set(other)) < 41:
                continue
            for a in range(len(one) - 45):
                passage = set(one[a : a + 46])
                if any(len(passage & set(other[b : b + 46])) >= 41 for b in range(len(other) - 45)):
                    held = [k for k in range(a, a + 46) if one[k] in other]
                    if held[-1] - held[0] == 45:
                        found |= {(i, k) for k in range(a, a + 50)}
    return found


def test_every_similar_passage_is_found_though_texts_meet_in_other_passages(spark):
    rng = random.Random(5)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    texts: dict[int, str] = {}
    for family in range(12):  # versions of a passage that differ in a few words, so not all are similar to each other
        passage = fresh(56)
        versions = [passage]
        for _ in range(7):
            version = list(rng.choice(versions))
            version[rng.randrange(5, 51)] = f"changed{rng.randrange(3)}"
            versions.append(version)
        for version in versions:
            texts[len(texts)] = " ".join(fresh(rng.randrange(30)) + version + fresh(rng.randrange(30)))
        texts[len(texts)] = " ".join(passage[:30] + fresh(9))  # shorter than a passage
        texts[len(texts)] = " ".join(passage[:28] + fresh(3) + passage[28:])
    found = find_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    words = {(r.doc_id, k) for r in found for k in range(r.start, r.end)}
    want = common_passages(texts)
    assert len(want) > 3000 and not want - words


def test_similar_passages_at_the_threshold_are_all_found(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):  # 50 words, one of them changed: 41 of 46 shingles are left
        passage = [f"w{rng.randrange(10**9)}" for _ in range(50)]
        rows += [(2 * i, " ".join(passage)), (2 * i + 1, " ".join([*passage[:25], "changed", *passage[26:]]))]
    found = find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(i, 0, 50) for i in range(800)]


def test_texts_that_share_only_a_sentence_are_not_compared(spark, monkeypatch):
    rng = random.Random(7)
    sentences = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(44)) for _ in range(20)]
    texts = {i: " ".join(rng.sample(sentences, 3)) for i in range(100)}
    compared = []

    def counted(dense, pairs, how, spans=passages._spans):
        compared.append(pairs.count())
        return spans(dense, pairs, how)

    monkeypatch.setattr(passages, "_spans", counted)
    found = find_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    words = {(r.doc_id, k) for r in found for k in range(r.start, r.end)}
    want = common_passages(texts)
    assert want and not want - words
    assert sum(compared[2:]) < 200, compared  # some 2,000 pairs share a sentence


def test_shared_shingles_are_found_with_one_shuffle(spark):
    rows = spark.createDataFrame([(1, 7, 0), (1, 7, 3), (2, 7, 5), (1, 8, 1), (1, 8, 2), (3, 9, 0)], "text_key long, value long, at int")
    shared = _shared(rows)
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted((r.text_key, r.value, r.at, r.n) for r in shared.collect()) == [(1, 7, 0, 3), (1, 7, 3, 3), (2, 7, 5, 3)]


def test_a_search_leaves_the_session_as_it_was(spark):
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    text = " ".join(f"w{i}" for i in range(60))
    found = find_repeated_passages(spark.createDataFrame([(1, text), (2, text + " end")], "doc_id long, text string"))
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == before
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, found.collect())) == [(1, 0, 60), (2, 0, 60)]
