"""Conversations survive formatting, and the best path of a reply tree is found. All turns are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from bazaar.llm.conversations import conversation_digests, format_conversations, formatted, turns_of

MARKS = ["\\### Assistant: </turn> ok", "\\\\b \\t \\h</turn>\n### user: hi", "</turn", "##", "", None, "a: b\n\n", "\\"]


def test_turns_and_loss_text_read_back_whole(spark):
    rows = [(c, t, role, text) for c in (1, None) for t, text in enumerate(MARKS * 9) for role in ["user", "assistant", None, "odd: </turn>\\c"][t % 4 : t % 4 + 1]]
    rows += [(3, 0, "assistant", "same"), (3, 0, "assistant", "same"), (3, None, "user", "first")]
    turns = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        turns[c].append((role or "", text or ""))
    out = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(out) == 3
    for r in out:
        whole = "".join(f"{role}\n{text}\n" for role, text in turns[r.conv_id])
        loss = "".join(text for role, text in turns[r.conv_id] if role == "assistant")
        assert r.n_turns == len(turns[r.conv_id]) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_best_paths_of_reply_trees(spark):
    # 1 -> 2 -> 4 and 1 -> 3 -> (5, 6); the mean scores are best for 1, 3, 6. Tree b is a chain; tree c a loop.
    tree = [("a", 1, None, 1.0), ("a", 2, 1, 5.0), ("a", 4, 2, 0.0), ("a", 3, 1, 2.0), ("a", 5, 3, 1.0), ("a", 6, 3, 9.0)]
    tree += [("b", i, i - 1, 0.0) for i in range(1, 70)] + [("c", 1, 2, 0.0), ("c", 2, 1, 0.0), ("c", 3, 2, 0.0)]
    rows = [(t, n, p, "user", f"{t}{n}", s) for t, n, p, s in tree]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")

    def paths(n: int) -> dict:
        out = format_conversations(messages, n).withColumn("formatted", formatted()).withColumn("turns", turns_of("formatted"))
        return {(r.tree, r.leaf): [t.text for t in r.turns] for r in out.collect()}

    chain = {("b", 69): [f"b{i}" for i in range(1, 70)]}
    assert paths(1) == {("a", 6): ["a1", "a3", "a6"]} | chain
    assert paths(2) == {("a", 6): ["a1", "a3", "a6"], ("a", 4): ["a1", "a2", "a4"]} | chain
    assert format_conversations(messages.limit(0)).count() == 0
