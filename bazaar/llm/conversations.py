"""Reply trees as training conversations.

Messages reply to one another, so a thread is a tree and each path from its root
to a leaf is one possible conversation. Self-joins that double their reach at
every step find all paths' lengths and scores: a thread a thousand replies deep
takes ten steps, and only ids and scores take part. The best leaves of each tree are
chosen by mean score, their paths are walked back through the same steps, and
each is written out as one conversation.

In the output every turn reads ``### role: text</turn>``. Where a text or role
holds the template's own marks, they are escaped, and ``turns_of`` recovers
the original. The output comes in segments that say whether a model should be
trained on them, which holds for the assistants' texts.

Edge cases: a null text or role is empty; a message whose parent does not
exist starts a tree of its own; messages whose replies form a loop have no root
and are left out; repeated rows of a conversation are separate turns; rows of
one turn are ordered by role and text; a null conversation id is a
conversation like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import checkpointed

TURN_END = "</turn>"
# The escape character itself comes first when escaping and last when reading back.
ESCAPES = [("\\", "\\b"), (TURN_END, "\\t"), ("###", "\\h")]


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def reply_chains(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as messages, each replying to the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.struct("conv_id").alias("tree"), "role", "text", F.row_number().over(order).cast("long").alias("node"))
    return numbered.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def _reach(messages: DataFrame) -> list[DataFrame]:
    """Tables (tree, node, up, length, gain): ``up`` is 1, 2, 4, ... replies above, null above the root.

    ``length`` and ``gain`` count the messages passed and their scores; in the
    last table they cover the whole path from the root.
    """
    known = messages.select("tree", F.col("node").alias("up")).withColumn("exists", F.lit(True))
    start = messages.select("tree", "node", F.col("parent").alias("up"), "score").join(known, ["tree", "up"], "left")
    steps = [checkpointed(start.select("tree", "node", F.when(F.col("exists"), F.col("up")).alias("up"),
                                       F.lit(1).cast("long").alias("length"), F.coalesce("score", F.lit(0.0)).alias("gain")))]
    messages_in_all = steps[0].count()  # a reach beyond that is a loop
    while 2 ** (len(steps) - 1) <= messages_in_all and steps[-1].where("up is not null").head(1):
        above = steps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                                 F.col("length").alias("more"), F.col("gain").alias("added"))
        doubled = steps[-1].join(above, ["tree", "up"], "left")
        steps.append(checkpointed(doubled.select(
            "tree", "node", F.col("next").alias("up"), (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            (F.col("gain") + F.coalesce("added", F.lit(0.0))).alias("gain"))))
    return steps


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """(tree, leaf, node, position) of the ``paths`` best-scored root-to-leaf paths of every tree."""
    steps = _reach(messages)
    totals = steps[-1].where("up is null")
    parents = messages.where("parent is not null").select("tree", F.col("parent").alias("node"))
    leaves = totals.join(parents, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy((F.col("gain") / F.col("length")).desc(), "node")
    found = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= paths)
    found = found.select("tree", F.col("node").alias("leaf"), "node")
    for step in reversed(steps[:-1]):
        above = step.where("up is not null").select("tree", "node", "up")
        found = checkpointed(found.unionByName(found.join(above, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"))))
    return found.join(totals.select("tree", "node", F.col("length").alias("position")), ["tree", "node"])


def format_conversations(messages: DataFrame, paths: int = 1, trained: str = "assistant") -> DataFrame:
    """(tree, leaf, segments) for the best paths of ``messages`` (tree, node, parent, role, text, score).

    ``segments`` are (text, loss) in order; joined, they are the formatted conversation.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit(":"), F.lit("\\c"))
    turn = F.array(
        F.struct(F.concat(F.lit("### "), role, F.lit(": ")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.coalesce("text", F.lit(""))).alias("text"), F.coalesce(F.col("role") == trained, F.lit(False)).alias("loss")),
        F.struct(F.lit(TURN_END + "\n").alias("text"), F.lit(False).alias("loss")),
    )
    placed = best_paths(messages, paths).join(messages.select("tree", "node", turn.alias("turn")), ["tree", "node"])
    turns = F.array_sort(F.collect_list(F.struct("position", "turn")))
    listed = placed.groupBy("tree", "leaf").agg(turns.alias("turns"))
    return listed.select("tree", "leaf", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def turns_of(conversation: str) -> Column:
    """The (role, text) turns read back from a formatted conversation."""
    pieces = F.split(conversation, TURN_END + "\n")
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def parse(piece: Column) -> Column:
        role = F.substring_index(piece, ":", 1)
        text = F.substr(piece, F.length(role) + 3)
        plain = unescape(F.replace(F.substr(role, F.lit(5)), F.lit("\\c"), F.lit(":")))
        return F.struct(plain.alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, parse)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` formatted, read back and reduced to counts and digests."""
    out = format_conversations(reply_chains(turns)).select(
        F.col("tree.conv_id").alias("conv_id"), formatted().alias("formatted"), loss_text().alias("loss"))
    out = out.withColumn("turns", turns_of("formatted"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
