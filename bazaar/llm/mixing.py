"""Mix sources to target shares by pivotal rounding of fractional copies.

Every document of a source should appear target / size times: some whole
copies, and one more with a probability. Drawing each document alone would
miss the target by chance, so probabilities are settled in pairs: one
document's share of words moves to the other, in a random direction that keeps
both expectations, until one of the two is certain to be taken or left. The
words expected stay the same at every step. Documents are settled in blocks of
about BLOCK; each block hands its last open document to the next level of a
tree, so the number of levels grows with the logarithm of the input and no
task sees a whole source. The one document per source still open at the root is
rounded, and a document of the size of what is then missing or over is added or
dropped.

Edge cases: a null or blank text has size 0 and is never taken; documents
without a source form a source of their own, weighed last; rows that repeat id,
text and source are settled as one; an empty table gives an empty result. All random
choices come from hashes of the rows, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.session import checkpointed

BLOCK = 256
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
CLOSINGS = 2  # times a source may add or drop one document at the end
NEAR = 1e-6  # words: a share this near 0 or the whole document is certain


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key() -> Column:
    """A hash of id, text and source; rows that agree in all three are settled as one."""
    return F.xxhash64("doc_id", "text", F.col("text").isNull(), "source")  # a null alone leaves the hash as it is


def cycling_weight(cycle: int = 3) -> Column:
    """1, 2, ... ``cycle``, repeating over the sources by code point, null last."""
    return (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % cycle + 1


def source_targets(sizes: DataFrame, weight: Column | None = None, most: int = MOST_COPIES) -> DataFrame:
    """Per source its ``source_size`` and ``target`` words, for ``sizes`` (source, size).

    Targets share all words by weight, up to ``most`` times a source's size.
    Taken by the size of their cap per weight, the sources up to some point
    stop at their caps, and all later ones share the rest at one level, words
    per weight. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", (cycling_weight() if weight is None else weight).cast("double"))
    sources = sources.withColumn("cap", (most * F.col("source_size")).cast("double"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) - before) / later)
    shared = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    levels = levels.withColumn("shared", F.max(shared).over(everything))
    return levels.select("source", "source_size", F.least("cap", F.col("shared") * F.col("weight")).alias("target"))


def _settle(state: Column, other: Column) -> Column:
    """One step: the open document and ``other`` exchange words until one of them is certain."""
    mine = state["open"]
    to_mine = F.least(mine["size"] - mine["share"], other["share"])
    to_other = F.least(mine["share"], other["size"] - other["share"])
    chance = F.pmod(F.xxhash64(mine["key"], other["key"]), F.lit(1 << 40)) / float(1 << 40)
    moved = F.array(F.when(chance * (to_mine + to_other) < to_other, to_mine).otherwise(-to_other))

    def exchange(words: Column) -> Column:
        left, right = mine["share"] + words, other["share"] - words
        mine_certain = (left < NEAR) | (left > mine["size"] - NEAR)

        def unit(source: Column, share: Column) -> Column:
            return F.struct(source["size"].alias("size"), source["key"].alias("key"), share.alias("share"))

        taken = F.when(mine_certain & (2 * left > mine["size"]), F.array_append(state["taken"], mine["key"]))
        taken = taken.when(~mine_certain & (2 * right > other["size"]), F.array_append(state["taken"], other["key"]))
        still_open = F.when(mine_certain, unit(other, right)).otherwise(unit(mine, left))
        return F.struct(still_open.alias("open"), taken.otherwise(state["taken"]).alias("taken"))

    return F.transform(moved, exchange)[0]


def _settle_blocks(units: DataFrame, blocks: int) -> DataFrame:
    """Per source and block, the keys ``taken`` and the document still ``open``."""
    block = F.pmod(F.xxhash64(F.lit(blocks), "unit.key"), F.lit(blocks))
    listed = units.groupBy("source", block.alias("block")).agg(F.sort_array(F.collect_list("unit")).alias("units"))
    nothing = F.filter(F.transform("units", lambda u: u["key"]), lambda _: F.lit(False))
    start = F.struct(F.col("units")[0].alias("open"), nothing.alias("taken"))
    rest = F.slice("units", F.lit(2), F.size("units"))
    return listed.select("source", F.aggregate(rest, start, _settle).alias("end")).select("source", "end.*")


def choose_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` (doc_id, key, source, size) with source_size, target and ``copies``."""
    rate = F.least(F.lit(float(MOST_COPIES)), F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)))
    named = targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("rate"))
    rated = checkpointed(sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    whole = F.floor("rate")
    units = rated.where((F.col("rate") > whole) & (F.col("size") > 0)).groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.first(F.col("rate") - whole).alias("part"))
    share = (F.col("part") * F.col("size")).alias("share")
    units = checkpointed(units.select("source", F.struct("size", "key", share).alias("unit")))
    most = units.groupBy("source").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    taken = []
    while most > 0:
        blocks = -(-most // BLOCK)
        settled = checkpointed(_settle_blocks(units, blocks))
        taken.append(settled.select(F.explode("taken").alias("key")))
        units = settled.select("source", F.col("open").alias("unit"))
        most = blocks if blocks > 1 else 0
    extra = units.where("2 * unit.share >= unit.size").select("unit.key")
    for part in taken:
        extra = extra.union(part)
    drawn = rated.join(extra.withColumn("extra", F.lit(1)), "key", "left")
    drawn = drawn.withColumn("copies", whole + F.coalesce("extra", F.lit(0))).drop("extra", "rate")
    for _ in range(CLOSINGS):
        drawn = _close_gap(checkpointed(drawn))
    return drawn


def _close_gap(drawn: DataFrame) -> DataFrame:
    """``drawn`` with one document more or less per source where that brings its words nearer the target."""
    words = F.sum(F.col("copies") * F.col("size"))
    gaps = drawn.groupBy(F.col("source").alias("_source")).agg((F.max("target") - words).alias("missing"))
    per_key = drawn.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("copies").alias("copies"))
    step = F.signum("missing").cast("long")
    after = F.abs(F.col("missing") - step * F.col("size"))
    useful = (F.col("size") > 0) & (F.col("copies") + step).between(0, MOST_COPIES) & (after < F.abs("missing"))
    best = per_key.join(gaps, F.col("source").eqNullSafe(F.col("_source"))).where(useful)
    best = best.groupBy("source").agg(F.min(F.struct(after.alias("after"), "key", step.alias("step"))).alias("best"))
    changes = best.select("best.key", "best.step")
    return drawn.join(changes, "key", "left").withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop("step")


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", document_key().alias("key"), "source", word_count().alias("size"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents in the columns of ``docs``, each as often as it was chosen."""
    sizes = document_sizes(docs)
    chosen = choose_copies(sizes, source_targets(sizes)).where("copies > 0")
    copies = chosen.groupBy("key").agg(F.first("copies").alias("copies"))
    rows = docs.select(document_key().alias("key"), F.struct(*docs.columns).alias("row")).join(copies, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    sizes = checkpointed(document_sizes(spark.read.parquet(f"{root}/documents.parquet")))
    chosen = choose_copies(sizes, source_targets(sizes))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
