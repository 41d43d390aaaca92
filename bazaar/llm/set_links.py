"""Links between similar sets, found by comparing each set with a centre.

A comparison has the columns a, b (the centre), size_a, size_b and n_edits, the
number of edits: the elements that only one of the two sets has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpointed


def is_link(percent: int) -> Column:
    """100 * common >= percent * union, with common = (both sizes - edits) / 2 and union = common + edits."""
    common = (F.col("size_a") + F.col("size_b") - F.col("n_edits")) / 2
    return 100 * common >= percent * (common + F.col("n_edits"))


def further_links(
    compared: DataFrame, joined: DataFrame, percent: int, edits_of: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Links (a, b) between members of one centre that are still in different components.

    Two sets differ in exactly those shingles that only one of them has among its edits.
    The edits are a column of ``compared``, or ``edits_of`` finds them: (a, b, edits) for some of its pairs.
    """
    # The edits are long: they are shuffled to be counted and for members that may have a partner, not in between.
    def sets(wanted: DataFrame, on: list[str]) -> DataFrame:
        if edits_of is None:
            return compared.select(F.col("b").alias("centre"), F.col("a").alias("node"), "edits").join(wanted, on)
        pairs = compared.select(F.col("b").alias("centre"), F.col("a").alias("node")).join(wanted.select(on), on)
        return edits_of(pairs.select(F.col("node").alias("a"), F.col("centre").alias("b"))).toDF("node", "centre", "edits")

    members = compared.select(F.col("b").alias("centre"), F.col("a").alias("node"), F.col("size_a").alias("size"),
                              "n_edits", is_link(percent).alias("linked"))
    members = members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = checkpointed(mixed.select("centre"))
    counted = sets(mixed, ["centre"])
    if edits_of:  # half of each edit will do to count them: edits taken for one another only leave more possible partners
        half = F.transform("edits", lambda edit: edit.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
        counted = counted.select("centre", "node", half.alias("edits")).repartition("centre")
    single = counted.select("centre", "node", F.explode("edits").alias("edit")).groupBy("centre", "edit").agg(
        F.count("*").alias("n"), F.max("node").alias("node")).where("n = 1")
    own = single.groupBy("centre", "node").agg(F.count("*").alias("own"))
    # Sets of sizes m and n are linked if they differ in at most rate * (m + n) shingles.
    rate = (100 - percent) / (100 + percent)
    far = F.col("n_edits") - rate * F.col("size")
    shared = F.col("n_edits") - F.coalesce("own", F.lit(0))
    placed = checkpointed(members.join(mixed, "centre").join(own, ["centre", "node"], "left").select(
        "centre", "node", "component", "linked", "size", far.alias("far"), (far - 2 * shared).alias("near")))
    # A pair is possible if far + near <= 0 both ways; first drop members without any possible partner.
    reach = placed.groupBy("centre").agg(F.min("near").alias("least_near"), F.min(F.when(~F.col("linked"), F.col("far"))).alias("least_far"))
    is_loose, is_partner = "not linked and far + least_near <= 1e-6", "near + least_far <= 1e-6"
    left = placed.join(reach, "centre").where(f"({is_loose}) or {is_partner}")
    if edits_of:
        left = checkpointed(left)
        left = left.join(sets(left, ["centre", "node"]), ["centre", "node"])
    else:
        left = sets(left, ["centre", "node"])
    left = checkpointed(left)
    loose = left.where(is_loose).select("centre", *[F.col(c).alias(f"_{c}") for c in ("node", "component", "size", "edits", "far", "near")])
    partners = left.where(is_partner)
    possible = "component <> _component and far + _near <= 1e-6 and _far + near <= 1e-6"
    differ = "size(edits) + size(_edits) - 2 * size(array_intersect(edits, _edits))"
    similar = f"100 * (size + _size - ({differ})) >= {percent} * (size + _size + ({differ}))"
    pairs = partners.join(loose, "centre").where(f"{possible} and {similar}")
    return pairs.select(F.col("node").alias("a"), F.col("_node").alias("b")).distinct()
