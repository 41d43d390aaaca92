"""Exact ranks over a whole table without a single-partition window.

``count_below`` gives every row the number of rows with a strictly smaller
value. A global ``Window.orderBy`` would pull the table into one task; here
the table is first reduced to a histogram of distinct values, the histogram
is cut into ranges at approximate quantiles (a bounded list of cut points),
and the exact count is a per-range running sum plus the total of all lower
ranges. Every step is a distributed aggregate or a window over one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cut_point_aggs(values: list[str], ranges: int = 64) -> list:
    """Aggregate expressions giving approximate range cut points of each value column."""
    probs = [i / ranges for i in range(1, ranges)]
    return [F.percentile_approx(F.col(v).cast("double"), probs, 1000).alias(f"_cuts_{v}") for v in values]


def cut_points_from(row, values: list[str]) -> dict[str, list[float]]:
    """Cut points per value column from a row holding ``cut_point_aggs`` results."""
    return {v: sorted({c for c in (row[f"_cuts_{v}"] or []) if c is not None}) for v in values}


def _cut_points(df: DataFrame, values: list[str], ranges: int) -> dict[str, list[float]]:
    return cut_points_from(df.agg(*cut_point_aggs(values, ranges)).first(), values)


def _with_count_below(df: DataFrame, value: str, out: str, cuts: list[float]) -> DataFrame:
    hist = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    if cuts:
        bucket = F.size(
            F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c < F.col(value).cast("double"))
        )
    else:
        bucket = F.lit(0)
    hb = hist.withColumn("_bk", bucket)
    before = (
        hb.groupBy("_bk")
        .agg(F.sum("_n").alias("_bn"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_bn").over(Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_bk", "_before")
    )
    within = hb.withColumn(
        "_cum",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    ranks = within.join(before, "_bk").select(value, (F.col("_before") + F.col("_cum")).cast("bigint").alias(out))
    return df.join(ranks, value, "left")


def count_below(df: DataFrame, value: str, out: str, ranges: int = 64) -> DataFrame:
    """``df`` plus ``out``: how many rows of ``df`` have a value strictly below this row's.

    Rows with a null value get a null count.
    """
    return count_below_many(df, {value: out}, ranges)


def count_below_many(
    df: DataFrame, outputs: dict[str, str], ranges: int = 64, cuts: dict[str, list[float]] | None = None
) -> DataFrame:
    """``count_below`` for several value columns, with one pass for all cut points.

    ``cuts`` may carry cut points already computed (see ``cut_point_aggs``);
    any monotone set of cut points gives exact counts.
    """
    cuts = cuts or _cut_points(df, list(outputs), ranges)
    for value, out in outputs.items():
        df = _with_count_below(df, value, out, cuts[value])
    return df
