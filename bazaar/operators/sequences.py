"""Ordered operations per entity that stay balanced when one entity is hot.

A plain ``Window.partitionBy(person)`` sends all of a person's rows to one
task. The helpers here bound a window's partition by time instead:

* ``previous_within`` finds each row's immediate predecessor (by time, then
  a tie column) when it lies at most ``horizon`` earlier. Rows are cut into
  buckets of ``horizon`` length; a predecessor within the horizon is either
  in the same bucket (a ``lag``) or is the last row of the previous bucket
  (a join on ``bucket - 1``), because anything older is more than a horizon
  away.
* ``sessionize`` gives each row the start of its session (rows closer than
  ``gap`` chain together). Session starts come from ``previous_within``; the
  carry of the latest start into later rows runs within (key, day) buckets
  plus a small per-bucket prefix table.
* ``totals_before`` adds up what an entity did strictly before each row: within
  the row's own hour, plus the totals of all earlier hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000
_DAY_MICROS = 86_400 * _MICROS


def previous_within(
    df: DataFrame, key: str, ts: str, tie: str, horizon_seconds: float
) -> DataFrame:
    """``df`` plus ``_prev_tie`` and ``_prev_ts`` of each row's predecessor within the horizon.

    Rows whose predecessor is further away (or who have none) get nulls.
    Rows with a null time are dropped. One window pass over (key, bucket)
    yields each row's in-bucket predecessor and marks each bucket's last row;
    those last rows, shifted one bucket on, are joined back on (key, bucket),
    so both sides reuse the window's shuffle.
    """
    h = int(round(horizon_seconds * _MICROS))
    base = df.filter(F.col(ts).isNotNull()).withColumn(
        "_b", F.floor(F.unix_micros(F.col(ts)) / F.lit(max(h, 1))).cast("bigint")
    )
    w = Window.partitionBy(key, "_b").orderBy(ts, tie)
    lagged = (
        base.withColumn("_lag_tie", F.lag(tie).over(w))
        .withColumn("_lag_ts", F.lag(ts).over(w))
        .withColumn("_is_last", F.lead(ts).over(w).isNull())
    )
    last = lagged.filter("_is_last").select(
        key, (F.col("_b") + 1).alias("_b"), F.col(ts).alias("_last_ts"), F.col(tie).alias("_last_tie")
    )
    joined = lagged.join(last, [key, "_b"], "left")
    in_bucket = F.col("_lag_ts").isNotNull()
    prev_ts = F.when(in_bucket, F.col("_lag_ts")).otherwise(F.col("_last_ts"))
    prev_tie = F.when(in_bucket, F.col("_lag_tie")).otherwise(F.col("_last_tie"))
    near = (F.unix_micros(F.col(ts)) - F.unix_micros(prev_ts)) <= F.lit(h)
    return joined.select(
        *df.columns,
        F.when(near, prev_tie).alias("_prev_tie"),
        F.when(near, prev_ts).alias("_prev_ts"),
    )


def sessionize(df: DataFrame, key: str, ts: str, tie: str, gap_seconds: float) -> DataFrame:
    """``df`` plus ``session_start``: the time of the first row of each row's session."""
    flagged = previous_within(df, key, ts, tie, gap_seconds).withColumn(
        "_start", F.when(F.col("_prev_ts").isNull(), F.struct(F.col(ts).alias("t"), F.col(tie).alias("k")))
    ).drop("_prev_tie", "_prev_ts")
    day = F.floor(F.unix_micros(F.col(ts)) / F.lit(_DAY_MICROS)).cast("bigint")
    flagged = flagged.withColumn("_d", day)
    w_in = (
        Window.partitionBy(key, "_d")
        .orderBy(ts, tie)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = flagged.withColumn("_run", F.max("_start").over(w_in))
    per_day = flagged.groupBy(key, "_d").agg(F.max("_start").alias("_day_last"))
    w_days = Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.withColumn("_carry", F.max("_day_last").over(w_days)).select(key, "_d", "_carry")
    return (
        running.join(carry, [key, "_d"], "left")
        .withColumn("session_start", F.coalesce(F.col("_run.t"), F.col("_carry.t")))
        .drop("_start", "_d", "_run", "_carry")
    )


def totals_before(df: DataFrame, key: str, ts: str, sums: dict[str, str], latest: str | None = None) -> DataFrame:
    """``df`` plus running sums over the rows of the same key with a strictly earlier time.

    ``sums`` maps each new column to the column it adds up (0 if nothing is earlier);
    ``latest`` names a new column for the latest earlier time. Rows with a null time
    are dropped. A window holds one hour of a key, or one row for each of its hours.
    """
    hour = F.floor(F.unix_micros(F.col(ts)) / F.lit(3600 * _MICROS)).cast("bigint")
    base = df.where(F.col(ts).isNotNull()).withColumns({"_hour": hour, "_at": F.unix_micros(F.col(ts))})
    hours = base.groupBy(key, "_hour").agg(F.max(ts).alias("_latest"), *[F.sum(c).alias(f"_{out}") for out, c in sums.items()])
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(key, "_hour", F.max("_latest").over(earlier).alias("_latest"),
                         *[F.sum(f"_{out}").over(earlier).alias(f"_{out}") for out in sums])
    within = Window.partitionBy(key, "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    added = {f"_own_{out}": F.sum(c).over(within) for out, c in sums.items()}
    rows = base.withColumns(added | {"_own_latest": F.max(ts).over(within)}).join(hours, [key, "_hour"])
    zero = F.lit(0)
    found = [(F.coalesce(f"_own_{out}", zero) + F.coalesce(f"_{out}", zero)).alias(out) for out in sums]
    if latest:
        found.append(F.coalesce("_own_latest", "_latest").alias(latest))
    return rows.select(*df.columns, *found)
