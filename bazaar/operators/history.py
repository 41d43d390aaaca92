"""Versions of entities that change, and joins with the version that was valid at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import checkpointed

SPAN = 30 * 86_400_000_000  # microseconds; events and versions of one span of time meet
ALWAYS = -100_000 * SPAN  # where first versions begin, before any time there is


def versions(rows: DataFrame, key: str, position: tuple[str, str, str] = ("message_timestamp", "partition", "offset")) -> DataFrame:
    """The history of every ``key`` in ``rows``, whole rows with the time they were reported at.

    Of rows with equal times the one with the greatest partition, then offset,
    counts. A version begins with the first row, and with each that differs
    from the row before it in any column; it ends when the next one begins, so
    versions leave no gap and never overlap. Adds ``version`` from 1,
    ``valid_from``, ``valid_to`` (null for the last) and ``changed_columns``.
    """
    time, *order = position
    columns = [c for c in rows.columns if c not in position and c != key]
    values = F.struct(*columns)
    counted = rows.where(F.col(key).isNotNull()).groupBy(key, time).agg(F.max_by(values, F.struct(*order)).alias("now"))
    by_time = Window.partitionBy(key).orderBy(time)
    compared = counted.withColumn("before", F.lag("now").over(by_time))
    differs = [
        F.when(~F.col("now")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(columns)
    ]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    begun = compared.withColumn("changed_columns", changed).where("before is null or size(changed_columns) > 0")
    return begun.select(
        *[F.col(c) if c == key else F.col("now")[c].alias(c) for c in rows.columns if c not in position],
        F.row_number().over(by_time).alias("version"),
        F.col(time).alias("valid_from"),
        F.lead(time).over(by_time).alias("valid_to"),
        "changed_columns",
    )


def _span(time: Column) -> Column:
    return F.floor(time / SPAN)


def join_valid(events: DataFrame, history: DataFrame, key: str, time: str, columns: list[str]) -> DataFrame:
    """``events`` with ``columns`` of the version of ``key`` that was valid at ``time``.

    Before the first version, and where ``time`` is null, the first one is used;
    events whose key has no version are left out. Events meet only versions
    that were valid in the same span of time: those that began in it, and the
    one valid at its start, which is found from the distinct keys and spans of
    the events. So no event is paired with its key's whole history, and as an
    ordinary equi-join the last step lets adaptive execution split a hot key.
    ``events`` are read twice; pass them checkpointed if they are costly.
    """
    begins = F.when(F.col("version") == 1, F.lit(ALWAYS)).otherwise(F.unix_micros("valid_from"))
    known = history.select(
        key, begins.alias("_begins"), F.struct(F.unix_micros("valid_to").alias("ends"), *columns).alias("_version")
    )
    timed = events.withColumn("_time", F.coalesce(F.unix_micros(time), F.lit(ALWAYS))).withColumn("_span", _span(F.col("_time")))
    starts = timed.where(F.col(key).isNotNull()).select(key, (F.col("_span") * SPAN).alias("_begins")).distinct()
    marks = known.withColumn("_asked", F.lit(False)).unionByName(
        starts.withColumn("_asked", F.lit(True)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(key).orderBy("_begins", "_asked")
    at_start = marks.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
    at_start = at_start.where("_asked and _version is not null").drop("_asked")
    met = at_start.unionByName(known.where(F.col("_begins") % SPAN != 0)).withColumn("_span", _span(F.col("_begins")))
    valid = (F.col("_begins") <= F.col("_time")) & (
        F.col("_version.ends").isNull() | (F.col("_time") < F.col("_version.ends"))
    )
    joined = timed.join(met, [key, "_span"]).where(valid)
    return joined.select(*events.columns, *[F.col("_version")[c].alias(c) for c in columns])


def items_as_of_purchase(
    orders: DataFrame, items: DataFrame, customer_history: DataFrame, seller_history: DataFrame
) -> DataFrame:
    """Every item with the places its buyer and seller had when it was bought, whatever they moved to later."""
    bought = checkpointed(
        items.select("order_id", "order_item_id", "product_id", "price", "seller_id").join(
            orders.select("order_id", "order_purchase_timestamp", "customer_id"), "order_id"
        )
    )
    time = "order_purchase_timestamp"
    placed = join_valid(bought, customer_history, "customer_id", time, ["customer_city", "customer_state"])
    placed = join_valid(placed, seller_history, "seller_id", time, ["seller_city", "seller_state"])
    return placed.select(
        "order_id", "order_item_id", "product_id", "price", time,
        "customer_id", "customer_city", "customer_state", "seller_id", "seller_city", "seller_state",
    )


def history_summary(topic_histories: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One list of all versions; ``topic_histories`` gives per topic its history and key."""
    parts = [
        rows.select(
            F.lit(topic).alias("topic"), F.col(key).alias("entity_id"), "version", "valid_from", "valid_to", "changed_columns"
        )
        for topic, (rows, key) in topic_histories.items()
    ]
    return reduce(DataFrame.unionByName, parts)
