"""Profiles of tables: how filled and how varied each column is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: its place from 1, the table's rows, filled rows and distinct values.

    The tables are read once. Each row becomes one (column, value) pair per
    column, equal pairs are counted before the shuffle, and the exact distinct
    counts come from these counts, so no set of values is held for a column.
    """

    def pairs(name: str, rows: DataFrame) -> DataFrame:
        cells = [
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(c).cast("string").alias("value"))
            for i, c in enumerate(rows.columns, 1)
        ]
        return rows.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))

    column = ["table_name", "column_name", "position"]
    counted = reduce(DataFrame.unionByName, [pairs(*t) for t in tables.items()]).groupBy(*column, "value").count()
    return counted.groupBy(*column).agg(
        F.sum("count").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0)).cast("long").alias("n_filled"),
        F.count("value").alias("n_distinct"),
    )
