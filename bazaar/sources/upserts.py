"""Keep a current-state table up to date by appending changes.

The table is an ordinary Parquet folder of rows with the position of the
message each came from. A merge only appends, so a crash can neither lose nor
damage rows that are there, and a merge that is run again adds copies that
change nothing: readers take each key's row with the latest position. Rows
loaded from a landed table have no position, so any message replaces them.
``compacted`` writes the current rows to a new folder, for tables that have
collected many changes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.sources.topics import POSITION, latest_rows

_POSITION_SCHEMA = "message_timestamp timestamp, partition int, offset bigint"


def table_schema(schema: T.StructType) -> T.StructType:
    """The columns of a current-state table: the entity's and the position."""
    return T.StructType(schema.fields + T.StructType.fromDDL(_POSITION_SCHEMA).fields)


def append_landed(rows: DataFrame, path: str) -> None:
    """Load landed rows, which any message replaces."""
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(_POSITION_SCHEMA)]
    rows.select("*", *nothing).write.mode("append").parquet(path)


def append_changes(decoded: DataFrame, path: str, schema: T.StructType) -> None:
    """Merge decoded messages into the table; safe to repeat after a stop at any point."""
    decoded.select(*schema.names, *POSITION).write.mode("append").parquet(path)


def current_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Iterable[str]) -> DataFrame:
    """The table's current row per key, in the entity's columns."""
    changes = spark.read.schema(table_schema(schema)).parquet(path)
    return latest_rows(changes, keys).select(*schema.names)


def compacted(spark: SparkSession, path: str, target: str, schema: T.StructType, keys: Iterable[str]) -> None:
    """Write the table's current rows, with their positions, as a new table at ``target``."""
    latest_rows(spark.read.schema(table_schema(schema)).parquet(path), keys).write.parquet(target)
