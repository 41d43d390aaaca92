"""Catalog tables: append, sorted replace, external CSV tables, CTAS and scans.

Result tables are external Parquet tables at a location the caller chooses
(normally under the cluster's shared folder), registered in the session
catalog. ``table_append`` matches columns by name. ``replace_sorted`` writes a
result range-partitioned and sorted by its key, so each file holds a key
range and readers get min/max statistics to skip files; a rerun replaces the
table's rows instead of adding to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import job_dir


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent, optionally at ``location``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def run_database(spark: SparkSession, job: str) -> tuple[str, str]:
    """A database for one run of ``job`` and its folder under the shared folder."""
    location = job_dir(spark, job)
    database = f"bazaar_{job}_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, location)
    return database, location


def table_append(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append ``df`` to ``table``, matching columns by name; create it when absent.

    A V2 catalog table (for example a JDBC catalog) takes ``writeTo().append()``;
    session-catalog tables take ``saveAsTable`` in append mode.
    """
    spark = df.sparkSession
    if "." in table and table.split(".")[0] not in {"spark_catalog"} and _is_v2_catalog(spark, table):
        df.writeTo(table).append()
        return
    writer = df.write.mode("append")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def _is_v2_catalog(spark: SparkSession, table: str) -> bool:
    head = table.split(".")[0]
    return spark.conf.get(f"spark.sql.catalog.{head}", None) is not None


def _sorted_by(df: DataFrame, sort_key: str | list[str], partitions: int | None = None) -> DataFrame:
    """A global order without one sorted task: balanced ranges of the key, each sorted by itself."""
    keys = [sort_key] if isinstance(sort_key, str) else list(sort_key)
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def write_sorted(df: DataFrame, path: str, sort_key: str | list[str]) -> None:
    """Write ``df`` to a new Parquet folder ordered by ``sort_key``."""
    _sorted_by(df, sort_key).write.parquet(path)


def append_sorted(df: DataFrame, table: str, sort_key: str | list[str]) -> None:
    """Append ``df`` to ``table`` by column name, each new file holding a range of ``sort_key`` in order."""
    table_append(_sorted_by(df, sort_key), table)


def replace_sorted(df: DataFrame, table: str, sort_key: str | list[str], path: str | None = None,
                   partitions: int | None = None) -> None:
    """Write ``df`` as ``table`` ordered by ``sort_key``, replacing previous rows."""
    writer = _sorted_by(df, sort_key, partitions).write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a catalog table."""
    return spark.table(table)


def external_text_table(spark: SparkSession, table: str, ddl: str, location: str) -> DataFrame:
    """Register a typed table over comma-delimited files and return its rows without header lines.

    Header lines may stand anywhere or be missing, as when a file was split
    into parts, so they are told by their first cell, the first column's name.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING csv "
        f"OPTIONS (header 'false') LOCATION '{location}'"
    )
    rows = spark.table(table)
    first = rows.columns[0]
    return rows.filter(~F.col(first).cast("string").eqNullSafe(first))


def ctas_drop_header_rows(
    spark: SparkSession, source: str, target: str, key: str, header_text: str, path: str | None = None
) -> DataFrame:
    """Copy ``source`` to ``target`` (only if ``target`` is absent) without stray header rows.

    Rows whose ``key`` equals ``header_text``, and rows with a null key, are left out.
    """
    rows = spark.table(source).filter(F.col(key).isNotNull() & (F.col(key) != header_text))
    writer = rows.write.mode("ignore")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(target)
    return spark.table(target)
