"""Reading landed entity files.

``file_scan`` is the generic reader (any format Spark knows, header and
inferred or given schema). ``read_entity`` reads one entity with its fixed
schema, so no inference pass runs and Parquet pushes filters and prunes
columns. ``load_datasets`` reads all six entities of a landing folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaar.schemas import ENTITY_SCHEMAS, ENTITY_TOPICS


@dataclass(frozen=True)
class Dataset:
    """A landed entity: its name, where it lies, its format and its topic."""

    name: str
    path: str
    fmt: str = "parquet"

    @property
    def topic(self) -> str:
        return ENTITY_TOPICS.get(self.name, self.name)

    @property
    def schema(self) -> T.StructType | None:
        return ENTITY_SCHEMAS.get(self.name)


def file_scan(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read ``path`` in format ``fmt``.

    CSV gets a header line and, without a schema, inferred types. Passing the
    schema skips the inference pass, which otherwise reads the files once more.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_entity(spark: SparkSession, path: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Read one entity table with its fixed schema."""
    return file_scan(spark, path, fmt=fmt, schema=ENTITY_SCHEMAS[entity])


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lies in a landing folder: ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of a landing folder, with its fixed schema when it has one."""
    schema = ENTITY_SCHEMAS.get(name)
    if schema is None:
        from bazaar.schemas import CSV_LINES, MESSAGES

        schema = {"topic_messages": MESSAGES, "dimension_messages": MESSAGES, "csv_lines": CSV_LINES}.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def datasets(root: str, fmt: str = "parquet") -> list[Dataset]:
    """The six entity descriptors of a landing folder."""
    ext = "parquet" if fmt == "parquet" else fmt
    return [Dataset(name, f"{root.rstrip('/')}/{name}.{ext}", fmt) for name in ENTITY_SCHEMAS]


def load_datasets(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the six entities of a landing folder, keyed by entity name."""
    return {d.name: read_entity(spark, d.path, d.name, d.fmt) for d in datasets(root, fmt)}
