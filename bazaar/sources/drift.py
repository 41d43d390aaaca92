"""Notice producers that changed their format: the fields messages carry against the fixed schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.schemas import TOPIC_SCHEMAS
from bazaar.sources.topics import parsed_objects


def json_type(value: Column) -> Column:
    """The JSON name of a variant's type."""
    found = F.schema_of_variant(value)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    out = F.when(found.startswith("OBJECT"), "object").when(found.startswith("ARRAY"), "array")
    for variant, name in names.items():
        out = out.when(found == variant, name)
    return out.otherwise("number")


def _own_type(kind: T.DataType) -> str:
    return "string" if isinstance(kind, (T.StringType, T.TimestampType)) else "number"


def topic_schema_drift(messages: DataFrame, schemas: Mapping[str, T.StructType] = TOPIC_SCHEMAS) -> DataFrame:
    """One row per topic, top-level field and JSON type that occurs, and per schema column that never does.

    Messages whose value is not UTF-8 text of one JSON object are left out. The
    finding is 'unknown_field', 'wrong_type' (a null fits every column),
    'missing_field' or 'expected'. Values are parsed once, as for decoding, and
    reduced to one row per field and type before they meet the schemas.
    """
    spark = messages.sparkSession
    parsed = parsed_objects(messages.where(F.col("topic").isin(list(schemas))), ["topic", "timestamp"])
    fields = parsed.where("_fields is not null").select(
        "topic", "timestamp", F.explode_outer("_fields").alias("field_name", "_value")  # an empty object: one null name
    )
    seen = fields.groupBy("topic", "field_name", F.when(F.col("field_name").isNotNull(), json_type(F.col("_value"))).alias("json_type")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")
    )
    columns = [(topic, f.name, _own_type(f.dataType)) for topic, schema in schemas.items() for f in schema]
    known = spark.createDataFrame(columns, "topic string, field_name string, _own string")
    absent = known.select("topic", "field_name", F.lit("absent").alias("json_type"), F.lit(0).cast("long").alias("n_messages"))
    rows = seen.unionByName(absent, allowMissingColumns=True)
    carried = F.sum("n_messages").over(Window.partitionBy("topic", "field_name"))
    in_topic = F.sum("n_messages").over(Window.partitionBy("topic"))
    kept = rows.withColumn("_carried", carried).withColumn("_in_topic", in_topic).where(
        "field_name is not null and (json_type <> 'absent' or (_carried = 0 and _in_topic > 0))"
    )
    finding = (
        F.when(F.col("_own").isNull(), "unknown_field")
        .when(F.col("json_type") == "absent", "missing_field")
        .when((F.col("json_type") != "null") & (F.col("json_type") != F.col("_own")), "wrong_type")
        .otherwise("expected")
    )
    return kept.join(F.broadcast(known), ["topic", "field_name"], "left").select(
        "topic", "field_name", "json_type", "n_messages", "first_timestamp", "last_timestamp", finding.alias("finding")
    )
