"""Topics: JSON encoding, publishing, reading, decoding and topic audits.

Messages have the columns a Kafka source yields (``key, value, topic,
partition, offset, timestamp, timestampType``), so every function here works
on ``spark.read.format("kafka")``, on a stream of it, or on the same columns
landed as files. Format and options of the broker are parameters; nothing
here needs a broker to be tested.

Decoding parses each value once into a map of variants and takes every field
of the fixed schema from it by its JSON type: field names match
case-sensitively, unknown fields are ignored, a field whose JSON value does not
fit its type (a number for a text, too) is null while the others are kept, times
without a zone are UTC, and a value that is not UTF-8 or not exactly one JSON
object, or whose object repeats a field name, decodes to an all-null row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.once import parse_once
from bazaar.schemas import FACT_TOPIC_SCHEMAS, ORDERS, TOPIC_SCHEMAS

JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
JSON_OPTIONS_MICROS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"


# --- encode and publish ------------------------------------------------------


def json_encode(df: DataFrame, topic: str | None = None, micros: bool = False) -> DataFrame:
    """One keyless JSON message per row: ``topic, key, value``.

    Null columns are omitted; times are UTC ISO-8601 with 'Z' and milliseconds
    (sub-millisecond digits truncated), or microseconds with ``micros=True``.
    """
    options = JSON_OPTIONS_MICROS if micros else JSON_OPTIONS
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).cast("binary")
    cols = [] if topic is None else [F.lit(topic).alias("topic")]
    return df.select(*cols, F.lit(None).cast("binary").alias("key"), value.alias("value"))


def topic_publish(
    df: DataFrame, topic: str, fmt: str = "kafka", options: Mapping[str, str] | None = None, path: str | None = None
) -> None:
    """Write every row of ``df`` to ``topic`` as one keyless JSON message.

    With ``fmt="kafka"`` the options name the brokers; any other format lands
    the same ``topic, key, value`` columns as files under ``path``.
    """
    out = json_encode(df, topic).write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        out.option("topic", topic).save()
    else:
        out.mode("append").save(path)


# --- read --------------------------------------------------------------------


def topic_read(
    spark: SparkSession, topics: Iterable[str] | str, fmt: str = "kafka", options: Mapping[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Everything retained in ``topics``, from the earliest offset, as one bounded table."""
    names = [topics] if isinstance(topics, str) else list(topics)
    if fmt == "kafka":
        return (
            spark.read.format("kafka")
            .options(**(options or {}))
            .option("subscribe", ",".join(names))
            .option("startingOffsets", "earliest")
            .load()
        )
    return spark.read.format(fmt).options(**(options or {})).load(path).filter(F.col("topic").isin(names))


# --- decode ------------------------------------------------------------------


def value_text(value: str = "value") -> Column:
    """The message value as text, or null when its bytes are not UTF-8."""
    s = F.col(value).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def parsed_objects(messages: DataFrame, keep: Iterable[str]) -> DataFrame:
    """``keep`` and ``_fields``, the value's JSON fields as variants by name; null unless it is one JSON object.

    In brackets, text after the object makes a second element or no valid JSON.
    """
    keep = list(keep)
    bracketed = F.try_parse_json(F.concat(F.lit("["), value_text(), F.lit("]")))
    parsed = parse_once(messages, keep, _all=F.try_variant_get(bracketed, "$", "array<map<string,variant>>"))
    return parsed.select(*keep, F.when(F.size("_all") == 1, F.col("_all")[0]).alias("_fields"))


def typed_field(field: T.StructField) -> Column:
    """The field's value from ``_fields`` if its JSON type fits the column's, else null."""
    value = F.col("_fields")[field.name]
    found = F.schema_of_variant(value)
    if isinstance(field.dataType, T.TimestampType):
        text = F.when(found == "STRING", F.try_variant_get(value, "$", "string"))
        zoned = F.when(text.rlike(ZONE), text).otherwise(F.concat(text, F.lit("Z")))
        return F.when(text.rlike(f"{ISO_TIME}({ZONE}|$)"), zoned.try_cast("timestamp"))
    if isinstance(field.dataType, T.StringType):
        fits = found == "STRING"
    elif isinstance(field.dataType, T.IntegralType):
        fits = found == "BIGINT"
    else:
        fits = found.isin("BIGINT", "DOUBLE", "FLOAT") | found.startswith("DECIMAL")
    return F.when(fits, F.try_variant_get(value, "$", field.dataType.simpleString()))


def json_decode(
    messages: DataFrame, schema: T.StructType, keep: Iterable[str] = (), corrupt_column: str | None = None
) -> DataFrame:
    """Parse ``value`` against ``schema`` and flatten it, keeping the ``keep`` columns first.

    With ``corrupt_column`` the raw text of a value that is not UTF-8 or not a
    JSON object is kept in that column (null for good values), so bad
    messages can be set aside without a second read.
    """
    keep = list(keep)
    raw = [] if corrupt_column is None else [F.when(F.col("_fields").isNull(), F.col("_raw")).alias(corrupt_column)]
    if raw:
        messages = messages.withColumn("_raw", F.col("value").cast("string"))
    parsed = parsed_objects(messages, [*keep, "_raw"] if raw else keep)
    return parsed.select(*keep, *[typed_field(f).alias(f.name) for f in schema.fields], *raw)


def decode_topic(messages: DataFrame, topic: str, schema: T.StructType | None = None) -> DataFrame:
    """Messages of ``topic`` decoded, with ``partition, offset, message_timestamp`` first."""
    schema = schema or TOPIC_SCHEMAS[topic]
    return json_decode(
        messages.filter(F.col("topic") == topic).withColumnRenamed("timestamp", "message_timestamp"),
        schema,
        keep=("partition", "offset", "message_timestamp"),
    )


# --- quarantine --------------------------------------------------------------


def bad_message_reasons(messages: DataFrame, topic: str, schema: T.StructType | None = None) -> DataFrame:
    """Messages of ``topic`` that do not decode into a valid row, with the first reason.

    'malformed': not UTF-8 or not a JSON object. 'missing_key': ``order_id``
    absent, null or not text. 'bad_type': a present, non-null field whose
    value does not fit its column's type (text for a number, a number for
    text, a fraction for an integer, a time that is not ISO-8601). The parse
    is the one that decoding uses, so a message is listed exactly when
    decoding loses something of it.
    """
    schema = schema or FACT_TOPIC_SCHEMAS[topic]
    position = ["topic", "partition", "offset"]
    parsed = parsed_objects(messages.filter(F.col("topic") == topic), position)
    bad = F.lit(False)
    for f in schema.fields:
        value = F.col("_fields")[f.name]
        bad = bad | (value.isNotNull() & ~F.is_variant_null(value) & typed_field(f).isNull())
    key = next(f for f in schema.fields if f.name == "order_id")
    reason = F.when(F.col("_fields").isNull(), "malformed").when(typed_field(key).isNull(), "missing_key").when(bad, "bad_type")
    return parse_once(parsed, position, reason=reason).filter(F.col("reason").isNotNull())


def quarantine_bad_messages(messages: DataFrame, topics: Mapping[str, T.StructType] = FACT_TOPIC_SCHEMAS) -> DataFrame:
    """Bad messages of every topic in ``topics`` (see ``bad_message_reasons``)."""
    parts = [bad_message_reasons(messages, t, s) for t, s in topics.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- positions ---------------------------------------------------------------


def topic_partition_offsets(messages: DataFrame) -> DataFrame:
    """Extent of each topic partition: message count, offsets and times."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def commits_frame(spark: SparkSession, commits: Mapping[tuple[str, int], int] | None) -> DataFrame:
    """Committed positions as a small DataFrame ``topic, partition, committed``."""
    rows = [(t, int(p), int(o)) for (t, p), o in (commits or {}).items()]
    return spark.createDataFrame(rows, "topic string, partition int, committed bigint")


def resume_topic_read(
    messages: DataFrame, committed: DataFrame, topics: Iterable[str] = tuple(FACT_TOPIC_SCHEMAS)
) -> DataFrame:
    """Messages of ``topics`` after each partition's committed offset.

    ``committed`` has one row per (topic, partition), so it is bounded by the
    number of partitions and broadcast; a partition without a commit starts
    at its earliest message.
    """
    return (
        messages.filter(F.col("topic").isin(list(topics)))
        .join(F.broadcast(committed), ["topic", "partition"], "left")
        .filter(F.col("committed").isNull() | (F.col("offset") > F.col("committed")))
        .select("topic", "partition", "offset", "timestamp", "value")
    )


def next_commits(read: DataFrame, committed: DataFrame) -> DataFrame:
    """New commit positions: the greatest offset read per partition, else the old commit."""
    new = read.groupBy("topic", "partition").agg(F.max("offset").alias("_new"))
    return (
        committed.join(new, ["topic", "partition"], "full")
        .select("topic", "partition", F.greatest(F.col("committed"), F.col("_new")).alias("committed"))
    )


def republished_message_audit(messages: DataFrame) -> DataFrame:
    """Values published more than once on a topic, with the earliest copy's position.

    Candidates are found first from (topic, 64-bit hash, length) of each
    value, so that shuffle moves a few bytes per message rather than the
    values. Only messages matching a candidate (a semi-join that adaptive
    execution broadcasts when the candidates are measured small) are then
    grouped by their exact bytes, so a hash collision cannot merge different
    values.
    """
    fingerprint = [F.xxhash64("value").alias("_h"), F.length("value").alias("_l")]
    candidates = (
        messages.select("topic", *fingerprint)
        .groupBy("topic", "_h", "_l")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    first = F.min(F.struct(F.col("timestamp"), F.col("partition"), F.col("offset")))
    return (
        messages.select("topic", "value", "timestamp", "partition", "offset", *fingerprint)
        .join(candidates, ["topic", "_h", "_l"], "left_semi")
        .groupBy("topic", "value")
        .agg(F.count(F.lit(1)).alias("n_copies"), first.alias("_f"))
        .filter(F.col("n_copies") > 1)
        .select(
            "topic",
            "value",
            "n_copies",
            F.col("_f.partition").alias("first_offset_partition"),
            F.col("_f.offset").alias("first_offset"),
        )
    )


REPUBLISHED_MESSAGE_AUDIT_SQL = """
SELECT topic, value, count(*) AS n_copies,
       arg_min(partition, (timestamp, partition, "offset")) AS first_offset_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset
FROM topic_messages GROUP BY topic, value HAVING count(*) > 1
"""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, partition, count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM topic_messages GROUP BY 1, 2
"""


# --- current state -----------------------------------------------------------


POSITION = ("message_timestamp", "partition", "offset")


def latest_rows(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Per key its row of the latest message, columns as in ``rows``; rows with a null in their key are left out.

    Latest is the greatest message timestamp, then partition, then offset; a
    null position comes before all others. ``max_by`` keeps one row per key in
    an aggregate with map-side combine, so copies of a message cost nothing
    after it, and taking the latest rows again changes nothing.
    """
    keys = list(keys)
    others = F.struct(*[F.col(c) for c in rows.columns if c not in keys])
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    latest = rows.where(known).groupBy(*keys).agg(F.max_by(others, F.struct(*POSITION)).alias("_row"))
    return latest.select(*[c if c in keys else F.col("_row")[c].alias(c) for c in rows.columns])


def merge_order_updates(orders: DataFrame, decoded_orders: DataFrame) -> DataFrame:
    """``orders`` with each order that has messages replaced by its latest message's row."""
    latest = latest_rows(decoded_orders, ["order_id"]).select(*ORDERS.names)
    kept = orders.join(latest.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(latest)
