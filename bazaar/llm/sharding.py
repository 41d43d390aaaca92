"""Shards of near-equal bytes by longest-processing-time scheduling of groups that stay together.

Rows with equal texts form a group. Groups go, largest first, to the shard
with the fewest bytes so far, found through a heap. Billions of small groups
would not fit such a heap, and need not: only a group above a share of a
shard (a ``UNITS``-th) is scheduled by itself, and there can be at most
shards * UNITS of those; smaller groups are first gathered by hash into as many
bundles. So the heap handles at most twice that number of entries whatever the
input's size, and the tables that carry the result back are as small.

Groups are never split: a group above a shard's fair share makes its shard
larger, and the others share the rest evenly.

Edge cases: a null text has no bytes and groups with empty ones; repeated rows
share a shard and get slots of their own; an empty table gives an empty
result; other columns pass through, except that a column named like a result
column is replaced by it.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.session import checkpointed

UNITS = 256  # a shard's parts: the balance is within about a UNITS-th of a shard
ROW_BYTES = 16  # what a row takes besides its text
SHARDS = 40


def row_size(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def group_key(text: str = "text") -> Column:
    """128 bits of the text, equal for equal texts."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def schedule(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """Each entry's shard: the largest first, to the least loaded; ties by name and shard number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[name] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """``docs`` with ``shard``; the rows themselves are not shuffled, only one size per group is."""
    spark = docs.sparkSession
    groups = checkpointed(
        docs.select(group_key(text).alias("group"), row_size(text).alias("size")).groupBy("group").agg(F.sum("size").alias("size"))
    )
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = shards * UNITS
    large = F.col("size") * parts > total  # at most ``parts`` groups
    bundle = F.pmod(F.xxhash64("group"), F.lit(parts)).cast("string")
    entries = groups.groupBy(F.when(large, F.hex("group")).otherwise(bundle).alias("entry")).agg(F.sum("size").alias("size"))
    placed = schedule({r.entry: r.size for r in entries.collect()}, shards)
    table = spark.createDataFrame(list(placed.items()), "_entry string, _shard int")
    whole = F.broadcast(table.where(F.length("_entry") == 32))
    bundles = F.broadcast(table.where(F.length("_entry") < 32))
    # The row travels whole, so no column of it can clash with those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), group_key(text).alias("group"))
    rows = rows.join(whole.toDF("_whole", "_own"), F.hex("group") == F.col("_whole"), "left")
    rows = rows.join(bundles, F.pmod(F.xxhash64("group"), F.lit(parts)).cast("string") == F.col("_entry"), "left")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "shard"]
    return rows.select(*kept, F.coalesce("_own", "_shard").alias("shard"))


def number_slots(rows: DataFrame) -> DataFrame:
    """``rows`` (narrow, with ``shard``) with ``slot``, counting from 0 without gaps in each shard.

    Rows are numbered within the part of a shard that one task wrote, and each
    part starts where the parts before it end, so no task sorts a whole shard.
    """
    held = checkpointed(rows.withColumn("_part", F.spark_partition_id()))
    parts = held.groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_part").orderBy(*[c for c in ("doc_id",) if c in rows.columns] or ["shard"])
    numbered = held.withColumn("_row", F.row_number().over(within) - 1).join(starts, ["shard", "_part"])
    return numbered.select(*rows.columns, (F.col("_start") + F.col("_row")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and the place in it of every document, with size and checksum of its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rows = assign_shards(docs).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return number_slots(rows).withColumn("grown_shard", F.lit(None).cast("int"))
