"""Near-duplicate documents by an inverted join over MinHash coordinates.

Two documents are linked if their sets of word shingles are similar enough;
a component of linked documents is one group of copies.

1. One pass turns every text into its set's size, a 128-bit key of the set and
   COORDINATES MinHash values. Documents with equal sets become one node, so
   exact copies, however many, cost one node.
2. Every node is posted under each of its coordinate values. Linked nodes agree
   in at least `Similarity.matches` coordinates (the chance that a pair at
   the threshold does not is below MISSED), so values that no other node has are dropped, and
   of the rest, rarest first, all but the last matches - 1 suffice to meet:
   the frequent values at the end are skipped.
3. Nodes that meet are not paired with each other. Each list names a centre,
   the node sharing most values with others, and its members are compared with
   that on whole sets. This gives links, and for every member its edits: the
   shingles in which it and the centre differ. Links join components.
4. Only centres whose members are in several components are looked at again.
   Two members differ in their edits less twice those they share, and they can
   share only edits that more than one member has. For most pairs that proves
   that they are no link; the edits of the others give their exact similarity.
   So no link is lost, and a large group of copies costs about one
   comparison per member.

Edge cases: null, empty and blank texts have no shingles and stay alone; a
text of fewer words than a shingle is one shingle; documents without an id take
part, but name a group only if it has no id at all; repeated rows get equal
results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.set_links import further_links, is_link
from bazaar.llm.words import BLANK_SEPARATED, MULTIPLIER, groups, scramble, split_words, window_hashes
from bazaar.session import checkpointed

COORDINATES = 64
MISSED = 1e-7  # chance that a pair at the threshold agrees in fewer coordinates than required


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words, and the least Jaccard similarity of a link in percent."""

    width: int = 3
    percent: int = 85

    @property
    def matches(self) -> int:
        """Coordinates in which linked documents agree."""
        p, below, count = self.percent / 100, 0.0, 0
        while count < COORDINATES:
            below += comb(COORDINATES, count) * p**count * (1 - p) ** (COORDINATES - count)
            if below > MISSED:
                break
            count += 1
        return max(1, count)


def shingle_sets(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, each text's sorted, and where each text's begin."""
    words = split_words(texts, BLANK_SEPARATED, fold=True)
    first = words.first
    shingles = window_hashes(words.hashes, width)
    sets = []
    for i in range(len(texts)):
        begin, end = first[i], first[i + 1]
        if end - begin >= width:
            sets.append(np.unique(shingles[begin : end - width + 1]))
        elif end > begin:
            sets.append(scramble(window_hashes(words.hashes[begin:end], int(end - begin)) + np.uint64(1)))
        else:
            sets.append(np.zeros(0, np.uint64))
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=bounds[1:])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), bounds


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of COORDINATES minima for each non-empty set."""
    begins = bounds[:-1][np.diff(bounds) > 0]
    seeds = scramble(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(MULTIPLIER))
    out = np.empty((len(begins), COORDINATES), np.uint64)
    for k in range(COORDINATES if len(begins) else 0):
        mixed = (shingles ^ seeds[k]) * (seeds[COORDINATES + k] | np.uint64(1))
        mixed ^= mixed >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(mixed * np.uint64(MULTIPLIER), begins)
    return out


def _sketch(width: int):
    """For mapInArrow: a text's set size, set key and signature in place of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in groups(batch):
                shingles, bounds = shingle_sets(texts, width)
                sizes = np.diff(bounds)
                filled = sizes > 0
                begins = bounds[:-1][filled]
                keys = np.zeros((len(texts), 2), np.uint64)
                if len(begins):
                    keys[filled, 0] = np.add.reduceat(scramble(shingles), begins)
                    keys[filled, 1] = np.add.reduceat(scramble(shingles ^ np.uint64(MULTIPLIER)), begins)
                values = pa.array(signatures(shingles, bounds).view(np.int64).ravel())
                offsets = np.concatenate([[0], np.cumsum(filled)]) * COORDINATES
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "text_key": part.column("text_key"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_a": pa.array(keys[:, 0].view(np.int64)),
                    "set_b": pa.array(keys[:, 1].view(np.int64)),
                    "signature": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                })

    return run


def sketch(docs: DataFrame, how: Similarity) -> DataFrame:
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, n_shingles long, set_a long, set_b long, signature array<long>"
    return rows.mapInArrow(_sketch(how.width), schema)


def _named() -> Column:
    """Orders the documents of a group: those with an id first, by id."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")


def _meeting_lists(nodes: DataFrame, matches: int) -> DataFrame:
    """(value, node, shared): the lists in which all nodes that agree in ``matches`` coordinates meet."""
    posts = nodes.select("node", F.explode("signature").alias("value"))
    frequent = posts.groupBy("value").agg(F.count("*").alias("posted")).where("posted > 1")
    by_node = Window.partitionBy("node")
    ranked = posts.join(frequent, "value").withColumn("shared", F.count("*").over(by_node))
    ranked = ranked.withColumn("rank", F.row_number().over(by_node.orderBy("posted", "value")))
    return ranked.where(F.col("rank") <= F.col("shared") - (matches - 1)).select("value", "node", "shared")


COMPARED = "a long, b long, size_a long, size_b long, edits array<long>"


def _compare(width: int):
    """For mapInArrow: the set sizes of each pair (a, b), and the shingles that only one of them has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in groups(batch, "text_a"):
                others = part.column("text_b").cast(pa.large_binary()).to_pylist()
                (sets_a, at_a), (sets_b, at_b) = shingle_sets(texts, width), shingle_sets(others, width)
                edits = []
                for i in range(len(texts)):
                    both = np.concatenate([sets_a[at_a[i] : at_a[i + 1]], sets_b[at_b[i] : at_b[i + 1]]])
                    both.sort()
                    same = both[1:] == both[:-1]
                    edits.append(both[~(np.append(same, False) | np.insert(same, 0, False))].view(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "a": part.column("a"),
                    "b": part.column("b"),
                    "size_a": pa.array(np.diff(at_a), pa.int64()),
                    "size_b": pa.array(np.diff(at_b), pa.int64()),
                    "edits": pa.array(edits, pa.list_(pa.int64())),
                })

    return run


def _compared(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    full = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return full.select("a", "b", "text_a", "text_b").mapInArrow(_compare(how.width), COMPARED)


def _texts_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) for ``nodes`` (node, best)."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    wanted = nodes.select("node", F.col("best.doc_id").alias("_id"), F.col("best.text_key").alias("_key"))
    on = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return keyed.join(wanted, on).select("node", "text").dropDuplicates(["node"])


def find_components(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_shingles and ``best``, the document that stands for its group."""
    sketched = checkpointed(sketch(docs, how))
    nodes = sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min(_named()).alias("best"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    nodes = checkpointed(nodes.withColumn("node", F.monotonically_increasing_id()))
    lists = checkpointed(_meeting_lists(nodes, how.matches))
    centres = lists.groupBy("value").agg(F.min(F.struct(-F.col("shared"), "node")).alias("centre"))
    pairs = lists.join(centres, "value").select(F.col("node").alias("a"), F.col("centre.node").alias("b")).where("a <> b").distinct()
    texts = checkpointed(_texts_of(nodes.join(lists.select("node").distinct(), "node"), docs))
    compared = checkpointed(_compared(pairs, texts, how)).withColumn("n_edits", F.size("edits"))
    links = compared.where(is_link(how.percent)).select("a", "b")
    joined = checkpointed(connected_components(links))
    more = checkpointed(further_links(compared, joined, how.percent))
    if more.head(1):
        joined = checkpointed(connected_components(links.unionByName(more)))
    grouped = nodes.select("set_a", "set_b", "node", "best").join(joined, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    named = grouped.groupBy("component").agg(F.min("best").alias("named"))
    by_set = grouped.join(named, "component").select("set_a", "set_b", "named")
    rows = sketched.drop("signature").join(by_set, ["set_a", "set_b"], "left")
    return rows.select("doc_id", "text_key", "n_shingles", F.coalesce("named", _named()).alias("best"))


def keep_one_of_each_group(docs: DataFrame, how: Similarity = Similarity(width=5, percent=80)) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates; documents without words all stay."""
    found = find_components(docs, how)
    kept = found.where((F.col("n_shingles") == 0) | (_named() == F.col("best")))
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), F.struct(*docs.columns).alias("row"))
    same = rows["_id"].eqNullSafe(kept["_id"]) & (rows["_key"] == kept["_key"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["_id", "_key"]).select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its least id, which is the one kept."""
    found = find_components(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    named = F.col("best.doc_id")
    return found.select("doc_id", "n_shingles", named.alias("component_id"), F.col("doc_id").eqNullSafe(named).alias("kept"))
