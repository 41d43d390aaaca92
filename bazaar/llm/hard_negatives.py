"""Mine hard negatives: rows of other labels that score almost as high as an anchor's true partners.

Scores are inner products of whole numbers, so they are exact and ties are real.
Anchors are taken in blocks of bounded size, which every task gets, and each block
meets all rows where they lie: no row is shuffled, and no pair but the best leaves
its task. Within a task the rows come by falling length, in buckets:

* a bucket whose longest row cannot reach an anchor's threshold is left out;
* a bucket holds the sorted list of every coordinate of its rows' directions. The
  threshold bounds the angle between anchor and row, hence the range in which each
  coordinate must lie. The ranges for the anchor's largest coordinates, its focus,
  select rows from the lists, and only rows that all of them select are verified.
  Where the ranges are wide, the whole bucket is verified in one product;
* each verified row can raise the threshold for the buckets that follow.

Edge cases: rows with a null id, label or vector, or with a null or non-finite
component take no part. A shorter vector counts as padded with zeros. Ties go to
the smaller id. Every copy of a repeated row takes a rank of its own, but an anchor
is asked about once and never meets rows with its own id. Anchors without
partners, and partners without hard negatives, give no row; so do empty tables.
Further columns are not read. Scores are exact below 2**53, components below 2**24.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import checkpointed, job_dir

FOUND = "anchor_id long, range long, partner_id long, partner_score long, row_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
FIRST_BUCKET, LARGEST_BUCKET = 64, 1024  # rows; the first ones only set thresholds
NARROW = 0.25  # of a bucket: where a focus range selects less, rows are looked up one by one


@dataclass(frozen=True)
class Mining:
    """How many partners an anchor has, and which scores make a row a hard negative of one."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80  # of the partner's score
    most_percent: int = 100
    scale: int = 256  # components are multiplied by it and rounded down
    focus: int = 4  # coordinates looked up for an anchor
    block: int = 2048  # anchors held by a task at once, on average


@dataclass
class Questions:
    """A block of anchors and, per anchor, one or more score ranges whose best rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    wanted: int
    low: np.ndarray  # by anchor and range, as all below; NaN high: no such range
    high: np.ndarray
    partner: np.ndarray
    partner_score: np.ndarray


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, cut or padded with zeros."""
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    flat = np.asarray(vectors.flatten(), np.float64)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes)[inside], column[inside]] = flat[inside]
    return out


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def coordinate_ranges(focus: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which values a direction's coordinates lie if its cosine with the anchor is ``cosine`` or more."""
    own, reach = np.arccos(np.clip(focus, -1, 1)), np.arccos(np.clip(cosine, -1, 1))[:, None]
    slack = 1e-6
    return np.cos(np.minimum(np.pi, own + reach)) - slack, np.cos(np.maximum(0, own - reach)) + slack


class Search:
    """The best rows seen so far for every range of a block's questions."""

    def __init__(self, questions: Questions, focus: int):
        self.q = questions
        self.directions, self.lengths = _directions(questions.vectors)
        self.focus = np.argsort(-np.abs(self.directions), axis=1)[:, :focus]
        self.threshold = questions.low.copy()
        self.slots = np.array([], np.int64)  # anchor * ranges + range
        self.scores, self.rows = np.array([]), np.array([], np.int64)

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        """Scores of all anchors with the bucket's rows; -inf where a row cannot reach the threshold."""
        directions, lengths = _directions(vectors)
        scores = np.full((len(self.q.ids), len(vectors)), -np.inf)
        needed = np.where(np.isnan(self.q.high), np.inf, self.threshold).min(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(needed > 0, needed / (self.lengths * lengths.max()), -1.0)
        ranks = np.argsort(directions, axis=0)
        lists = np.take_along_axis(directions, ranks, axis=0)
        low, high = coordinate_ranges(np.take_along_axis(self.directions, self.focus, axis=1), cosine)
        first, last = np.zeros(self.focus.shape, np.int64), np.zeros(self.focus.shape, np.int64)
        for c in np.unique(self.focus):
            asked = self.focus == c
            first[asked] = np.searchsorted(lists[:, c], low[asked], side="left")
            last[asked] = np.searchsorted(lists[:, c], high[asked], side="right")
        possible = cosine <= 1 + 1e-9
        narrow = possible & ((last - first).min(axis=1, initial=len(vectors)) < NARROW * len(vectors))
        whole = possible & ~narrow
        scores[whole] = self.q.vectors[whole] @ vectors.T
        for a in np.flatnonzero(narrow):
            selected = np.zeros(len(vectors), np.int64)
            for c, i, j in zip(self.focus[a], first[a], last[a]):
                selected[ranks[i:j, c]] += 1
            rows = np.flatnonzero(selected == len(self.focus[a]))
            scores[a, rows] = vectors[rows] @ self.q.vectors[a]
        return scores

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take a bucket of rows into account."""
        scores = self._scores(vectors)
        equal = self.q.labels[:, None] == labels[None, :]
        open_to = (equal if self.q.same_label else ~equal) & (self.q.ids[:, None] != ids[None, :])
        scores[~open_to] = -np.inf
        ranges = self.q.low.shape[1]
        slots, found, rows = [self.slots], [self.scores], [self.rows]
        for r in range(ranges):
            least = np.maximum(self.threshold[:, r, None], -np.finfo(float).max)
            anchor, row = np.nonzero((scores >= least) & (scores <= self.q.high[:, r, None]))
            slots.append(anchor * ranges + r)
            found.append(scores[anchor, row])
            rows.append(ids[row])
        self._keep_best(np.concatenate(slots), np.concatenate(found), np.concatenate(rows))

    def _keep_best(self, slots: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        order = np.lexsort((rows, -scores, slots))
        slots = slots[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        best = rank < self.q.wanted
        self.slots, self.scores, self.rows = slots[best], scores[order][best], rows[order][best]
        last = rank[best] == self.q.wanted - 1
        self.threshold.reshape(-1)[self.slots[last]] = self.scores[last]

    def found(self) -> pa.RecordBatch:
        anchor, column = np.divmod(self.slots, self.q.low.shape[1])
        partner, score = self.q.partner[anchor, column], self.q.partner_score[anchor, column]
        values = (self.q.ids[anchor], column, partner, score, self.rows, self.scores)
        names = ("anchor_id", "range", "partner_id", "partner_score", "row_id", "score")
        return pa.RecordBatch.from_pydict({n: pa.array(v.astype(np.int64)) for n, v in zip(names, values)})


def _best_rows(rows: DataFrame, questions: Questions, focus: int) -> DataFrame:
    """The best rows of every range over all tasks, with their ``rank``."""
    held = rows.sparkSession.sparkContext.broadcast(questions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(held.value, focus)
        size = FIRST_BUCKET
        for batch in batches:
            start = 0
            while start < len(batch):
                part = batch.slice(start, size)
                vectors = _matrix(part.column("vector"), held.value.vectors.shape[1])
                search.add(np.asarray(part.column("vec_id")), np.asarray(part.column("label")), vectors)
                start += size
                size = min(2 * size, LARGEST_BUCKET)
        yield search.found()

    best = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "row_id")
    found = rows.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= questions.wanted)


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, their vectors in whole numbers and their labels as keys."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("float"))
    return rows.where("vec_id is not null and label is not null").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), whole.alias("vector")
    )


def _ask(anchors: pa.Table, positives: pa.Table | None, how: Mining) -> Questions:
    """Questions for an anchor's partners, or for the hard negatives of the partners given."""
    ids = np.asarray(anchors["vec_id"])
    order = np.argsort(ids)
    ids, labels = ids[order], np.asarray(anchors["label"])[order]
    column = anchors["vector"].combine_chunks()
    vectors = _matrix(column, max(np.asarray(column.value_lengths()).max(), 1))[order]
    ranges = 1 if positives is None else how.positives
    shape = (len(ids), ranges)
    low, high = np.full(shape, -np.inf), np.full(shape, np.inf if positives is None else np.nan)
    partner, score = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    if positives is not None:
        at = np.searchsorted(ids, np.asarray(positives["anchor_id"])), np.asarray(positives["rank"]) - 1
        partner[at], score[at] = np.asarray(positives["row_id"]), np.asarray(positives["score"])
        low[at], high[at] = -(-score[at] * how.least_percent // 100), score[at] * how.most_percent // 100
    wanted = how.positives if positives is None else how.negatives
    return Questions(ids, labels, vectors, positives is None, wanted, low, high, partner, score)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, how: Mining = Mining()) -> DataFrame:
    """The hard negatives of every anchor and partner, by rank; ``rows`` have a vec_id, label and vector."""
    spark = rows.sparkSession
    by_length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = checkpointed(_usable(rows, how.scale).sortWithinPartitions(by_length.desc()))
    anchors = usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a"))
    anchors = checkpointed(anchors.select("vec_id", "a.label", "a.vector"))
    blocks = -(-anchors.count() // how.block)
    out = job_dir(spark, "hard_negatives")
    for block in range(blocks):
        mine = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not len(mine):
            continue
        positives = _best_rows(usable, _ask(mine, None, how), how.focus).toArrow()
        negatives = _best_rows(usable, _ask(mine, positives, how), how.focus)
        negatives.select(
            "anchor_id", F.col("partner_id").alias("positive_id"), "rank", F.col("row_id").alias("negative_id"),
            F.col("partner_score").alias("positive_score"), F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    return spark.read.schema(RESULT).parquet(out) if blocks else spark.createDataFrame([], RESULT)
