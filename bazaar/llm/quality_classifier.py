"""Learn what good text looks like as a few weighted rules, and score every document with them.

1. One pass over the whole texts takes their statistics: lengths, kinds of
   characters, repetition. Only these narrow rows are kept for what follows.
2. A forest of shallow trees is grown on labelled rows. Every path from a root
   to a node is a rule, a conjunction of limits on statistics.
3. A logistic model with a lasso penalty weighs the rules and drops most.
4. The rules left are compiled into one Spark column expression, so scoring is
   an ordinary projection without a model object.

Edge cases: a null text counts as an empty one and gets a score like any other.
Rows without a label teach nothing, and a repeated row counts each time. Without
labelled rows every score is 0.5; if all labels agree, it is their smoothed share.
An empty table gives an empty result. All columns of the documents pass through,
except that one named ``score`` is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.words import BLANK_SEPARATED, byte_class, split_words, window_hashes, with_columns
from bazaar.session import checkpointed

STATISTICS = (
    "words",
    "characters_per_word",
    "longest_word",
    "words_per_line",
    "words_per_sentence",
    "capital_share",  # of the letters A-Z and a-z
    "digit_share",  # of all characters of words, as the next two
    "symbol_share",
    "bar_share",
    "stutter_share",  # words equal to the one before
    "distinct_share",
    "repeated_share",  # windows of three words that stood in the text before
)
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&<>@^_~=+\\/{}[]", np.uint8))
LETTERS = ~byte_class([(65, 90), (97, 122)])


@dataclass(frozen=True)
class Training:
    """How much is learned from, and how the rules are made."""

    most_rows: int = 50_000  # labelled rows used; beyond it a sample by hash
    trees: int = 30
    depth: int = 3
    penalty: float = 0.001
    seed: int = 17


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies above its lower limit and not above its upper one."""

    limits: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        parts = []
        for name, low, high in self.limits:
            if low > -np.inf:
                parts.append(F.col(name) > F.lit(low))
            if high < np.inf:
                parts.append(F.col(name) <= F.lit(high))
        return reduce(Column.__and__, parts)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and a constant, as log odds of a good text."""

    constant: float
    weights: tuple[tuple[Rule, float], ...] = ()

    def score(self) -> Column:
        """The probability of a good text, over the columns of statistics."""
        odds = F.lit(self.constant)
        for rule, weight in self.weights:
            odds = odds + F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def _earlier_equals(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether an equal value of the same owner stands before each place."""
    order = np.lexsort((hashes, owner))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (np.diff(owner[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
    return again


def measure(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The statistics of each text; 0 where there is nothing to measure."""
    words = split_words(texts, BLANK_SEPARATED, fold=False)
    data, owner, n = words.data, words.owner(), words.counts()

    def count(member: np.ndarray) -> np.ndarray:
        return np.add.reduceat(member, words.texts[:-1], dtype=np.int64)

    def per(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    def of_words(flags: np.ndarray, owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners[flags], minlength=len(n))

    characters = count(((data & 0xC0) != 0x80) & BLANK_SEPARATED[data])
    capitals = count((data >= 65) & (data <= 90))
    longest = np.zeros(len(n), np.int64)
    np.maximum.at(longest, owner, words.ends - words.starts)
    stutter = np.zeros(len(owner), bool)
    stutter[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    windows = window_hashes(words.hashes, 3)
    inside = np.flatnonzero(owner[2:] == owner[: len(windows)]) if len(windows) else np.array([], np.int64)
    repeated = _earlier_equals(windows[inside], owner[inside])
    values = (
        n,
        per(characters, n),
        longest,
        per(n, count(data == 10)),
        per(n, count((data == 46) | (data == 33) | (data == 63))),
        per(capitals, count(LETTERS[data])),
        per(count((data >= 48) & (data <= 57)), characters),
        per(count(SYMBOLS[data]), characters),
        per(count(data == 124), characters),
        per(of_words(stutter, owner), n),
        1 - per(of_words(_earlier_equals(words.hashes, owner), owner), n),
        per(of_words(repeated, owner[inside]), n - 2),
    )
    return dict(zip(STATISTICS, values))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``row``, a struct of all columns of ``docs`` but the text, beside the statistics of the text."""
    others = [F.col(c) for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(F.lit(True).alias("text"), *others).alias("row"), "text")
    schema = T.StructType([packed.schema["row"], *[T.StructField(s, T.DoubleType()) for s in STATISTICS]])

    def work(texts: list[bytes | None]) -> dict[str, pa.Array]:
        return {name: pa.array(values, pa.float64()) for name, values in measure(texts).items()}

    return packed.mapInArrow(with_columns(work, keep=["row"]), schema)


def _paths(node, limits: dict[str, tuple[float, float]]) -> set[Rule]:
    """The rules of all nodes below ``node`` of a fitted tree; ``limits`` lead to it."""
    found = {Rule(tuple((s, *limits[s]) for s in STATISTICS if s in limits))} if limits else set()
    if node.getClass().getSimpleName() == "LeafNode":
        return found
    name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
    low, high = limits.get(name, (-np.inf, np.inf))
    found |= _paths(node.leftChild(), limits | {name: (low, min(high, threshold))})
    return found | _paths(node.rightChild(), limits | {name: (max(low, threshold), high)})


def learn(rows: DataFrame, how: Training = Training()) -> RuleModel:
    """Rules and weights from statistics with a ``label`` of 0.0 or 1.0; other labels are left out."""
    rows = rows.where("label in (0.0, 1.0)").select("label", *STATISTICS)
    counts = {label: n for label, n in rows.groupBy("label").count().collect()}
    bad, good = counts.get(0.0, 0), counts.get(1.0, 0)
    if not bad or not good:
        return RuleModel(log((good + 1) / (bad + 1)))
    share = min(1.0, how.most_rows / (bad + good))
    sample = rows.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1_000_000)) < int(1_000_000 * share))
    features = array_to_vector(F.array(*STATISTICS)).alias("features")
    # Few tasks, as the fits run many short jobs over these few rows.
    sample = checkpointed(sample.select("label", features, *STATISTICS).coalesce(4))
    forest = RandomForestClassifier(
        numTrees=how.trees, maxDepth=how.depth, featureSubsetStrategy="onethird", subsamplingRate=0.7,
        minInstancesPerNode=5, seed=how.seed,
    ).fit(sample)
    rules = sorted(set().union(*[_paths(t._java_obj.rootNode(), {}) for t in forest.trees]), key=lambda r: r.limits)
    if not rules:
        return RuleModel(log((good + 1) / (bad + 1)))
    holds = array_to_vector(F.array(*[r.column().cast("double") for r in rules]))
    lasso = LogisticRegression(regParam=how.penalty, elasticNetParam=1.0, maxIter=50)
    fitted = lasso.fit(sample.select("label", holds.alias("features")))
    weights = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if w != 0]
    return RuleModel(float(fitted.intercept), tuple(weights))


def score_documents(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """``docs`` without the text, with ``score``; learned from ``labels``: a doc_id and a label of 0 or 1."""
    measured = checkpointed(with_statistics(docs))
    known = labels.select("doc_id", F.col("label").cast("double").alias("label"))
    rows = measured.select(F.col("row.doc_id").alias("doc_id"), *STATISTICS).join(known, "doc_id")
    model = learn(rows, how)
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("text", "score")]
    return measured.select(*others, model.score().alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a quarter of all ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score_documents(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
