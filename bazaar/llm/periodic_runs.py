"""Find and collapse stretches in which a text loops: the same words over and over.

A run is a stretch of consecutive words with a smallest period q (words q apart
are identical) that repeats often enough and that no neighbouring word extends.
Runs of any period are found exactly, in one pass without a shuffle:

1. Recursive frequency splitting. Every word of a run stands in it once per
   repetition, so a word that is rarer than that within its segment belongs to
   no run and splits the segment. The parts are split again by their own counts
   until nothing changes; parts shorter than a run are dropped. Ordinary prose
   is gone after a round or two.
2. A lag scan of the segments that survive. For block lengths 1, 2, 4, ...
   every position looks up the distance to the next equal block. A run of
   period q shows as neighbouring positions whose distance is q at the first
   block length that is at least q, and only its smallest period does. The scan
   takes n log n steps even where a long text is one single loop.

Edge cases: a null text has no words, no runs and collapses to an empty text; so
does a blank one. Repeated rows get equal results, an empty table gives an empty
result, and all other columns pass through, except that a column named like a
result column is replaced by it. A very long text is a group of its own in its
task, with memory in proportion to its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.words import BLANK_SEPARATED, Words, split_words, with_columns

RUNS = T.ArrayType(
    T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), containsNull=False
)


@dataclass(frozen=True)
class RunSize:
    """How long a run is at least: in words, and in repetitions of its period."""

    words: int = 24
    repeats: int = 3

    def __post_init__(self) -> None:
        if self.repeats < 3:
            raise ValueError("a run repeats its period three times at least")


@dataclass
class Runs:
    """Runs as numbers of their first word, their length and their period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def split_by_frequency(words: np.ndarray, segment: np.ndarray, size: RunSize) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may lie in a run, and the number of the segment each belongs to.

    ``words`` and ``segment`` number the words and the texts they belong to.
    """
    at = np.flatnonzero(np.bincount(segment)[segment] >= size.words)
    segment = segment[at]
    stable: list[tuple[np.ndarray, np.ndarray]] = []
    settled = 0
    while len(at):
        pairs = _ranks(segment * (int(words.max()) + 1) + words[at])
        rare = np.bincount(pairs)[pairs] < size.repeats
        changes = np.zeros(int(segment.max()) + 1, bool)
        changes[segment[rare]] = True
        done = ~changes[segment]
        if done.any():
            numbers = _ranks(segment[done]) + settled
            stable.append((at[done], numbers))
            settled = int(numbers[-1]) + 1
        left = ~rare & ~done
        at, segment = at[left], segment[left]
        if not len(at):
            break
        opens = np.ones(len(at), bool)
        opens[1:] = (np.diff(at) > 1) | (np.diff(segment) != 0)
        segment = np.cumsum(opens) - 1
        long_enough = np.bincount(segment)[segment] >= size.words
        at, segment = at[long_enough], segment[long_enough]
    if not stable:
        return np.array([], np.int64), np.array([], np.int64)
    return np.concatenate([s[0] for s in stable]), np.concatenate([s[1] for s in stable])


def scan_lags(words: np.ndarray, at: np.ndarray, segment: np.ndarray, size: RunSize) -> Runs:
    """Every run within the segments; ``at`` holds each segment's positions in one piece."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    lengths = np.bincount(segment)
    left = np.cumsum(lengths)[segment] - np.arange(len(at))  # words to the segment's end
    blocks = _ranks(segment * (int(words.max()) + 1) + words[at])
    block = 1
    here = np.flatnonzero(lengths[segment] >= size.words)
    while len(here):
        order = here[np.argsort(blocks[here], kind="stable")]
        lag = np.zeros(len(at) + 1, np.int64)
        equal = blocks[order[1:]] == blocks[order[:-1]]
        lag[order[:-1][equal]] = np.diff(order)[equal]
        lag[(lag <= block // 2) | (lag > block)] = 0
        turns = np.flatnonzero(np.diff(lag, prepend=0))
        firsts = turns[lag[turns] > 0]
        period = lag[firsts]
        length = np.append(turns, len(lag))[np.searchsorted(turns, firsts) + 1] - firsts + period + block - 1
        good = length >= np.maximum(size.words, size.repeats * period)
        found.append((at[firsts[good]], length[good], period[good]))
        # Blocks twice as long, where their segment can hold a run of the next periods.
        here = here[(left[here] >= 2 * block) & (lengths[segment[here]] >= size.repeats * (block + 1))]
        doubled = blocks[here] * (int(blocks.max()) + 1) + blocks[here + block] if len(here) else here
        blocks[here] = _ranks(doubled)
        block *= 2
    start, length, period = (np.concatenate(parts) for parts in zip(*found))
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def runs_of(words: Words, size: RunSize) -> Runs:
    """The runs of all texts by start, then period; starts count from the first word of the first text."""
    none = np.array([], np.int64)
    if not len(words.hashes):
        return Runs(none, none, none)
    numbers = _ranks(words.hashes)
    at, segment = split_by_frequency(numbers, words.owner(), size)
    return scan_lags(numbers, at, segment, size) if len(at) else Runs(none, none, none)


def _marked(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the given stretches."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def collapse(words: Words, runs: Runs) -> pa.Array:
    """Each text's words joined by one space, of every run only the first period."""
    kept = np.flatnonzero(~_marked(len(words.hashes), runs.start + runs.period, runs.start + runs.length))
    starts, ends = words.starts[kept], words.ends[kept] + 1  # with the byte after the word
    bounds = np.searchsorted(kept, words.first)
    filled = np.flatnonzero(np.diff(bounds))
    ends[bounds[filled + 1] - 1] -= 1
    offsets = np.zeros(len(kept) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    data = words.data.copy()
    data[words.ends] = 0x20
    data = data[_marked(len(data), starts, ends)]
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(offsets[bounds].copy()), pa.py_buffer(data)
    ).cast(pa.string())


def find_runs(docs: DataFrame, size: RunSize = RunSize(), text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, every run by start, then period, and ``collapsed``, the text without the repetitions."""
    keep = [c for c in docs.columns if c not in ("runs", "collapsed")]
    schema = T.StructType([docs.schema[c] for c in keep])
    schema = schema.add("runs", RUNS, False).add("collapsed", T.StringType(), False)

    def work(texts: list[bytes | None]) -> dict[str, pa.Array]:
        words = split_words(texts, BLANK_SEPARATED, fold=False)
        runs = runs_of(words, size)
        bounds = np.searchsorted(runs.start, words.first)
        own = runs.start - np.repeat(words.first[:-1], np.diff(bounds))
        fields = [pa.array(x, pa.int64()) for x in (own, runs.length, runs.period)]
        rows = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        return {
            "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
            "collapsed": collapse(words, runs),
        }

    return docs.mapInArrow(with_columns(work, text, keep), schema)


def _most_repeated(runs: Column) -> Column:
    """The run with the greatest length over period, the first of equals; null without runs."""
    none = F.lit(None).cast(RUNS.elementType)
    return F.reduce(
        runs,
        none,
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the most repeated one, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text")).withColumn("best", _most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("best")[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * F.col("best")["length"] / F.col("best")["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
