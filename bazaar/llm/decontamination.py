"""Benchmark decontamination with a generalised suffix automaton.

The benchmark's items, as words, go into one suffix automaton. Training text
streams through it word by word, which tracks the longest run of words ending
at each position that also occurs in some item. Where that run is as long as a
window, every word in it belongs to a benchmark passage.

A benchmark of any size is handled in blocks of at most ``BLOCK_WORDS`` words:
each block's automaton is broadcast, and one pass over the documents matches
it. Long items are cut into pieces that overlap by a window less one word, so
every window lies whole in one piece. Before the automaton runs, words that
are not part of any three consecutive benchmark words are skipped: a match
long enough to count cannot contain them.

Edge cases: a null or wordless text has no hits and is clean; a null or
wordless item matches nothing; an item without an id counts under the id "";
repeated items count once per id; an empty benchmark leaves all documents
clean; other columns of the documents pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.words import ALPHANUMERIC, groups, split_words, window_hashes
from bazaar.session import checkpointed

WINDOW = 13
BLOCK_WORDS = 400_000
PIECE_WORDS = 10_000
PREFILTER = 3
ITEM_WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"  # after lower-casing A-Z


@dataclass
class SuffixAutomaton:
    """States of all word runs of the added pieces; ``items`` holds whose windows end in a state."""

    window: int
    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set[str]] = field(default_factory=dict)  # state of a whole window -> items with it
    short: dict[int, dict[int, set[str]]] = field(default_factory=dict)  # state -> length of a short item -> ids

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.moves.append(moves)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the run in ``last`` followed by ``word``."""
        known = self.moves[last].get(word)
        if known is not None and self.lengths[known] == self.lengths[last] + 1:
            return known
        new = None if known is not None else self._state(self.lengths[last] + 1, {}, 0)
        at = last
        while new is not None and at >= 0 and word not in self.moves[at]:
            self.moves[at][word] = new
            at = self.links[at]
        if at < 0:
            return new
        target = self.moves[at][word]
        if self.lengths[target] != self.lengths[at] + 1:
            old, target = target, self._state(self.lengths[at] + 1, dict(self.moves[target]), self.links[target])
            self.links[old] = target
            while at >= 0 and self.moves[at].get(word) == old:
                self.moves[at][word] = target
                at = self.links[at]
        if new is None:
            return target
        self.links[new] = target
        return new

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def holder(self, state: int) -> int:
        """The state of the last ``window`` words of a run that long in ``state``."""
        while self.lengths[self.links[state]] >= self.window:
            state = self.links[state]
        return state

    def mark(self, item: str, words: list[int]) -> None:
        """Note ``item`` at the states of its windows; call it once every piece has been added."""
        state = 0
        for position, word in enumerate(words):
            state = self.moves[state][word]
            if position + 1 >= self.window:
                self.items.setdefault(self.holder(state), set()).add(item)
        if 0 < len(words) < self.window:
            self.short.setdefault(state, {}).setdefault(len(words), set()).add(item)

    def match(self, words: list[int], found: set[str]) -> list[tuple[int, int]]:
        """Spans of ``words`` within windows, as (first, end); the items they belong to go into ``found``."""
        moves, links, lengths, window = self.moves, self.links, self.lengths, self.window
        state = length = 0
        spans = []
        for position, word in enumerate(words):
            while state and word not in moves[state]:
                state = links[state]
                length = lengths[state]
            state = moves[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= window:
                spans.append((position + 1 - length, position + 1))
                found |= self.items[self.holder(state)]
            if self.short and length:
                at = state
                while at > 0:
                    for size, ids in self.short.get(at, {}).items():
                        if size <= length:
                            spans.append((position + 1 - size, position + 1))
                            found |= ids
                    at = links[at]
        return spans


@dataclass
class Block:
    """A matcher for one block of the benchmark."""

    automaton: SuffixAutomaton
    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place
    runs: np.ndarray  # sorted hashes of the benchmark's runs of ``width`` words
    width: int
    shortest: int  # words of the shortest match that counts


def build_block(pieces: list[tuple[str, str]], window: int) -> Block | None:
    """The matcher of ``pieces`` (item id, text of one piece), or None if they hold no word."""
    words = split_words([text.encode() for _, text in pieces], ALPHANUMERIC, fold=True)
    if not len(words.hashes):
        return None
    counts = words.counts()
    shortest = int(min(window, counts[counts > 0].min()))
    width = min(PREFILTER, shortest)
    runs, owner = window_hashes(words.hashes, width), words.owner()
    whole = owner[width - 1 :] == owner[: len(runs)]
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    automaton = SuffixAutomaton(window)
    parts = [numbers[words.first[i] : words.first[i + 1]].tolist() for i in range(len(pieces))]
    for part in parts:
        automaton.add(part)
    for (item, _), part in zip(pieces, parts, strict=True):
        automaton.mark(item, part)
    return Block(automaton, vocabulary, np.unique(runs[whole]), width, shortest)


def _members(sorted_values: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Whether each of ``x`` is in ``sorted_values``, by a small table first, as most are not."""
    bits = np.uint64(64 - 20)
    table = np.zeros(1 << 20, bool)
    table[sorted_values >> bits] = True
    out = table[x >> bits]
    maybe = np.flatnonzero(out)
    place = np.minimum(np.searchsorted(sorted_values, x[maybe]), len(sorted_values) - 1)
    out[maybe] = sorted_values[place] == x[maybe]
    return out


def match_texts(texts: list[bytes | None], block: Block) -> tuple[np.ndarray, dict[int, tuple[list, set[str]]]]:
    """Words per text and, for texts with hits, their spans of words and the items found."""
    words = split_words(texts, ALPHANUMERIC, fold=True)
    width, n = block.width, len(words.hashes)
    runs = window_hashes(words.hashes, width)
    candidate = np.zeros(n, bool)
    known = _members(block.runs, runs)
    for k in range(width):
        candidate[k : k + len(runs)] |= known
    # A stretch of candidates goes through the automaton as one run of words of one text.
    owner = words.owner()
    joined = candidate[1:] & candidate[:-1] & (owner[1:] == owner[:-1]) if n else candidate
    begins = np.flatnonzero(candidate & np.concatenate([[True], ~joined])) if n else np.array([], np.int64)
    ends = np.flatnonzero(candidate & np.concatenate([~joined, [True]])) + 1 if n else begins
    found: dict[int, tuple[list, set[str]]] = {}
    for begin, end in zip(begins, ends, strict=True):
        if end - begin < block.shortest:
            continue
        hashes = words.hashes[begin:end]
        place = np.minimum(np.searchsorted(block.vocabulary, hashes), len(block.vocabulary) - 1)
        numbers = np.where(block.vocabulary[place] == hashes, place, -1).tolist()
        items: set[str] = set()
        if spans := block.automaton.match(numbers, items):
            text = int(owner[begin])
            shift = int(begin - words.first[text])
            spots, ids = found.setdefault(text, ([], set()))
            spots += [(a + shift, b + shift) for a, b in spans]
            ids |= items
    return words.counts(), found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ``spans`` as disjoint spans in order."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return [(a, b) for a, b in out]


SPAN = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])
FOUND = T.StructType(
    [T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(SPAN))]
    + [T.StructField("items", T.ArrayType(T.StringType()))]
)
FOUND_ARROW = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))]
    + [("items", pa.list_(pa.string()))]
)


def _match_block(docs: DataFrame, block: Block | None) -> DataFrame:
    """``docs`` (row, text, found) with this block's matches added to ``found``."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in groups(batch):
                if shared.value is None:
                    counts, found = split_words(texts, ALPHANUMERIC, fold=True).counts(), {}
                else:
                    counts, found = match_texts(texts, shared.value)
                rows = []
                for i, earlier in enumerate(part.column("found").to_pylist()):
                    spans, items = found.get(i, ([], set()))
                    if earlier:
                        spans = spans + [(s["first"], s["end"]) for s in earlier["spans"]]
                        items = items | set(earlier["items"])
                    merged = [{"first": a, "end": b} for a, b in merge_spans(spans)]
                    rows.append({"n_words": int(counts[i]), "spans": merged, "items": sorted(items)})
                yield part.set_column(part.schema.get_field_index("found"), "found", pa.array(rows, FOUND_ARROW))

    return docs.mapInArrow(run, docs.schema)


def benchmark_pieces(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The items as (item_id, piece) texts of at most PIECE_WORDS words, whole windows in each."""
    words = F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                 F.lit(ITEM_WORD), F.lit(0))
    step = PIECE_WORDS - window + 1
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             words.alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.lit(0), F.size("words") - window)
    return items.select("item_id", "words", F.explode(F.sequence(F.lit(0), last, F.lit(step))).alias("at")).select(
        "item_id", F.slice("words", F.col("at") + 1, PIECE_WORDS).alias("words")
    ).select("item_id", F.size("words").alias("n"), F.array_join("words", " ").alias("piece"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row`` (the columns of ``docs`` but the text), ``text`` and ``found``: n_words, spans of words, items.

    The driver holds one block of the benchmark at a time, never the whole.
    """
    pieces = checkpointed(benchmark_pieces(benchmark, window).distinct())
    total = pieces.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # A block holds half its bound on average, so that the hash's unevenness stays below it.
    n_blocks = 1 if total <= BLOCK_WORDS else -(-2 * total // BLOCK_WORDS)
    numbered = pieces.withColumn("block", F.pmod(F.xxhash64("item_id", "piece"), F.lit(n_blocks)))
    others = [F.col(c) for c in docs.columns if c != "text"]
    out = docs.select(F.struct(F.lit(1).alias("text"), *others).alias("row"), "text",
                      F.lit(None).cast(FOUND).alias("found"))
    for k in range(n_blocks):
        rows = numbered.where(F.col("block") == k).select("item_id", "piece").collect()
        out = _match_block(out if k == 0 else checkpointed(out), build_block([tuple(r) for r in rows], window))
    return out


def n_hit() -> F.Column:
    """Words of the text within benchmark passages."""
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])


def is_contaminated(least_percent: int = 5) -> F.Column:
    """Whether passages cover at least ``least_percent`` of the words."""
    return (n_hit() > 0) & (100 * n_hit() >= least_percent * F.col("found.n_words"))


def remove_passages(texts: list[bytes | None], spans: list[list[tuple[int, int]]]) -> list[bytes | None]:
    """``texts`` without the given spans of words, what lies between the words of a span included."""
    words = split_words(texts, ALPHANUMERIC, fold=True)
    out: list[bytes | None] = []
    for i, text in enumerate(texts):
        if text is None or not spans[i]:
            out.append(text)
            continue
        first, base, at, kept = int(words.first[i]), int(words.texts[i]), 0, []
        for a, b in spans[i]:
            kept.append(text[at : int(words.starts[first + a]) - base])
            at = int(words.ends[first + b - 1]) - base
        out.append(b"".join([*kept, text[at:]]))
    return out


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_percent: int = 5) -> DataFrame:
    """``docs`` without contaminated documents; from the others, stray benchmark passages are cut."""
    clean = find_benchmark_passages(docs, benchmark, window).where(~is_contaminated(least_percent))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in groups(batch):
                spans = [[(s["first"], s["end"]) for s in x["spans"]] for x in part.column("found").to_pylist()]
                changed = pa.array(remove_passages(texts, spans), pa.binary()).cast(pa.string())
                yield part.set_column(part.schema.get_field_index("text"), "text", changed)

    cleaned = clean.mapInArrow(cut, clean.schema)
    columns = {c: F.col("row").getField(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("found.spans") == 0, columns["n_chars"]).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(*[value.alias(c) for c, value in columns.items()])


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items in every document, and whether it is contaminated."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark)
    return found.select(
        "row.doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
