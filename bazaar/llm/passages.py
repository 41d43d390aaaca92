"""Passages that repeat across documents, exactly or with small changes.

Every text is a sequence of word shingles. Two passages of `Passage.words` words are
similar if at least `Passage.common` shingles of each also stand in the other.

1. A third of all shingles, chosen by their hashes and so the same ones in every text, are
   looked up to learn which of them several texts have. A passage that lacks more of them
   than a similar one may lack is out.
2. In the passages left, all shingles are looked up. What is left of a text are its dense
   places: passages nearly all of whose shingles other texts have too, be it one text or many.
3. Runs of shared shingles are cut into compact windows: a shingle, and how far one may go
   left and right of it without meeting a smaller hash. Texts with a window's shingle in
   common are not paired with each other: each is compared with the one whose window has
   the most frequent shingles in all, the usual form of the passage. So a passage in many
   documents costs one comparison for each of them.
4. Words in dense places that no comparison has covered may still repeat in another text.
   That text has a shingle just before the word and one just after it, and of the shared
   shingles of a passage around it lacks only a few. So the rarest of these are looked
   up. First, one of the texts that have such a shingle stands for all, which is enough in
   a group of near copies. For words still not covered, every text that has one counts. Most
   of these share only a phrase, so 15 bits of each shingle show first which words each can
   repeat in a whole passage. The one that can repeat most from a word on is compared, then
   all that can repeat words still not covered.
5. A comparison needs only the shared shingles of both texts. A word is repeated if it lies
   in a stretch of `Passage.words` words with nearly all of its shingles in the other
   text, and the other text has such a stretch too.

No step leaves a similar passage out. Texts are told apart by a
64-bit key; exact copies share it and repeat as a whole.

Edge cases: null, empty and short texts have no passage; repeated rows are
copies of each other; an empty table gives an empty one; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.words import ALPHANUMERIC, groups, split_words, window_hashes
from bazaar.session import brief_shuffles, checkpointed, job_dir

WINDOWS = 1 << 13  # passages whose shingles are put in order at once, few enough for a core's cache
SAMPLE = (1 << 64) // 3  # shingles with smaller hashes are looked up first
VALUES = "text_key long, value long"
PLACES = "text_key long, size int, at int, value long"
DENSE = "text_key long, size int, at array<int>, value array<long>, n array<int>, windows array<struct<value: long, weight: long>>"
OPEN = "a long, wanted array<long>, marks array<short>"
POSSIBLE = "a long, b long, start int, end int"
SPANS = "text_key long, start int, end int"


@dataclass(frozen=True)
class Passage:
    """Least words of a passage, words of a shingle, and least similarity of two passages in percent."""

    words: int = 50
    width: int = 5
    percent: int = 80

    @property
    def shingles(self) -> int:
        return self.words - self.width + 1

    @property
    def common(self) -> int:
        """Shingles that two passages of the least length share at the threshold."""
        return -(-2 * self.percent * self.shingles // (100 + self.percent))

    @property
    def own(self) -> int:
        """Shingles of such a passage that the other may lack."""
        return self.shingles - self.common

    @property
    def run(self) -> int:
        """Shingles in a row that the other has in any case."""
        return -(-self.common // (self.own + 1))


def _slide(values: np.ndarray, length: int, pick: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``length`` values along the last axis."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = pick(values[..., :-step], values[..., step:])
        done += step
    return values


def _least_somewhere(hashes: np.ndarray, length: int) -> np.ndarray:
    """Whether each hash is the least of some run of ``length``."""
    least = _slide(hashes, length, np.minimum)
    wide = np.zeros(len(hashes) + length - 1, hashes.dtype)
    wide[length - 1 : len(hashes)] = least
    return _slide(wide, length, np.maximum) == hashes


def compact_windows(hashes: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(at, low, high) of each place that is the least of some run of ``length`` hashes, with the widest such run.

    Of equal hashes in one run the first stands for all.
    """
    if len(hashes) < length:
        return []
    places = np.flatnonzero(_least_somewhere(hashes, length))
    values, places = hashes[places].tolist(), places.tolist()
    found, rising = [], []  # rising: [value, first place, low, last place] of the runs still open
    for at, value in zip(places, values):
        while rising and rising[-1][0] > value:
            _, held, low, _ = rising.pop()
            found.append((held, low, at - 1))
        if rising and rising[-1][0] == value:
            rising[-1][3] = at
        else:
            rising.append([value, at, rising[-1][3] + 1 if rising else 0, at])
    found += [(held, low, len(hashes) - 1) for _, held, low, _ in rising]
    return found


def _inside(windows: np.ndarray, length: int) -> np.ndarray:
    """Whether each place lies in one of the ``windows`` of ``length`` that are marked, by their first place."""
    total = np.cumsum(windows)
    total = np.concatenate([np.zeros(length, np.int64), total, np.full(length - 1, total[-1])])
    return total[length:] > total[:-length]


def first_shingles(order: np.ndarray, windows: np.ndarray, how: Passage, lacking: np.ndarray | None = None) -> np.ndarray:
    """Whether each shingle is among the first of some passage in ``order``, enough for a similar one to have one of them.

    Only passages count that ``windows`` marks by their first shingle. ``lacking`` tells how
    many shingles of each, the last in order, are known to be in no similar passage.
    """
    bound = np.zeros(len(order) + how.shingles - 1, order.dtype)
    passages = np.lib.stride_tricks.sliding_window_view(order, how.shingles)
    for i in range(0, len(passages), WINDOWS):
        first = np.partition(passages[i : i + WINDOWS], how.own, axis=1)[:, : how.own + 1]
        if lacking is None:
            last = first[:, how.own]
        else:
            last = np.sort(first, axis=1)[np.arange(len(first)), np.maximum(how.own - lacking[i : i + WINDOWS], 0)]
        bound[how.shingles - 1 + i :][: len(first)] = last * windows[i : i + WINDOWS]
    return order <= _slide(bound, how.shingles, np.maximum)


def _shingles(texts: list[bytes | None], how: Passage) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of all texts in a row, the text of each, which passages lie within one text, and where texts begin."""
    words = split_words(texts, ALPHANUMERIC, fold=True)
    owner = words.owner()
    whole = owner[how.words - 1 :] == owner[: max(0, len(owner) - how.words + 1)]
    shingles = window_hashes(words.hashes, how.width)
    return shingles, owner[: len(shingles)], whole, words.first


def _values(how: Passage):
    """For mapInArrow: the sampled shingles of each text that has a passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in groups(batch):
                shingles, owner, whole, _ = _shingles(texts, how)
                if not whole.any():
                    continue
                held = _inside(whole, how.shingles) & (shingles < SAMPLE)
                columns = part.column("text_key").to_numpy()[owner[held]], shingles[held].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_key", "value"])

    return run


def _places(how: Passage):
    """For mapInArrow: every shingle, with its place, of the passages that may have a similar one, by the shared ``values`` of the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in groups(batch):
                shingles, owner, whole, first = _shingles(texts, how)
                if not whole.any():
                    continue
                sampled = np.flatnonzero(shingles < SAMPLE)
                lacking = np.zeros(len(shingles) + 1, np.int64)
                lacking[sampled + 1] = ~np.isin(shingles[sampled].view(np.int64), part.column("values").flatten().to_numpy())
                lacking = np.cumsum(lacking)
                whole &= lacking[how.shingles :] - lacking[: -how.shingles] <= how.own
                held = np.flatnonzero(_inside(whole, how.shingles))
                text = owner[held]
                columns = (part.column("text_key").to_numpy()[text], np.diff(first).astype(np.int32)[text],
                           (held - first[text]).astype(np.int32), shingles[held].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_key", "size", "at", "value"])

    return run


def dense_places(at: np.ndarray, how: Passage) -> np.ndarray:
    """Which of the places ``at``, in order, lie in a passage with at least ``how.common`` of them."""
    first, last = at[: max(0, len(at) - how.common + 1)], at[how.common - 1 :]
    near = last - first < how.shingles
    low = np.searchsorted(at, last[near] - how.shingles + 1)
    high = np.searchsorted(at, first[near] + how.shingles)
    turns = np.bincount(low, minlength=len(at) + 1) - np.bincount(high, minlength=len(at) + 1)
    return np.cumsum(turns)[:-1] > 0


def _lists(text: np.ndarray, n: int, rows: pa.Array) -> pa.ListArray:
    """``rows``, in the order of their ``text``, as a list for each of ``n`` texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), rows)


def _dense(how: Passage):
    """For mapInArrow: the ``places`` of each text that has dense ones, and the compact windows over those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, n = batch.column("places"), batch.num_rows
            text = np.repeat(np.arange(n), places.value_lengths().to_numpy())
            begin = np.append(0, np.cumsum(batch.column("size").to_numpy().astype(np.int64) + how.words))  # texts in a row
            at = places.flatten().field("at").to_numpy() + begin[text]
            held = dense_places(at, how)
            dense = np.bincount(text[held], minlength=n) > 0
            found = places.flatten().filter(pa.array(dense[text]))
            columns = {name: _lists(text[dense[text]], n, found.field(name)) for name in ("at", "value", "n")}
            at, text = at[held], text[held]
            value, times = (places.flatten().field(name).to_numpy()[held] for name in ("value", "n"))
            # Runs of shared shingles stand one behind the other, with a 0 in between that no window passes.
            row = np.arange(len(at)) + np.cumsum(np.diff(at, prepend=-1) > 1)
            hashes, of_row = np.zeros(len(at) and row[-1] + 1, np.uint64), np.zeros(len(at) and row[-1] + 1, np.int64)
            hashes[row], of_row[row] = value.view(np.uint64), text
            total = np.zeros(len(hashes) + 1, np.int64)
            total[row + 1] = times
            total = np.cumsum(total)
            where, low, high = np.array(sorted(compact_windows(hashes, how.run)), np.int64).reshape(-1, 3).T
            real = hashes[where] > 0
            where, weight = where[real], (total[high + 1] - total[low])[real]
            windows = pa.StructArray.from_arrays([pa.array(hashes[where].view(np.int64)), pa.array(weight)], ["value", "weight"])
            columns = {"text_key": batch.column("text_key"), "size": batch.column("size")} | columns
            rows = pa.RecordBatch.from_pydict(columns | {"windows": _lists(of_row[where], n, windows)})
            yield rows.filter(pa.array(dense))

    return run


def open_places(at: np.ndarray, n: np.ndarray, size: int, begin: int, end: int, how: Passage) -> tuple[np.ndarray, np.ndarray]:
    """Those of a text's places ``at`` of which any text has one that repeats a word from ``begin`` up to ``end``.

    With them comes whether each word of the text is such a word. Of two choices, the one whose shingles stand in fewer places, by ``n``:

    1. Such a text has a shingle that begins at the word or before and one that ends at it or
       after, no further away than two passages side by side may lack shingles. Those on one
       side will do.
    2. It has nearly all shared shingles of a passage around the word, so the rarest will do.
    """
    is_open = np.zeros(size, bool)
    is_open[max(begin, at[0]) : min(end, at[-1] + how.width)] = True
    word = np.flatnonzero(is_open)
    reach = 2 * how.own + how.width
    total = np.append(0, np.cumsum(np.bincount(at, n, size)))
    before = np.maximum(word - how.width + 1 - reach, 0), word + 1
    after = np.maximum(word - how.width + 1, 0), np.minimum(word + 1 + reach, size)
    left, right = (total[high] - total[low] for low, high in (before, after))
    is_open[word[(left == 0) | (right == 0)]] = False
    low, high = (np.where(left < right, one, other)[is_open[word]] for one, other in zip(before, after))
    beside = np.cumsum(np.bincount(low, minlength=size + 1) - np.bincount(high, minlength=size + 1))[at] > 0

    order = np.full(size - how.width + 1, len(at) + 1, np.int64)
    order[at[np.argsort(n, kind="stable")]] = np.arange(1, len(at) + 1)
    shared, opened = (np.append(0, np.cumsum(marks)) for marks in (order <= len(at), is_open))
    lacking = how.shingles - (shared[how.shingles :] - shared[: -how.shingles])
    windows = (lacking <= how.own) & (opened[how.words :] > opened[: -how.words])
    if not windows.any():
        return np.zeros(0, np.int64), np.zeros(size, bool)
    rarest = first_shingles(order, windows, how, lacking)[at]
    held = min(beside, rarest, key=lambda held: n[held].sum())
    return np.flatnonzero(held), is_open & _inside(windows, how.words)


def open_marks(at: np.ndarray, value: np.ndarray, is_open: np.ndarray, how: Passage) -> np.ndarray:
    """15 bits of the shingle at each word, and one that tells if the word is open, as far from open words as passages side by side reach."""
    marks = np.zeros(len(is_open), np.int16)
    marks[at] = value >> 49 << 1
    near = np.pad(is_open, 2 * how.words)
    return (marks | is_open)[_slide(near, len(near) - len(is_open) + 1, np.maximum)]


def _open(how: Passage):
    """For mapInArrow: the shingles to look up for words in dense places outside the ``spans`` found so far, and their marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_key, size, at, value, n, spans in zip(*(batch.column(c) for c in ("text_key", "size", "at", "value", "n", "spans"))):
                at, value, n = (column.values.to_numpy() for column in (at, value, n))
                size, spans = size.as_py(), sorted((span["start"], span["end"]) for span in spans.as_py() or [])
                found = [open_places(at, n, size, begin, end, how)
                         for begin, end in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), size]) if begin < end]
                if any(len(places) for places, _ in found):
                    places, is_open = zip(*found)
                    marks = open_marks(at, value, np.logical_or.reduce(is_open), how)
                    rows.append((text_key.as_py(), np.unique(value[np.concatenate(places)]), marks))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int16())))], ["a", "wanted", "marks"])

    return run


def possible_runs(marks: np.ndarray, known: np.ndarray, how: Passage) -> list[tuple[int, int]]:
    """Runs of open words in ``marks`` that a text can repeat if it has the shingles whose 15 bits are ``known``."""
    at = np.flatnonzero(known[marks >> 1])
    runs = []
    for start, end in repeated_spans(at, len(marks), how, least=0):
        word = start + np.flatnonzero(marks[start:end] & 1)
        first = np.flatnonzero(np.diff(word, prepend=-2) > 1)
        runs += zip(word[first].tolist(), (word[np.append(first[1:], len(word)) - 1] + 1).tolist()) if len(word) else []
    return runs


def _possible(how: Passage):
    """For mapInArrow: the open words of a, by their place among its marks, that the text b of each pair can repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 15, bool)  # negative marks count from its end
        for batch in batches:
            columns = [batch.column(c) for c in ("marks", "marks_b")]
            (one, begin_a), (other, begin_b) = ((c.values.to_numpy(), c.offsets.to_numpy().tolist()) for c in columns)
            rows = []
            for i in range(batch.num_rows):
                others = other[begin_b[i] : begin_b[i + 1]]
                known[others] = True
                rows += [(i, *found) for found in possible_runs(one[begin_a[i] : begin_a[i + 1]], known, how)]
                known[others] = False
            row, start, end = (pa.array(c, pa.int32()) for c in list(zip(*rows)) or [[], [], []])
            yield pa.RecordBatch.from_arrays([batch.column("a").take(row), batch.column("b").take(row), start, end], ["a", "b", "start", "end"])

    return run


def repeated_spans(at: np.ndarray, size: int, how: Passage, least: int | None = None) -> list[tuple[int, int]]:
    """Word spans of a text of ``size`` words whose passages have nearly all shingles among ``at``, those of the other text.

    They have at least as many words as a passage, or ``least``.
    """
    first, last = at[: max(0, len(at) - how.common + 1)], at[how.common - 1 :]
    near = last - first < how.shingles
    if not near.any():
        return []
    low, high = np.maximum(last[near] - how.shingles + 1, 0), np.minimum(first[near], size - how.words)  # where such passages begin
    breaks = np.flatnonzero(low[1:] - high[:-1] > how.shingles)
    spans = []
    for i, j in zip(np.append(0, breaks + 1), np.append(breaks, len(low) - 1)):
        held = at[np.searchsorted(at, low[i]) : np.searchsorted(at, high[j] + how.shingles)]
        start, end = int(held[0]), int(held[-1] + how.width)
        if end - start >= (how.words if least is None else least):
            spans.append((start, end))
    return spans


def _common(value: np.ndarray, other: np.ndarray) -> np.ndarray:
    other = np.sort(other)
    return other[np.minimum(np.searchsorted(other, value), len(other) - 1)] == value


def _compare(how: Passage):
    """For mapInArrow: the repeated spans of both texts of each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            names = [f"{name}_{side}" for side in "ab" for name in ("at", "value")]
            keys = zip(*(batch.column(c).to_pylist() for c in ("a", "b", "size_a", "size_b")))
            for (a, b, size_a, size_b), *lists in zip(keys, *(batch.column(c) for c in names)):
                at_a, value_a, at_b, value_b = (column.values.to_numpy() for column in lists)
                found = repeated_spans(at_a[_common(value_a, value_b)], size_a, how)
                others = found and repeated_spans(at_b[_common(value_b, value_a)], size_b, how)
                if others:
                    rows += [(key, *span) for key, spans in ((a, found), (b, others)) for span in spans]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["text_key", "start", "end"])

    return run


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read again: in columns, the keys of a text take a fraction of a checkpoint."""
    path = job_dir(rows.sparkSession, "repeated_passages")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared(rows: DataFrame) -> DataFrame:
    """``rows`` (text_key, value, ...) whose value several texts have, with the number ``n`` of rows that have it."""
    same = Window.partitionBy("value")  # not a join with the counts, which would shuffle the rows twice
    counts = {"n": F.count("*").over(same).cast("int"), "one": F.min("text_key").over(same), "other": F.max("text_key").over(same)}
    return rows.withColumns(counts).where("one <> other").drop("one", "other")


def _dense_texts(texts: DataFrame, how: Passage) -> DataFrame:
    """The columns of DENSE: the shared shingles, and windows over them, of every text that has dense places."""
    shared = _shared(texts.mapInArrow(_values(how), VALUES)).groupBy("text_key").agg(F.collect_set("value").alias("values"))
    shared = _stored(shared)  # so that the sample is off the disk before texts are shuffled
    held = texts.join(shared, "text_key", "left").dropDuplicates(["text_key"])
    places = _shared(held.select("text_key", "text", "values").mapInArrow(_places(how), PLACES))
    places = places.groupBy("text_key").agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", "value", "n"))).alias("places"))
    return _stored(places.mapInArrow(_dense(how), DENSE))


def _spans(dense: DataFrame, pairs: DataFrame, how: Passage) -> DataFrame:
    """(text_key, start, end) of what the texts a and b of each pair repeat of each other."""
    one, other = (dense.select(F.col("text_key").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("size", "at", "value")]) for side in "ab")
    return pairs.join(other, "b").join(one, "a").mapInArrow(_compare(how), SPANS)


def _merged(spans: DataFrame) -> DataFrame:
    """The spans of each text, at most one for each of its words, joined where they overlap."""
    spans = spans.groupBy("text_key", "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy("text_key").orderBy("start")
    spans = spans.withColumn("reached", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    spans = spans.withColumn("passage", F.count_if(F.expr("reached is null or start > reached")).over(in_order))
    return spans.groupBy("text_key", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("passage")


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: each text as one span."""
    for batch in batches:
        for part, texts in groups(batch):
            size = split_words(texts, ALPHANUMERIC, fold=True).counts().astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("text_key"), pa.array(size * 0), pa.array(size)], ["text_key", "start", "end"])


def _copies(texts: DataFrame, how: Passage) -> DataFrame:
    """(text_key, start, end) of every text that several rows have, if it is a passage or longer."""
    copied = checkpointed(texts.groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1").select("text_key"))
    return texts.join(copied, "text_key").mapInArrow(_whole, SPANS).where(F.col("end") >= how.words).distinct()


def _wanted(dense: DataFrame, spans: DataFrame, how: Passage) -> DataFrame:
    """The columns of OPEN for what the ``spans`` leave open of each text a."""
    covered = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return checkpointed(dense.drop("windows").join(covered, "text_key", "left").mapInArrow(_open(how), OPEN))


def _possible_pairs(dense: DataFrame, pairs: DataFrame, wanted: DataFrame, how: Passage) -> DataFrame:
    """The columns of POSSIBLE for the ``pairs`` whose text b can repeat what is open of a."""
    marks = F.transform("value", lambda value: F.shiftright(value, 49).cast("short"))  # as in open_marks
    others = dense.select(F.col("text_key").alias("b"), marks.alias("marks_b"))
    return checkpointed(pairs.join(wanted.select("a", "marks"), "a").join(others, "b").mapInArrow(_possible(how), POSSIBLE))


def _repeated_spans(texts: DataFrame, how: Passage) -> DataFrame:
    """(text_key, start, end) of every passage that a different text has too; spans may overlap."""
    dense = _dense_texts(texts, how)
    windows = dense.select(F.col("text_key").alias("a"), "size", F.inline("windows"))
    centres = windows.groupBy("value").agg(F.max(F.struct("weight", -F.col("size"), "a")).alias("centre"))
    pairs = windows.join(centres, "value").select("a", F.col("centre.a").alias("b")).where("a <> b")
    spans = checkpointed(_merged(_spans(dense, checkpointed(pairs.distinct()), how)))

    members = dense.select(F.col("text_key").alias("b"), F.explode(F.array_distinct("value")).alias("value"))
    wanted = _wanted(dense, spans, how).select("a", F.explode("wanted").alias("value"))
    some = members.join(wanted.select("value").distinct(), "value", "left_semi").groupBy("value").agg(F.min("b").alias("b"))
    pairs = checkpointed(wanted.join(some, "value").where("a <> b").select("a", "b").distinct())
    spans = checkpointed(_merged(spans.unionByName(_spans(dense, pairs, how))))

    left = dense.join(wanted.select(F.col("a").alias("text_key")).distinct(), "text_key", "left_semi")
    wanted = _wanted(left, spans, how)
    pairs = wanted.select("a", F.explode("wanted").alias("value")).join(members, "value").where("a <> b").select("a", "b").distinct()
    possible = _possible_pairs(dense, pairs, wanted, how)
    longest = possible.groupBy("a", "start").agg(F.max(F.struct("end", "b")).alias("longest"))
    longest = checkpointed(longest.select("a", "longest.b").distinct())
    spans = checkpointed(_merged(spans.unionByName(_spans(dense, longest, how))))
    pairs = possible.select("a", "b").distinct().join(longest, ["a", "b"], "left_anti")
    pairs = _possible_pairs(dense, pairs, _wanted(left, spans, how), how).select("a", "b").distinct()
    return spans.unionByName(_spans(dense, checkpointed(pairs), how))


def find_repeated_passages(docs: DataFrame, how: Passage = Passage()) -> DataFrame:
    """(doc_id, start, end) in words, end exclusive: every passage of ``docs`` that another document has too."""
    keyed = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    with brief_shuffles(docs.sparkSession):
        texts = keyed.select("text_key", "text")
        spans = checkpointed(_merged(_repeated_spans(texts, how).unionByName(_copies(texts, how))))
    return keyed.select("doc_id", "text_key").join(spans, "text_key").select("doc_id", "start", "end")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another, by its place in words."""
    return find_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
