"""Vectorised word splitting and hashing for tasks that read whole texts.

Spark partitions the rows; inside a task an Arrow batch is taken in groups of
texts of a few megabytes, and one numpy pass finds every word of the group and
gives it a 64-bit hash. Words are runs of bytes of one class, which equals the
run of characters because every byte of a multi-byte UTF-8 character is above
0x7F.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20  # texts handled in one numpy pass; one longer text is a group of its own
SPAN = 1 << 20  # bytes whose running hash is held at once
MULTIPLIER = 0x9E3779B97F4A7C15


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """For each byte value, whether it belongs to a word; ``excluded`` lists inclusive ranges."""
    member = np.ones(256, bool)
    for first, last in excluded:
        member[first : last + 1] = False
    return member


BLANK_SEPARATED = byte_class([(0x09, 0x0D), (0x20, 0x20)])
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])  # after lower-casing A-Z
FOLDED = np.arange(256, dtype=np.uint8)  # A-Z as a-z, all else itself
FOLDED[65:91] += 32


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, the powers of an odd base, and the powers of its inverse."""
    values = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
    base = 0xD1342543DE82EF93
    powers, inverses = np.empty(SPAN + 1, np.uint64), np.empty(SPAN + 1, np.uint64)
    for table, factor in ((powers, base), (inverses, pow(base, -1, 1 << 64))):
        table[0] = 1
        filled = 1
        while filled < len(table):  # double the filled part
            step = min(filled, len(table) - filled)
            table[filled : filled + step] = table[:step] * np.uint64(pow(factor, filled, 1 << 64))
            filled += step
    return values, powers, inverses


@dataclass
class Words:
    """The words of several texts: those of text i are ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray  # the texts' bytes, a line break after each
    texts: np.ndarray  # where each text starts in ``data``, and the end
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(texts: list[bytes | None], member: np.ndarray, fold: bool) -> Words:
    """Every word of ``texts``; a null text has none. ``fold`` lower-cases A-Z first."""
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", np.uint8)
    if fold:
        data = FOLDED[data]
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t or b"") + 1 for t in texts], out=bounds[1:])
    inside = member[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        turns = np.concatenate([[0], turns])
    starts, ends = turns[0::2], turns[1::2]
    return Words(data, bounds, starts, ends, _hashes(data, starts, ends), np.searchsorted(starts, bounds))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    values, powers, inverses = _tables()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + SPAN, side="right"))
        if j == i:  # one word longer than the tables
            out[i] = int.from_bytes(blake2b(data[low : ends[i]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        part = values[data[low : ends[j - 1]]]
        part *= powers[: len(part)]
        running = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=running[1:])
        s = starts[i:j] - low
        out[i:j] = scramble((running[ends[i:j] - low] - running[s]) * inverses[s])
        i = j
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive words, by its first word."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = scramble(out + hashes[k : k + n] + np.uint64(k + 1))
    return out


def groups(
    batch: pa.RecordBatch, column: str = "text", most: int = GROUP_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """``batch`` in slices whose ``column`` holds about ``most`` bytes, each with its texts as bytes."""
    texts = batch.column(column).cast(pa.large_binary())
    start = size = 0
    held: list[bytes | None] = []
    for row, text in enumerate(texts):
        value = text.as_py()
        held.append(value)
        size += len(value or b"")
        if size >= most or row == len(texts) - 1:
            yield batch.slice(start, len(held)), held
            start, size, held = row + 1, 0, []


def with_columns(
    work: Callable[[list[bytes | None]], dict[str, pa.Array]], text: str = "text", keep: list[str] | None = None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` adding what ``work`` returns for the texts to the columns in ``keep``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in groups(batch, text):
                kept = {name: part.column(name) for name in (part.schema.names if keep is None else keep)}
                yield pa.RecordBatch.from_pydict(kept | work(texts))

    return run
