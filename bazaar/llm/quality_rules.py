"""Line-first cleaning: judge every line by rules, drop failing lines, then reject gutted documents.

A page's junk sits on lines of its own: menus, symbol noise, shouting, legal
footers. Judging lines first lets a good article with a bad menu survive, and a
document is rejected only if the lines that fail hold too much of its text, or
if what is left is too short or repeats itself.

Edge cases: a null text counts as an empty one, which has no words and is
rejected; blank lines are neither judged nor counted, and stay; repeated rows
get equal results; an empty table gives an empty result; all other columns of
the input pass through, except that a column named like a result column is
replaced by it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.words import BLANK_SEPARATED, split_words, window_hashes, with_columns

SYMBOLS = b"#*$%&|<>"
# Lines that belong to the page and not to the article.
BOILERPLATE = re.compile(
    rb"all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)"
    rb"|enable javascript|subscribe to our newsletter|skip to (main )?content",
    re.IGNORECASE,
)
# Marks that end a sentence or clause: Latin, East Asian, Indic, Arabic, Armenian, Ethiopic, Khmer, Burmese, Tibetan.
SENTENCE_MARKS = tuple(mark.encode() for mark in '.!?:;"…。！？।॥؟۔؛։።។။།')

RESULT = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    + [T.StructField("n_failed_lines", T.LongType()), T.StructField("clean_text", T.StringType())]
)


@dataclass(frozen=True)
class Rules:
    """Limits of the line rules and of the document rules; shares are fractions."""

    line_symbol_share: float = 0.05  # symbols per character of a line's words
    line_link_marks: int = 3  # "|" between menu entries
    line_upper_share: float = 0.8  # upper-case letters among a line's ASCII letters
    line_upper_letters: int = 20  # shorter lines may shout
    fragment_words: int = 12  # a line this long needs a sentence end somewhere
    least_words: int = 50
    repeat_percent: int = 50  # words within repeated 3-word windows
    lost_share: float = 0.3  # words on failed lines


def line_fails(line: bytes, rules: Rules) -> bool:
    """Whether a line is a menu, symbol noise, shouting, a legal footer or an unpunctuated word list."""
    marks = len(line) - len(line.translate(None, SYMBOLS))
    if marks and (line.count(b"|") >= rules.line_link_marks or marks > rules.line_symbol_share * len(line)):
        return True
    upper = len(line) - len(line.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    if upper >= rules.line_upper_letters:
        lower = len(line) - len(line.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
        if upper > rules.line_upper_share * (upper + lower):
            return True
    if len(line) < 400 and BOILERPLATE.search(line):
        return True
    ended = any(mark in line for mark in SENTENCE_MARKS)
    return not ended and len(line.split()) >= rules.fragment_words


def _clean(text: bytes, rules: Rules) -> tuple[bytes, int, int, int]:
    """The text without failing lines, words on those lines, how many they are, and repeated lines."""
    lines = text.split(b"\n")
    filled = [x for x in lines if x and not x.isspace()]
    failing = {x for x in set(filled) if line_fails(x, rules)}
    lost = [x for x in filled if x in failing] if failing else []
    kept = b"\n".join([x for x in lines if x not in failing]) if lost else text
    return kept, sum(len(x.split()) for x in lost), len(lost), len(filled) - len(set(filled))


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive positions of ``first``."""
    running = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=running[1:])
    return np.diff(running[first])


def judge(texts: list[bytes | None], rules: Rules) -> dict[str, pa.Array]:
    """The result columns for ``texts``."""
    words = split_words(texts, BLANK_SEPARATED, fold=False)
    n_words = words.counts()
    characters = (words.data & 0xC0) != 0x80  # first bytes of characters
    word_chars = _sums(characters & BLANK_SEPARATED[words.data], words.texts)
    symbols = _sums(np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8)), words.texts)

    owner = words.owner()
    windows = window_hashes(words.hashes, 3)
    whole = np.flatnonzero(owner[2:] == owner[: len(windows)]) if len(windows) else np.array([], np.int64)
    keyed = windows[whole] ^ (owner[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed)
    same = keyed[order][1:] == keyed[order][:-1]
    twice = np.zeros(len(keyed), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[whole[twice] + k] = True
    repeats = _sums(covered, words.first)

    cleaned = [_clean(t or b"", rules) for t in texts]
    lost = np.array([c[1] for c in cleaned], np.int64)
    failed = (n_words < rules.least_words) | (100 * repeats > rules.repeat_percent * n_words)
    kept = ~failed & (lost <= rules.lost_share * n_words) & (n_words - lost >= rules.least_words)
    return {
        "n_words": pa.array(n_words, pa.int64()),
        "word_chars": pa.array(word_chars, pa.int64()),
        "n_symbols": pa.array(symbols, pa.int64()),
        "n_dup_lines": pa.array([c[3] for c in cleaned], pa.int64()),
        "n_repeat_words": pa.array(repeats, pa.int64()),
        "base_failed": pa.array(failed),
        "kept": pa.array(kept),
        "n_failed_lines": pa.array([c[2] for c in cleaned], pa.int64()),
        "clean_text": pa.array([c[0] for c in cleaned], pa.binary()).cast(pa.string()),
    }


def apply_rules(docs: DataFrame, rules: Rules = Rules(), results: list[str] | None = None) -> DataFrame:
    """``docs`` with the counts, the verdict ``kept`` and ``clean_text``, in one pass without a shuffle.

    ``results`` names the result columns wanted; by default all.
    """
    wanted = [f for f in RESULT if results is None or f.name in results]
    names = [f.name for f in wanted]
    keep = [c for c in docs.columns if c not in names]
    schema = T.StructType([docs.schema[c] for c in keep] + wanted)

    def work(texts: list[bytes | None]) -> dict[str, pa.Array]:
        found = judge(texts, rules)
        return {n: found[n] for n in names}

    return docs.mapInArrow(with_columns(work, keep=keep), schema)


def keep_good_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The accepted documents with their failing lines removed, in the columns of ``docs``."""
    others = [F.col(c) for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(F.lit(1).alias("text"), *others).alias("row"), "text")
    good = apply_rules(packed, rules, ["kept", "n_failed_lines", "clean_text"]).where("kept")
    columns = {c: F.col("row").getField(c) for c in docs.columns} | {"text": F.col("clean_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_failed_lines") == 0, columns["n_chars"]).otherwise(
            F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return good.select(*[value.alias(c) for c, value in columns.items()])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs, results=[f.name for f in RESULT if f.name != "clean_text"]).drop("text")
