"""License notices in texts, found by patience alignment with templates.

Both sides are lower-cased letter-and-digit words. Words that occur once in the template and once in
a stretch of text are anchors. The longest run of anchors in the same order on
both sides is kept, and the gaps between them are aligned in the same way, so a
notice is found although words were added, dropped or changed. Its coverage is
the share of the template's words that were matched.

A stretch starts at a template word and is half as long again as the template.
Most need no alignment: a stretch with too few of the template's longer words
cannot reach the coverage. So a text is read once whatever its length, and every
notice in it is found, repeated ones too. Of overlapping notices the one
with the most matched words stays.

Edge cases: null, empty and wordless texts have no notice; repeated rows get
equal results; an empty table gives an empty one; other columns are not read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.license_texts import TEMPLATES
from bazaar.llm.words import ALPHANUMERIC, split_words, with_columns

LEAST_COVERAGE = 0.9
SHORT = 3  # characters of words so common that they do not speak for a notice
SPANS = "array<struct<license:string,start:int,end:int,matched:int,coverage:double>>"


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(last[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        last[pile : pile + 1] = [i]
    chain = [last[-1]] if last else []
    while chain and before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return chain[::-1]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Matched positions (text, template), increasing on both sides."""
    matched = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {word: c + i for i, word in enumerate(template[c:d])}
        anchors = [(i, place[text[i]]) for i in range(a, b) if here[text[i]] == 1 == there[text[i]]]
        chain = [anchors[i] for i in longest_increasing([p for _, p in anchors])]
        if chain:
            matched += chain
            edges = [(a - 1, c - 1), *chain, (b, d)]
            todo += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(matched)


class Template:
    """A notice's word hashes and what a stretch of text needs to be worth aligning."""

    def __init__(self, license: str, text: str, coverage: float):
        found = split_words([text.encode()], ALPHANUMERIC, fold=True)
        self.license, self.words = license, found.hashes.tolist()
        telling = found.ends - found.starts > SHORT
        if not telling.any():
            telling[:] = True
        self.known, self.telling = np.unique(found.hashes), np.unique(found.hashes[telling])
        self.needed = int(np.ceil(coverage * len(self.words) - 1e-9))
        self.telling_needed = max(1, self.needed - int((~telling).sum()))
        self.reach = len(self.words) + len(self.words) // 2
        self.signs = frozenset(self.telling.tolist())
        self.least_signs = max(1, len(self.signs) - (len(self.words) - self.needed))  # a missing word takes away one at most

    def find(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, end, matched words) of every notice in a text, in order and apart."""
        telling = np.flatnonzero(np.isin(hashes, self.telling))
        if len(telling) < self.telling_needed:
            return []
        starts = np.flatnonzero(np.isin(hashes, self.known))
        held = np.searchsorted(telling, starts + self.reach) - np.searchsorted(telling, starts)
        spans, free = [], 0
        for start in starts[held >= self.telling_needed].tolist():
            if start < free:
                continue
            matched = align(hashes[start : start + self.reach].tolist(), self.words)
            # A notice starts with its own first matched word; otherwise a later stretch holds it.
            if len(matched) >= self.needed and matched[0][0] == 0:
                free = start + matched[-1][0] + 1
                spans.append((start, free, len(matched)))
        return spans


def _scan(templates: dict[str, list[str]], coverage: float):
    known = [Template(name, text, coverage) for name, notices in templates.items() for text in notices]
    signs = np.unique(np.concatenate([t.telling for t in known]))

    def work(texts: list[bytes | None]) -> dict[str, pa.Array]:
        words = split_words(texts, ALPHANUMERIC, fold=True)
        telling = np.isin(words.hashes, signs)
        rows = []
        for first, end in zip(words.first, words.first[1:]):
            held = set(words.hashes[first:end][telling[first:end]].tolist())
            likely = [t for t in known if len(t.signs & held) >= t.least_signs]
            found = [(-matched, span_start, span_end, t.license, matched / len(t.words))
                     for t in likely for span_start, span_end, matched in t.find(words.hashes[first:end])]
            kept: list[tuple] = []
            for matched, start, stop, name, share in sorted(found, key=lambda f: (f[0], -f[4], f[1:4])):
                at = bisect_left(kept, (start,))
                if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= stop):
                    kept.insert(at, (start, stop, name, -matched, share))
            rows.append([{"license": n, "start": s, "end": e, "matched": m, "coverage": c} for s, e, n, m, c in kept])
        fields = {"license": pa.string(), "start": pa.int32(), "end": pa.int32(), "matched": pa.int32(), "coverage": pa.float64()}
        return {"notices": pa.array(rows, pa.list_(pa.struct(list(fields.items()))))}

    return work


def find_notices(
    docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """Per row of ``docs``: doc_id and ``notices``, each with its license, word positions and coverage."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    scan = with_columns(_scan(templates, coverage), keep=["doc_id"])
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, notices {SPANS}")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document: their number, the distinct licenses and the spans in words."""
    found = find_notices(spark.read.parquet(f"{root}/documents.parquet"))
    names = F.array_join(F.array_sort(F.array_distinct("notices.license")), ",")
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), names.alias("licenses"), "notices")
