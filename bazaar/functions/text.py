"""Text folding for place names, kept inside the JVM.

``fold_accents`` strips diacritics: precomposed letters are mapped to their
base letter with ``translate`` and combining marks are removed with a regular
expression. The translate table is derived, at import, from the Unicode
canonical decomposition of every code point of the Basic Multilingual Plane
whose decomposition is one base letter plus marks.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decomposition_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(c for c in nfd if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _decomposition_table()


def fold_accents(c: Column) -> Column:
    """``c`` with precomposed accents replaced by base letters and marks removed."""
    return F.regexp_replace(F.translate(c, _ACCENTED, _BASE), r"\p{M}+", "")


def squeeze_blanks(c: Column) -> Column:
    """Leading and trailing blanks removed, inner runs made one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def city_key(c: Column) -> Column:
    """Accent-, case- and blank-insensitive key of a place name."""
    return squeeze_blanks(F.lower(fold_accents(c)))
