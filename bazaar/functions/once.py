"""Evaluate expensive per-row expressions exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame, keep: list[str], **parsed: Column) -> DataFrame:
    """``df``'s ``keep`` columns plus each named expression, evaluated exactly once per row.

    Catalyst pushes a filter below the projection that computes the columns
    it tests, substituting their expressions, so a filter on a decoded field
    would parse the value a second time. The expressions here come out of a
    one-row ``inline`` generator instead, and no filter is pushed below a
    generator.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in parsed.items()]))
    return df.select(*keep, F.inline(packed))
