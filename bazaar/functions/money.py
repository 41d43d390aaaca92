"""Money arithmetic.

Amounts are doubles. ``round2`` rounds half up on the shortest decimal text
that reads back as the double (Spark's ``round`` on DOUBLE). For example
0.70 * 0.95 is the double whose shortest text is 0.6649999999999999, so it
rounds to 0.66, where exact decimal arithmetic would give 0.67.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Round half up to two decimals."""
    return F.round(c, 2)


def cents(c: Column) -> Column:
    """The amount in whole cents, halves up."""
    return F.round(round2(c) * 100).cast("bigint")
