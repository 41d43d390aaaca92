"""Fragments shared by the DuckDB statements that state what operators return.

``ROUND2`` rounds a double half up on its shortest decimal text, which is what
Spark's ``round`` does on DOUBLE. ``UTC_DAY`` is the day number of an instant.
"""

from __future__ import annotations


def round2(expr: str) -> str:
    """DuckDB text for rounding ``expr`` half up to 2 decimals on its shortest text."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def cents(expr: str) -> str:
    """DuckDB text for an amount in whole cents, halves up."""
    return f"CAST(round({round2(expr)} * 100) AS BIGINT)"


def utc_day(expr: str) -> str:
    """DuckDB text for the UTC day number of an instant."""
    return f"CAST(floor(epoch({expr}) / 86400) AS BIGINT)"


def utc_date(expr: str) -> str:
    """DuckDB text for the UTC calendar date of an instant."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch({expr}) / 86400) AS INTEGER))"


def hour_start(expr: str) -> str:
    """DuckDB text for the start of the UTC hour holding an instant."""
    return f"to_timestamp(floor(epoch({expr}) / 3600) * 3600)"


LIVE = "('shipped', 'approved', 'invoiced', 'created', 'delivered', 'processing')"
