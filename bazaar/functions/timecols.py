"""Time expressions that do not depend on the session time zone.

All instants are UTC. Calendar dates and day differences are taken from the
epoch second count, so a session set to another zone still gets UTC dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / F.lit(_SECONDS_PER_DAY)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, as a DATE."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, fractions included; null if either is null."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


def hour_window(ts: Column | str, duration: str = "1 hour", slide: str | None = None) -> Column:
    """Epoch-aligned window holding ``ts``: half-open, starting on a whole UTC hour.

    Returns the struct ``window`` with ``start`` and ``end``; rows with a null
    time get a null window and are dropped by grouping on it.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    if slide is None:
        return F.window(col, duration)
    return F.window(col, duration, slide)
