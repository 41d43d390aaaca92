"""Column-level helpers built only from Spark's own expressions."""

from bazaar.functions.timecols import (
    hour_window,
    seconds_between,
    utc_date,
    utc_day_number,
)
from bazaar.functions.money import cents, round2

__all__ = [
    "cents",
    "hour_window",
    "round2",
    "seconds_between",
    "utc_date",
    "utc_day_number",
]
