"""Column expressions shared by the operators; all are Spark built-ins."""

from barlake.functions.dates import parse_iso_date, utc_date, utc_timestamp
from barlake.functions.prices import adjusted_prices, adjustment_factor, is_missing

__all__ = [
    "parse_iso_date",
    "utc_date",
    "utc_timestamp",
    "adjustment_factor",
    "adjusted_prices",
    "is_missing",
]
