"""Price adjustment expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open", "high", "low", "close")


def adjustment_factor(adj_close: str = "adj_close", close: str = "close") -> Column:
    """Split and dividend factor ``adj_close / close``.

    NULL when either side is NULL or ``close`` is 0 (``try_divide`` never
    raises, so the job does not depend on the session's ANSI mode).
    """
    return F.try_divide(F.col(adj_close), F.col(close))


def adjusted_prices(factor: Column) -> dict[str, Column]:
    """The four prices scaled by ``factor``; volume is left alone."""
    return {name: F.col(name) * factor for name in PRICE_COLUMNS}


def is_missing(value: Column) -> Column:
    """True when a double is NULL or NaN; never NULL itself."""
    return value.isNull() | F.isnan(value)
