"""Date expressions that behave the same under any session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed date text is valid only in this exact shape and naming a real day;
# `$` would also accept a line end after it.
ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: Column | str) -> Column:
    """The date a ``YYYY-MM-DD`` text names, or NULL.

    NULL for any other shape (``n/a``, empty, a time suffix, one-digit
    months) and for impossible days such as ``2023-02-30``; never raises,
    whatever the session's ANSI setting.
    """
    text = F.col(text) if isinstance(text, str) else text
    # Once the shape is fixed, a plain cast parses it (and rejects impossible
    # days) much faster than a pattern-based parser.
    return F.when(text.rlike(ISO_DATE_SHAPE), text.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_timestamp(at) -> Column:
    """A timestamp literal; naive datetimes and ISO texts are read as UTC.

    ``None`` means the time the query runs (one value for the whole query).
    """
    import datetime as _dt

    if at is None:
        return F.current_timestamp()
    if isinstance(at, str):
        at = _dt.datetime.fromisoformat(at)
    if isinstance(at, _dt.date) and not isinstance(at, _dt.datetime):
        at = _dt.datetime(at.year, at.month, at.day)
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return F.lit(at).cast("timestamp")
