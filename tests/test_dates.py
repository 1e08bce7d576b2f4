"""Strict date parsing agrees with Python's calendar on generated texts."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.functions import parse_iso_date, utc_date

SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _python(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


date_like = st.builds(
    lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
    st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32),
)
texts = st.lists(
    st.one_of(date_like, st.text(max_size=12), st.sampled_from(["n/a", "", "2024-04-10 00:00:00", "2024-4-1", "2024-04-10\n"])),
    min_size=1, max_size=60,
)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert got == [_python(v) for v in values]


def test_utc_date_ignores_session_zone(spark):
    instant = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
        assert df.select(F.to_date("ts")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_line_end_spoils_a_date(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",), ("2024-01-05\r\n",)], "t string")
    assert [r[0] for r in df.select(parse_iso_date("t")).collect()] == [dt.date(2024, 1, 5), None, None]
