"""Silver equals a direct rendering of the cleaning rules on generated landed rows.

The generated rows are made up for the test: repeated deliveries, impossible
or malformed dates, NULL, NaN and zero prices, missing volumes and ties.
"""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.operators import layers
from tests.landed_rows import landed

AT = "2027-01-10 00:00:00"
SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")

prices = st.sampled_from([1.0, 2.0, 2.5, 10.0, 0.0, None, float("nan")])
rows = st.lists(
    st.tuples(
        st.sampled_from(["AA", "BB", "0417"]),
        st.sampled_from(["2024-01-02", "2024-01-03", "2024-01-05", "2024-02-30", "n/a", "2024-01-03 00:00:00"]),
        prices, prices, prices, prices,
        st.sampled_from([0, 5, 7, None]),
        prices,
    ),
    min_size=1,
    max_size=40,
)


def _missing(x):
    return x is None or (isinstance(x, float) and math.isnan(x))


def _expected(data):
    best = {}
    for ticker, text, o, h, lo, c, v, adj in data:
        if not SHAPE.match(text):
            continue
        try:
            day = dt.date.fromisoformat(text)
        except ValueError:
            continue
        if v is None or any(_missing(x) for x in (o, h, lo, c)):
            continue
        if adj is None or c == 0:
            continue
        factor = adj / c
        adjusted = [x * factor for x in (o, h, lo, c)]
        if any(_missing(x) for x in adjusted):
            continue
        o2, h2, l2, c2 = adjusted
        key = (v, c2, o2, h2, l2)
        if (ticker, day) not in best or key > best[(ticker, day)]:
            best[(ticker, day)] = key
    out = {}
    for ticker in sorted({t for t, _ in best}):
        previous = None
        for day in sorted(d for t, d in best if t == ticker):
            v, c, o, h, lo = best[(ticker, day)]
            ret = None if previous is None or previous == 0 else (c - previous) / previous
            out[(ticker, day)] = (o, h, lo, c, v, ret)
            previous = c
    return out


@settings(max_examples=12, deadline=None)
@given(rows)
def test_silver_matches_the_rules(spark, data):
    bars = landed(spark, [(t, d, o, h, lo, c, v, adj) for t, d, o, h, lo, c, v, adj in data])
    got = {
        (r["ticker"], r["date"]): (r["open"], r["high"], r["low"], r["close"], r["volume"], r["daily_return"])
        for r in layers.silver(bars, AT).collect()
    }
    assert got == _expected(data)
