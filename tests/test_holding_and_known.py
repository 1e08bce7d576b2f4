"""Spans from running totals, and what each run could know; all rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.holding import holding_period_returns, running_totals, span_averages
from barlake.operators.known import bars_known_at_run

GOLD = "ticker string, date date, close double, daily_return double, volatility_30 double"


def test_any_span_comes_from_two_rows(spark):
    rng = random.Random(3)
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    pick = lambda: rng.choice([None, 0.0, rng.gauss(0, 0.01), rng.gauss(0, 1e6)])
    rows = [(t, day(n), 1.0 + n, pick(), pick()) for t in "AB" for n in range(300) if rng.random() < 0.7]
    gold = spark.createDataFrame(rows, GOLD)
    totals = running_totals(gold).cache()
    for _ in range(6):
        start, end = sorted((day(rng.randrange(-5, 305)), day(rng.randrange(-5, 305))))
        inside = gold.where(F.col("date").between(start, end)).groupBy("ticker")
        want = {r[0]: r[1:] for r in inside.agg(F.count("*"), F.avg("daily_return"), F.avg("volatility_30")).collect()}
        found = {r[0]: r[1:] for r in span_averages(totals, start, end).collect()}
        assert found.keys() == want.keys()
        for ticker, values in want.items():
            for a, b in zip(found[ticker], values):
                assert (a is None) == (b is None) and (a is None or abs(a - b) <= 1e-9 * max(1, abs(b)))


def test_holding_over_years(spark):
    day = dt.date
    rows = [("A", day(2020, 1, 2), 10.0, None, None), ("A", day(2020, 6, 1), 20.0, 1.0, None), ("A", day(2022, 1, 3), 30.0, 0.5, 0.25),
            ("Z", day(2021, 1, 4), 0.0, None, None), ("Z", day(2022, 1, 4), 5.0, None, None)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in holding_period_returns(spark.createDataFrame(rows, GOLD)).collect()}
    assert found == {
        ("A", 2020, 2020): (2, 1.0, 1.0, None), ("A", 2020, 2022): (3, 2.0, 0.75, 0.25), ("A", 2022, 2022): (1, 0.5, 0.5, 0.25),
        ("Z", 2021, 2021): (1, None, None, None), ("Z", 2021, 2022): (2, None, None, None), ("Z", 2022, 2022): (1, None, None, None),
    }


def test_a_run_knows_what_landed_before_it_started(spark):
    at = lambda hour, minute=0, micro=0: dt.datetime(2024, 3, 5, hour, minute, 0, micro, tzinfo=dt.timezone.utc)
    bar = lambda date, close, time, volume=10: ("AB", date, close, close, close, close, close, volume, 1, time)
    landed = [
        bar("2024-03-01", 1.0, at(6)), bar("2024-03-04", 2.0, at(8, 10)), bar("2024-03-04", 3.0, at(8, 20), 20),
        bar("2024-03-04", 4.0, at(8, 30), 30), bar("2024-03-02", 9.0, at(8, 25), 99), bar("n/a", 5.0, at(7)),
    ]
    starts = {1: at(5), 2: at(6, 0, 1), 3: at(8, 10), 4: at(8, 15), 5: at(8, 30), 6: at(9)}
    runs = [(n, 7, dt.date(2024, 3, 5), "manual", time, None) for n, time in starts.items()]
    watch = [(7, 1, " ab ", at(1)), (7, 2, "AB", at(1)), (7, 3, "", at(1)), (7, 4, "none", at(1))]
    found = bars_known_at_run(
        spark.createDataFrame(landed, schemas.LANDED), spark.createDataFrame(runs, schemas.FETCH_RUNS),
        spark.createDataFrame(watch, schemas.WATCH_SYMBOLS),
    ).collect()
    day = dt.date(2024, 3, 4)
    assert {r["run_id"]: (r["known_date"], r["known_close"], r["days_old"]) for r in found if r["ticker"] == "AB"} == {
        1: (None, None, None), 2: (dt.date(2024, 3, 1), 1.0, 4), 3: (dt.date(2024, 3, 1), 1.0, 4),
        4: (day, 2.0, 1), 5: (day, 3.0, 1), 6: (day, 4.0, 1),
    }
    assert [r["known_date"] for r in found if r["ticker"] == "NONE"] == [None] * 6 and len(found) == 12
