"""Approximate answers stay inside their stated error bounds (checked by brute force)."""

import math

from pyspark.sql import functions as F

from barlake import jobs
from barlake.operators import sketches
from tests.compare import duck


def test_active_tickers_within_five_percent(spark, sf_small):
    got = jobs.approx_active_tickers(spark, sf_small).toPandas()
    exact = duck(
        """SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
                  count(*) AS n_rows, count(DISTINCT ticker) AS n
           FROM (SELECT ticker, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                THEN try_cast(date AS DATE) END AS d FROM vendor_bars) x
           WHERE d IS NOT NULL GROUP BY 1, 2""",
        sf_small,
    )
    both = got.merge(exact, on=["year", "month"], how="outer", validate="one_to_one")
    assert both["n"].notna().all() and both["approx_tickers"].notna().all()
    assert (both["n_rows_x"] == both["n_rows_y"]).all()
    for _, row in both.iterrows():
        assert abs(row["approx_tickers"] - row["n"]) <= max(round(0.05 * row["n"]), 0) + 0.5


def test_return_quantiles_within_rank_error(spark, sf_small):
    got = jobs.approx_return_quantiles(spark, sf_small).toPandas().set_index("ticker")
    silver = jobs.silver_bars(spark, sf_small).where(F.col("daily_return").isNotNull())
    returns = silver.select("ticker", "daily_return").toPandas()
    for ticker, group in returns.groupby("ticker"):
        values = sorted(group["daily_return"])
        n = len(values)
        row = got.loc[ticker]
        assert row["n_returns"] == n
        reported = [row[c] for c in ("q01", "q05", "q50", "q95", "q99")]
        assert reported == sorted(reported)
        for p, value in zip(sketches.QUANTILES, reported):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{ticker}: {value} is not one of its returns"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, sf_small):
    phi = 1.0
    got = jobs.approx_volume_heavy_hitters(spark, sf_small).toPandas().set_index("ticker")
    silver = jobs.silver_bars(spark, sf_small).groupBy("ticker").agg(F.sum("volume").alias("v"))
    exact = silver.toPandas().set_index("ticker")
    share = 100 * exact["v"] / exact["v"].sum()
    assert set(share[share >= phi].index) <= set(got.index)
    assert not (set(got.index) & set(share[share < 0.9 * phi].index))
    for ticker, row in got.iterrows():
        assert abs(row["volume_share_pct"] - share[ticker]) <= 0.1 * phi

