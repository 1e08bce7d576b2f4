"""Plan checks: shuffles, pruning and pushdown stay as designed."""

import re

from pyspark.sql import functions as F

from barlake.operators import layers
from barlake.sources import open_landing

AT = "2027-01-10 00:00:00"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_daily_chain_has_one_exchange_after_deduplication(spark, sf_tiny):
    bars = open_landing(spark, sf_tiny).bars
    plan = _plan(layers.gold_daily(bars, AT))
    # One shuffle to deduplicate (after map-side combining), one for all ticker windows.
    assert _exchanges(plan) == 2
    assert "partial_max" in plan
    assert not re.search(r"EvalPython|PythonUDF", plan)


def test_monthly_bars_reuse_the_ticker_partitioning(spark, sf_tiny):
    bars = open_landing(spark, sf_tiny).bars
    assert _exchanges(_plan(layers.gold_monthly(bars, AT))) == 2


def test_ticker_filter_reaches_the_scan(spark, sf_tiny):
    bars = open_landing(spark, sf_tiny).bars
    plan = _plan(layers.gold_daily(bars, AT).where(F.col("ticker") == "QVZ"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ticker,QVZ\)", plan)


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    bars = open_landing(spark, sf_tiny).bars
    plan = _plan(bars.groupBy("run_id").count())
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert schema == "struct<run_id:bigint>"


def test_reports_read_only_their_columns_from_the_stored_layers(spark, sf_tiny):
    from barlake import jobs

    expected = {
        "latest_close": "struct<ticker:string,date:date,close:double>",
        "market_breadth": "struct<date:date,daily_return:double>",
        "volume_share": "struct<ticker:string,year:int,month:int,monthly_volume:bigint>",
    }
    for name, schema in expected.items():
        plan = _plan(getattr(jobs, name)(spark, sf_tiny))
        assert f"ReadSchema: {schema}" in plan, name
