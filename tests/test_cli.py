"""The command-line entry runs a job and prints or writes its result."""

import os

import pytest

from barlake import jobs
from barlake.__main__ import available_jobs, main


def test_every_job_is_runnable_by_name():
    names = available_jobs()
    assert {"daily_refresh", "top_volatile", "return_correlation", "build_bronze"} <= set(names)


def test_prints_and_writes(spark, sf_tiny, scratch, capsys):
    main(["latest_close", sf_tiny, "--rows", "3"])
    assert "latest_close" in capsys.readouterr().out
    out = os.path.join(scratch, "latest")
    main(["latest_close", sf_tiny, "--result", out])
    assert spark.read.parquet(out).count() > 0


def test_a_warehouse_folder_is_kept_current(spark, sf_tiny, scratch):
    main(["build_gold_monthly", sf_tiny, "--out", scratch, "--at", "2024-01-01"])
    main(["build_gold_monthly", sf_tiny, "--out", scratch])
    assert spark.read.parquet(f"{scratch}/curated/monthly_aggregates").count() > 0


def test_options_a_job_lacks_are_refused(sf_tiny):
    with pytest.raises(SystemExit):
        main(["latest_close", sf_tiny, "--year", "2024"])


def test_reports_read_a_kept_warehouse_and_take_a_selection(spark, sf_tiny, scratch):
    """The landing folder is not read at all once a warehouse is named."""
    house, out = os.path.join(scratch, "house"), os.path.join(scratch, "out")
    main(["daily_refresh", sf_tiny, "--out", house])
    choice = {"warehouse": house, "tickers": ["QVZ"], "start": "2025-02-10", "end": "2025-06-30"}
    whole = jobs.returns_series(spark, sf_tiny).where("ticker = 'QVZ' and date between '2025-02-10' and '2025-06-30'")
    part = jobs.returns_series(spark, "/nowhere", **choice)
    assert part.count() > 5 and part.exceptAll(whole).isEmpty() and whole.exceptAll(part).isEmpty()

    shares = jobs.volume_share(spark, "/nowhere", **choice)
    everyone = jobs.volume_share(spark, sf_tiny).where("ticker = 'QVZ' and month between 2 and 6")
    assert not shares.isEmpty() and shares.exceptAll(everyone).isEmpty() and everyone.exceptAll(shares).isEmpty()

    main(["latest_close", "/nowhere", "--warehouse", house, "--tickers", "QVZ", "--end", "2025-06-30", "--result", out])
    last = part.agg({"date": "max"}).first()[0]
    assert [r["latest_date"] for r in spark.read.parquet(out).collect()] == [last]
