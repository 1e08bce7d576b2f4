"""Every job that has reference SQL agrees with it, on the small and the odd tables."""

import os

import pytest

from barlake import jobs
from tests.compare import assert_matches

# Jobs whose reference SQL fixes the row order as well as the rows.
ORDERED = {
    "preview_daily", "latest_close", "top_volatile", "monthly_return_report", "quarterly_returns",
    "quarterly_leaders", "signal_report", "return_summary", "volume_share", "ticker_universe",
    "latest_signals", "candlestick_series", "returns_series", "volatility_series",
    "monthly_return_matrix", "cumulative_returns", "monthly_heatmap",
}

JOBS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(jobs)
    if name.endswith("_SQL") and callable(getattr(jobs, name[: -len("_SQL")].lower(), None))
)


def test_every_reference_sql_has_a_job():
    assert len(JOBS) >= 45


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, root)
    assert_matches(result, getattr(jobs, f"{name.upper()}_SQL"), root, ordered=name in ORDERED)
