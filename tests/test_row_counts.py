"""Row counts that the layer jobs keep as reports."""

import os

from barlake import jobs


def test_rows_read_add_up(spark, odd_dir, scratch):
    landed = spark.read.parquet(os.path.join(odd_dir, "vendor_bars.parquet")).count()
    bad = jobs.quarantine_bad_rows(spark, odd_dir, scratch).count()
    counts = spark.read.parquet(f"{scratch}/reports/quarantine_rows").first()
    assert counts.asDict() == {"read": landed, "passed": landed - bad, "quarantined": bad} and bad > 0

    bars = jobs.build_silver(spark, odd_dir, scratch).count()
    assert spark.read.parquet(f"{scratch}/reports/silver_rows").first().asDict() == {"read": landed, "written": bars}
