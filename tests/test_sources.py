"""Readers and writers: declared schemas, prefixes, partition recovery, catalog names."""

import os

from barlake import schemas
from barlake.operators import layers
from barlake.sources import (
    concat_parts,
    read_layer,
    recover_partition_column,
    register_gold,
    scan_prefix,
    write_gold_daily,
    write_gold_monthly,
    write_silver,
)
from tests.landed_rows import landed

AT = "2024-03-01 00:00:00"
ROWS = [
    ("0417", "2024-01-02", 1, 2, 1, 2, 10),
    ("0417", "2024-01-03", 2, 3, 2, 3, 10),
    ("ABCD.B", "2024-12-31", 5, 6, 5, 6, 10),
    ("ABCD.B", "2025-01-02", 6, 7, 6, 7, 10),
]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partition_columns_come_back_as_text(spark, scratch):
    silver = layers.silver(landed(spark, ROWS), AT)
    write_silver(silver, scratch)
    whole = recover_partition_column(spark, scratch, schemas.SILVER)
    assert _same(whole, silver)
    one = recover_partition_column(spark, scratch, schemas.SILVER, os.path.join(scratch, "ticker=0417"))
    assert {r["ticker"] for r in one.collect()} == {"0417"}
    assert one.count() == 2 and one.schema == schemas.SILVER


def test_scan_prefix_ignores_clutter_and_empty_prefixes(spark, scratch):
    gold = layers.gold_daily(landed(spark, ROWS), AT)
    write_gold_daily(gold, scratch)
    os.makedirs(os.path.join(scratch, "empty_folder"))
    with open(os.path.join(scratch, "notes.txt"), "w") as note:
        note.write("not data\n")
    assert _same(scan_prefix(spark, scratch, schemas.GOLD_DAILY), gold)
    empty = os.path.join(scratch, "empty_folder")
    nothing = scan_prefix(spark, empty, schemas.GOLD_DAILY)
    assert nothing.count() == 0 and nothing.schema.fieldNames() == schemas.GOLD_DAILY.fieldNames()
    missing = scan_prefix(spark, os.path.join(scratch, "never_written"), schemas.GOLD_DAILY)
    assert missing.count() == 0 and missing.schema == schemas.GOLD_DAILY


def test_register_gold_shows_every_partition(spark, scratch):
    bars = landed(spark, ROWS)
    write_gold_daily(layers.gold_daily(bars, AT), f"{scratch}/daily")
    write_gold_monthly(layers.gold_monthly(bars, AT), f"{scratch}/monthly")
    register_gold(spark, f"{scratch}/daily", f"{scratch}/monthly", "t_daily", "t_monthly")
    assert spark.sql("SELECT count(*) FROM t_daily").first()[0] == 4
    assert spark.sql("SELECT count(DISTINCT ticker) FROM t_monthly").first()[0] == 2
    register_gold(spark, f"{scratch}/daily", f"{scratch}/monthly", "t_daily", "t_monthly")
    assert spark.sql("SELECT count(*) FROM t_daily").first()[0] == 4


def test_concat_parts_by_name(spark):
    bars = landed(spark, ROWS)
    a = bars.limit(2)
    b = bars.drop("adj_close").select(*reversed(bars.drop("adj_close").columns))
    stacked = concat_parts([a, b])
    assert stacked.columns == bars.columns
    assert stacked.count() == 2 + len(ROWS)
    assert stacked.where("adj_close IS NULL").count() == len(ROWS)


def test_read_layer_keeps_declared_order(spark, scratch):
    write_silver(layers.silver(landed(spark, ROWS), AT), scratch)
    assert read_layer(spark, scratch, schemas.SILVER).columns == schemas.SILVER.fieldNames()


def test_vendor_headers_are_flattened_and_tagged(spark):
    from barlake.sources import normalise_vendor_columns

    # A made-up delivery with a two-level header, as a download client may produce it.
    raw = spark.createDataFrame(
        [("2024-01-02", 1.0, 2.0)], "`Price` string, `('Close', 'T0')` double, `('High', 'T0')` double"
    )
    flat = normalise_vendor_columns(raw, "T0")
    assert flat.columns == ["date", "close", "high", "ticker"]
    assert flat.first()["ticker"] == "T0"


def test_part_files_with_different_columns_read_as_one(spark, scratch):
    from barlake.sources import read_parts

    bars = landed(spark, ROWS)
    bars.write.parquet(f"{scratch}/a")
    bars.drop("adj_close").write.parquet(f"{scratch}/b")
    stacked = read_parts(spark, [f"{scratch}/a", f"{scratch}/b"], schemas.LANDED)
    assert stacked.columns == schemas.LANDED.fieldNames()
    assert stacked.count() == 2 * len(ROWS)
    assert stacked.where("adj_close IS NULL").count() == len(ROWS)
