"""Layer snapshots: shared while the landed files are unchanged, rebuilt when they change."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq

from barlake.operators import layers
from barlake.plans.materialised import MaterialisedLayers, snapshot_fingerprint
from barlake.sources import read_landed

AT = "2027-01-10 00:00:00"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_is_reused_and_follows_new_files(spark, data_root, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    shutil.copy(os.path.join(data_root, "sf0.001", "vendor_bars.parquet"), os.path.join(landing, "part-0.parquet"))
    bars = read_landed(spark, landing)

    first = MaterialisedLayers(spark, bars, landing, AT)
    assert first._committed() is None
    assert _same(first.gold_daily(), layers.gold_daily(bars, AT))
    again = MaterialisedLayers(spark, bars, landing, AT)
    assert again.root == first.root and again.snapshot() == first.snapshot()

    # A later delivery revises every close of one ticker (made-up revision for the test).
    table = pq.read_table(os.path.join(landing, "part-0.parquet"))
    ticker = table.column("ticker")[0].as_py()
    revised = table.filter(pc.equal(table.column("ticker"), ticker))
    revised = revised.set_column(
        revised.schema.get_field_index("volume"), "volume", pc.add(revised.column("volume"), 10**9)
    )
    pq.write_table(revised, os.path.join(landing, "part-1.parquet"))
    before = snapshot_fingerprint(spark, landing)
    assert before != snapshot_fingerprint(spark, os.path.join(landing, "part-0.parquet"))

    bars = read_landed(spark, landing)
    later = MaterialisedLayers(spark, bars, landing, AT)
    assert later.root != first.root
    assert _same(later.silver(), layers.silver(bars, AT))


def test_different_stamp_is_a_different_snapshot(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "vendor_bars.parquet")
    bars = read_landed(spark, path)
    a = MaterialisedLayers(spark, bars, path, AT)
    b = MaterialisedLayers(spark, bars, path, "2027-01-11 00:00:00")
    assert a.root != b.root
