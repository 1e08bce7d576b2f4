"""Taking back runs and landing them again."""

import uuid

from barlake.operators import layers
from barlake.plans.versioned import VersionedWarehouse
from barlake.plans.withdraw import land_again, withdraw_runs, withdrawn_runs
from tests.landed_rows import landed

AT = "2027-01-10 00:00:00"


def test_withdrawn_runs_leave_no_trace_and_can_come_back(spark, scratch):
    bar = lambda ticker, day, close, volume, run: (ticker, f"2024-01-0{day}", close, close, close, close, volume, close, run)
    rows = landed(spark, [
        bar("AA", 1, 10, 5, 1), bar("AA", 2, 11, 5, 1), bar("AA", 2, 99, 9, 2),  # run 2 replaced this bar
        bar("AA", 1, 10, 5, 2), bar("BB", 3, 7, 1, 2), bar("CC", 4, 8, 1, 3),  # repeated one, and added another
    ])
    house = VersionedWarehouse(spark, scratch, f"withdrawn_{uuid.uuid4().hex[:8]}", buckets=2)
    house.create()
    house.refresh(rows, 1, AT)

    def shows(kept):
        want = layers.gold_daily(kept, AT)
        assert house.table("gold_daily").exceptAll(want).isEmpty() and want.exceptAll(house.table("gold_daily")).isEmpty()

    changes = [tuple(r)[0:1] + tuple(r)[2:] for r in withdraw_runs(house, rows, [2], AT).orderBy("ticker").collect()]
    assert changes == [("AA", "replaced", 99.0, 11.0, 9, 5), ("BB", "removed", 7.0, None, 1, None)]
    shows(rows.where("run_id <> 2"))
    assert spark.read.parquet(f"{scratch}/set-aside").count() == 3

    assert withdraw_runs(house, rows, [2], AT).isEmpty() and withdraw_runs(house, rows, [], AT).isEmpty()
    assert [r["ticker"] for r in withdraw_runs(house, rows, [2, 3], AT).collect()] == ["CC"]
    shows(rows.where("run_id = 1"))

    land_again(house, rows, [2], AT)
    assert withdrawn_runs(house) == {3}
    shows(rows.where("run_id <> 3"))
