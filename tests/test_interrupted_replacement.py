"""A stop while partitions are being replaced loses no stored bar."""

import pytest

from barlake.plans import upsert
from tests.landed_rows import WORKED, landed


def test_a_restart_finishes_what_was_staged(spark, scratch, monkeypatch):
    store, whole = f"{scratch}/bars", upsert._write
    upsert.merge_rows(spark, store, landed(spark, WORKED))
    before = {(r["ticker"], r["date"]) for r in upsert.read_store(spark, store).collect()}

    def stopped(bars, path):
        """Stands in for a stop after the old partition went: only one of its bars is back."""
        whole(bars.orderBy("date").limit(1), path)
        raise RuntimeError("stopped")

    later = landed(spark, [("AA", "2024-02-05", 99, 101, 96, 98, 100)])
    monkeypatch.setattr(upsert, "_write", stopped)
    with pytest.raises(RuntimeError):
        upsert.merge_rows(spark, store, later)
    assert upsert.read_store(spark, store).count() < len(before)
    monkeypatch.setattr(upsert, "_write", whole)
    upsert.merge_rows(spark, store, later)
    after = {(r["ticker"], r["date"]) for r in upsert.read_store(spark, store).collect()}
    assert before < after and len(after) == len(before) + 1
