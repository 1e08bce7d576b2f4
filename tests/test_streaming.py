"""Streams over landed files equal the batch layers, also across a restart."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from barlake import schemas
from barlake.operators import layers
from barlake.sources import open_landing, read_layer
from barlake.streaming import monitors
from barlake.streaming.layers import LayerStream, StreamPaths, run_layer_stream

AT = "2027-01-10 00:00:00"
NOT_STAMP = [c for c in schemas.SILVER.fieldNames() if c != "ingestion_timestamp"]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_files(source: str, target: str) -> list[str]:
    """Split a landed table into one file per run, oldest landing first."""
    table = pq.read_table(source)
    runs = {}
    for run_id, fetched in zip(table.column("run_id").to_pylist(), table.column("fetched_at").to_pylist()):
        runs[run_id] = min(fetched, runs.get(run_id, fetched))
    os.makedirs(target, exist_ok=True)
    files = []
    for i, run_id in enumerate(sorted(runs, key=lambda r: (runs[r], r))):
        part = table.filter(pc.equal(table.column("run_id"), run_id))
        path = os.path.join(target, f"run-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


@pytest.fixture(scope="module")
def streamed(spark, data_root, tmp_path_factory):
    source = os.path.join(data_root, "sf0.001", "vendor_bars.parquet")
    staged = str(tmp_path_factory.mktemp("staged"))
    files = _land_files(source, staged)
    landing = str(tmp_path_factory.mktemp("landing"))
    paths = StreamPaths(str(tmp_path_factory.mktemp("tables")))
    half = len(files) // 2
    for path in files[:half]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    run_layer_stream(spark, landing, paths, max_files_per_trigger=1)
    for path in files[half:]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    run_layer_stream(spark, landing, paths, max_files_per_trigger=2)
    return paths, open_landing(spark, os.path.join(data_root, "sf0.001")).bars, landing


def test_stream_silver_equals_batch(spark, streamed):
    paths, bars, _ = streamed
    got = read_layer(spark, paths.silver, schemas.SILVER)
    assert got.groupBy("ticker", "date").count().where("count > 1").count() == 0
    assert _same(got.select(*NOT_STAMP), layers.silver(bars, AT).select(*NOT_STAMP))


def test_stream_gold_equals_batch(spark, streamed):
    paths, bars, _ = streamed
    cols = [c for c in schemas.GOLD_DAILY.fieldNames() if c != "ingestion_timestamp"]
    daily = read_layer(spark, paths.gold_daily, schemas.GOLD_DAILY).select(*cols)
    assert _same(daily, layers.gold_daily(bars, AT).select(*cols))
    monthly = read_layer(spark, paths.gold_monthly, schemas.GOLD_MONTHLY)
    assert _same(monthly, layers.gold_monthly(bars, AT))


def test_quarantine_is_not_duplicated(spark, streamed):
    paths, bars, _ = streamed
    from barlake.operators.clean import quarantine_bad_rows

    stored = spark.read.parquet(paths.quarantine).drop("batch_id")
    assert _same(stored.select(*schemas.QUARANTINE.fieldNames()), quarantine_bad_rows(bars))


def test_monitor_streams_restart_without_double_counting(spark, streamed, tmp_path):
    _, bars, landing = streamed
    for view, start, read in (
        (monitors.latest_close_view, monitors.start_latest_close_stream, monitors.read_latest_close),
        (monitors.run_progress_view, monitors.start_run_progress_stream, monitors.read_run_progress),
    ):
        table, checkpoint = str(tmp_path / f"{view.__name__}"), str(tmp_path / f"{view.__name__}_ckpt")
        start(spark, landing, table, checkpoint, max_files_per_trigger=2).awaitTermination()
        start(spark, landing, table, checkpoint).awaitTermination()
        assert _same(read(spark, table), view(bars))


@pytest.mark.parametrize("start", [monitors.start_latest_close_stream, monitors.start_run_progress_stream])
def test_state_lies_in_few_partitions(spark, streamed, tmp_path, start):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        start(spark, streamed[2], str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [name for name in os.listdir(tmp_path / "checkpoint" / "state" / "0") if name.isdigit()]
    assert 0 < len(stores) <= 2 * spark.sparkContext.defaultParallelism


def test_a_batch_is_read_from_its_files_and_not_copied(spark, data_root, tmp_path, monkeypatch):
    bars = open_landing(spark, os.path.join(data_root, "sf0.001")).bars.limit(200)
    monkeypatch.setattr(type(bars), "persist", lambda *_: pytest.fail("copied"))
    paths = StreamPaths(str(tmp_path))
    LayerStream(paths)(bars.localCheckpoint(), 0)
    assert read_layer(spark, paths.silver, schemas.SILVER).count() > 0
