"""Stream feeds cut into several files, stopped part-way and restarted from their checkpoints.

The final tables must equal the batch computations over all rows, whatever the
micro-batch boundaries, and replaying a micro-batch must change nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck, spark_rows
from keelson.plans import dimension
from keelson.plans.sales import latest_versions
from keelson.session import run_dir
from keelson.sources.tables import read_table
from keelson.streaming import activity_feed, dimension_feed, sales_feed


def _split(data_dir: str, table: str, order: str, pieces: int, out: str) -> list[str]:
    """Write ``table`` as ``pieces`` files in ``order`` (ties cut anywhere); returns the paths."""
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    rows = rows.take(pc.sort_indices(rows, [(order, "ascending")]))
    bounds = np.linspace(0, rows.num_rows, pieces + 1).astype(int)
    paths = []
    for i in range(pieces):
        path = os.path.join(out, f"{table}_{i:04d}.parquet")
        pq.write_table(rows.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def _same(left, right):
    assert sorted(spark_rows(left)) == sorted(spark_rows(right))


def test_sales_feed_restart_equals_batch(spark, odd_dir, tmp_path):
    source, parked = tmp_path / "source", tmp_path / "parked"
    source.mkdir()
    parked.mkdir()
    files = _split(odd_dir, "product_sales", "recorded_at", 5, str(parked))
    for path in files[:2]:
        shutil.move(path, source)
    root = run_dir(spark, "sales_feed_test")
    sales_feed.run_sales_feed(spark, str(source), root, daily=True, max_files_per_trigger=1)
    for path in files[2:]:
        shutil.move(path, source)
    sink = sales_feed.run_sales_feed(spark, str(source), root, daily=True, max_files_per_trigger=1)

    everything = read_table(spark, odd_dir, "product_sales")
    expected = latest_versions(everything)
    _same(sink.table.read(), expected)
    _same(sink.daily_revenue(), sales_feed.daily_revenue(expected))
    # The whole feed again, and once more as a replay, leaves both results unchanged.
    for _ in range(2):
        sink(everything, 10_000)
        _same(sink.lines(), expected)
        _same(sink.daily_revenue(), sales_feed.daily_revenue(expected))


def test_corrections_may_move_a_line_to_another_day_or_month(spark):
    """Made-up lines: the second micro-batch moves one line by a day and one by two months."""
    def lines(*rows):
        return spark.createDataFrame(
            [(i, 1, dt.date.fromisoformat(day), 7, 2, Decimal("1.50"), 2, Decimal("3.00"), dt.datetime(2025, 5, at))
             for i, day, at in rows], sales_feed.SALES_SCHEMA)

    sink = sales_feed.LatestSalesSink(spark, run_dir(spark, "sales_feed_test"), daily=True)
    sink(lines((1, "2025-03-01", 1), (2, "2025-03-01", 1)), 0)
    sink.merge()
    moved = lines((1, "2025-03-02", 2), (2, "2025-05-01", 2))
    for _ in range(2):  # as if the run had stopped before its commit
        sink(moved, 1)
    _same(sink.lines(), moved)
    _same(sink.daily_revenue(), sales_feed.daily_revenue(moved))


def test_interrupted_merge_keeps_the_lines(spark, odd_dir, monkeypatch):
    sink = sales_feed.LatestSalesSink(spark, run_dir(spark, "sales_feed_test"))
    everything = read_table(spark, odd_dir, "product_sales")
    sink(everything, 0)

    def lost(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as broken:
        broken.setattr("keelson.sources.store.CommitLog.append", lost)
        with pytest.raises(OSError):
            sink.merge()
    _same(sink.lines(), latest_versions(everything))
    sink.merge()
    _same(sink.table.read(), latest_versions(everything))


@pytest.mark.parametrize("order", ["as sorted", "reversed", "same time"])
def test_snapshot_feed_restart_equals_batch_load(spark, odd_dir, tmp_path, order):
    source, parked = tmp_path / "source", tmp_path / "parked"
    source.mkdir()
    parked.mkdir()
    # 11 pieces over 8 snapshots: most files end in the middle of a snapshot.
    files = _split(odd_dir, "employee_snapshots", "snapshot_ts", 11, str(parked))
    for i, path in enumerate(files):  # the stream reads files by modification time
        at = {"as sorted": 1_700_000_000 + i, "reversed": 1_700_000_000 - i, "same time": 1_700_000_000}[order]
        os.utime(path, (at, at))
    first = files[::-1] if order == "reversed" else files
    for path in first[:5]:
        shutil.move(path, source)
    root = run_dir(spark, "snapshot_feed_test")
    dimension_feed.run_snapshot_feed(spark, str(source), root, max_files_per_trigger=2, finish=False)
    for path in first[5:]:
        shutil.move(path, source)
    sink = dimension_feed.run_snapshot_feed(spark, str(source), root, max_files_per_trigger=3)
    batch = dimension.load_dimension(spark, odd_dir)
    _same(sink.loader.read(), batch.read())
    _same(sink.loader.quarantine(), batch.quarantine())
    assert len(sink.loader.applied()) == 8


def test_load_follows_a_replaced_feed(spark, odd_dir, tmp_path):
    path = tmp_path / "employee_snapshots.parquet"
    rows = pq.read_table(os.path.join(odd_dir, "employee_snapshots.parquet"))
    pq.write_table(rows, path)
    assert dimension.employee_dimension_load(spark, str(tmp_path)).where("job_title = 'Restated'").count() == 0
    titles = pa.array(["Restated"] * rows.num_rows)
    pq.write_table(rows.set_column(rows.column_names.index("job_title"), "job_title", titles), path)
    spark.catalog.refreshByPath(str(path))
    assert dimension.employee_dimension_load(spark, str(tmp_path)).where("job_title = 'Restated'").count() > 0


def test_sessions_do_not_depend_on_arrival_or_restarts(spark, odd_dir, tmp_path):
    source, parked = tmp_path / "source", tmp_path / "parked"
    source.mkdir()
    parked.mkdir()
    files = _split(odd_dir, "events", "value", 5, str(parked))  # every file holds events of all days
    for path in files[:2]:
        shutil.move(path, source)
    root = run_dir(spark, "activity_feed_test")
    early = activity_feed.run_activity_feed(spark, str(source), root, max_files_per_trigger=1).sessions()
    assert early.agg({"event_count": "sum"}).first()[0] > 0
    shutil.copy(source / os.path.basename(files[0]), source / "events_again.parquet")
    for path in files[2:]:
        shutil.move(path, source)
    sink = activity_feed.run_activity_feed(spark, str(source), root, max_files_per_trigger=2)
    assert_same(sink.sessions(), duck(odd_dir), activity_feed.ACTIVITY_SESSIONS_SQL)
