"""Tests for how a backfill partitions its windows across tasks."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from roompulse.functions.times import DAY, HOUR
from roompulse.operators import averages
from roompulse.plans.averages import backfill_window_averages
from tests.compare import assert_same_rows
from tests.rows import at, table, write_tables


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(averages, "READINGS_PER_TASK", 50, raising=False)


@pytest.mark.parametrize(
    "n_rooms, dates",
    [(100, None), (300, None), (100, (date(2024, 3, 1), date(2024, 3, 4)))],
)
def test_task_count_scales_with_input_and_files_per_task_stay_bounded(
    spark, tmp_path, small_tasks, n_rooms, dates
):
    readings = [
        {"building": str(i), "ts": at(day * DAY + 12 * HOUR)}
        for i in range(n_rooms)
        for day in range(4)
    ]
    backfill_window_averages(
        spark,
        write_tables(tmp_path, {"readings": readings}),
        str(tmp_path / "averages"),
        dates,
    )

    windows_per_task = Counter()
    files_per_task = Counter()
    for file in tmp_path.glob("averages/utc_date=*/part-*.parquet"):
        task_id = file.name.split("-")[1]
        windows_per_task[task_id] += pq.read_metadata(file).num_rows
        files_per_task[task_id] += 1
    # An isolated reading falls into 21 room-level windows and 21 building-level windows.
    assert windows_per_task.total() == 42 * len(readings)
    assert max(windows_per_task.values()) <= 42 * 2 * averages.READINGS_PER_TASK
    assert max(files_per_task.values()) <= 2


def test_sparse_dates_do_not_inflate_partition_count(spark, small_tasks):
    rows = [{"room": str(room), "ts": at(0)} for room in range(400)] + [
        {"ts": at(day * DAY)} for day in range(100)
    ]
    readings = table(spark, "readings", rows)
    windows = averages.window_averages(
        readings, daily_readings=averages.readings_per_day(readings)
    )
    assert windows.rdd.getNumPartitions() == 20


def test_multi_task_backfill_is_idempotent(spark, tmp_path, small_tasks):
    data_dir = write_tables(
        tmp_path,
        {"readings": [{"ts": at(second), "humidity": second} for second in range(250)]},
    )
    first_run, second_run = (
        backfill_window_averages(spark, data_dir, str(tmp_path / "averages")).toArrow()
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


def test_edge_case_rows_produce_same_windows_regardless_of_task_count(
    spark, awkward, tmp_path, monkeypatch
):
    edge_case_rows = [
        {"ts": None, "temperature": 20.0},
        {"ts": at(-20_000 * DAY), "temperature": 20.0},
        *[
            {"seq": 1, "ts": at(1), "humidity": 40.0, name: None}
            for name in ("area", "building", "room")
        ]
        * 2,
        {"room": "", "ts": at(2), "temperature": float("nan")},
    ]
    data_dir = write_tables(
        tmp_path, {"readings": [*awkward["readings"], *edge_case_rows]}
    )
    expected = backfill_window_averages(spark, data_dir).toArrow()
    monkeypatch.setattr(
        averages, "READINGS_PER_TASK", len(awkward["readings"]) // 10, raising=False
    )
    assert_same_rows(backfill_window_averages(spark, data_dir), expected)
