"""Tests for persisted outputs: reruns, merges, interrupted writes and the shared directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, lit

from roompulse.functions.times import utc_date
from roompulse.plans import averages, averages_sql, hvac, messages, sensors
from roompulse.sources.compaction import compact_archive
from roompulse.sources.dumps import read_dumps, write_dumps
from roompulse.sources.folders import Folder, Scratch, shared_folder
from roompulse.sources.partitioned import BucketedTable, PartitionedTable
from roompulse.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, table, values, write_tables

SECONDS_PER_DAY = 86_400


def test_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    def replay(run_name, days, temperature):
        readings = [
            {"ts": at(day * SECONDS_PER_DAY), "temperature": temperature}
            for day in days
        ]
        data_dir = write_tables(
            tmp_path / run_name, {"readings": readings, "comfort_ranges": []}
        )
        return hvac.replay_hvac_commands(spark, data_dir, str(tmp_path / "commands"))

    replay("first", [0, 1], 18.0)
    assert values(replay("second", [1, 2], 17.0), "ts", "heating") == [
        (5, 1),
        (SECONDS_PER_DAY + 5, 2),
        (2 * SECONDS_PER_DAY + 5, 2),
    ]


def test_incremental_backfill_matches_full_backfill(spark, awkward_dir, tmp_path):
    for date_range in (
        (date(2024, 2, 1), date(2024, 2, 29)),
        (date(2024, 3, 1), date(2024, 3, 31)),
    ):
        stored_df = averages.backfill_window_averages(
            spark, awkward_dir, str(tmp_path), date_range
        )
    assert_same_rows(
        stored_df, run_sql(awkward_dir, averages_sql.BACKFILL_WINDOW_AVERAGES)
    )


def test_sensor_history_overwrites_previous_output(spark, tmp_path):
    for sensor in ("1", "2"):
        events = [{"ts": at(0), "kind": "attach", "sensor": sensor, "room": "1"}]
        data_dir = write_tables(tmp_path / sensor, {"control_events": events})
        history_df = sensors.sensor_history(spark, data_dir, str(tmp_path / "history"))
    recursive_read_df = spark.read.option("recursiveFileLookup", "true").parquet(
        str(tmp_path / "history")
    )
    assert (
        values(history_df, "sensor") == values(recursive_read_df, "sensor") == [("2",)]
    )
    assert values(spark.read.parquet(str(tmp_path / "history")), "sensor") == [("2",)]


@pytest.mark.parametrize("days", [(0, 1), (1, 0)])
def test_replay_preserves_adjacent_date(spark, tmp_path, days):
    for day in days:
        readings = [
            {"ts": at(day * SECONDS_PER_DAY + second), "temperature": 18.0 - day}
            for second in (1, SECONDS_PER_DAY - 2)
        ]
        data_dir = write_tables(
            tmp_path / str(day), {"readings": readings, "comfort_ranges": []}
        )
        stored_df = hvac.replay_hvac_commands(
            spark, data_dir, str(tmp_path / "commands")
        )
    assert values(stored_df, "ts", "heating") == [
        (5, 1),
        (SECONDS_PER_DAY, 1),
        (SECONDS_PER_DAY + 5, 2),
        (2 * SECONDS_PER_DAY, 2),
    ]


def test_backfill_preserves_previous_date(spark, tmp_path):
    def backfill(day, output_name):
        readings = [
            {"ts": at(day * SECONDS_PER_DAY + second), "temperature": 18.0 - day}
            for second in (1, SECONDS_PER_DAY - 2)
        ]
        data_dir = write_tables(
            tmp_path / f"{output_name}-{day}", {"readings": readings}
        )
        stored_df = averages.backfill_window_averages(
            spark, data_dir, str(tmp_path / output_name)
        )
        return values(stored_df, "level", "size_s", "window_start", "temperature")

    first_day_rows = backfill(0, "shared")
    combined_rows = backfill(1, "shared")
    second_day_rows = backfill(1, "alone")
    assert set(first_day_rows) <= set(combined_rows)
    assert [row[:3] for row in combined_rows] == sorted(
        {row[:3] for row in first_day_rows + second_day_rows}
    )


def test_hourly_rollup_resumes_and_skips_processed_loads(spark, awkward_dir, tmp_path):
    expected = run_sql(awkward_dir, averages_sql.MERGE_HOURLY_ROLLUP)
    averages.merge_hourly_rollup(spark, awkward_dir, str(tmp_path))
    for marker in sorted(tmp_path.glob("_finished/[0-9]*"))[-3:]:
        marker.unlink()
    assert_same_rows(
        averages.merge_hourly_rollup(spark, awkward_dir, str(tmp_path)), expected
    )

    files_before = sorted(tmp_path.rglob("*.parquet"))
    assert_same_rows(
        averages.merge_hourly_rollup(spark, awkward_dir, str(tmp_path)), expected
    )
    assert sorted(tmp_path.rglob("*.parquet")) == files_before


def test_hourly_rollup_merges_rows_appended_to_existing_load(spark, tmp_path):
    for seconds in ([0, 60], [120]):
        data_dir = write_tables(
            tmp_path, {"readings": [{"ts": at(second)} for second in seconds]}
        )
        rollup_df = averages.merge_hourly_rollup(
            spark, data_dir, str(tmp_path / "hours")
        )
    assert values(rollup_df, "n_readings", "n_loads") == [(3, 1)]


def make_numbers_table(spark, path) -> PartitionedTable:
    return PartitionedTable(spark, str(path), "id bigint, part bigint", "part")


def make_numbers_df(spark, n_rows):
    return spark.range(n_rows).selectExpr("id", "id % 3 AS part")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    numbers_table = make_numbers_table(spark, tmp_path)
    numbers_table.replace(make_numbers_df(spark, 1))
    with pytest.raises(Exception, match="disk full"):
        numbers_table.replace(
            make_numbers_df(spark, 5).withColumn(
                "id", expr("if(id = 3, raise_error('disk full'), id)")
            )
        )
    assert values(make_numbers_table(spark, tmp_path).read(), "id") == [(0,)]


@pytest.mark.parametrize("renames", [0, 1, 2, 5])
def test_replace_interrupted_during_renames_is_rolled_forward(
    spark, tmp_path, monkeypatch, renames
):
    make_numbers_table(spark, tmp_path).replace(make_numbers_df(spark, 3))
    allowed_renames = iter(range(renames))
    original_move_to = Folder.move_to

    def move_or_fail(source, target):
        if next(allowed_renames, None) is None:
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", move_or_fail)
        make_numbers_table(spark, tmp_path).replace(make_numbers_df(spark, 6))
    assert values(make_numbers_table(spark, tmp_path).read(), "id") == [
        (row_id,) for row_id in range(6)
    ]


def test_table_instance_deletes_only_its_own_files(spark, tmp_path):
    make_numbers_table(spark, tmp_path).replace(make_numbers_df(spark, 1))
    preexisting_files = [file.name for file in tmp_path.rglob("*.parquet")]
    numbers_table = make_numbers_table(spark, tmp_path)
    for n_rows in (2, 3, 4):
        numbers_table.replace(make_numbers_df(spark, n_rows))
    assert [
        file.name for file in (tmp_path / "_work").rglob("*.parquet")
    ] == preexisting_files
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    bucketed_table = BucketedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], n_buckets=8
    )
    bucketed_table.upsert(spark.range(100).withColumn("value", lit(0)))
    files_before = set(tmp_path.rglob("*.parquet"))
    bucketed_table.upsert(spark.range(99, 101).withColumn("value", lit(1)))
    assert values(bucketed_table.read(), "id", "value") == [
        (row_id, int(row_id >= 99)) for row_id in range(101)
    ]
    assert len(files_before & set(tmp_path.rglob("*.parquet"))) >= 6


def test_compaction_rewrites_only_closed_partitions_with_new_files(spark, tmp_path):
    path = tmp_path / "readings"

    def append_readings(*ts_pairs):
        df = table(
            spark,
            "readings",
            [
                {"room": "007", "ts": at(ts), "ingest_ts": at(ingest_ts)}
                for ts, ingest_ts in ts_pairs
            ],
        )
        df.coalesce(1).withColumn("utc_date", utc_date("ts")).write.parquet(
            str(path), "append", "utc_date"
        )

    def count_files_per_partition():
        return [
            len(list(partition_dir.glob("*.parquet")))
            for partition_dir in sorted(path.glob("utc_date=*"))
        ]

    append_readings((0.000001, 1), (SECONDS_PER_DAY, SECONDS_PER_DAY))
    append_readings((0.000001, 1), (SECONDS_PER_DAY, SECONDS_PER_DAY + 3_599.999999))
    assert (compact_archive(spark, str(path)), count_files_per_partition()) == (
        [],
        [2, 2],
    )
    append_readings((5, SECONDS_PER_DAY + 3_600))
    assert (compact_archive(spark, str(path)), count_files_per_partition()) == (
        ["2024-03-01"],
        [1, 2],
    )
    assert compact_archive(spark, str(path)) == []
    append_readings((6, SECONDS_PER_DAY + 3_601))
    assert (compact_archive(spark, str(path)), count_files_per_partition()) == (
        ["2024-03-01"],
        [1, 2],
    )
    expected = [
        (second, "007")
        for second in (0.000001, 0.000001, 5, 6, SECONDS_PER_DAY, SECONDS_PER_DAY)
    ]
    assert (
        values(
            spark.read.option("recursiveFileLookup", "true").parquet(str(path)),
            "ts",
            "room",
        )
        == expected
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        files = [
            Path(urlparse(file).path)
            for file in scratch.table(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_dump_round_trip_preserves_all_values(spark, awkward_dir, tmp_path):
    broker_log_df = read_table(spark, awkward_dir, "broker_log")
    write_dumps(broker_log_df, str(tmp_path / "dumps"))
    assert_same_rows(read_dumps(spark, str(tmp_path / "dumps")), broker_log_df)


def test_zero_fill_quarantines_malformed_records(spark, awkward, awkward_dir, tmp_path):
    filled_df = messages.parse_measures_zero_fill(
        spark, awkward_dir, str(tmp_path / "malformed")
    )
    assert filled_df.count() + spark.read.parquet(
        str(tmp_path / "malformed")
    ).count() == len(awkward["measure_log"])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
