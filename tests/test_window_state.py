"""Tests for streaming window averages with the RocksDB state store used on clusters."""

from roompulse.functions.times import HOUR
from roompulse.operators.averages import STANDARD_LEVELS, STANDARD_WINDOWS
from roompulse.session import ROCKSDB_STATE_SETTINGS, borrowed_settings
from roompulse.sources.sinks import Destination
from roompulse.sources.tables import stream_table
from roompulse.streaming import windows
from roompulse.streaming.supervision import drain
from tests.compare import assert_same_rows
from tests.rows import at, table, write_tables

STATE_ROW_TRACKING_CONF = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
}


def run_window_increment(spark, data_dir, readings, conf):
    """Append and process readings, then return all finalized windows and per-batch state operator metrics."""
    destination = Destination(write_tables(data_dir, {"readings": readings}))
    with borrowed_settings(spark, conf):
        query = windows.start_averages(
            stream_table(spark, destination.folder, "readings"), destination
        )
    drain([query])
    batches = [
        batch for batch in query.recentProgress if "addBatch" in batch.durationMs
    ]
    return windows.read_averages(spark, destination), [
        batch.stateOperators[0] for batch in batches
    ]


def test_each_window_requires_one_state_store_lookup(spark, tmp_path):
    finalized_df, state_metrics = run_window_increment(
        spark, tmp_path, [{"ts": at(0)}, {"ts": at(2 * HOUR)}], ROCKSDB_STATE_SETTINGS
    )
    assert finalized_df.count() == 42
    assert (
        sum(batch.customMetrics["rocksdbGetCount"] for batch in state_metrics) == 2 * 42
    )


def test_state_with_edge_case_rows_resumes_after_disabling_row_tracking(
    spark, tmp_path
):
    edge_case_rows = [
        {"seq": 1, "ts": at(0), "temperature": 20.0},
        {"seq": 1, "ts": at(0), "temperature": 20.0},
        {"ts": at(1)},
        {"ts": None, "temperature": 30.0},
        *[
            {"ts": at(2), "humidity": 40.0, column: None}
            for column in ("area", "building", "room")
        ],
    ]
    new_row = {"ts": at(3), "temperature": 23.0}
    finalized_df, state_metrics = run_window_increment(
        spark, tmp_path, edge_case_rows, STATE_ROW_TRACKING_CONF
    )
    assert finalized_df.count() == 0 and state_metrics[-1].numRowsTotal > 0
    finalized_df, _ = run_window_increment(
        spark, tmp_path, [new_row, {"ts": at(2 * HOUR)}], ROCKSDB_STATE_SETTINGS
    )
    expected_df = windows.compute_sliding_averages(
        table(spark, "readings", [*edge_case_rows, new_row]),
        STANDARD_LEVELS,
        STANDARD_WINDOWS,
    )
    assert_same_rows(finalized_df, expected_df)
