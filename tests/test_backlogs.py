"""Tests for state size and per-task memory use when processing a large backlog."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from roompulse.functions.times import MICROS
from roompulse.models import anomalies
from roompulse.operators import equipment, spans
from roompulse.plans import streams
from roompulse.schemas import DEFAULT_LIMITS
from roompulse.sources import sinks
from roompulse.sources.sinks import Destination
from roompulse.sources.tables import stream_table
from roompulse.streaming import rooms, state, windows
from roompulse.streaming.feedback import command_feedback
from roompulse.streaming.supervision import drain
from tests.plans import recorded_plans
from tests.rows import at, table, values, write_tables

HEATING = {"heating": 1, "cooling": 0, "ventilation": 0}


def run_feedback_increment(spark, data_dir, commands, readings):
    """Append to both logs and drain the query; return all pairs so far and the state metrics of each micro-batch."""
    tables = {
        "hvac_log": [{**HEATING, **command} for command in commands],
        "readings": readings,
    }
    destination = Destination(write_tables(data_dir, tables))
    pairs = command_feedback(
        *(stream_table(spark, destination.folder, name) for name in tables)
    )
    query = destination.append(pairs, "pairs")
    drain([query])
    return destination.read(spark, "pairs", pairs.schema), [
        batch.stateOperators[0] for batch in query.recentProgress
    ]


def test_feedback_compacts_backlog_state_and_evicts_expired_hours(spark, tmp_path):
    commands, readings = (
        [{"ts": at(second)} for second in range(0, 3_000, step)] for step in (5, 1)
    )
    pairs, progress = run_feedback_increment(spark, tmp_path, commands, readings)
    assert pairs.count() == 2_999 and progress[0].numRowsTotal == 4
    pairs, progress = run_feedback_increment(
        spark, tmp_path, [{"ts": at(20_000)}], [{"ts": at(20_001)}]
    )
    assert pairs.count() == 3_000 and progress[-1].numRowsTotal == 4


def test_feedback_joins_once_across_hours_and_batches_and_preserves_edge_values(
    spark, tmp_path
):
    large_seq = 2**62 + 1
    first_batch = [{"seq": large_seq, "ts": at(3_601), "temperature": math.nan}]
    run_feedback_increment(spark, tmp_path, [{"seq": 1, "ts": at(3_598)}], first_batch)
    second_batch = [
        {"seq": seq, "ts": at(second)}
        for seq, second in enumerate([3_598, 3_603, 3_603.000001])
    ]
    pairs, _ = run_feedback_increment(
        spark, tmp_path, [{"seq": 2, "ts": at(3_600)}], second_batch
    )
    expected = [
        (1, 1, 5),
        (1, large_seq, 3),
        (2, 1, 3),
        (2, 2, 3.000001),
        (2, large_seq, 1),
    ]
    assert values(pairs, "command_seq", "reading_seq", "delay_s") == expected
    assert (
        values(pairs.where("isnan(temperature)"), "reading_seq", "humidity")
        == [(large_seq, None)] * 2
    )


@pytest.mark.parametrize(
    "job", [streams.stream_fixed_slice_commands, streams.stream_comfort_alerts]
)
def test_bucket_count_is_fixed_by_initial_backlog_size(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(sinks, "BACKLOG_ROWS_PER_BUCKET", 10)
    readings = [
        {"room": str(room), "ts": at(0), "temperature": 10.0} for room in range(89)
    ]
    data_dir = write_tables(
        tmp_path, {"readings": [*readings, {"ts": at(100)}], "comfort_ranges": []}
    )
    assert job(spark, data_dir, data_dir).count() == 89
    Destination(data_dir).fit_buckets(spark.range(1_000))
    assert Destination(data_dir).n_buckets(spark) == 9


def instants(times: np.ndarray, kind: int = state._TOTALS) -> pd.DataFrame:
    """Build state bucket input rows for two rooms with sparse temperature readings."""
    has_temp = (times % 11 == 0).astype(int)
    sums = {
        "sum_humidity": 0.0,
        "n_humidity": 0,
        "sum_temperature": has_temp * (times % 37.0),
    }
    keys = {"kind": kind, "room": np.where(times % 3, "a/b/1", "a/b/2"), "at": times}
    return pd.DataFrame(
        {
            **keys,
            **DEFAULT_LIMITS,
            "n_readings": 1,
            **sums,
            "n_temperature": has_temp,
            **state._RAW,
        }
    )


@pytest.mark.parametrize("anchored", [True, False])
def test_chunked_bucket_update_matches_single_pass(monkeypatch, anchored):
    times = np.random.default_rng(3).integers(0, 8_000, 5_000) * MICROS // 4

    def run_update():
        saved_state = []
        frames = map(instants, np.array_split(times, 7))
        group_state = SimpleNamespace(exists=False, update=saved_state.extend)
        chunks = list(
            state._update_bucket_state(
                rooms.control_rule(anchored), 10 * MICROS, frames, group_state
            )
        )
        return (
            len(chunks),
            pd.concat(chunks).sort_values(["room", "at"], ignore_index=True),
            saved_state[:2],
        )

    _, single_pass_output, single_pass_state = run_update()
    monkeypatch.setattr(state, "_INSTANTS_PER_STEP", 500)
    n_chunks, chunked_output, chunked_state = run_update()
    assert n_chunks == 10 and chunked_state == single_pass_state
    pd.testing.assert_frame_equal(chunked_output, single_pass_output)


def test_sessions_pre_aggregate_to_two_rows_per_room_and_minute(spark):
    rows = [
        {"ts": at(second), "temperature": float(second)}
        for second in [*range(600), *range(660, 720)]
    ]
    readings = table(spark, "readings", rows[::-1]).coalesce(1)
    assert windows.pre_aggregate_session_rows(readings, ["room"], 60).count() == 2 * 11
    sessions = values(
        windows.compute_room_sessions(readings),
        "first_ts",
        "last_ts",
        "n_readings",
        "temperature",
        "humidity",
    )
    assert sessions == [(0, 599, 600, 299.5, None), (660, 719, 60, 689.5, None)]


def test_late_records_are_emitted_before_reading_more_input():
    frames = iter(
        [
            instants(np.array([second, 100]) * MICROS, state._RECORD)
            for second in (1, 2, 3)
        ]
    )
    group_state = SimpleNamespace(exists=True, get=(50 * MICROS, None, None))
    first_output = next(
        state._update_bucket_state(
            rooms.control_rule(anchored=True), 10 * MICROS, frames, group_state
        )
    )
    assert first_output["at"].tolist() == [MICROS] and len(list(frames)) == 2


def test_partition_count_scales_with_command_log_size(spark, monkeypatch):
    monkeypatch.setattr(spans, "ROWS_PER_TASK", 10)
    log = [{**HEATING, "ts": at(1_000 * i), "heating": i // 6} for i in range(120)]
    intervals = equipment.setting_intervals(table(spark, "hvac_log", log))
    assert intervals.rdd.getNumPartitions() == 12
    assert values(intervals, "seq", "n_commands") == [
        (seq, 6) for seq in range(0, 120, 6)
    ]


def test_symptoms_avoid_sort_aggregate_and_skip_null_or_stale_previous_readings(spark):
    series = [
        (3_590, 20.0),
        (3_595, None),
        (3_600, 20.0),
        (3_605, 20.0),
        (3_610, 21.0),
        (3_700, 21.0),
    ]
    readings = table(
        spark,
        "readings",
        [{"ts": at(second), "temperature": value} for second, value in series],
    )
    reports, commands = (
        table(spark, name, []) for name in ("weather_reports", "hvac_log")
    )
    with recorded_plans() as take_plans:
        symptoms = anomalies.sensor_symptoms(readings, reports, commands)
        assert values(symptoms, "n_readings", "frozen_share") == [(6, 0.5)]
        assert "SortAggregate" not in "\n".join(take_plans())
