"""Check time series operators and estimates that have no SQL equivalent against brute-force results."""

from collections import Counter

import numpy as np
import pytest

from roompulse.models import change_points
from roompulse.models.change_points import segment_by_change_points
from roompulse.operators import zones
from roompulse.operators.components import resolve_component_roots
from roompulse.operators.compression import piecewise_constant_segments
from roompulse.plans import fleet, series, series_sql
from roompulse.schemas import BUILDING, ROOM, SENSOR
from roompulse.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    at,
    group_rows,
    compute_minute_means,
    points,
    records,
    table,
    values,
)


def compute_min_segment_count(temperatures: list[float]) -> int:
    """Return the minimum segment count, using dynamic programming over every possible last segment."""
    min_counts = [0]
    for end in range(1, len(temperatures) + 1):
        valid_starts = [
            start for start in range(end) if np.ptp(temperatures[start:end]) <= 0.5
        ]
        min_counts.append(1 + min(min_counts[start] for start in valid_starts))
    return min_counts[-1]


def test_compression_is_within_tolerance_and_minimal(spark, awkward, awkward_dir):
    group_cols = [*SENSOR, "utc_date"]
    sensor_days = group_rows(
        [
            {**row, "utc_date": row["ts"].date()}
            for row in points(awkward["readings"], "temperature")
        ],
        group_cols,
    )
    segments = group_rows(
        records(series.compress_temperature_series(spark, awkward_dir)), group_cols
    )
    assert segments.keys() == sensor_days.keys()
    for key, day_points in sensor_days.items():
        assert {segment["n_runs"] for segment in segments[key]} == {
            compute_min_segment_count([p["temperature"] for p in day_points])
        }
        assert segments[key][0]["n_runs"] == len(segments[key])
        coverage_counts = Counter()
        for segment in segments[key]:
            segment_points = [
                point
                for point in day_points
                if segment["start_ts"] <= point["ts"] <= segment["end_ts"]
            ]
            assert len(segment_points) == segment["n_points"]
            assert all(
                abs(point["temperature"] - segment["temperature"]) <= 0.25
                for point in segment_points
            )
            coverage_counts.update(point["ts"] for point in segment_points)
        assert coverage_counts == Counter(point["ts"] for point in day_points)


def test_compression_is_unchanged_when_days_exceed_task_limit(spark):
    rng = np.random.default_rng(8)
    rows = [
        {
            "sensor": f"{step} every {interval_s}",
            "ts": at(i * interval_s - 300),
            "temperature": float(value),
        }
        for step in (0, 1 / 64, 1 / 16, 0.25, 1)
        for interval_s in (0.5, 7, 100)
        for i, value in enumerate(np.cumsum(rng.integers(-1, 2, 1_500) * step))
    ]
    readings_df = table(spark, "readings", rows)
    assert_same_rows(
        piecewise_constant_segments(readings_df, per_task=10),
        piecewise_constant_segments(readings_df),
    )


def split_brute_force(minutes: list[dict]) -> list[list[dict]]:
    def cost(segment):
        return np.var([minute["temperature"] for minute in segment]) * len(segment)

    gains = [
        cost(minutes) - cost(minutes[:split_idx]) - cost(minutes[split_idx:])
        for split_idx in range(1, len(minutes))
    ]
    if not gains or max(gains) <= 10:
        return [minutes]
    split_idx = 1 + next(i for i, gain in enumerate(gains) if gain >= max(gains) - 1e-9)
    return split_brute_force(minutes[:split_idx]) + split_brute_force(
        minutes[split_idx:]
    )


@pytest.mark.parametrize("minutes_per_task", [10**6, 30])
def test_change_points_match_brute_force(spark, awkward, awkward_dir, minutes_per_task):
    expected = {
        (*room, segment[0]["ts"], segment[-1]["ts"], len(segment)): np.mean(
            [minute["temperature"] for minute in segment]
        )
        for room, minutes in group_rows(
            compute_minute_means(awkward["readings"], ROOM), ROOM
        ).items()
        for segment in split_brute_force(minutes)
    }
    segments_df = segment_by_change_points(
        read_table(spark, awkward_dir, "readings"), minutes_per_task=minutes_per_task
    )
    actual = [tuple(row.values()) for row in records(segments_df)]
    assert len(actual) == len(expected)
    assert {row[:-1]: row[-1] for row in actual} == pytest.approx(expected)


def test_distributed_splitting_stops_once_segments_fit_task_limit(spark, monkeypatch):
    split_calls = []
    original_cut_once = change_points._cut_once
    monkeypatch.setattr(
        change_points,
        "_cut_once",
        lambda *args: split_calls.append(args) or original_cut_once(*args),
    )
    step_rows = [
        {"room": "stairs", "ts": at(60 * i), "temperature": 10.0 * (i // 4)}
        for i in range(128)
    ]
    constant_rows = [
        {"room": "flat", "ts": at(60 * i), "temperature": 20.0} for i in range(128)
    ]
    segments_df = segment_by_change_points(
        table(spark, "readings", step_rows + constant_rows), minutes_per_task=100
    )
    expected_steps = [("stairs", 10 * step, 4) for step in range(32)]
    assert values(segments_df, "room", "temperature", "n_minutes") == [
        ("flat", 20, 128),
        *expected_steps,
    ]
    assert len(split_calls) == 1


def test_block_size_does_not_change_correlations_or_zones(spark, larger_sample_dir):
    readings_df = read_table(spark, larger_sample_dir, "readings")
    correlations_df = zones.room_correlations(readings_df, rooms_per_block=2)
    assert_same_rows(
        correlations_df,
        run_sql(larger_sample_dir, series_sql.ROOM_TEMPERATURE_CORRELATION),
    )
    zones_df = zones.room_zones(readings_df, rooms_per_block=2)
    assert_same_rows(zones_df, run_sql(larger_sample_dir, series_sql.THERMAL_ZONES))


def test_long_chain_resolves_to_one_connected_component(spark):
    chain = [f"{room:02}" for room in np.random.default_rng(2).permutation(24)]
    edges = [("a", "b", max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    components_df = resolve_component_roots(
        spark.createDataFrame(edges, [*ROOM, "zone"]), "room", "zone", ROOM[:2]
    )
    assert values(components_df, "room", "zone") == [
        (room, "00") for room in sorted(chain)[1:]
    ]


def test_correlation_is_null_for_steep_linear_trend(spark):
    linear_rows = [
        {"room": "1", "ts": at(60 * i), "temperature": 100_000.125 * i}
        for i in range(8)
    ]
    quadratic_rows = [
        {"room": "2", "ts": at(60 * i), "temperature": float(i * i)} for i in range(8)
    ]
    correlations_df = zones.room_correlations(
        table(spark, "readings", linear_rows + quadratic_rows)
    )
    assert values(correlations_df, "n_minutes", "correlation") == [(7, None)]


def test_active_sensor_estimates(spark, larger_sample_dir):
    sensor_days_sql = (
        "SELECT DISTINCT area, building, sensor, ts::DATE AS day FROM readings"
    )
    sensor_days = run_sql(larger_sample_dir, sensor_days_sql).to_pylist()
    estimates = records(fleet.approx_active_sensors(spark, larger_sample_dir))
    assert {(row["area"], row["utc_date"]) for row in estimates} == {
        (area, row["day"]) for row in sensor_days for area in (row["area"], "")
    }
    for estimate in estimates:
        for column, window_days in (("sensors_1d", 1), ("sensors_7d", 7)):
            area_rows = [
                row for row in sensor_days if estimate["area"] in ("", row["area"])
            ]
            window_rows = [
                row
                for row in area_rows
                if 0 <= (estimate["utc_date"] - row["day"]).days < window_days
            ]
            assert estimate[column] == pytest.approx(
                len(group_rows(window_rows, SENSOR)), rel=0.05, abs=2
            )


def test_percentile_estimates(spark, awkward, awkward_dir):
    measurements = [
        {**row, "utc_date": row["ts"].date(), "measure": measure, "value": row[measure]}
        for row in awkward["readings"]
        for measure in ("temperature", "humidity")
        if row[measure] is not None
    ]
    group_cols = [*BUILDING, "utc_date", "measure"]
    groups = group_rows(measurements, group_cols)
    estimates = group_rows(
        records(fleet.approx_climate_percentiles(spark, awkward_dir)), group_cols
    )
    assert estimates.keys() == groups.keys()
    for key, [row] in estimates.items():
        sorted_values = sorted(item["value"] for item in groups[key])
        assert row["n_values"] == len(sorted_values)
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            rank_errors = [
                abs(rank - quantile * len(sorted_values))
                for rank, value in enumerate(sorted_values, 1)
                if value == row[column]
            ]
            assert min(rank_errors) <= 0.01 * len(sorted_values) + 1
