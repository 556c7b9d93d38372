"""Tests for the core business rules, using examples small enough to verify by hand."""

import pytest

from roompulse.operators import averages, context, control, sensors
from roompulse.operators.averages import SHORT_WINDOW, SlidingWindow
from roompulse.operators.slices import slice_means
from roompulse.schemas import EQUIPMENT, ROOM
from roompulse.sources.tables import read_table
from roompulse.streaming.windows import compute_sliding_averages
from tests.compare import assert_same_rows
from tests.rows import at, table, values


def test_building_average_is_weighted_by_reading_count(spark):
    rows = [
        {"room": "1", "ts": at(100), "temperature": 20.0, "humidity": 40.0},
        {"room": "1", "ts": at(105), "temperature": 22.0},
        {"room": "2", "ts": at(105), "temperature": 30.0, "humidity": 60.0},
    ]
    result_df = averages.window_averages(
        table(spark, "readings", rows), windows=[SHORT_WINDOW]
    )
    actual = values(result_df, "room", "window_start", "temperature", "humidity")
    means = {(room, start): measures for room, start, *measures in actual}
    assert len(means) == 7 + 5 + 7
    assert [means["1", start] for start in (94, 96, 102)] == [
        [20, 40],
        [21, 40],
        [22, None],
    ]
    assert [means["", start] for start in (92, 100, 104)] == [
        [20, 40],
        [24, 50],
        [26, 60],
    ]


@pytest.mark.parametrize(
    "window", [SlidingWindow(7, 3), SlidingWindow(30, 30), SlidingWindow(100, 40)]
)
def test_pane_aggregation_matches_native_spark_windows(spark, awkward_dir, window):
    readings_df = read_table(spark, awkward_dir, "readings")
    direct_df = compute_sliding_averages(
        readings_df, averages.ALL_LEVELS, [window]
    ).drop("slide_s")
    native_counts_df = (
        readings_df.groupBy(window.over("ts"), *ROOM)
        .count()
        .select("window.*", *ROOM, "count")
    )
    room_counts_df = direct_df.filter("level = 'room'").select(
        *averages.WINDOW, *ROOM, "n_readings"
    )
    assert_same_rows(room_counts_df, native_counts_df.toDF(*room_counts_df.columns))
    assert_same_rows(
        averages.window_averages(readings_df, averages.ALL_LEVELS, [window]).select(
            direct_df.columns
        ),
        direct_df,
    )


def test_rejects_invalid_windows(spark):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindow(5, 10)
    with pytest.raises(ValueError, match="do not add up"):
        averages.panes_to_windows(
            averages.to_panes(table(spark, "readings", []), 10),
            ROOM,
            [SHORT_WINDOW],
            pane_seconds=10,
        )


def test_anchored_and_fixed_slices_differ(spark):
    readings_df = table(
        spark, "readings", [{"ts": at(second)} for second in (3, 6, 7, 9, 20)]
    )
    assert values(
        slice_means(readings_df, "anchored"), "slice_start", "n_readings"
    ) == [(3, 3), (9, 1), (20, 1)]
    assert values(slice_means(readings_df, "fixed"), "slice_start", "n_readings") == [
        (0, 1),
        (5, 3),
        (20, 1),
    ]


def test_controller_rounds_down_and_forward_fills_levels_across_days(spark):
    slices = [
        ([(None, None)], (0, 0, 0)),
        ([(17.0, 55.0), (17.5, 56.0)], (1, 0, 5)),
        ([(None, 50.5)], (1, 0, 0)),
        ([(27.75, 53.0)], (0, 2, 3)),
        ([(18.5, None)], (0, 0, 3)),
        ([(18.0, 51.0)], (1, 0, 1)),
        ([(None, None)], (1, 0, 1)),
        ([(3e38, 3e38)], (0, 2**31 - 1, 2**31 - 1)),
    ]
    rows = [
        {"ts": at(day * 86_400), "temperature": temperature, "humidity": humidity}
        for day, (measures, _) in enumerate(slices)
        for temperature, humidity in measures
    ]
    commands_df = control.hvac_commands(table(spark, "readings", rows))
    assert values(commands_df, "ts", *EQUIPMENT) == [
        (day * 86_400 + 5, *levels) for day, (_, levels) in enumerate(slices)
    ]


def test_sensor_changes_room_only_while_off(spark):
    actions = ["on", "1", "2", "2", "on", "3", "on", "off", "on"]
    events = [
        {
            "ts": at(i),
            **(
                {"kind": "attach", "sensor": "7", "room": action}
                if action.isdigit()
                else {"kind": action}
            ),
        }
        for i, action in enumerate(actions)
    ]
    events_df = table(spark, "control_events", events)
    history_df = sensors.state_intervals(sensors.sensor_changes(events_df))
    assert values(history_df, "valid_from", "valid_to", "room", "is_on") == [
        (1, 2, "1", False),
        (2, 4, "2", False),
        (4, 7, "2", True),
        (7, 8, "2", False),
        (8, None, "2", True),
    ]
    ignored_df = sensors.find_ignored_attaches(events_df)
    assert values(ignored_df, "ts", "wanted_room", "kept_room", "resolved_ts") == [
        (5, "3", "2", None)
    ]


def test_switch_event_applies_once_per_sensor_across_salt_buckets(spark):
    n_sensors = 3 * sensors.SENSORS_PER_SALT_BUCKET
    attaches = [
        {"ts": at(0), "kind": "attach", "sensor": str(i), "room": "hall"}
        for i in range(n_sensors)
    ]
    events_df = table(
        spark,
        "control_events",
        [*attaches, {"ts": at(1), "kind": "on"}, {"ts": at(2), "kind": "off"}],
    )
    coverage_df = sensors.room_coverage(sensors.sensor_changes(events_df))
    assert values(coverage_df, "valid_from", "valid_to", "n_sensors") == [
        (1, 2, n_sensors)
    ]


def test_residuals_use_defaults_before_first_weather_report_and_command(spark):
    readings = [
        {"ts": at(0), "temperature": 22.0, "humidity": 50.0},
        {"ts": at(5), "temperature": 20.0, "humidity": 55.0},
    ]
    residuals_df = context.with_residuals(
        table(spark, "readings", readings),
        table(
            spark,
            "weather_reports",
            [
                {"ts": at(5), "tempc": 10.0, "humidity": 70.0},
                {"ts": at(5), "tempc": 99.0},
            ],
        ),
        table(
            spark,
            "hvac_log",
            [{"ts": at(1), "heating": 3, "cooling": 0, "ventilation": 4}],
        ),
    )
    assert values(residuals_df, "ts", "temperature_residual", "humidity_residual") == [
        (0, 0, 0),
        (5, 1, -1),
    ]
