"""Small, hand-computed test cases covering each job's boundary conditions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from roompulse.plans.catalog import list_jobs
from roompulse.schemas import TABLES
from tests.rows import at, values, write_tables

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
MESSAGE_KEY = b"area/a/building/b/room/1/sensor/2/measure"


def reading(second, temperature=None, **more):
    return {"ts": at(second), "temperature": temperature, **more}


def command(second, heating=0, cooling=0, **more):
    return {
        "ts": at(second),
        "heating": heating,
        "cooling": cooling,
        "ventilation": 0,
        **more,
    }


def make_control_event(second, kind, sensor=None, room=None, **more):
    return {"ts": at(second), "kind": kind, "sensor": sensor, "room": room, **more}


def report(second, tempc, humidity=50.0, **more):
    return {"ts": at(second), "tempc": tempc, "humidity": humidity, **more}


CONTROL_EVENTS = [
    make_control_event(0, "attach", "1", "1"),
    make_control_event(10, "on"),
    make_control_event(20, "attach", "1", "9"),
    make_control_event(100, "off"),
    make_control_event(100, "on"),
]
UNEVEN_PANE_READINGS = [
    reading(0, 10.0),
    reading(1, 10.0),
    reading(9.999999, 10.0),
    reading(10, 30.0),
    reading(11),
]

# Job name -> (input rows by table, output columns to check, expected rows).
CASES = {
    "expand_switches": (
        {
            "control_events": [
                make_control_event(0, "on"),
                make_control_event(1, "attach", "7", "1"),
                make_control_event(2, "attach", "8"),
                make_control_event(3, "on", area="c"),
            ]
        },
        "ts sensor kind room",
        [(0, "7", "on", None), (1, "7", "attach", "1")],
    ),
    "locate_readings": (
        {
            "control_events": CONTROL_EVENTS,
            "readings": [
                reading(9.999999),
                reading(10),
                reading(10),
                reading(100, room="01"),
            ],
        },
        "ts attached_room room_matches",
        [(10, "1", True), (10, "1", True), (100, "1", False)],
    ),
    "sensor_outages": (
        {
            "control_events": CONTROL_EVENTS,
            "readings": [reading(second) for second in (-20, 10, 25, 40.5, 120)],
        },
        "last_ts next_ts gap_s",
        [(25, 40.5, 15.5), (40.5, 120, 79.5)],
    ),
    "sensor_held_settings": (
        {
            "control_events": CONTROL_EVENTS[:4],
            "hvac_log": [
                command(9, 1),
                command(10, 2),
                command(30, 3, room="9"),
                command(40, None),
                command(100, 4),
            ],
        },
        "room is_on heating n_commands tempc n_reports",
        [("1", False, 2, 1, 22, 0)],
    ),
    "latest_room_state": (
        {
            "readings": [reading(5, 20.0), reading(5), reading(4, 30.0)],
            "hvac_log": [command(1, 3, room="2"), command(2, None, room="2")],
            "weather_reports": [
                {"ts": at(0), "tempc": 4.0, "humidity": 80.0},
                {"ts": at(1), "tempc": 9.0},
            ],
        },
        "room reading_ts temperature command_ts heating tempc",
        [("1", 5, None, None, 0, 4), ("2", None, None, 1, 3, 4)],
    ),
    "area_window_averages": (
        {
            "readings": [
                reading(0, 10.0),
                reading(1, 10.0),
                reading(1, 40.0, building="c"),
                reading(1, building="d"),
            ]
        },
        "size_s n_buildings temperature",
        [
            (size, 3, 20)
            for size, n_windows in ((10, 5), (60, 6), (600, 10))
            for _ in range(n_windows)
        ],
    ),
    "rewindow_room_minutes": (
        {"readings": UNEVEN_PANE_READINGS},
        "window_start n_panes n_temperature temperature",
        [
            (-50, 1, 3, 10),
            *[(start, 2, 4, 15) for start in range(-40, 10, 10)],
            (10, 1, 1, 30),
        ],
    ),
    "rewindow_building_ten_minutes": (
        {"readings": [*UNEVEN_PANE_READINGS, reading(10, 40.0, room="2")]},
        "window_start n_panes temperature",
        [
            (-590, 1, 10),
            *[(start, 3, 20) for start in range(-580, 10, 10)],
            (10, 2, 35),
        ],
    ),
    "match_topic_filters": (
        {
            "broker_log": [
                {"topic": "x", "payload": "é"},
                {"topic": "x"},
                {"topic": "x//y", "payload": "1"},
                {},
            ],
            "topic_filters": [
                {"filter_id": filter_id, "topic_filter": f"area/+/building/b/{suffix}"}
                for filter_id, suffix in enumerate(
                    ["x/#", "x/+/y", "+", "x/+", ".", "X"]
                )
            ],
        },
        "filter_id n_messages n_topics payload_bytes",
        [(0, 3, 2, 3), (1, 1, 1, 1), (2, 2, 1, 2)],
    ),
    "command_audit": (
        {
            "readings": [reading(0, 16.5), reading(5, 30.0)],
            "hvac_log": [command(0), command(5, 2), command(5.000001, 2)],
        },
        "ts expected_heating expected_cooling expected_ventilation verdict",
        [
            (0, None, None, None, "no_data"),
            (5, 2, 0, None, "match"),
            (5.000001, 0, 5, None, "differs"),
        ],
    ),
    "hvac_command_changes": (
        {
            "hvac_log": [
                command(0, 1),
                command(5, None),
                command(90_000, 1),
                command(90_000, 2),
            ]
        },
        "valid_from valid_to heating n_commands",
        [(0, 90_000, 1, 2), (90_000, None, 2, 1)],
    ),
    "hvac_run_cycles": (
        {
            "hvac_log": [
                command(0, 1),
                command(5, 3),
                command(10, -1),
                command(12.5, 2),
                command(12.5, 0, 1),
            ]
        },
        "equipment start_ts stop_ts peak_level rest_s",
        [
            ("cooling", 12.5, None, 1, None),
            ("heating", 0, 10, 3, None),
            ("heating", 12.5, 12.5, 2, 2.5),
        ],
    ),
    "hvac_effort_daily": (
        {
            "hvac_log": [
                command(86_380, -5),
                command(86_390, 9),
                command(86_390, 2),
                command(2 * 86_400 + 0.5, 7),
            ]
        },
        "utc_date held_s idle_s heating_effort",
        [(FIRST, 20, 10, 20), (SECOND, 86_400, 0, 172_800), (THIRD, 0.5, 0, 1)],
    ),
    "heating_cooling_conflicts": (
        {
            "hvac_log": [
                command(0, 1),
                command(5, 0, 1, room="2"),
                command(9, room="2"),
                command(9, 1, 1),
                command(12, 1),
            ]
        },
        "start_ts end_ts max_heating_rooms max_cooling_rooms",
        [(5, 12, 1, 1)],
    ),
    "controller_response_times": (
        {
            "readings": list(map(reading, (9.999999, 10, 16, 20))),
            "hvac_log": [command(17, None), command(20)],
        },
        "n_readings n_answered mean_wait_s max_wait_s",
        [(4, 2, 7, 10)],
    ),
    "comfort_compliance_daily": (
        {
            "readings": [
                reading(0, 18.0),
                reading(59, 20.0),
                reading(60, 18.5, humidity=50.5),
                reading(120),
            ]
        },
        "n_minutes cold_minutes hot_minutes humid_minutes comfortable_share",
        [(2, 1, 0, 1, 0.5)],
    ),
    "comfort_excursions": (
        {
            "readings": [
                reading(0, 18.0),
                reading(60, 16.5),
                reading(120),
                reading(180, 18.0),
                reading(240, 26.0),
            ],
            "hvac_log": [command(0, 1), command(119, 0, 1), command(120, 1)],
        },
        "start_ts end_ts side worst_gap n_responses",
        [(0, 120, "cold", 2.5, 1), (180, 240, "cold", 1, 0), (240, 300, "hot", 1, 0)],
    ),
    "stream_comfort_alerts": (
        {
            "readings": [
                reading(60 * i, mean)
                for i, mean in enumerate([18.5, 18.0, None, 25.5, 26.0, 25.0, 9.0, 9.0])
            ]
        },
        "ts previous_status status",
        [(120, "ok", "cold"), (300, "cold", "hot"), (360, "hot", "ok")],
    ),
    "correct_sensor_clocks": (
        {
            "readings": [
                *(reading(100, ingest_ts=at(100 - skew)) for skew in (12.4, 90, 0)),
                *(
                    reading(100, ingest_ts=at(100 - skew), sensor=sensor)
                    for sensor, skew in zip("234", (-4.9, -5, 0))
                ),
            ]
        },
        "sensor offset_s corrected_ts",
        [
            ("1", 13, 87),
            ("1", 13, 87),
            ("1", 13, 100),
            ("2", -4, 100),
            ("3", -5, 105),
            ("4", None, 100),
        ],
    ),
    "unexpected_readings": (
        {
            "control_events": CONTROL_EVENTS[:4],
            "readings": [*map(reading, (-1, 0, 10, 100, 100)), reading(50, sensor="2")],
        },
        "ts sensor reason",
        [
            (-1, "1", "unattached"),
            (0, "1", "off"),
            (50, "2", "unattached"),
            (100, "1", "off"),
            (100, "1", "off"),
        ],
    ),
    "sensor_delivery_rate": (
        {
            "control_events": [
                *CONTROL_EVENTS[:4],
                make_control_event(50, "attach", "2", "1"),
            ],
            "readings": [*map(reading, (9, 10, 10, 32.5)), reading(15, room="7")],
        },
        "sensor on_s n_expected n_received delivery_rate",
        [("1", 22.5, 4, 3, 0.75), ("2", 0, 0, 0, None)],
    ),
    "readings_with_weather": (
        {
            "weather_reports": [
                report(5, 1.0, 60.0),
                report(5, 2.0, 70.0),
                report(6, 9.0, None),
            ],
            "readings": list(map(reading, (4.999999, 5, 200_000))),
        },
        "ts weather_ts tempc outdoor_humidity",
        [(4.999999, None, 22, 50), (5, 5, 2, 70), (200_000, 5, 2, 70)],
    ),
    "readings_with_hvac": (
        {
            "hvac_log": [
                command(5, 1),
                command(5, -3),
                command(6, None),
                command(7, 9, room="01"),
            ],
            "readings": list(map(reading, (4, 5, 200_000))),
        },
        "ts command_ts heating",
        [(4, None, 0), (5, 5, -3), (200_000, 5, -3)],
    ),
    "city_indoor_outdoor_daily": (
        {
            "buildings": [
                {"building": name, "city": city, "country": "Y"}
                for name, city in zip("bcd", [*"XX", None])
            ],
            "weather_reports": [
                report(0, 4.0),
                report(0, 10.0, building="c"),
                report(0, 0.0, building="d"),
            ],
            "readings": [
                *map(reading, (-1, 0, 0, 1), (99.0, 20.0, 20.0, None)),
                reading(0, 26.0, building="c"),
                reading(0, 50.0, building="d"),
            ],
        },
        "city utc_date n_buildings n_readings indoor_temperature outdoor_temperature",
        [("X", FIRST, 2, 3, 22, 6)],
    ),
    "fleet_inventory": (
        {
            "buildings": [{"building": "c", "room_count": 4}],
            "readings": [reading(0), reading(5, room="2")],
            "hvac_log": [
                command(0, None),
                command(0, room="3"),
                command(0, building="d"),
            ],
        },
        "building listed room_count n_rooms n_sensors n_uncontrolled n_unsensed last_reading_ts",
        [
            ("b", False, None, 2, 1, 1, 1, 5),
            ("c", True, 4, 0, 0, 0, 0, None),
            ("d", False, None, 0, 0, 0, 1, None),
        ],
    ),
    "lateness_profile": (
        {
            "readings": [
                reading(second, ingest_ts=at(4_000))
                for second in (4_001, 3_991, 3_990.5, 401, 400)
            ]
        },
        "median_lag_s p99_lag_s n_out_of_order n_behind_10s n_behind_1h",
        [(9.5, 3_600, 4, 3, 1)],
    ),
    "sensor_peer_bias": (
        {
            "readings": [
                *map(reading, (0, 59, 60, 120), (19.0, 21.0, 20.0, 99.0)),
                reading(0, 22.0, sensor="2"),
                reading(60, 19.0, sensor="2"),
                reading(0, 27.0, sensor="3"),
            ]
        },
        "sensor n_cells bias worst_gap",
        [("1", 2, -1.75, 4.5), ("2", 2, -1.25, 1.5), ("3", 1, 6, 6)],
    ),
    "stuck_sensor_runs": (
        {
            "readings": [
                reading(500),
                reading(3_000, 25.0),
                *(reading(1_000 * i, 20.0) for i in range(12)),
                *(reading(i % 11, 20.0, sensor="2") for i in range(22)),
            ]
        },
        "sensor start_ts end_ts n_points temperature",
        [("1", 0, 11_000, 12, 20)],
    ),
    "temperature_spikes": (
        {
            "readings": [
                reading(second, peak if second == 30 else 20.0, sensor=sensor)
                for sensor, peak, last_second in (
                    ("1", 25.5, 60),
                    ("2", 25.0, 60),
                    ("3", 25.5, 60.000001),
                )
                for second in (0, 10, 30, 50, last_second)
            ]
        },
        "sensor ts local_median n_points",
        [("1", 30, 20, 5)],
    ),
    "resample_sensor_series": (
        {
            "readings": list(
                map(reading, (2, 10, 10, 70.5, 75), (10.0, 99.0, 26.0, 0.0, 9.0))
            )
        },
        "grid_ts temperature observed",
        [(5, 16, False), (10, 26, True), (75, 9, True)],
    ),
    "calendar_period_summary": (
        {"readings": [reading(-1, 10.0), reading(0, 14.0), reading(3 * 86_400, 20.0)]},
        "unit period_start temperature temperature_change",
        [
            ("day", date(2024, 2, 29), 10, None),
            ("day", FIRST, 14, 4),
            ("day", date(2024, 3, 4), 20, None),
            ("month", date(2024, 2, 1), 10, None),
            ("month", FIRST, 17, 7),
            ("week", date(2024, 2, 26), 12, None),
            ("week", date(2024, 3, 4), 20, 8),
        ],
    ),
    "room_weighted_building_averages": (
        {
            "readings": [
                *UNEVEN_PANE_READINGS,
                reading(59, 40.0, room="2"),
                reading(0, room="3"),
            ]
        },
        "window_start n_rooms by_reading by_room coldest_room_mean warmest_room_mean",
        [(start, 2, 20, 27.5, 15, 40) for start in range(-540, 60, 60)],
    ),
    "day_night_difference": (
        {
            "readings": [
                *map(reading, (28_799.999999, 28_800, 72_000), (10.0, 20.0, 14.0)),
                reading(71_999, 26.0, room="2"),
            ]
        },
        "level day_temperature night_temperature difference",
        [
            ("area", 23, 12, 11),
            ("building", 23, 12, 11),
            ("room", 20, 12, 8),
            ("room", 26, None, None),
        ],
    ),
    "warmest_rooms_daily": (
        {
            "readings": [
                reading(0, temperature, room=room)
                for room, temperature in (
                    ("9", 20.0),
                    ("10", 20.0),
                    ("a", 20.0),
                    ("B", 10.0),
                    ("B", 40.0),
                    ("B", None),
                )
            ]
        },
        "place room temperature n_values",
        [(1, "B", 25, 2), (2, "10", 20, 1), (3, "9", 20, 1)],
    ),
    "comfort_range_what_if": (
        {
            "readings": [reading(0, 17.5, humidity=51.5), reading(5)],
            "comfort_ranges": [{"temperature_min": 20.0}],
        },
        "margin n_slices heating_total cooling_total ventilation_total",
        [(-1, 2, 6, 0, 4), (0, 2, 4, 0, 2), (1, 2, 2, 0, 0), (2, 2, 0, 0, 0)],
    ),
    "residual_worst_sensors": (
        {
            "readings": [
                *(reading(i, 22.0) for i in range(20)),
                *(reading(i, 24.0, sensor="2") for i in range(20)),
                *(reading(i, None if i == 10 else 90.0, sensor="3") for i in range(21)),
            ]
        },
        "place sensor n_residuals mean_abs_residual",
        [(1, "2", 20, 21 / 20), (2, "1", 20, 0)],
    ),
    "hour_day_week_moving_averages": (
        {
            "readings": [
                reading(0, 10.0),
                reading(0, 10.0),
                reading(599, 40.0, room="2"),
            ]
        },
        "span level room n_readings temperature",
        [
            (span, *level_row)
            for span, n_windows in (("day", 24), ("hour", 6), ("week", 7))
            for level_row in (
                ("area", "", 3, 20),
                ("building", "", 3, 20),
                ("room", "1", 2, 10),
                ("room", "2", 1, 40),
            )
            for _ in range(n_windows)
        ],
    ),
    "payload_field_profile": (
        {
            "broker_log": [
                {"topic": "x/", "payload": '{"a":1,"a":1e0,"b":{"c":1}}'},
                {"topic": "y", "payload": '{"a":null,"A":-0}'},
                {"topic": "y", "payload": "[1]"},
                {"payload": '{"a":1}'},
            ]
        },
        "leaf field json_type n_messages",
        [
            ("", "a", "float", 1),
            ("", "b", "object", 1),
            ("y", "A", "integer", 1),
            ("y", "a", "null", 1),
        ],
    ),
    "payload_time_averages": (
        {
            "measure_log": [
                {
                    "msg_key": MESSAGE_KEY,
                    "msg_value": b'{"temperature":%d,"timestamp":%s}' % fields,
                }
                for fields in (
                    (20, b"1709251200"),
                    (99, b"1709251200.0"),
                    (99, b"1709251200000"),
                    (99, b"null"),
                )
            ]
        },
        "window_start temperature",
        [(start, 20) for start in range(-50, 10, 10)],
    ),
    "stream_command_feedback": (
        {
            "hvac_log": [command(4, 1), command(4), command(4, None, 1)],
            "readings": list(map(reading, (4, 4.5, 9, 9.000001))),
        },
        "command_seq reading_seq delay_s",
        [(0, 1, 0.5), (0, 2, 5)],
    ),
    "stream_indoor_outdoor_windows": (
        {
            "readings": list(
                map(reading, (0, 600, 1_200, 9_000), (20.0, 22.0, 30.0, None))
            ),
            "weather_reports": [
                report(599, 4.0),
                report(600, 9.0, None),
                report(4_800, 1.0),
            ],
        },
        "window_start indoor_temperature n_reports outdoor_temperature",
        [(0, 20, 1, 4), (600, 22, 0, None)],
    ),
    "recover_framed_measures": (
        {
            # Synthetic records, some deliberately corrupt.
            "measure_log": [
                {
                    "msg_key": MESSAGE_KEY,
                    "msg_value": b'\0\xff\xff\xff\xff\x80\x81\x7f{"temperature":20.5,"timestamp":1709251207}',
                },
                {
                    "msg_key": MESSAGE_KEY,
                    "msg_value": b'\0\0\0\0\x02\x00{"temperature":"20.5"}',
                },
                {"msg_key": MESSAGE_KEY, "msg_value": b"\0\0\0\0\x03\x05"},
                {"msg_key": None, "msg_value": b"\0\0\0\0\x04\x05{}"},
                {
                    "msg_key": MESSAGE_KEY,
                    "msg_value": b"\0\0\0\0\x05\x80\x80\x80\x80\x80\x01{}",
                },
                {"msg_key": MESSAGE_KEY, "msg_value": b"\0\0\0\0\x06"},
                {"msg_key": MESSAGE_KEY, "msg_value": b"{}"},
            ]
        },
        "seq schema_id outcome sensor ts temperature",
        [
            (0, 2**32 - 1, "recovered", "2", 7, 20.5),
            (1, 2, "recovered", "2", 0, None),
            (2, 3, "bad_body", None, None, None),
            (3, 4, "bad_key", None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    def run_case(name, case_dir):
        tables, columns, _ = CASES[name]
        data_dir = write_tables(case_dir, {**dict.fromkeys(TABLES, []), **tables})
        return values(list_jobs()[name](spark, data_dir), *columns.split())

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_items = [item for item in module_items if "results" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    job_names = [item.callspec.params["name"] for item in selected_items]
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][2]


def test_framed_record_recovery_appends_only_new_records_on_rerun(spark, tmp_path):
    records = [
        {**record, "seq": seq}
        for seq, record in enumerate(CASES["recover_framed_measures"][0]["measure_log"])
    ]
    for batch in (records[::2], records[1::2], []):
        list_jobs()["recover_framed_measures"](
            spark, write_tables(tmp_path, {"measure_log": batch}), str(tmp_path)
        )
    assert values(
        spark.read.parquet(str(tmp_path / "readings")), "seq", "utc_date"
    ) == [(0, FIRST), (1, FIRST)]
    quarantined = values(
        spark.read.parquet(str(tmp_path / "quarantine")), "seq", "msg_value"
    )
    assert quarantined == [(seq, records[seq]["msg_value"]) for seq in (2, 3)]
