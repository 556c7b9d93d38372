"""Tests for streaming job side outputs, late data handling, query supervision and live views."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from roompulse.functions.times import epoch_period
from roompulse.operators.averages import LONG_WINDOW, SHORT_WINDOW
from roompulse.operators.context import get_latest_records
from roompulse.operators.messages import parse_local_measures
from roompulse.plans import streams, streams_sql
from roompulse.schemas import SENSOR
from roompulse.session import ROCKSDB_STATE_SETTINGS, borrowed_settings
from roompulse.sources.folders import Folder
from roompulse.sources.sinks import Destination
from roompulse.sources.tables import read_messages, read_table, stream_table
from roompulse.streaming import ingest, rooms, tracker, windows
from roompulse.streaming.replay import replay_in_batches
from roompulse.streaming.supervision import drain, start_queries, supervise
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, table, values, write_tables

MESSAGE_KEY = b"area/a/building/b/room/1/sensor/2/measure"


def test_late_reading_updates_only_open_windows(spark, tmp_path):
    arrivals = [
        {"ts": at(second), "ingest_ts": at(60 * i)}
        for i, second in enumerate([100, 3_704, 101, 7_400])
    ]
    destination = Destination(str(tmp_path))
    replay_in_batches(
        table(spark, "readings", arrivals),
        epoch_period("ingest_ts", 60),
        str(tmp_path / "replay"),
        lambda readings_df: windows.start_averages(
            readings_df, destination, ["room"], [SHORT_WINDOW]
        ),
    )
    counts = dict(
        values(windows.read_averages(spark, destination), "window_start", "n_readings")
    )
    assert counts == {
        92: 1,
        94: 1,
        96: 2,
        98: 2,
        100: 2,
        **dict.fromkeys(range(3_696, 3_706, 2), 1),
    }


def test_replay_resumes_after_interruption(spark, awkward_dir, tmp_path, monkeypatch):
    move_attempts = []
    original_move_to = Folder.move_to

    def fail_on_fifth_move(folder, target):
        move_attempts.append(folder.path)
        if len(move_attempts) == 5:
            raise OSError("interrupted")
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_on_fifth_move)
    with pytest.raises(OSError, match="interrupted"):
        streams.stream_late_row_averages(spark, awkward_dir, str(tmp_path))
    assert not spark.streams.active
    resumed_df = streams.stream_late_row_averages(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        resumed_df, run_sql(awkward_dir, streams_sql.STREAM_LATE_ROW_AVERAGES)
    )


@pytest.mark.parametrize("ending", ["stops", "fails"])
def test_all_queries_stop_when_one_terminates(spark, tmp_path, ending):
    readings_df = stream_table(
        spark, write_tables(tmp_path, {"readings": [{"ts": at(0)}]}), "readings"
    )
    destination = Destination(str(tmp_path / "output"))
    queries = [
        windows.start_averages(readings_df, destination),
        destination.append(readings_df, "copy"),
    ]
    if ending == "stops":
        queries[1].stop()
        supervise(queries)
    else:
        failing_query = destination.append(
            readings_df.select(col("area").cast("int")), "broken"
        )
        with pytest.raises(StreamingQueryException):
            supervise([*queries, failing_query])
    assert not spark.streams.active


def test_startup_failure_stops_already_started_queries(spark, tmp_path):
    readings_df = stream_table(
        spark, write_tables(tmp_path, {"readings": []}), "readings"
    )

    def start_one_then_fail():
        yield Destination(str(tmp_path / "output")).append(readings_df, "copy")
        raise ValueError("cannot start")

    with pytest.raises(ValueError, match="cannot start"):
        start_queries(start_one_then_fail())
    assert not spark.streams.active


def test_starting_streams_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    readings_df = stream_table(
        spark, write_tables(tmp_path, {"readings": []}), "readings"
    )
    drain(
        [
            windows.start_averages(
                readings_df,
                Destination(str(tmp_path / "output"), "console"),
                windows=[LONG_WINDOW],
            )
        ]
    )
    assert spark.conf.getAll == original_conf


def test_room_sessions_match_sql_with_rocksdb_state_store(spark, awkward_dir):
    with borrowed_settings(spark, ROCKSDB_STATE_SETTINGS):
        sessions_df = streams.stream_room_sessions(spark, awkward_dir)
    assert_same_rows(
        sessions_df, run_sql(awkward_dir, streams_sql.STREAM_ROOM_SESSIONS)
    )


def test_every_log_record_is_archived_or_quarantined(
    spark, awkward, awkward_dir, tmp_path
):
    archived_df = streams.stream_archive_readings(spark, awkward_dir, str(tmp_path))
    quarantined_rows = values(
        spark.read.parquet(str(tmp_path / ingest.QUARANTINE)),
        "seq",
        "msg_key",
        "msg_value",
    )
    log_by_seq = {
        row["seq"]: (row["seq"], row["msg_key"], row["msg_value"])
        for row in awkward["measure_log"]
    }
    assert sorted(
        row[0] for row in values(archived_df, "seq") + quarantined_rows
    ) == sorted(log_by_seq)
    assert all(row == log_by_seq[row[0]] for row in quarantined_rows)
    assert (tmp_path / ingest.ARCHIVE / "utc_date=2024-02-29").is_dir()


def test_archive_ingests_bridge_output(spark, awkward_dir, tmp_path):
    streams.stream_bridge_and_land(spark, awkward_dir, str(tmp_path))
    source_options = {"path": str(tmp_path / ingest.BACKEND_LOG)}
    destination = Destination(str(tmp_path))
    drain(
        [
            ingest.start_archive(
                read_messages(spark, "parquet", source_options), destination
            )
        ]
    )

    archived_df = destination.read(
        spark, ingest.ARCHIVE, ingest.ARCHIVE_SCHEMA
    ).withColumn("ts", col("ingest_ts"))
    expected_df = parse_local_measures(read_table(spark, awkward_dir, "broker_log"))
    assert_same_rows(archived_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize(
    ("job", "seconds", "due", "column", "expected"),
    [
        (
            streams.stream_room_sessions,
            [0, 60, 120.000001, 130],
            130 + 3_660,
            "last_ts",
            [60, 130],
        ),
        (
            streams.stream_silent_sensors,
            [0, 30, 60.000001, 70],
            70 + 40,
            "last_ts",
            [30, 70],
        ),
        (streams.stream_room_sessions, [0.0005], 3_660.0005, "last_ts", [0.0005]),
        (streams.stream_silent_sensors, [0.0005], 40.0005, "last_ts", [0.0005]),
        (streams.stream_fixed_slice_commands, [4.999999, 5], 10 + 10, "ts", [5, 10]),
    ],
)
def test_gap_and_deadline_boundaries_are_inclusive(
    spark, tmp_path, job, seconds, due, column, expected
):
    write_tables(
        tmp_path,
        {"readings": [{"ts": at(second)} for second in seconds], "comfort_ranges": []},
    )
    for max_event_time, expected_seconds in (
        (due - 0.000001, expected[:-1]),
        (due, expected),
    ):
        data_dir = write_tables(
            tmp_path, {"readings": [{"building": "other", "ts": at(max_event_time)}]}
        )
        assert values(job(spark, data_dir, str(tmp_path)), column) == [
            (second,) for second in expected_seconds
        ]


def test_routed_tables_have_typed_columns(spark, tmp_path):
    log_rows = [
        {"topic": "room/1/sensor/2/measure", "payload": '{"temperature":20.5}'},
        {
            "topic": "room/1/hvac",
            "payload": '{"heating":1,"ventilation":4,"cooling":0}',
        },
        {"topic": "weather", "payload": '{"tempc":3,"humidity":80.5}'},
        {"topic": "room/01/sensor/2/attach"},
        {"topic": "weather", "payload": "{}"},
    ]
    streams.stream_route_broker_messages(
        spark, write_tables(tmp_path, {"broker_log": log_rows}), str(tmp_path)
    )
    expected = {
        "measures": {"sensor": "2", "temperature": 20.5, "humidity": None},
        "commands": {"room": "1", "heating": 1, "ventilation": 4},
        "weather": {"tempc": 3.0, "humidity": 80.5},
        "control": {"kind": "attach", "room": "01"},
        "quarantine": {
            "topic": "weather",
            "payload": "{}",
            "ingest_ts": 0,
            "reason": "bad_fields",
        },
    }
    for name, row in expected.items():
        assert values(spark.read.parquet(str(tmp_path / name)), *row) == [
            tuple(row.values())
        ]


def test_tracker_keeps_latest_change_per_sensor(spark, awkward_dir, tmp_path):
    changes_df = streams.stream_sensor_tracker(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        tracker.current_sensors(spark, Destination(str(tmp_path))).read(),
        get_latest_records(changes_df, SENSOR),
    )


def test_late_control_events_update_and_retract_tracker_changes(spark, tmp_path):
    def process_events(*events):
        log_rows = [
            {"seq": second, "topic": topic, "ingest_ts": at(second)}
            for second, topic in events
        ]
        changes_df = streams.stream_sensor_tracker(
            spark, write_tables(tmp_path, {"broker_log": log_rows}), str(tmp_path)
        )
        current_df = spark.read.parquet(str(tmp_path / "current_sensors"))
        assert (
            values(current_df, "ts", "room", "is_on")
            == values(changes_df, "ts", "room", "is_on")[-1:]
        )
        return values(changes_df, "ts", "room", "is_on")

    initial_changes = process_events(
        (0, "room/1/sensor/7/attach"),
        (15, "room/2/sensor/7/attach"),
        (20, "sensors/off"),
    )
    assert initial_changes == [(0, "1", False), (15, "2", False)]
    assert process_events((10, "sensors/on")) == [
        (0, "1", False),
        (10, "1", True),
        (20, "1", False),
    ]
    final_changes = process_events((5, "room/3/sensor/7/attach"))
    assert final_changes == [
        (0, "1", False),
        (5, "3", False),
        (10, "3", True),
        (20, "3", False),
    ]


def test_comfort_range_change_between_runs_does_not_split_open_slice(spark, tmp_path):
    for seconds, minimum in (([1], 19.0), ([2, 15], 21.0)):
        data_dir = write_tables(
            tmp_path,
            {
                "readings": [
                    {"ts": at(second), "temperature": 17.0} for second in seconds
                ]
            },
        )
        ranges_df = table(spark, "comfort_ranges", [{"temperature_min": minimum}])
        destination = Destination(data_dir)
        drain(
            [
                rooms.start_fixed_slice_commands(
                    stream_table(spark, data_dir, "readings"), ranges_df, destination
                )
            ]
        )
    assert values(
        destination.read(spark, rooms.COMMANDS, rooms.COMMAND_SCHEMA), "ts", "heating"
    ) == [(5, 4)]


def test_controller_waits_for_late_readings_but_never_revises_commands(spark, tmp_path):
    def process_readings(*readings):
        log_rows = [
            {
                "topic": "room/1/sensor/2/measure",
                "payload": f'{{"temperature":{temperature}}}',
                "ingest_ts": at(second),
            }
            for second, temperature in readings
        ]
        streams.stream_hvac_controller(
            spark, write_tables(tmp_path, {"broker_log": log_rows}), str(tmp_path)
        )

    write_tables(tmp_path, {"comfort_ranges": []})
    process_readings((3, 10), (12, "null"))
    process_readings((2.5, 16), (2, 99), (17.5, "null"), (16, "null"))
    process_readings((4, 99), (27, 22))
    published_rows = values(
        spark.read.parquet(str(tmp_path / "commands")), "ts", "topic", "payload"
    )
    expected_message = (
        "area/a/building/b/room/1/hvac",
        '{"heating":6,"ventilation":0,"cooling":0}',
    )
    assert published_rows == [(7.5, *expected_message), (17, *expected_message)]


def test_deduplicates_across_restarts(spark, awkward, tmp_path):
    for _ in range(2):
        data_dir = write_tables(tmp_path, {"readings": awkward["readings"]})
        deduplicated_df = streams.stream_drop_redeliveries(
            spark, data_dir, str(tmp_path)
        )
    assert_same_rows(
        deduplicated_df, run_sql(data_dir, streams_sql.STREAM_DROP_REDELIVERIES)
    )


def test_deduplication_keeps_distinct_readings_with_outlier_timestamps(spark, tmp_path):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    for timestamps in (
        [epoch, at(0), at(40 * 86_400)],
        [at(1)],
        [at(2), at(0)],
        [at(3), epoch],
    ):
        data_dir = write_tables(
            tmp_path, {"readings": [{"ts": ts} for ts in timestamps]}
        )
        deduplicated_df = streams.stream_drop_redeliveries(
            spark, data_dir, str(tmp_path)
        )
    assert values(deduplicated_df, "ts") == [
        (second,) for second in (-at(0).timestamp(), 0, 1, 2, 3, 40 * 86_400)
    ]


def test_tail_reads_records_published_while_stopped(spark, tmp_path):
    def publish(seq):
        write_tables(
            tmp_path,
            {"measure_log": [{"seq": seq, "msg_key": MESSAGE_KEY, "msg_value": b"{}"}]},
        )

    destination = Destination(str(tmp_path / "output"))
    for seq_before_start, seq_while_running in ((1, 2), (3, 4)):
        publish(seq_before_start)
        query = ingest.start_tail(
            spark,
            "parquet",
            {"path": str(tmp_path / "measure_log.parquet")},
            destination,
        )
        publish(seq_while_running)
        drain([query])
    assert values(ingest.read_tail(spark, destination), "seq") == [(2,), (3,), (4,)]


def test_archive_compacts_closed_date_partitions_while_running(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "COMPACT_EVERY", 3)
    for seq, second in enumerate([1, 2, 3, 86_400 + 3_600]):
        record = {
            "seq": seq,
            "msg_key": MESSAGE_KEY,
            "msg_value": b"{}",
            "ingest_ts": at(second),
        }
        data_dir = write_tables(tmp_path, {"measure_log": [record]})
        archived_df = streams.stream_archive_readings(spark, data_dir, str(tmp_path))
    assert values(archived_df, "seq") == [(0,), (1,), (2,), (3,)]
    assert (
        len(
            list((tmp_path / ingest.ARCHIVE / "utc_date=2024-03-01").rglob("*.parquet"))
        )
        == 1
    )


def test_tail_shows_only_new_records_and_is_readable_while_running(
    spark, tmp_path, capsys
):
    def publish(seq, temperature):
        record = {
            "seq": seq,
            "msg_key": MESSAGE_KEY,
            "msg_value": b'{"temperature":%r}' % temperature,
        }
        write_tables(tmp_path, {"measure_log": [record]})

    publish(1, 11.25)
    destination = Destination(str(tmp_path / "output"))
    query = ingest.start_tail(
        spark, "parquet", {"path": str(tmp_path / "measure_log.parquet")}, destination
    )
    try:
        publish(2, 22.75)
        query.processAllAvailable()
        assert values(ingest.read_tail(spark, destination), "temperature") == [(22.75,)]
    finally:
        query.stop()
    stdout = capsys.readouterr().out
    assert (
        "temperature: float" in stdout and "22.75" in stdout and "11.25" not in stdout
    )
