"""Synthetic test data for a small sensor fleet, covering edge cases that commonly break jobs.

Includes equal and near-equal timestamps, activity across hour, day and month boundaries, IDs that
differ only in case or Unicode normalization, nulls, duplicates, extreme values and malformed messages.
"""

import json
import random

from tests.rows import make_arrow_table, at

BUILDINGS = [
    ("north", "b"),
    ("north", "B "),
    ("s=1%", "b"),
    ("s=1%", "caf\u00e9"),
    ("s=1%", "cafe\u0301"),
]
# The last two rooms sort one way by code point and the other way in UTF-16.
ROOMS = ["1", "01", "11", "\uff5e", "\U0001f3e0"]
SENSORS = ["1", "01", "2", "3"]

# Start of each activity burst, in seconds from the reference midnight; each burst lasts BURST_SECONDS.
BURST_START_SECONDS = [
    -5 * 86_400 - 200,
    -86_400 + 28_600,
    -250,
    3_400,
    71_800,
    3 * 86_400 - 220,
]
BURST_SECONDS = 480

INVALID_TOPICS = [
    None,
    "",
    "room//hvac",
    "room/1/x/hvac",
    "room/1/sensor//measure",
    "room/1/sensor/2/measure\n",
    "room/1/sensor/2/measure/",
    "room/٣/sensor/2/attach",
    "room/+/hvac",
    "Sensors/On",
    "weather/#",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "null",
    "21.5",
    '"warm"',
    '[{"temperature":20}]',
    '{"temperature":20.5',
    '{"temperature":20.5}x',
    '{"temperature":20.5}]',
    '{"temperature":20.5,}',
    '{"temperature":NaN}',
    "{'temperature':20.5}",
    '{"temperature":"20.5","humidity":40,"timestamp":"5"}',
    '{"temperature":1,"temperature":2.5,"timestamp":1709251200000}',
    '{"temperature":1e39,"humidity":[1],"timestamp":1709251200.0,"x":{"humidity":3}}',
    '\n{ "Temperature": 3, "humidity": 4e1, "timestamp": 7 }\n',
    '{"heating":1.0,"cooling":0,"ventilation":0}',
    '{"heating":2147483648,"cooling":0,"ventilation":0}',
    '{"cooling":-2147483648,"ventilation":0,"heating":-0,"note":"é"}',
    '{"tempc":6e1,"humidity":60}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, with values cast to their storage types."""
    rng = random.Random(seed)
    building_keys = [
        {"area": area, "building": building} for area, building in BUILDINGS
    ]
    readings = _generate_readings(rng)
    commands = _generate_commands(rng)
    reports = _generate_weather_reports(rng)
    control_events = _generate_control_events(rng)
    tables = {
        "readings": readings,
        "hvac_log": commands,
        "weather_reports": reports,
        "control_events": control_events,
        "broker_log": _generate_broker_log(
            rng, readings, commands, reports, control_events
        ),
        "measure_log": _generate_measure_log(rng, readings),
    }
    for rows in tables.values():
        rng.shuffle(rows)
        for position, row in enumerate(rows):
            row["seq"] = (position - 100) * 10**12
    tables["broker_feed"] = _generate_broker_feed(
        random.Random(seed), tables["broker_log"]
    )
    tables["comfort_ranges"] = [
        {
            **building_keys[0],
            "room": "1",
            "temperature_min": 20.0,
            "temperature_max": 23.0,
        },
        {
            **building_keys[0],
            "room": "01",
            "temperature_min": 25.0,
            "temperature_max": 19.0,
            "humidity_max": -1e300,
        },
        {**building_keys[1], "room": "1", "humidity_max": 45.5},
        {**building_keys[1], "room": "unused", "temperature_min": 0.0},
    ]
    tables["buildings"] = [
        {**building_keys[0], "city": "Orrin", "country": "XX", "room_count": 2},
        {**building_keys[1], "city": "Orrin", "country": "XX"},
        {**building_keys[2], "city": "orrin"},
        {"area": "north", "building": "silent", "room_count": 9},
    ]
    tables["watched_rooms"] = [
        {**building_keys[0], "room": "1"},
        {**building_keys[0], "room": "1"},
        {**building_keys[3], "room": "01"},
    ]
    filters = [
        "#",
        "#",
        "+",
        "area/#",
        "area/+/building/+/weather/#",
        "area/+/building/+/room/+/hvac",
        "area/#/b",
    ]
    filters += [
        "area/+/building/café/#",
        "area/+/building/+/",
        "area/+/building/./#",
        "+/+/+/+/+/+/+/+/measure",
    ]
    tables["topic_filters"] = [
        {"filter_id": i, "topic_filter": text} for i, text in enumerate(filters)
    ]
    return {
        name: make_arrow_table(name, rows).to_pylist() for name, rows in tables.items()
    }


def _generate_event(rng: random.Random) -> dict:
    """Generate a random location and timestamp, heavily skewed towards the first room of the first building."""
    area, building = rng.choices(BUILDINGS, [12, 4, 2, 1, 1])[0]
    second = rng.choice(BURST_START_SECONDS) + rng.randrange(
        0, BURST_SECONDS, rng.choice([1, 5, 5, 5, 20])
    )
    fraction = rng.choices([0, 0.000001, 0.25, 0.999999], [20, 1, 1, 1])[0]
    room = rng.choices(ROOMS, [8, 3, 2, 2, 1])[0]
    return {
        "area": area,
        "building": building,
        "room": room,
        "ts": at(second + fraction),
    }


def _generate_measurement(rng: random.Random, baseline: float) -> float | None:
    value = baseline + rng.randrange(-8, 9) / 4
    return rng.choices(
        [value, value + 0.01, None, 85.0, -40.0, -0.0, 0.0], [120, 30, 30, 1, 1, 1, 1]
    )[0]


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(3_000):
        row = {**_generate_event(rng), "sensor": rng.choice(SENSORS)}
        is_stuck = row["sensor"] == "3" and row["ts"] < at(100)
        row["temperature"] = (
            21.5
            if is_stuck
            else _generate_measurement(rng, 17 + row["ts"].minute % 4 * 3)
        )
        row["humidity"] = (
            None if row["room"] == ROOMS[-1] else _generate_measurement(rng, 50)
        )
        for _ in range(rng.choices([1, 2, 3], [20, 2, 1])[0]):
            lag = rng.choices(
                [0, 0.5, 12, -3, 3_700, 50_000, 200_000], [5, 20, 3, 1, 1, 2, 1]
            )[0]
            rows.append({**row, "ingest_ts": row["ts"] + (at(lag) - at(0))})
    last_ts = at(BURST_START_SECONDS[-1] + BURST_SECONDS)
    return [*rows, {**rows[0], "ts": last_ts, "ingest_ts": last_ts}]


def _generate_commands(rng: random.Random) -> list[dict]:
    def generate_level() -> int | None:
        return rng.choices(
            [0, 1, 2, -2, None, 99, 2**31 - 1], [40, 12, 3, 2, 1, 0.5, 0.5]
        )[0]

    rows = [
        {
            **_generate_event(rng),
            "heating": generate_level(),
            "cooling": generate_level(),
            "ventilation": generate_level(),
        }
        for _ in range(900)
    ]
    extreme_row = {
        **_generate_event(rng),
        "room": "plant",
        "heating": 2**31 - 1,
        "cooling": -(2**31),
        "ventilation": 0,
    }
    return [row for row in rows if row["room"] != "11"] + [
        extreme_row,
        {**extreme_row, "ts": at(90_000)},
    ]


def _generate_weather_reports(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_generate_event(rng),
            "tempc": _generate_measurement(rng, 12),
            "humidity": _generate_measurement(rng, 70),
        }
        for _ in range(200)
    ]
    return [row for row in rows if (row["area"], row["building"]) != BUILDINGS[-1]]


def _generate_control_events(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(150):
        event = _generate_event(rng)
        for kind in rng.choices(
            ["attach", "on", "off", "reset"], [10, 6, 3, 1], k=rng.choice([1, 1, 3])
        ):
            attach_fields = {
                "sensor": rng.choice([*SENSORS, "9", None]),
                "room": rng.choice([*ROOMS[:3], None]),
            }
            rows.append(
                {
                    **event,
                    "kind": kind,
                    **(attach_fields if kind == "attach" else {"room": None}),
                }
            )
    return rows


def _generate_payload(rng: random.Random, fields: dict) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_PAYLOADS)
    return json.dumps(
        fields, separators=rng.choice([(",", ":"), (",", ":"), (", ", ": ")])
    )


def _generate_measure_message(
    rng: random.Random, reading: dict
) -> tuple[str | None, str | None]:
    fields = {name: reading[name] for name in ("humidity", "temperature")}
    if rng.random() < 0.7:
        fields["timestamp"] = int(reading["ts"].timestamp())
    topic = f"room/{reading['room']}/sensor/{reading['sensor']}/measure"
    return (
        rng.choice(INVALID_TOPICS) if rng.random() < 0.05 else topic
    ), _generate_payload(rng, fields)


def _generate_broker_log(
    rng: random.Random,
    readings: list,
    commands: list,
    reports: list,
    control_events: list,
) -> list[dict]:
    messages = [(row, *_generate_measure_message(rng, row)) for row in readings]
    for row in commands:
        levels = {name: row[name] for name in ("heating", "ventilation", "cooling")}
        messages.append(
            (row, f"room/{row['room']}/hvac", _generate_payload(rng, levels))
        )
    for row in reports:
        messages.append(
            (
                row,
                "weather",
                _generate_payload(
                    rng, {name: row[name] for name in ("tempc", "humidity")}
                ),
            )
        )
    for row in control_events:
        attach_topic = f"room/{row['room']}/sensor/{row.get('sensor')}/attach"
        messages.append(
            (
                row,
                attach_topic if row["kind"] == "attach" else f"sensors/{row['kind']}",
                None,
            )
        )
    messages.append((readings[-1], "room/1/sensor/1/measure", "{}"))
    return [
        {**row, "ingest_ts": row["ts"], "topic": topic, "payload": payload}
        for row, topic, payload in messages
    ]


def _generate_broker_feed(rng: random.Random, broker_log: list) -> list[dict]:
    """Convert the broker log to key/value records in four batches that overlap by seconds and sometimes by days."""
    rows = []
    for message in broker_log:
        key = (
            message["topic"]
            and f"area/{message['area']}/building/{message['building']}/{message['topic']}".encode()
        )
        value = None if message["payload"] is None else message["payload"].encode()
        arrival_ts = message["ingest_ts"] + (
            at(rng.choices([0, 8, 25, 200_000], [10, 6, 2, 1])[0]) - at(0)
        )
        delivery = sum(arrival_ts >= at(second) for second in (-57_587.9, 57.3, 70))
        rows.append(
            {
                **message,
                "delivery": delivery,
                "msg_key": key or None,
                "msg_value": value,
            }
        )
    return rows


def _generate_measure_log(rng: random.Random, readings: list) -> list[dict]:
    rows = []
    for reading in readings:
        topic, payload = _generate_measure_message(rng, reading)
        key = (
            topic
            and f"area/{reading['area']}/building/{reading['building']}/{topic}".encode()
        )
        value = None if payload is None else payload.encode()
        corruption_draw = rng.random()
        if corruption_draw < 0.01:
            key = b"area/\xff/building/b/room/1/sensor/1/measure"
        elif corruption_draw < 0.02:
            value = b'{"temperature":20.5,"note":"\xc3"}'
        rows.append(
            {"msg_key": key or None, "msg_value": value, "ingest_ts": reading["ts"]}
        )
    return rows
