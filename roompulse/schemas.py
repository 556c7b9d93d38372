"""Key columns, table schemas and device defaults."""

# IDs are unique only within their parent, so each composite key includes all parent IDs.
# A sensor belongs to a building, not a room, because it can be moved.
AREA = ["area"]
BUILDING = ["area", "building"]
ROOM = ["area", "building", "room"]
SENSOR = ["area", "building", "sensor"]

LEVEL_KEYS = {"room": ROOM, "building": BUILDING, "area": AREA}
MEASURES = ["humidity", "temperature"]
EQUIPMENT = ["heating", "cooling", "ventilation"]

# Default comfort range for rooms with none configured, in Celsius and percent.
DEFAULT_LIMITS = {
    "temperature_min": 19.0,
    "temperature_max": 25.0,
    "humidity_max": 50.0,
}

# A sensor's initial indoor and outdoor values, used until it measures or receives data.
DEFAULT_TEMPERATURE = 22.0
DEFAULT_HUMIDITY = 50.0

# Sensor reporting interval and actuator control interval, in seconds.
REPORT_SECONDS = 5
SLICE_SECONDS = 5

BUILDING_FIELDS = "area string, building string"
ROOM_FIELDS = f"{BUILDING_FIELDS}, room string"
SENSOR_FIELDS = f"{BUILDING_FIELDS}, sensor string"
EQUIPMENT_FIELDS = "heating int, cooling int, ventilation int"

TABLES = {
    "measure_log": "seq bigint, msg_key binary, msg_value binary, ingest_ts timestamp",
    "broker_log": f"seq bigint, {BUILDING_FIELDS}, topic string, payload string, ingest_ts timestamp",
    "broker_feed": "seq bigint, delivery int, msg_key binary, msg_value binary, ingest_ts timestamp",
    "readings": (
        f"seq bigint, {ROOM_FIELDS}, sensor string, ts timestamp, ingest_ts timestamp, "
        "temperature float, humidity float"
    ),
    "hvac_log": f"seq bigint, {ROOM_FIELDS}, ts timestamp, {EQUIPMENT_FIELDS}",
    "weather_reports": f"seq bigint, {BUILDING_FIELDS}, ts timestamp, tempc float, humidity float",
    "control_events": f"seq bigint, {BUILDING_FIELDS}, ts timestamp, kind string, sensor string, room string",
    "comfort_ranges": f"{ROOM_FIELDS}, temperature_min double, temperature_max double, humidity_max double",
    "buildings": f"{BUILDING_FIELDS}, city string, country string, room_count int",
    "watched_rooms": ROOM_FIELDS,
    "topic_filters": "filter_id bigint, subscriber string, topic_filter string",
}
