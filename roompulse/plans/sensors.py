"""Jobs that derive sensor state from control events and validate readings against it."""

from pyspark.sql import DataFrame, SparkSession

from roompulse.functions.times import utc_date
from roompulse.operators import sensors
from roompulse.operators.context import valid_reports
from roompulse.plans.inputs import read_commands
from roompulse.sources.folders import new_folder, saved
from roompulse.sources.partitioned import PartitionedTable
from roompulse.sources.tables import read_table


def _load_effective_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(
        sensors.effective_orders(read_table(spark, data_dir, "control_events"))
    )


def _load_sensor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(sensors.sensor_changes(read_table(spark, data_dir, "control_events")))


def expand_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the control log so each sensor has its own attach events and all of its building's on/off events."""
    return sensors.events_per_sensor(read_table(spark, data_dir, "control_events"))


def sensor_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each sensor's room and on/off state with validity intervals, overwriting any existing history."""
    history = sensors.state_intervals(_load_sensor_changes(spark, data_dir))
    dated_history = history.withColumn("utc_date", utc_date("valid_from"))
    table = PartitionedTable(
        spark,
        output or new_folder(spark, "sensor-history"),
        dated_history.schema,
        "utc_date",
    )
    table.replace(dated_history, also=table.partitions())
    return table.read().drop("utc_date")


def ignored_attaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attach events ignored because the sensor was on, and when, if ever, each was successfully retried."""
    return sensors.find_ignored_attaches(read_table(spark, data_dir, "control_events"))


def sensor_held_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's final room assignment and the last weather and equipment levels it received."""
    reports = valid_reports(read_table(spark, data_dir, "weather_reports"))
    return sensors.latest_sensor_settings(
        _load_sensor_changes(spark, data_dir), reports, read_commands(spark, data_dir)
    )


def locate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings taken while the sensor was on, with both the attached room and the reported room."""
    return sensors.located_readings(
        read_table(spark, data_dir, "readings"), _load_effective_orders(spark, data_dir)
    )


def unexpected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from sensors that were off or unattached according to the control log."""
    return sensors.readings_while_off(
        read_table(spark, data_dir, "readings"), _load_effective_orders(spark, data_dir)
    )


def room_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active sensors in each room, with validity intervals."""
    return sensors.room_coverage(_load_sensor_changes(spark, data_dir))


def sensor_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's ratio of received to expected readings, expecting one every 5 seconds while it is on."""
    return sensors.delivery_rates(
        read_table(spark, data_dir, "readings"), _load_effective_orders(spark, data_dir)
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 seconds between readings from a sensor that stayed on."""
    return sensors.find_outages(
        read_table(spark, data_dir, "readings"), _load_effective_orders(spark, data_dir)
    )
