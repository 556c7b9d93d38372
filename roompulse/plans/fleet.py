"""Fleet health and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from roompulse.operators import fleet
from roompulse.schemas import ROOM
from roompulse.sources.tables import read_table, read_tables


def fleet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the list of deployed buildings with the rooms, sensors and actuators observed in the logs."""
    return fleet.building_inventory(
        *read_tables(spark, data_dir, "buildings", "readings", "hvac_log")
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order readings per building to help choose watermarks."""
    return fleet.arrival_lag_stats(read_table(spark, data_dir, "readings"))


def correct_sensor_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each reading's timestamp for sensor clock skew so that it falls in the right window."""
    corrected = fleet.with_corrected_clocks(read_table(spark, data_dir, "readings"))
    return corrected.select("seq", *ROOM, "sensor", "ts", "offset_s", "corrected_ts")


def sensor_peer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's typical temperature bias relative to the other sensors in its room."""
    return fleet.peer_bias(read_table(spark, data_dir, "readings"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active sensor counts, per area and for the whole fleet."""
    return fleet.estimate_active_sensors(read_table(spark, data_dir, "readings"))


def approx_climate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper percentiles of temperature and humidity per building and date."""
    return fleet.estimate_climate_percentiles(read_table(spark, data_dir, "readings"))


def approx_busiest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rooms that account for at least 0.1% of all readings."""
    return fleet.find_busiest_rooms(read_table(spark, data_dir, "readings"))
