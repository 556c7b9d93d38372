"""Jobs that enrich readings with point-in-time weather and HVAC settings."""

from pyspark.sql import DataFrame, SparkSession

from roompulse.operators import context
from roompulse.plans.inputs import read_climate_logs, read_commands
from roompulse.schemas import BUILDING, ROOM, SENSOR
from roompulse.sources.tables import read_table, read_tables


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to its building's latest complete weather report."""
    readings, reports = read_tables(spark, data_dir, "readings", "weather_reports")
    return context.with_weather(
        readings.select("seq", *BUILDING, "ts", "temperature", "humidity"), reports
    )


def readings_with_hvac(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to its room's latest complete HVAC command."""
    readings = read_table(spark, data_dir, "readings").select("seq", *ROOM, "ts")
    return context.with_hvac(readings, read_commands(spark, data_dir))


def model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals against the values predicted from the previous reading, weather and HVAC settings."""
    return context.with_residuals(*read_climate_logs(spark, data_dir)).select(
        "seq",
        *SENSOR,
        "ts",
        "expected_temperature",
        "expected_humidity",
        "temperature_residual",
        "humidity_residual"
    )


def residual_worst_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sensors per area with the largest mean absolute residual, as candidates for inspection."""
    return context.top_sensors_by_residual(
        context.with_residuals(*read_climate_logs(spark, data_dir))
    )


def latest_room_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard snapshot of each room's latest reading, HVAC levels and weather."""
    return context.room_snapshot(*read_climate_logs(spark, data_dir))


def city_indoor_outdoor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean indoor and outdoor temperature per city and date."""
    return context.daily_city_temperatures(
        *read_tables(spark, data_dir, "readings", "weather_reports", "buildings")
    )
