"""Input helpers shared by several job modules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roompulse.functions.times import utc_date
from roompulse.operators.control import valid_commands
from roompulse.sources.tables import read_table, read_tables


def read_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``hvac_log`` and drop incomplete commands."""
    return valid_commands(read_table(spark, data_dir, "hvac_log"))


def read_climate_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load readings, weather reports and commands, in the argument order the operators expect."""
    return [
        *read_tables(spark, data_dir, "readings", "weather_reports"),
        read_commands(spark, data_dir),
    ]


def covered_dates(readings: DataFrame) -> set[date]:
    """Return the distinct UTC dates that have readings."""
    return {day for (day,) in readings.select(utc_date("ts")).distinct().collect()}
