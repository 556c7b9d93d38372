"""Temperature time-series jobs for individual sensors and cross-room comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roompulse.models import change_points
from roompulse.operators import compression, series, zones
from roompulse.sources.folders import new_folder
from roompulse.sources.sinks import write_by_date
from roompulse.sources.tables import read_table


def _read_temperature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.temperature_points(read_table(spark, data_dir, "readings"))


def resample_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to a 5-second grid, interpolating across gaps of up to a minute."""
    return series.resample(_read_temperature_points(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors by finding runs of 12 or more consecutive identical temperatures."""
    return series.find_stuck_runs(_read_temperature_points(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperatures more than 5 degrees from the sensor's rolling median over a centred one-minute window."""
    return series.detect_spikes(_read_temperature_points(spark, data_dir))


def compress_temperature_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each sensor's temperatures, by date, as the fewest constant segments accurate to within 0.25 degrees."""
    segments = compression.piecewise_constant_segments(
        read_table(spark, data_dir, "readings")
    )
    return write_by_date(
        segments, output or new_folder(spark, "segments"), col("utc_date")
    )


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each room's history at change points into segments of steady temperature."""
    return change_points.segment_by_change_points(
        read_table(spark, data_dir, "readings")
    )


def room_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature changes between pairs of rooms in the same building, over their overlapping minutes."""
    return zones.room_correlations(read_table(spark, data_dir, "readings"))


def thermal_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each building's rooms into zones whose temperatures correlate strongly enough to share a controller."""
    return zones.room_zones(read_table(spark, data_dir, "readings"))
