"""Jobs that fit models on archived data."""

from pyspark.sql import DataFrame, SparkSession

from roompulse.models import (
    anomalies,
    baselines,
    calibration,
    clusters,
    dynamics,
    forecasts,
    imputation,
)
from roompulse.plans.inputs import read_climate_logs, read_commands
from roompulse.sources.tables import read_table, read_tables


def clipped_room_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's baseline temperature and spread using iterative 3-sigma clipping."""
    return baselines.sigma_clipped_baselines(read_table(spark, data_dir, "readings"))


def calibrate_sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's temperature offset from all rooms it shared with others (positive if it reads high)."""
    return calibration.estimate_sensor_offsets(read_table(spark, data_dir, "readings"))


def fit_room_thermal_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each room's thermal inertia, weather sensitivity, and heating and cooling coefficients."""
    return dynamics.room_thermal_models(*read_climate_logs(spark, data_dir))


def robust_humidity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fleet-wide, outlier-robust regression of humidity on its previous value, weather and ventilation."""
    return dynamics.fit_fleet_humidity_model(*read_climate_logs(spark, data_dir))


def building_energy_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each building's balance point and the increase in heating per degree below it."""
    return dynamics.fit_energy_signatures(
        read_commands(spark, data_dir), read_table(spark, data_dir, "weather_reports")
    )


def forecast_room_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast room temperature one minute ahead for the last three dates, training on the earlier ones."""
    return forecasts.forecast_temperatures(*read_climate_logs(spark, data_dir))


def predict_comfort_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that a comfortable room is out of range a minute later, scoring the last three dates."""
    return forecasts.predict_breach_risks(
        *read_tables(spark, data_dir, "readings", "comfort_ranges", "weather_reports")
    )


def impute_missing_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity values, and predict each minute's first 5 seconds as a holdout set for validation."""
    return imputation.held_out_estimates(
        *read_tables(spark, data_dir, "readings", "weather_reports")
    )


def cluster_room_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all rooms into four climate types by mean temperature, temperature spread and mean humidity."""
    return clusters.cluster_rooms_by_climate(read_table(spark, data_dir, "readings"))


def score_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensors by anomaly score and report the top contributing feature for each."""
    return anomalies.anomaly_scores(*read_climate_logs(spark, data_dir))
