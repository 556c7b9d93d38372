"""Enrich readings with the weather and equipment settings in effect at their event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    when,
)

from roompulse.functions.climate import expected_humidity, expected_temperature
from roompulse.functions.times import utc_date
from roompulse.operators.timeline import (
    RunningAggregate,
    RunningSpec,
    with_running_aggregates,
)
from roompulse.schemas import (
    AREA,
    BUILDING,
    DEFAULT_HUMIDITY,
    DEFAULT_TEMPERATURE,
    EQUIPMENT,
    MEASURES,
    ROOM,
    SENSOR,
)

# Output column -> source column, for weather reports and commands.
_WEATHER_COLUMNS = {
    "weather_ts": "ts",
    "tempc": "tempc",
    "outdoor_humidity": "humidity",
}
_COMMAND_COLUMNS = {"command_ts": "ts", **{name: name for name in EQUIPMENT}}


def valid_reports(weather_reports: DataFrame) -> DataFrame:
    """Return weather reports with both temperature and humidity; sensors ignore incomplete reports."""
    return weather_reports.filter("tempc IS NOT NULL AND humidity IS NOT NULL")


def _weather_track(reports: DataFrame) -> RunningSpec:
    aggregates = {
        name: RunningAggregate("last", col(source_col))
        for name, source_col in _WEATHER_COLUMNS.items()
    }
    return RunningSpec(BUILDING, aggregates, source=valid_reports(reports))


def _command_track(commands: DataFrame) -> RunningSpec:
    aggregates = {
        name: RunningAggregate("last", col(source_col))
        for name, source_col in _COMMAND_COLUMNS.items()
    }
    return RunningSpec(ROOM, aggregates, source=commands)


def _with_defaults(df: DataFrame) -> DataFrame:
    """Default to mild weather and idle equipment for rows with no prior report or command."""
    defaults = {
        "tempc": lit(DEFAULT_TEMPERATURE).cast("float"),
        "outdoor_humidity": lit(DEFAULT_HUMIDITY).cast("float"),
        **{name: lit(0) for name in EQUIPMENT},
    }
    return df.withColumns(
        {
            name: coalesce(name, value)
            for name, value in defaults.items()
            if name in df.columns
        }
    )


def with_weather(df: DataFrame, reports: DataFrame, dense: bool = True) -> DataFrame:
    """Add ``weather_ts``, ``tempc`` and ``outdoor_humidity`` from the building's latest report as of each ``ts``."""
    return _with_defaults(
        with_running_aggregates(df, _weather_track(reports), dense=dense)
    )


def with_hvac(df: DataFrame, commands: DataFrame, dense: bool = True) -> DataFrame:
    """Add ``command_ts`` and the three equipment levels from the room's latest command as of each ``ts``."""
    return _with_defaults(
        with_running_aggregates(df, _command_track(commands), dense=dense)
    )


def with_context(
    df: DataFrame,
    reports: DataFrame,
    commands: DataFrame,
    *extra_specs: RunningSpec,
    dense: bool = True,
) -> DataFrame:
    """Apply ``with_weather``, ``with_hvac`` and any ``extra_specs`` in a single shuffle of ``df``."""
    return _with_defaults(
        with_running_aggregates(
            df,
            _command_track(commands),
            *extra_specs,
            _weather_track(reports),
            dense=dense,
        )
    )


def with_residuals(
    readings: DataFrame, reports: DataFrame, commands: DataFrame
) -> DataFrame:
    """Add the room model's predictions from the sensor's ``previous`` reading, and residuals (observed - expected)."""
    # Encode null measures as NaN. Using a struct instead would force the aggregation to sort all readings.
    lag_aggregates = {
        f"_{name}": RunningAggregate("last", coalesce(name, expr("float('NaN')")))
        for name in MEASURES
    }
    previous_struct = struct(
        *[
            nullif(col(f"_{name}"), expr("float('NaN')")).alias(name)
            for name in MEASURES
        ]
    )
    enriched = with_context(
        readings,
        reports,
        commands,
        RunningSpec(SENSOR, lag_aggregates, inclusive=False),
    )
    with_previous = enriched.withColumn(
        "previous", when(col("_humidity").isNotNull(), previous_struct)
    ).drop(*lag_aggregates)

    def get_previous_value(measure: str, default: float) -> Column:
        return when(col("previous").isNull(), default).otherwise(
            col("previous")[measure]
        )

    expected = {
        "expected_temperature": expected_temperature(
            get_previous_value("temperature", DEFAULT_TEMPERATURE)
        ),
        "expected_humidity": expected_humidity(
            get_previous_value("humidity", DEFAULT_HUMIDITY)
        ),
    }
    residuals = {
        f"{measure}_residual": col(measure) - expected[f"expected_{measure}"]
        for measure in MEASURES
    }
    return with_previous.withColumns({**expected, **residuals})


def top_sensors_by_residual(
    residuals: DataFrame, top_n: int = 5, min_residuals: int = 20
) -> DataFrame:
    """Return the ``top_n`` sensors in each area by mean absolute temperature residual."""
    rank_window = Window.partitionBy(*AREA).orderBy(
        desc("mean_abs_residual"), "building", "sensor"
    )
    return (
        residuals.groupBy(*SENSOR)
        .agg(
            count("temperature_residual").alias("n_residuals"),
            avg(F.abs("temperature_residual")).alias("mean_abs_residual"),
        )
        .filter(col("n_residuals") >= min_residuals)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *AREA, "place", "building", "sensor", "n_residuals", "mean_abs_residual"
        )
    )


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str] = ("ts", "seq")
) -> DataFrame:
    """Return the latest record per key, dropping older rows before the shuffle. ``order_by`` must have no ties."""
    value_cols = [name for name in df.columns if name not in key]
    if len(order_by) == 1:
        return df.groupBy(*key).agg(
            *[max_by(name, order_by[0]).alias(name) for name in value_cols]
        )
    return (
        df.groupBy(*key)
        .agg(max_by(struct(*value_cols), struct(*order_by)).alias("last"))
        .select(*key, "last.*")
    )


def room_snapshot(
    readings: DataFrame, reports: DataFrame, commands: DataFrame
) -> DataFrame:
    """Return each room's latest reading and command, with its building's latest weather report."""
    reading_columns = {
        "reading_ts": "ts",
        "sensor": "sensor",
        "temperature": "temperature",
        "humidity": "humidity",
    }

    def select_latest(
        df: DataFrame, key: Sequence[str], columns: dict[str, str]
    ) -> DataFrame:
        latest = get_latest_records(df.select(*key, "seq", *columns.values()), key)
        return latest.select(
            *key, *[col(source_col).alias(name) for name, source_col in columns.items()]
        )

    rooms = select_latest(readings, ROOM, reading_columns).join(
        select_latest(commands, ROOM, _COMMAND_COLUMNS), ROOM, "full"
    )
    snapshot = rooms.join(
        select_latest(valid_reports(reports), BUILDING, _WEATHER_COLUMNS),
        BUILDING,
        "left",
    )
    return _with_defaults(snapshot).select(
        *ROOM, *reading_columns, *_COMMAND_COLUMNS, *_WEATHER_COLUMNS
    )


def daily_city_temperatures(
    readings: DataFrame, reports: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Compute mean indoor and outdoor temperature per city and date, using the weather as of each reading."""
    temperature_readings = readings.filter(col("temperature").isNotNull()).select(
        "seq", *BUILDING, "ts", "temperature"
    )
    per_building = (
        with_weather(temperature_readings, reports)
        .filter(col("weather_ts").isNotNull())
        .groupBy(*BUILDING, utc_date("ts").alias("utc_date"))
        .agg(
            count("*").alias("n"),
            F.sum("temperature").alias("indoor"),
            F.sum("tempc").alias("outdoor"),
        )
    )
    return (
        per_building.join(
            buildings.filter("country IS NOT NULL AND city IS NOT NULL"), BUILDING
        )
        .groupBy("country", "city", "utc_date")
        .agg(
            count("*").alias("n_buildings"),
            F.sum("n").alias("n_readings"),
            (F.sum("indoor") / F.sum("n")).alias("indoor_temperature"),
            (F.sum("outdoor") / F.sum("n")).alias("outdoor_temperature"),
        )
    )
