"""Minute-level compliance of rooms with their comfort ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from roompulse.functions import totals
from roompulse.functions.times import MINUTE, period_start, add_seconds, utc_date
from roompulse.operators.averages import minute_temperatures, to_panes
from roompulse.operators.control import with_comfort_ranges
from roompulse.operators.runs import find_runs
from roompulse.schemas import MEASURES, ROOM


def daily_compliance(readings: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Count the measured minutes that were too cold, too hot or too humid, per room and date."""
    minutes_df = (
        to_panes(readings, MINUTE)
        .select(*ROOM, utc_date("pane_start").alias("utc_date"), *totals.means())
        .filter(coalesce(*MEASURES).isNotNull())
    )
    is_cold = col("temperature") < col("temperature_min")
    is_hot = col("temperature") > col("temperature_max")
    is_humid = col("humidity") > col("humidity_max")
    return (
        with_comfort_ranges(minutes_df, ranges)
        .groupBy(*ROOM, "utc_date")
        .agg(
            count("*").alias("n_minutes"),
            count_if(is_cold).alias("cold_minutes"),
            count_if(is_hot).alias("hot_minutes"),
            count_if(is_humid).alias("humid_minutes"),
            ((count("*") - count_if(is_cold | is_hot | is_humid)) / count("*")).alias(
                "comfortable_share"
            ),
        )
    )


def find_excursions(
    readings: DataFrame, commands: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Find runs of consecutive minutes in which a room was too cold or too hot, and count the corrective commands."""
    below_min = col("temperature_min") - col("temperature")
    above_max = col("temperature") - col("temperature_max")
    out_of_range_df = (
        with_comfort_ranges(minute_temperatures(readings), ranges)
        .filter((below_min > 0) | (above_max > 0))
        .select(
            *ROOM,
            "ts",
            when(below_min > 0, "cold").otherwise("hot").alias("side"),
            when(below_min > 0, below_min).otherwise(above_max).alias("worst_gap"),
        )
    )
    is_heating = col("heating") > 0
    is_cooling = col("cooling") > 0
    command_counts_df = (
        commands.filter(is_heating | is_cooling)
        .groupBy(*ROOM, period_start("ts", MINUTE).alias("ts"))
        .agg(
            count_if(is_heating).alias("n_heating"),
            count_if(is_cooling).alias("n_cooling"),
        )
    )
    n_responses = when(col("side") == "cold", col("n_heating")).otherwise(
        col("n_cooling")
    )
    minutes_df = out_of_range_df.join(
        command_counts_df, [*ROOM, "ts"], "left"
    ).withColumn("n_responses", coalesce(n_responses, lit(0)))
    return find_runs(
        minutes_df,
        ROOM,
        ["side"],
        {"worst_gap": F.max, "n_responses": F.sum},
        max_gap_seconds=MINUTE,
    ).select(
        *ROOM,
        "start_ts",
        add_seconds("last_ts", MINUTE).alias("end_ts"),
        "side",
        "worst_gap",
        "n_responses",
    )
