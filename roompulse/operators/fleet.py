"""Fleet-wide metrics: inventory, active sensors, reading volume, arrival lag and sensor bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from roompulse.functions.times import (
    HOUR,
    MICROS,
    floor_div,
    micros_between,
    seconds_between,
    utc_date,
)
from roompulse.operators.averages import minute_temperatures
from roompulse.operators.ranks import values_at_ranks
from roompulse.operators.timeline import (
    RunningAggregate,
    RunningSpec,
    with_running_aggregates,
)
from roompulse.schemas import BUILDING, MEASURES, REPORT_SECONDS, ROOM, SENSOR
from roompulse.sources.folders import saved

# 2**14 HyperLogLog registers give a standard error of 0.8 percent on distinct counts.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

_OUT_OF_ORDER_THRESHOLDS = {
    "n_out_of_order": 0,
    "n_behind_10s": 10,
    "n_behind_1h": HOUR,
}


def building_inventory(
    buildings: DataFrame, readings: DataFrame, hvac_log: DataFrame
) -> DataFrame:
    """Count rooms, sensors and rooms missing readings or commands, for every listed or observed building."""
    sensor_rooms = readings.groupBy(*ROOM, "sensor").agg(
        F.max("ts").alias("reading_ts")
    )
    reading_entities = sensor_rooms.unpivot(
        [*BUILDING, "reading_ts"], ["room", "sensor"], "part", "id"
    )
    command_entities = hvac_log.select(
        *BUILDING,
        lit("room").alias("part"),
        col("room").alias("id"),
        col("ts").alias("command_ts"),
    )
    entities = (
        reading_entities.unionByName(command_entities, allowMissingColumns=True)
        .groupBy(*BUILDING, "part", "id")
        .agg(
            F.max("reading_ts").alias("reading_ts"),
            F.max("command_ts").alias("command_ts"),
        )
    )
    is_room = col("part") == "room"
    count_conditions = {
        "n_rooms": is_room & col("reading_ts").isNotNull(),
        "n_sensors": ~is_room,
        "n_uncontrolled": is_room & col("command_ts").isNull(),
        "n_unsensed": is_room & col("reading_ts").isNull(),
    }
    listed_buildings = buildings.select(
        *BUILDING, "room_count", lit(True).alias("listed")
    )
    return (
        entities.unionByName(listed_buildings, allowMissingColumns=True)
        .groupBy(*BUILDING)
        .agg(
            (count("listed") > 0).alias("listed"),
            F.max("room_count").alias("room_count"),
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.max("reading_ts").alias("last_reading_ts"),
        )
    )


def _nearest_rank(n: Column, percentile: int) -> Column:
    """Return the rank of ``percentile`` among ``n`` values, using the nearest-rank method."""
    return floor_div(n * percentile + 99, 100)


def arrival_lag_stats(readings: DataFrame) -> DataFrame:
    """Compute exact arrival lag quantiles and out-of-order reading counts per building."""
    max_ts_spec = RunningSpec(BUILDING, {"newest": RunningAggregate("max", col("ts"))})
    lateness = micros_between("ts", "newest")
    lag_counts = saved(
        with_running_aggregates(
            readings.select(*BUILDING, "seq", "ts", "ingest_ts"),
            max_ts_spec,
            time="ingest_ts",
            dense=True,
        )
        .groupBy(*BUILDING, seconds_between("ts", "ingest_ts").alias("lag"))
        .agg(
            count("*").alias("n_rows"),
            *[
                count_if(lateness > seconds * MICROS).alias(name)
                for name, seconds in _OUT_OF_ORDER_THRESHOLDS.items()
            ],
        )
    )
    ranks = {
        "median_lag_s": lambda n: _nearest_rank(n, 50),
        "p99_lag_s": lambda n: _nearest_rank(n, 99),
        "max_lag_s": lambda n: n,
    }
    lag_quantiles = values_at_ranks(
        lag_counts, BUILDING, "lag", ranks, weight="n_rows"
    ).withColumnRenamed("n", "n_readings")
    return lag_quantiles.join(
        lag_counts.groupBy(*BUILDING).agg(
            *[F.sum(name).alias(name) for name in _OUT_OF_ORDER_THRESHOLDS]
        ),
        BUILDING,
    )


def with_corrected_clocks(readings: DataFrame) -> DataFrame:
    """Add each sensor's clock offset ``offset_s`` (the median of ``ts - ingest_ts``) and the ``corrected_ts``.

    The offset is the lower median, rounded up to seconds, and is subtracted only if its magnitude is at least one
    reporting period. Readings timestamped at ingestion carry no clock information and keep their timestamp.
    """
    has_offset = col("ts") != col("ingest_ts")
    # Rounding first gives the same median, and leaves only a few distinct values per sensor to shuffle.
    offset_seconds = -floor_div(micros_between("ts", "ingest_ts"), MICROS)
    offset_counts = saved(
        readings.filter(has_offset)
        .groupBy(*SENSOR, offset_seconds.alias("lead"))
        .agg(count("*").alias("n_rows"))
    )
    offsets = values_at_ranks(
        offset_counts,
        SENSOR,
        "lead",
        {"offset_s": lambda n: _nearest_rank(n, 50)},
        weight="n_rows",
    )
    shifted_ts = timestamp_micros(unix_micros("ts") - col("offset_s") * MICROS)
    corrected_ts = when(
        has_offset & (F.abs("offset_s") >= REPORT_SECONDS), shifted_ts
    ).otherwise(col("ts"))
    return readings.join(saved(offsets.drop("n")), SENSOR, "left").withColumn(
        "corrected_ts", corrected_ts
    )


def peer_differences(readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean temperature minus its peers' mean, per room and minute with multiple sensors."""
    sensor_means = minute_temperatures(readings, [*ROOM, "sensor"])
    room_totals = (
        sensor_means.groupBy(*ROOM, "ts")
        .agg(F.sum("temperature").alias("total"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    peer_mean = (col("total") - col("temperature")) / (col("n") - 1)
    return sensor_means.join(room_totals, [*ROOM, "ts"]).select(
        *SENSOR, (col("temperature") - peer_mean).alias("difference")
    )


def peer_bias(readings: DataFrame) -> DataFrame:
    """Compute each sensor's exact median difference and maximum absolute difference from its peers."""
    ranks = {
        "least": lambda n: lit(1),
        "lower": lambda n: floor_div(n + 1, 2),
        "upper": lambda n: floor_div(n, 2) + 1,
        "greatest": lambda n: n,
    }
    return values_at_ranks(
        saved(peer_differences(readings)), SENSOR, "difference", ranks
    ).select(
        *SENSOR,
        col("n").alias("n_cells"),
        ((col("lower") + col("upper")) / 2).alias("bias"),
        greatest(F.abs("least"), F.abs("greatest")).alias("worst_gap"),
    )


def estimate_active_sensors(readings: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct sensor counts, per area and fleet-wide.

    One HyperLogLog sketch is built per area and date; weekly and fleet counts come from unions of those sketches.
    """
    sketches = readings.groupBy("area", utc_date("ts").alias("day")).agg(
        hll_sketch_agg(xxhash64(*SENSOR), _SKETCH_BITS).alias("sketch")
    )
    is_same_day = col("days_later") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        sketches.withColumn("area", explode(array("area", lit(""))))
        .withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy("area", date_add("day", "days_later").alias("utc_date"))
        .agg(
            bool_or(is_same_day).alias("reported"),
            estimate_distinct(when(is_same_day, col("sketch"))).alias("sensors_1d"),
            estimate_distinct(col("sketch")).alias("sensors_7d"),
        )
        .filter("reported")
        .withColumn("level", when(col("area") == "", "fleet").otherwise("area"))
        .select("level", "area", "utc_date", "sensors_1d", "sensors_7d")
    )


def estimate_climate_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each measure per building and date."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

    def summarize(measure: str) -> Column:
        estimates = percentile_approx(
            measure, list(quantiles.values()), _QUANTILE_ACCURACY
        )
        quantile_cols = [estimates[i].alias(name) for i, name in enumerate(quantiles)]
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_values"),
            *quantile_cols,
        )

    return (
        readings.groupBy(*BUILDING, utc_date("ts").alias("utc_date"))
        .agg(array(*map(summarize, MEASURES)).alias("summaries"))
        .select(*BUILDING, "utc_date", inline("summaries"))
        .filter(col("n_values") > 0)
    )


def find_busiest_rooms(
    readings: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Return the rooms that account for at least ``1 / share_denominator`` of all readings.

    Partial aggregation makes exact counts as cheap as a sketch would be, so the estimates are exact.
    """
    total = readings.agg(count("*")).scalar()
    return (
        readings.groupBy(*ROOM)
        .agg(count("*").alias("estimated_readings"))
        .withColumn("total_readings", total)
        .filter(col("estimated_readings") * share_denominator >= col("total_readings"))
    )
