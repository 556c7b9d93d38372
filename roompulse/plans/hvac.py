"""Jobs that replay the HVAC controller over archived readings and report on equipment and comfort."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roompulse.functions.times import add_seconds, utc_date
from roompulse.operators import comfort, control, equipment
from roompulse.operators.slices import slice_means
from roompulse.plans.inputs import covered_dates, read_commands
from roompulse.schemas import DEFAULT_LIMITS, EQUIPMENT, MEASURES, ROOM, SLICE_SECONDS
from roompulse.sources.folders import new_folder
from roompulse.sources.partitioned import PartitionedTable
from roompulse.sources.sinks import write_by_date
from roompulse.sources.tables import read_table, read_tables


def replay_hvac_commands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write the expected commands for each room, using fixed 5-second slices.

    The output is partitioned by date, and a rerun overwrites the slices for the dates its readings cover. A date's last
    slice ends at midnight and lands in the next partition, so rows from runs for adjacent dates are preserved.
    """
    readings, ranges = read_tables(spark, data_dir, "readings", "comfort_ranges")
    commands = control.hvac_commands(readings, ranges)

    def merge_with_existing(table: PartitionedTable) -> DataFrame:
        reading_dates = covered_dates(readings)
        existing = table.read(
            reading_dates | {day + timedelta(days=1) for day in reading_dates}
        ).drop("utc_date")
        return commands.unionByName(
            existing.filter(
                ~utc_date(add_seconds("ts", -SLICE_SECONDS)).isin(list(reading_dates))
            )
        )

    path = output or new_folder(spark, "replayed-commands")
    return write_by_date(commands, path, utc_date("ts"), merge_with_existing)


def anchored_hvac_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected commands for each room, using slices anchored to readings as an actuator does."""
    return control.hvac_commands(
        *read_tables(spark, data_dir, "readings", "comfort_ranges"), mode="anchored"
    )


def hvac_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixed slice's means, limits and controller demand, before levels are forward-filled."""
    readings, ranges = read_tables(spark, data_dir, "readings", "comfort_ranges")
    demand = control.with_demand(slice_means(readings), ranges)
    return demand.select(*ROOM, "slice_start", *MEASURES, *DEFAULT_LIMITS, *EQUIPMENT)


def anchored_slice_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each room's readings over 5-second slices, each starting at the first reading not yet in a slice."""
    return slice_means(read_table(spark, data_dir, "readings"), mode="anchored")


def hvac_command_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each room's consecutive duplicate commands into one row per setting interval."""
    return equipment.setting_intervals(read_commands(spark, data_dir))


def hvac_effort_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum duration-weighted equipment levels per room and date, as a proxy for energy use."""
    return equipment.daily_effort(read_commands(spark, data_dir))


def hvac_run_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heater, cooler or fan run cycle with its preceding idle time, to help detect short cycling."""
    return equipment.run_cycles(read_commands(spark, data_dir))


def command_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overrides and faults by checking each logged command against the readings just before it."""
    readings, ranges = read_tables(spark, data_dir, "readings", "comfort_ranges")
    return control.audit_commands(read_commands(spark, data_dir), readings, ranges)


def heating_cooling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a building wasted energy on simultaneous heating and cooling."""
    return equipment.conflict_periods(read_commands(spark, data_dir))


def controller_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings followed by a command within 10 seconds and report the latency, per room and date."""
    return equipment.response_times(
        read_table(spark, data_dir, "readings"), read_commands(spark, data_dir)
    )


def comfort_compliance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold, hot and humid minute counts and the fraction of comfortable minutes, per room and date."""
    return comfort.daily_compliance(
        *read_tables(spark, data_dir, "readings", "comfort_ranges")
    )


def comfort_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a room was outside its temperature range, and count the corrective commands in each."""
    readings, ranges = read_tables(spark, data_dir, "readings", "comfort_ranges")
    return comfort.find_excursions(readings, read_commands(spark, data_dir), ranges)


def comfort_range_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each building's demand on recorded readings with comfort limits tightened by 1 or relaxed by up to 2."""
    return control.demand_by_margin(
        *read_tables(spark, data_dir, "readings", "comfort_ranges")
    )
