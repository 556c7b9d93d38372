"""Helpers for building small test tables."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roompulse.schemas import SENSOR, TABLES

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build the named input table in Arrow. IDs, ``seq`` and ``ingest_ts`` get defaults; other omitted columns are null."""
    schema = pa.schema(
        [
            (field.split()[0], _ARROW_TYPES[field.split()[1]])
            for field in TABLES[name].split(", ")
        ]
    )
    default_ids = {
        "area": "a",
        "building": "b",
        **({} if name == "control_events" else {"room": "1", "sensor": "1"}),
    }
    rows_with_defaults = [
        {**default_ids, "seq": i, "ingest_ts": row.get("ts", MIDNIGHT), **row}
        for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Append one Parquet part file to each of the given tables under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(make_arrow_table(name, rows), table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(table_dir / f"part-{part_index}.parquet")
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, converting timestamps to seconds since ``MIDNIGHT``."""
    rows = records(df.select(*columns).orderBy(*columns))
    return [
        tuple(
            (v - MIDNIGHT).total_seconds() if isinstance(v, datetime) else v
            for v in r.values()
        )
        for r in rows
    ]


def group_rows(
    rows: Iterable[Mapping], key_columns: Sequence[str]
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return dict(groups)


def points(readings: Iterable[Mapping], measure: str) -> list[Mapping]:
    """Return the latest reading (by ``seq``) with a non-null ``measure`` per sensor and timestamp, in time order."""
    non_null_rows = sorted(
        (row for row in readings if row[measure] is not None),
        key=lambda row: (row["ts"], row["seq"]),
    )
    return [rows[-1] for rows in group_rows(non_null_rows, [*SENSOR, "ts"]).values()]


def compute_minute_means(
    readings: Iterable[Mapping], key_columns: Sequence[str]
) -> list[dict]:
    """Return the mean temperature per key and minute, in time order."""
    minute_rows = [
        {**row, "ts": row["ts"].replace(second=0, microsecond=0)}
        for row in readings
        if row["temperature"] is not None
    ]
    groups = group_rows(
        sorted(minute_rows, key=lambda row: row["ts"]), [*key_columns, "ts"]
    ).values()
    return [
        {**rows[0], "temperature": fmean(row["temperature"] for row in rows)}
        for rows in groups
    ]
