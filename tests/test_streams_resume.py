"""Tests that streaming jobs restarted after a stop or crash produce the same rows as an uninterrupted run."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from roompulse.plans import streams
from roompulse.plans.catalog import list_jobs, sql_for
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, write_tables

JOBS = {
    name: job for name, job in list_jobs().items() if job.__module__ == streams.__name__
}
# The first two jobs build their own micro-batches from a static table, and the third has no reference SQL. Their
# restarts are covered by the replay and feed tests.
del (
    JOBS["stream_late_row_averages"],
    JOBS["stream_controller_stragglers"],
    JOBS["stream_ingest_broker_feed"],
)

# These jobs accept arbitrarily late data, so their input is delivered out of order.
ORDER_INDEPENDENT_JOBS = [
    streams.stream_archive_readings,
    streams.stream_bridge_and_land,
    streams.stream_drop_redeliveries,
    streams.stream_room_tap,
    streams.stream_route_broker_messages,
    streams.stream_sensor_tracker,
    streams.stream_upsert_latest_readings,
]

# Cut the input batches mid-activity so that windows, slices and sessions are still open at each restart.
DELIVERY_CUTOFFS = [at(-86_400 + 28_812.1), at(57.3), at(10**7)]

TIME_COLUMN_BY_TABLE = {
    "readings": "ts",
    "hvac_log": "ts",
    "weather_reports": "ts",
    "broker_log": "ingest_ts",
    "measure_log": "ingest_ts",
}


def undo_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the last batch wrote its output."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_interruptions(spark, job, tables, folder: Path):
    data_dir = folder / "data"
    output_dir = folder / "output"
    # A record with a 1970 timestamp would be late in any batch but the first.
    on_time_rows = [
        row
        for row in tables["measure_log"]
        if b'"timestamp": 7 ' not in (row["msg_value"] or b"")
    ]
    tables = (
        tables
        if job in ORDER_INDEPENDENT_JOBS
        else {**tables, "measure_log": on_time_rows}
    )
    stream_ts_cols = dict(TIME_COLUMN_BY_TABLE)
    if job is streams.stream_upsert_latest_readings:
        del stream_ts_cols["readings"]
    write_tables(
        data_dir,
        {name: rows for name, rows in tables.items() if name not in stream_ts_cols},
    )

    for batch_index, (start, end) in enumerate(
        zip([at(-(10**7)), *DELIVERY_CUTOFFS], DELIVERY_CUTOFFS)
    ):
        if batch_index:
            undo_last_commits(output_dir)
        batch = {
            name: [row for row in tables[name] if start <= row[col] < end]
            for name, col in stream_ts_cols.items()
        }
        if job in ORDER_INDEPENDENT_JOBS:
            batch = {
                name: tables[name][batch_index :: len(DELIVERY_CUTOFFS)]
                for name in stream_ts_cols
            }
        result_df = job(spark, write_tables(data_dir, batch), str(output_dir))
    return result_df.toArrow(), run_sql(data_dir, sql_for(job))


@pytest.fixture(scope="module")
def outcomes(spark, awkward, tmp_path_factory, request):
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            run_with_interruptions,
            spark,
            JOBS[name],
            awkward,
            tmp_path_factory.mktemp(name),
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(outcomes, name):
    assert_same_rows(*outcomes[name].result())
