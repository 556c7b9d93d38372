"""Run building-telemetry jobs on Spark."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roompulse.operators.messages import accepted_feed, validate_feed, to_readings
from roompulse.plans.catalog import list_jobs
from roompulse.session import build_session
from roompulse.sources.compaction import compact_archive
from roompulse.sources.dumps import merge_dumps
from roompulse.sources.sinks import Destination
from roompulse.sources.tables import read_messages, read_table, stream_table, table_path
from roompulse.streaming import controller, ingest, rooms, tracker, windows
from roompulse.streaming.supervision import start_queries, supervise

SERVICES = (
    "averages",
    "archive",
    "tail",
    "feed",
    "bridge",
    "router",
    "controller",
    "tracker",
    "alerts",
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roompulse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run_parser = subparsers.add_parser("run", help="run one job to its end")
    run_parser.add_argument("job", choices=sorted(list_jobs()), metavar="JOB")
    run_parser.add_argument("data_dir", help="folder that holds the input tables")
    run_parser.add_argument(
        "--output", help="where a job that stores tables or checkpoints keeps them"
    )
    run_parser.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        metavar="DATE",
        help="first and last to backfill",
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )

    follow_parser = subparsers.add_parser(
        "follow", help="keep streaming jobs running, until one of them ends"
    )
    follow_parser.add_argument(
        "services", type=_parse_services, help=f"one or more of {','.join(SERVICES)}"
    )
    follow_parser.add_argument("data_dir", help="folder that holds the input tables")
    follow_parser.add_argument(
        "output",
        help="folder for each service's outputs and checkpoints; use it again to resume",
    )
    follow_parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="read the backend log and the feed from Kafka",
    )
    follow_parser.add_argument(
        "--topic", default=ingest.BACKEND_LOG, help="the backend log's Kafka topic"
    )
    follow_parser.add_argument(
        "--feed-topic", default="broker_feed", help="the central feed's Kafka topic"
    )
    follow_parser.add_argument(
        "--feed",
        action="store_true",
        help="take broker messages from broker_feed, not broker_log",
    )
    follow_parser.add_argument(
        "--read",
        nargs=2,
        action="append",
        default=[],
        metavar=("OPTION", "VALUE"),
        help="such as maxFilesPerTrigger 8",
    )
    follow_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "console", "kafka"]
    )
    follow_parser.add_argument(
        "--every", default="5 seconds", help="time between micro-batches"
    )

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files of a dated table's closed dates"
    )
    compact_parser.add_argument("table")
    compact_parser.add_argument("--date-column", default="utc_date")

    merge_parser = subparsers.add_parser(
        "merge-dumps", help="merge buildings' JSON dumps into one log"
    )
    merge_parser.add_argument("dumps")
    merge_parser.add_argument("output")
    return parser


def _parse_services(text: str) -> list[str]:
    if unknown := set(text.split(",")) - set(SERVICES):
        raise argparse.ArgumentTypeError(
            f"unknown service: {', '.join(sorted(unknown))}"
        )
    return text.split(",")


def _start_service(
    spark: SparkSession, service: str, args: argparse.Namespace
) -> StreamingQuery:
    kafka_options = {"kafka.bootstrap.servers": args.kafka}
    reader_options = dict(args.read)
    writer_options = kafka_options if args.format == "kafka" else {}
    destination = Destination(
        f"{args.output}/{service}",
        args.format,
        writer_options,
        {"processingTime": args.every},
    )
    use_feed = args.feed or args.kafka

    def get_source_config(table: str, topic: str) -> tuple[str, dict[str, str]]:
        if args.kafka:
            return "kafka", {**kafka_options, "subscribe": topic, **reader_options}
        return "parquet", {"path": table_path(args.data_dir, table), **reader_options}

    def read_backend_log() -> DataFrame:
        return read_messages(spark, *get_source_config("measure_log", args.topic))

    def read_feed() -> DataFrame:
        return read_messages(spark, *get_source_config("broker_feed", args.feed_topic))

    def read_stream(table: str) -> DataFrame:
        return stream_table(spark, args.data_dir, table, reader_options)

    def read_broker_messages() -> DataFrame:
        return (
            accepted_feed(validate_feed(read_feed()))
            if use_feed
            else read_stream("broker_log")
        )

    def read_comfort_ranges() -> DataFrame:
        return read_table(spark, args.data_dir, "comfort_ranges")

    if service == "alerts":
        destination.fit_buckets(read_table(spark, args.data_dir, "readings"))
    elif service == "controller" and not args.kafka:
        destination.fit_buckets(
            read_table(
                spark, args.data_dir, "broker_feed" if use_feed else "broker_log"
            )
        )

    match service:
        case "averages":
            return windows.start_averages(to_readings(read_backend_log()), destination)
        case "archive":
            return ingest.start_archive(read_backend_log(), destination)
        case "tail":
            return ingest.start_tail(
                spark, *get_source_config("measure_log", args.topic), destination
            )
        case "feed":
            return ingest.start_feed_landing(read_feed(), destination)
        case "bridge":
            return ingest.start_bridge(read_broker_messages(), destination)
        case "router":
            return ingest.start_router(read_broker_messages(), destination)
        case "controller" if use_feed:
            return controller.start_feed_controller(
                read_feed(), read_comfort_ranges(), destination
            )
        case "controller":
            return controller.start_controller(
                read_broker_messages(), read_comfort_ranges(), destination
            )
        case "tracker":
            return tracker.start_tracker(read_broker_messages(), destination)
        case _:
            return rooms.start_comfort_alerts(
                read_stream("readings"), read_comfort_ranges(), destination
            )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse the arguments and run the command, creating a Spark session if needed."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        for name, job in list_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        args.command == "run"
        and args.output
        and "output" not in inspect.signature(list_jobs()[args.job]).parameters
    ):
        parser.error(f"{args.job} stores nothing itself; use --save to keep its result")
    if (
        args.command == "run"
        and args.dates
        and "dates" not in inspect.signature(list_jobs()[args.job]).parameters
    ):
        parser.error(f"{args.job} takes no dates")
    if args.command == "follow" and args.format == "kafka" and not args.kafka:
        parser.error("--format kafka needs --kafka")

    spark = spark or build_session(args.master)
    if args.command == "follow":
        supervise(
            start_queries(
                _start_service(spark, service, args) for service in args.services
            )
        )
    elif args.command == "compact":
        print(
            "Compacted:",
            *compact_archive(spark, args.table, args.date_column) or ["nothing"],
        )
    elif args.command == "merge-dumps":
        merge_dumps(spark, args.dumps, args.output)
    else:
        job_kwargs = {
            name: value
            for name in ("output", "dates")
            if (value := getattr(args, name))
        }
        result_df = list_jobs()[args.job](spark, args.data_dir, **job_kwargs)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(truncate=False)
