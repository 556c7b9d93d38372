import pytest
from pyspark.sql.streaming import DataStreamReader

from roompulse import cli
from roompulse.plans.catalog import list_jobs
from roompulse.sources.dumps import write_dumps
from roompulse.streaming.supervision import drain
from tests.rows import at, table, values


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(list_jobs())


def test_run_saves_the_result(spark, sample_dir, tmp_path):
    cli.main(
        ["run", "warmest_rooms_daily", sample_dir, "--save", str(tmp_path / "result")],
        spark,
    )
    assert set(values(spark.read.parquet(str(tmp_path / "result")), "place")) == {
        (1,),
        (2,),
        (3,),
    }


def test_run_rejects_output_option_for_job_without_sink(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "hvac_demand", "tables", "--output", "somewhere"])
    assert "--save" in capsys.readouterr().err


def test_backfill_writes_only_requested_date_partitions(spark, awkward_dir, tmp_path):
    date_args = ["--dates", "2024-03-01", "2024-03-01"]
    cli.main(
        [
            "run",
            "backfill_window_averages",
            awkward_dir,
            "--output",
            str(tmp_path),
            *date_args,
        ],
        spark,
    )
    assert [partition.name for partition in tmp_path.glob("utc_date=*")] == [
        "utc_date=2024-03-01"
    ]


@pytest.mark.parametrize(
    ("services", "source"),
    [(cli.SERVICES, []), (("bridge", "router", "controller", "tracker"), ["--feed"])],
)
def test_follow_starts_each_service(
    spark, sample_dir, tmp_path, monkeypatch, services, source
):
    monkeypatch.setattr(cli, "supervise", drain)
    options = ["--format", "json", "--every", "0 seconds", *source]
    cli.main(["follow", ",".join(services), sample_dir, str(tmp_path), *options], spark)
    for service in services:
        assert list((tmp_path / service).glob("_checkpoints/*/commits/0"))
        assert service == "tail" or list((tmp_path / service).rglob("*.json"))


@pytest.mark.parametrize(
    ("service", "topic"),
    [("archive", "measure_log"), ("tail", "measure_log"), ("bridge", "all")],
)
def test_follow_passes_options_to_kafka_reader(
    spark, tmp_path, monkeypatch, service, topic
):
    # No broker is available in tests, so stub Kafka with a file source that has its record columns.
    record = (b"area/a/building/b/room/1/sensor/2/measure", b"{}", 3, 7, at(0))
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    captured = {}
    spark.createDataFrame([record], schema).write.parquet(str(tmp_path / "records"))
    records = spark.readStream.schema(schema).parquet(str(tmp_path / "records"))
    monkeypatch.setattr(
        DataStreamReader,
        "format",
        lambda reader, name: captured.update(format=name) or reader,
    )
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **options: captured.update(options) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: records)
    monkeypatch.setattr(cli, "supervise", drain)

    options = [
        "--kafka",
        "broker.invalid:9092",
        "--feed-topic",
        "all",
        "--read",
        "maxOffsetsPerTrigger",
        "500",
    ]
    cli.main(
        ["follow", service, "unused", str(tmp_path), "--every", "0 seconds", *options],
        spark,
    )
    expected = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": topic,
        "maxOffsetsPerTrigger": "500",
    }
    assert captured == {
        "format": "kafka",
        **expected,
        **({"startingOffsets": "latest"} if service == "tail" else {}),
    }
    output_files = [str(file) for file in (tmp_path / service).rglob("*.parquet")]
    assert values(spark.read.parquet(*output_files), "seq") == [((7 << 16) + 3,)]


def test_merge_dumps(spark, tmp_path):
    write_dumps(
        table(spark, "broker_log", [{"building": "007", "topic": "weather"}]),
        str(tmp_path / "dumps" / "007"),
    )
    cli.main(["merge-dumps", str(tmp_path / "dumps"), str(tmp_path / "log")], spark)
    assert values(spark.read.parquet(str(tmp_path / "log")), "topic") == [
        ("area/a/building/007/weather",)
    ]
