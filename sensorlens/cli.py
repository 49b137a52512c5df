"""Command-line entry points for running the jobs from a scheduler. Reports are printed as JSON Lines."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators.diagnostics import fit_baseline
from sensorlens.operators.lookups import look_up_device
from sensorlens.operators.training import BATCH_SIZE, EPOCHS
from sensorlens.plans.ingest import ingest_day, ingest_interval
from sensorlens.plans.lookup import get_classified_readings
from sensorlens.plans.predict import FAILED, Locations, predict_day
from sensorlens.plans.publish import publish_records
from sensorlens.plans.training import read_examples, train_network, write_examples
from sensorlens.plans.validation import validate_readings
from sensorlens.plans.workflow import backfill, handle_triggers
from sensorlens.queries.catalog import get_all_queries
from sensorlens.schemas import (
    LABELS_SCHEMA,
    METRICS_SCHEMA,
    READINGS_SCHEMA,
    TRIGGERS_SCHEMA,
)
from sensorlens.session import build_session
from sensorlens.sources.batches import Batch, BatchExistsError, gold_table
from sensorlens.sources.folders import exists
from sensorlens.sources.messages import (
    FILES_PER_BATCH,
    MESSAGES_PER_BATCH,
    KafkaLog,
    MessageLog,
    ParquetLog,
)
from sensorlens.sources.models import load_model
from sensorlens.sources.tables import read_with_schema_check, stream_table
from sensorlens.streaming.aggregates import DeviationAlertStream, UtilizationStream
from sensorlens.streaming.deadlines import ClosedWindowStream, SilenceDetectionStream
from sensorlens.streaming.readings import DecodeStream, DistinctReadingsStream
from sensorlens.streaming.windows import (
    ClassifyStream,
    DeviceStatusStream,
    FaultChangeStream,
    SegmentStream,
    SeriesStream,
    look_up_status,
)

DEFAULT_TOPIC = "solar.segment.01"

_BASIC_STREAMS = {
    "decode": DecodeStream,
    "distinct": DistinctReadingsStream,
    "silences": SilenceDetectionStream,
}
_WINDOW_STREAMS = {
    "series": SeriesStream,
    "segments": SegmentStream,
    "closed-windows": ClosedWindowStream,
}
_MODEL_STREAMS = {
    "classify": ClassifyStream,
    "status": DeviceStatusStream,
    "changes": FaultChangeStream,
}


class WorkflowError(RuntimeError):
    """Raised when one or more triggers could not be processed."""


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish raw records polled from the plant to the message log."""
    publish_records(spark, args.records, open_log(args), args.rejected)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split an archive of readings into accepted and quarantined rows."""
    _print_rows(validate_readings(spark, args.readings, args.output))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic's messages from the day before the run date into a silver batch."""
    model = load_model(spark, args.ranges_from) if args.ranges_from else None
    log, run_date = open_log(args), _run_date(args)
    if args.between:
        counts = ingest_interval(
            spark,
            log,
            Batch.for_run(args.topic, run_date),
            *args.between,
            args.silver,
            model,
        )
    else:
        counts = ingest_day(
            spark, log, args.topic, run_date, args.silver, model, args.zone
        )
    print(json.dumps(counts))


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Classify the silver batch for the day before the run date and write the results to gold."""
    print(
        json.dumps(
            {
                "outcome": predict_day(
                    spark,
                    args.topic,
                    _run_date(args),
                    _build_locations(args),
                    args.overwrite,
                )
            }
        )
    )


def _workflow(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion and classification for each row of a triggers table."""
    report_df = handle_triggers(
        read_with_schema_check(spark, args.triggers, TRIGGERS_SCHEMA),
        open_log(args),
        _build_locations(args),
    )
    _print_rows(report_df)
    if failed_row := report_df.select("error").dropna().first():
        raise WorkflowError(failed_row.error)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill silver and gold for every topic and past day that has no gold batch."""
    for batch in backfill(spark, open_log(args), _build_locations(args), args.before):
        print(json.dumps({"topic": batch.topic, "batch_date": batch.day.isoformat()}))


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Print one device's results."""
    device_df = gold_table(spark, _require_existing_path(spark, args.gold)).read_device(
        args.device_id, args.first_day, args.last_day
    )
    print(look_up_device(device_df, args.device_id, args.also).first().body)


def _readings(spark: SparkSession, args: Namespace) -> None:
    """Print one device's readings, each with the fault class predicted for its batch."""
    gold = gold_table(spark, _require_existing_path(spark, args.gold))
    readings_df = get_classified_readings(
        open_log(args), gold, args.device_id, args.first_day, args.last_day
    )
    _print_rows(readings_df.orderBy("ts"))


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print the current status of the given devices from the status stream's output table."""
    requests_df = spark.range(1).select(
        F.explode(F.lit(args.device_ids)).alias("device_id")
    )
    _print_rows(look_up_status(_require_existing_path(spark, args.stream), requests_df))


def _examples(spark: SparkSession, args: Namespace) -> None:
    """Write the scalograms of labelled days as training examples."""
    write_examples(
        read_with_schema_check(spark, args.readings, READINGS_SCHEMA),
        read_with_schema_check(spark, args.labels, LABELS_SCHEMA),
        args.output,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the network on stored examples and save the model to OUTPUT/weights."""
    examples = read_examples(spark, args.examples)
    _print_rows(
        train_network(
            examples, args.output, epochs=args.epochs, batch_size=args.batch_size
        )
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming jobs over the message log."""
    window_kwargs = (
        {"window_seconds": args.window_seconds} if args.window_seconds else {}
    )
    if args.job in _MODEL_STREAMS:
        job = _MODEL_STREAMS[args.job](spark, args.output, args.model, **window_kwargs)
    elif args.job in _WINDOW_STREAMS:
        job = _WINDOW_STREAMS[args.job](spark, args.output, **window_kwargs)
    else:
        job = _BASIC_STREAMS[args.job](spark, args.output)
    job.start(open_log(args), args.interval).awaitTermination()


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Stream alerts for live readings that deviate from a baseline fitted on an archive's healthy days."""
    baseline = fit_baseline(
        read_with_schema_check(spark, args.readings, READINGS_SCHEMA),
        read_with_schema_check(spark, args.labels, LABELS_SCHEMA),
    )
    DeviationAlertStream(spark, args.output, baseline).start(
        open_log(args), args.interval
    ).awaitTermination()


def _utilization(spark: SparkSession, args: Namespace) -> None:
    """Stream per-minute worker utilisation from a directory of monitoring samples."""
    samples_df = stream_table(spark, args.metrics, METRICS_SCHEMA, FILES_PER_BATCH)
    UtilizationStream(spark, args.output).start(
        samples_df, args.interval
    ).awaitTermination()


def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(json.dumps({"name": name, "purpose": query.__doc__.splitlines()[0]}))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a directory of tables and write its result as Parquet."""
    get_all_queries()[args.name](spark, args.tables).write.parquet(args.output)


def open_log(args: Namespace) -> MessageLog:
    if args.log:
        return ParquetLog(args.log, args.files_per_batch)
    security_config = (
        json.loads(args.kafka_settings.read_text()) if args.kafka_settings else {}
    )
    return KafkaLog(
        args.bootstrap_servers,
        tuple(args.subscribe),
        security_config,
        args.messages_per_batch,
    )


def _run_date(args: Namespace) -> date:
    return args.run_date or datetime.now(args.zone).date()


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    return path


def _build_locations(args: Namespace) -> Locations:
    return Locations(args.model, args.silver, args.gold)


def _print_rows(df: DataFrame) -> None:
    for (line,) in df.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(line)


def build_parser() -> ArgumentParser:
    log_options = ArgumentParser(add_help=False)
    source_group = log_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--log", metavar="PATH", help="a Parquet message log")
    source_group.add_argument(
        "--bootstrap-servers", metavar="HOST:PORT", help="Kafka brokers"
    )
    log_options.add_argument(
        "--kafka-settings",
        type=Path,
        metavar="FILE",
        help="JSON object of client security settings",
    )
    log_options.add_argument(
        "--subscribe",
        nargs="+",
        default=[DEFAULT_TOPIC],
        help="Kafka topics to backfill or stream",
    )
    log_options.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="of a stream over a Parquet log",
    )
    log_options.add_argument(
        "--messages-per-batch",
        type=int,
        default=MESSAGES_PER_BATCH,
        help="of a stream over Kafka",
    )

    batch_options = ArgumentParser(add_help=False)
    batch_options.add_argument("--topic", default=DEFAULT_TOPIC)
    batch_options.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in the zone"
    )
    batch_options.add_argument(
        "--zone",
        type=ZoneInfo,
        default=timezone.utc,
        help="the plant's time zone; default: UTC",
    )

    device_options = ArgumentParser(add_help=False)
    device_options.add_argument("device_id")
    device_options.add_argument(
        "--first-day", type=date.fromisoformat, default=date.min
    )
    device_options.add_argument("--last-day", type=date.fromisoformat, default=date.max)

    trigger_options = ArgumentParser(add_help=False)
    trigger_options.add_argument(
        "--interval", help='such as "1 minute"; without it the job catches up and stops'
    )

    parser = ArgumentParser(prog="sensorlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, path_args: Sequence[str], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True)
        return subparser

    location_args = ("model", "silver", "gold")
    add_command("publish", _publish, ("records", "rejected"), log_options)
    add_command("validate", _validate, ("readings", "output"))
    ingest_parser = add_command(
        "ingest", _ingest, ("silver",), log_options, batch_options
    )
    ingest_parser.add_argument(
        "--ranges-from",
        metavar="MODEL",
        help="scale with this model's ranges, not the batch's own",
    )
    ingest_parser.add_argument(
        "--between",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("START", "END"),
        help="read this interval of broker time, with zone offsets, as the day's batch",
    )
    add_command("predict", _predict, location_args, batch_options).add_argument(
        "--overwrite", action="store_true"
    )
    add_command("workflow", _workflow, ("triggers", *location_args), log_options)
    backfill_parser = add_command("backfill", _backfill, location_args, log_options)
    today = datetime.now(timezone.utc).date()
    backfill_parser.add_argument(
        "--before", type=date.fromisoformat, default=today, help="default: today in UTC"
    )
    lookup_parser = add_command("lookup", _lookup, ("gold",), device_options)
    lookup_parser.add_argument(
        "--also",
        action="append",
        default=[],
        metavar="COLUMN",
        help="a further gold column",
    )
    add_command("readings", _readings, ("gold",), log_options, device_options)
    add_command("status", _status, ("stream",)).add_argument("device_ids", nargs="+")
    add_command("examples", _examples, ("readings", "labels", "output"))
    train_parser = add_command("train", _train, ("examples", "output"))
    train_parser.add_argument("--epochs", type=int, default=EPOCHS)
    train_parser.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    stream_parser = add_command(
        "stream", _stream, ("output",), log_options, trigger_options
    )
    stream_parser.add_argument(
        "job", choices=[*_BASIC_STREAMS, *_WINDOW_STREAMS, *_MODEL_STREAMS]
    )
    stream_parser.add_argument("--model", help=f"needed by {', '.join(_MODEL_STREAMS)}")
    stream_parser.add_argument("--window-seconds", type=int, help="default: one hour")
    add_command(
        "alerts",
        _alerts,
        ("readings", "labels", "output"),
        log_options,
        trigger_options,
    )
    add_command("utilization", _utilization, ("metrics", "output"), trigger_options)
    add_command("queries", _list_queries, ())
    add_command("query", _query, ("tables", "output")).add_argument(
        "name", choices=get_all_queries(), metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.job in _MODEL_STREAMS and not args.model:
        parser.error(f"stream {args.job} needs --model")
    logging.basicConfig()
    logging.getLogger("sensorlens").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (BatchExistsError, WorkflowError) as error:
        print(json.dumps({"outcome": FAILED, "reason": str(error)}))
        return 1
    return 0
