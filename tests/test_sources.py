from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorlens import cli, workspace
from sensorlens.plans.validation import validate_readings
from sensorlens.schemas import MESSAGES_SCHEMA, READING_COLUMNS
from sensorlens.sources.batches import Batch, topic_key
from sensorlens.sources.messages import ARRIVAL_SCHEMA, KafkaLog, from_kafka_columns
from sensorlens.sources.tables import table_path
from tests.support import awkward
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain import is_valid_reading
from tests.support.tables import create_dataframe, read_rows, write_table


def test_validation_preserves_all_rows(spark, awkward_dir, tmp_path):
    validate_readings(
        spark, table_path(awkward_dir, "panel_readings"), str(tmp_path / "out")
    )
    for output, expected_valid in (("accepted", True), ("quarantine", False)):
        output_df = spark.read.parquet(
            str(tmp_path / "out" / f"output={output}")
        ).select(*READING_COLUMNS)
        assert_same_rows(
            output_df,
            [
                row
                for row in read_rows(awkward_dir, "panel_readings")
                if is_valid_reading(row) == expected_valid
            ],
        )


def test_validation_rejects_schema_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"device_id": ["a"], "voltage": ["30"]}), tmp_path / "in.parquet"
    )
    with pytest.raises(
        ValueError,
        match="ts must be timestamp but is missing; voltage must be float but is string",
    ):
        validate_readings(spark, str(tmp_path / "in.parquet"), str(tmp_path / "out"))


def test_topic_partition_paths_match_between_spark_and_python(spark):
    topics = [*awkward.TOPICS, "..", "_hidden", "a\n"]
    keys = collect_rows(
        create_dataframe(spark, list(zip(topics)), "topic string").select(
            "topic", topic_key(F.col("topic"))
        )
    )
    assert len({key for _, key in keys}) == len(topics)
    assert all(
        Batch(topic, date(2024, 1, 2)).folder
        == f"topic_key={key}/batch_date=2024-01-02"
        for topic, key in keys
    )


def test_kafka_read_options_cover_exactly_the_batch_date():
    # The broker address and credentials are dummy values.
    log = KafkaLog(
        "broker.invalid:9092",
        security={"security.protocol": "SASL_SSL", "kafka.sasl.jaas.config": "login"},
    )
    assert log.read_options([Batch.for_run("solar.segment.01", date(2024, 3, 1))]) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": "login",
        "subscribe": "solar.segment.01",
        "startingTimestamp": "1709164800000",
        "endingTimestamp": "1709251200000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert "login" not in repr(log)


def test_kafka_options_are_parsed_from_cli_args(tmp_path):
    (tmp_path / "client.json").write_text('{"security.protocol": "SSL"}')
    command = f"stream decode --output o --bootstrap-servers b:1 --subscribe x y --kafka-settings {tmp_path}/client.json"
    assert cli.open_log(
        cli.build_parser().parse_args(command.split())
    ).read_options() == {
        "kafka.bootstrap.servers": "b:1",
        "kafka.security.protocol": "SSL",
        "subscribe": "x,y",
        "startingOffsets": "earliest",
    }


def test_kafka_connector_columns_map_to_message_schema(spark):
    row = (b"k", b"v", "t", 1, 2, datetime(2024, 3, 1), 1)
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    messages_df = from_kafka_columns(create_dataframe(spark, [row], kafka_schema))
    assert (messages_df.schema, collect_rows(messages_df)) == (MESSAGES_SCHEMA, [row])


def test_kafka_backlog_start_tracks_slowest_partition_while_batches_are_full(spark):
    timestamps = [datetime(1970, 1, 1, 0, minute) for minute in range(10)]
    rows = [
        ("t", partition, timestamps[minute], 40, timestamps[minute])
        for partition, minute in ((0, 1), (0, 2), (1, 9))
    ]
    arrivals_df = create_dataframe(spark, rows, ARRIVAL_SCHEMA)
    assert (
        KafkaLog("", messages_per_batch=120).backlog_start(arrivals_df, arrivals_df, 0)
        == 120_000_000
    )
    assert (
        KafkaLog("", messages_per_batch=1000).backlog_start(arrivals_df, arrivals_df, 0)
        is None
    )


def load(table, batch_id, *rows):
    table.append(create_dataframe(table.spark, rows, "key long, value long"), batch_id)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with workspace.scratch_folder(spark, "test") as scratch_dir:
        assert (
            Path(scratch_dir).parent == Path(checkpoint_dir)
            and Path(scratch_dir).is_dir()
        )
    assert not Path(scratch_dir).exists()
    materialized_df = workspace.materialize(spark.range(3))
    assert (
        list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
        and materialized_df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
