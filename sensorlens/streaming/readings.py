"""Streaming jobs that ingest individual readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorlens.functions.time import HOUR
from sensorlens.operators.messages import decode, get_usable_readings
from sensorlens.schemas import READING_COLUMNS, READINGS_SCHEMA
from sensorlens.sources.batches import PARTITION_COLUMNS, topic_key
from sensorlens.sources.incremental import AppendTable, by_time
from sensorlens.streaming.base import MicroBatchJob, StreamingJob
from sensorlens.workspace import materialize

_LOG_POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset", "batch_date")


class DecodeStream(StreamingJob):
    """Decode messages into a readings table and a quarantine table, both partitioned by topic and date.

    The two tables are partitions of a single file sink. Its commit log therefore covers both, and every message is
    written exactly once to exactly one of them.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_ok = F.col("status") == "ok"
        decoded = decode(stream).select(
            *_LOG_POSITION_COLUMNS,
            *READING_COLUMNS,
            "status",
            *(
                F.when(~is_ok, F.col(name)).alias(name)
                for name in ("msg_key", "msg_value")
            ),
            F.when(is_ok, "readings").otherwise("quarantine").alias("output"),
            topic_key(F.col("topic")).alias("topic_key"),
        )
        sink = decoded.writeStream.format("parquet").option(
            "path", f"{self.location}/decoded"
        )
        return sink.partitionBy("output", *PARTITION_COLUMNS)

    def result(self) -> DataFrame:
        return self._read("readings").select(*_LOG_POSITION_COLUMNS, *READING_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return tombstones and malformed messages with their raw keys and values."""
        return self._read("quarantine").select(
            *_LOG_POSITION_COLUMNS, "status", "msg_key", "msg_value"
        )

    def _read(self, output: str) -> DataFrame:
        schema = (
            f"topic string, msg_partition int, msg_offset long, batch_date date, {READINGS_SCHEMA.toDDL()}, "
            "status string, msg_key binary, msg_value binary, output string, topic_key string"
        )
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.location}/decoded")
            .filter(F.col("output") == output)
        )


class DistinctReadingsStream(MicroBatchJob):
    """Deduplicate and store usable readings, regardless of how often or how late they are resent.

    ``dropDuplicates`` would have to keep every reading in the state store indefinitely. The output table already
    holds them, and duplicates always fall in the same hourly partition, so each micro-batch is anti-joined against
    only the partitions it touches.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.readings = AppendTable(
            spark, f"{location}/readings", READINGS_SCHEMA.toDDL(), by_time("ts", HOUR)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_usable_readings(stream).select(*READING_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_readings = materialize(batch.distinct())
        existing_readings = self.readings.read_before(batch_id, new_readings)
        if existing_readings is not None:
            new_readings = new_readings.join(
                existing_readings, list(READING_COLUMNS), "anti"
            )
        self.readings.append(new_readings, batch_id)

    def result(self) -> DataFrame:
        return self.readings.read()
