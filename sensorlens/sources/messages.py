"""Message log sources and sinks: Kafka, or a Parquet archive with the same schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlens.functions.time import MICROS_PER_SECOND, MINUTE, bucket_start, utc_day
from sensorlens.schemas import MESSAGES_SCHEMA
from sensorlens.sources.batches import (
    PARTITION_COLUMNS,
    Batch,
    collect_batches,
    matches_any_batch,
    topic_key,
)
from sensorlens.sources.folders import glob_paths
from sensorlens.sources.tables import read_partitions, stream_table

# Maps each message column to its name in the Kafka connector.
KAFKA_COLUMNS = {
    "msg_key": "key",
    "msg_value": "value",
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "broker_ts": "timestamp",
    "ts_type": "timestampType",
}
LOG_APPEND_TIME = 1

FILES_PER_BATCH = 1_000
MESSAGES_PER_BATCH = 100_000_000

ARRIVAL_SCHEMA = "topic string, msg_partition int, minute timestamp, n_messages long, last_ts timestamp"
_TOPIC_PARTITION_KEYS = ("topic", "msg_partition")


def build_batch_filter(batches: Collection[Batch]) -> Column:
    """Build a filter on topic and broker date. The redundant predicates enable Parquet row group skipping."""
    if not batches:
        return F.lit(False)
    topic = F.col("topic")
    broker_ts = F.col("broker_ts")
    return (
        topic.isin(sorted({batch.topic for batch in batches}))
        & (broker_ts >= min(batch.start for batch in batches))
        & (broker_ts < max(batch.end for batch in batches))
        & matches_any_batch(topic, utc_day(broker_ts), batches)
    )


def count_arrivals(messages: DataFrame) -> DataFrame:
    """Count messages per topic partition and minute of broker time. The output follows ``ARRIVAL_SCHEMA``."""
    return messages.groupBy(
        *_TOPIC_PARTITION_KEYS, bucket_start("broker_ts", MINUTE).alias("minute")
    ).agg(F.count("*").alias("n_messages"), F.max("broker_ts").alias("last_ts"))


@dataclass(frozen=True)
class ParquetLog:
    """A message log stored in a Parquet file or directory. ``partitions`` is the partition count per published topic.

    Published messages are partitioned by topic and date, so reading specific batches scans only their directories.
    """

    path: str
    files_per_batch: int | None = FILES_PER_BATCH
    partitions: int = 3

    def read(
        self, spark: SparkSession, batches: Collection[Batch] | None = None
    ) -> DataFrame:
        """Read the whole log, or only the messages in ``batches``."""
        if batches is not None and (existing_dirs := self._batch_folders(spark)):
            selected_dirs = sorted(
                existing_dirs.intersection(batch.folder for batch in batches)
            )
            messages = read_partitions(
                spark,
                self.path,
                selected_dirs,
                StructType([*MESSAGES_SCHEMA]).add("batch_date", "date"),
            )
            messages = messages.filter(
                F.col("batch_date").isin(sorted({batch.day for batch in batches}))
            )
        else:
            messages = spark.read.schema(MESSAGES_SCHEMA).parquet(self.path)
        return (
            messages
            if batches is None
            else messages.filter(build_batch_filter(batches))
        ).select(*MESSAGES_SCHEMA.names)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_table(
            spark, self.path, MESSAGES_SCHEMA, self.files_per_batch
        ).select(*MESSAGES_SCHEMA.names)

    def backlog_start(
        self, batch_counts: DataFrame, consumed_counts: DataFrame, since_micros: int
    ) -> int | None:
        """Return the broker time up to which a stream has consumed every message, or None if there is no backlog.

        ``batch_counts`` holds the arrival counts of the latest micro-batch, and ``consumed_counts`` all those from
        ``since_micros`` onwards. Times are in epoch microseconds. Files can be read in any order, so the result is
        the earliest minute in which any partition has unread messages.
        """
        if not self.files_per_batch:
            return None
        start_minute = F.timestamp_micros(
            F.lit(since_micros - since_micros % (MINUTE * MICROS_PER_SECOND))
        )
        log_counts = count_arrivals(
            self.read(batch_counts.sparkSession).filter(
                F.col("broker_ts") >= start_minute
            )
        )
        return (
            log_counts.unionByName(
                consumed_counts.withColumn("n_messages", -F.col("n_messages"))
            )
            .groupBy(*_TOPIC_PARTITION_KEYS, "minute")
            .agg(F.sum("n_messages").alias("n_unread"))
            .filter(F.col("n_unread") > 0)
            .agg(F.min(F.unix_micros("minute")))
            .first()[0]
        )

    def publish(self, records: DataFrame) -> None:
        """Append the encoded plant records that are not already in the log, so reruns never duplicate an offset.

        Records are hash-partitioned by key, and those with a null key are spread across partitions. The poller's
        ``record_id`` is used as the offset: it is unique and ordered, which avoids sorting a partition in one task.
        """
        key_hash = F.when(F.isnull("msg_key"), F.col("record_id")).otherwise(
            F.xxhash64("msg_key")
        )
        messages = records.withColumns(
            {
                "msg_partition": F.pmod(key_hash, F.lit(self.partitions)).cast("int"),
                "msg_offset": F.col("record_id"),
                "broker_ts": F.col("polled_ts"),
                "ts_type": F.lit(LOG_APPEND_TIME),
                "topic_key": topic_key(F.col("topic")),
                "batch_date": utc_day("polled_ts"),
            }
        ).select(*MESSAGES_SCHEMA.names, *PARTITION_COLUMNS)
        if self._batch_folders(records.sparkSession):
            existing_messages = self.read(
                records.sparkSession, collect_batches(messages)
            )
            messages = messages.join(existing_messages, ["topic", "msg_offset"], "anti")
        partition_columns = (*PARTITION_COLUMNS, "msg_partition")
        messages.hint("rebalance", *partition_columns).write.mode("append").partitionBy(
            *partition_columns
        ).parquet(self.path)

    def _batch_folders(self, spark: SparkSession) -> set[str]:
        return set(glob_paths(spark, self.path, "topic_key=*/batch_date=*"))


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka topics. Requires Spark's Kafka connector on the classpath.

    ``security`` holds Kafka client properties such as ``security.protocol``, ``sasl.mechanism`` and
    ``sasl.jaas.config``. They may contain secrets, so they are excluded from the repr.
    ``messages_per_batch`` limits the micro-batch size while a stream catches up on a backlog.
    """

    bootstrap_servers: str
    topics: tuple[str, ...] = ()
    security: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int = MESSAGES_PER_BATCH

    def client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.bootstrap_servers, **self.security}
        return {
            f"kafka.{name.removeprefix('kafka.')}": value
            for name, value in settings.items()
        }

    def read_options(self, batches: Collection[Batch] | None = None) -> dict[str, str]:
        """Build reader options that seek to the time range of ``batches``, since Kafka has no predicate pushdown."""
        if batches is None:
            return {
                **self.client_options(),
                "subscribe": ",".join(self.topics),
                "startingOffsets": "earliest",
            }
        return {
            **self.client_options(),
            "subscribe": ",".join(sorted({batch.topic for batch in batches})),
            "startingTimestamp": _epoch_millis(min(batch.start for batch in batches)),
            "endingTimestamp": _epoch_millis(max(batch.end for batch in batches)),
            # Treat a partition with no messages since the starting timestamp as empty instead of failing.
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def read(
        self, spark: SparkSession, batches: Collection[Batch] | None = None
    ) -> DataFrame:
        """Read all messages retained in ``topics``, or only the messages in ``batches``."""
        messages = from_kafka_columns(
            spark.read.format("kafka").options(**self.read_options(batches)).load()
        )
        return (
            messages
            if batches is None
            else messages.filter(build_batch_filter(batches))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", self.messages_per_batch
        )
        return from_kafka_columns(reader.options(**self.read_options()).load())

    def backlog_start(
        self, batch_counts: DataFrame, consumed_counts: DataFrame, since_micros: int
    ) -> int | None:
        """Return the start of the backlog like ``ParquetLog.backlog_start``, but without reading ahead.

        The connector splits the offset limit across all partitions that have a backlog. A micro-batch that may have
        hit the limit therefore contains messages from each of them, and everything up to the slowest partition's
        timestamp has been consumed. If that micro-batch actually drained the backlog, the watermark does not
        advance further until the next message arrives.
        """
        partition_stats = batch_counts.groupBy(*_TOPIC_PARTITION_KEYS).agg(
            F.sum("n_messages").alias("size"), F.max("last_ts").alias("ts")
        )
        batch_size, slowest_partition_micros = partition_stats.agg(
            F.sum("size"), F.min(F.unix_micros("ts"))
        ).first()
        # The limit counts offsets, and up to half of those can be transaction markers.
        return (
            slowest_partition_micros
            if batch_size and 2 * batch_size >= self.messages_per_batch
            else None
        )

    def publish(self, records: DataFrame) -> None:
        """Write encoded plant records to Kafka. The producer partitions them by key."""
        messages = records.select("topic", "msg_key", "msg_value").withColumnsRenamed(
            KAFKA_COLUMNS
        )
        messages.write.format("kafka").options(**self.client_options()).save()


MessageLog = ParquetLog | KafkaLog


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    return messages.select(
        [F.col(kafka_name).alias(name) for name, kafka_name in KAFKA_COLUMNS.items()]
    )


def _epoch_millis(dt: datetime) -> str:
    return str(int(dt.timestamp()) * 1000)
