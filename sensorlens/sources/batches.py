"""Tables partitioned by topic and day: silver, gold and rejected messages."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlens import schemas
from sensorlens.sources.folders import SUCCESS_MARKER, exists, glob_paths, touch
from sensorlens.sources.tables import (
    device_bucket,
    grid_writer,
    narrow_writer,
    read_partitions,
    overwrite_partitions,
    clear_partition,
)

PARTITION_COLUMNS = ("topic_key", "batch_date")

_SAFE_TOPIC_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]{0,199}"


def topic_key(topic: Column) -> Column:
    """Return a topic's partition value: the topic name if it is filesystem-safe, otherwise its hash."""
    return F.when(topic.rlike(rf"\A{_SAFE_TOPIC_PATTERN}\z"), topic).otherwise(
        F.concat(F.lit("-"), F.sha2(topic, 256))
    )


class Batch(NamedTuple):
    """The messages that one topic received on one UTC day."""

    topic: str
    day: date

    @classmethod
    def for_run(cls, topic: str, run_date: date) -> Batch:
        """Return the batch for the day before ``run_date``. Every stage derives its batch from the same run date."""
        return cls(topic, run_date - timedelta(days=1))

    @property
    def start(self) -> datetime:
        return datetime.combine(self.day, time(), timezone.utc)

    @property
    def end(self) -> datetime:
        """Exclusive upper bound of the batch: the following midnight UTC."""
        return self.start + timedelta(days=1)

    @property
    def folder(self) -> str:
        is_safe = re.fullmatch(_SAFE_TOPIC_PATTERN, self.topic)
        key = (
            self.topic
            if is_safe
            else "-" + hashlib.sha256(self.topic.encode()).hexdigest()
        )
        return f"topic_key={key}/batch_date={self.day.isoformat()}"


def collect_batches(rows: DataFrame) -> list[Batch]:
    """Collect one batch per distinct ``topic`` and ``batch_date`` in ``rows``, oldest first."""
    batch_keys = rows.select("batch_date", "topic").distinct().collect()
    return [Batch(topic, day) for day, topic in sorted(batch_keys)]


def matches_any_batch(topic: Column, day: Column, batches: Collection[Batch]) -> Column:
    """Return a predicate that is true when ``topic`` and ``day`` match one of ``batches``."""
    return F.concat(day.cast("string"), topic).isin(
        [f"{batch.day}{batch.topic}" for batch in batches]
    )


class BatchExistsError(RuntimeError):
    """Raised when a write would overwrite a completed batch."""


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by topic and day.

    A batch is visible only once its partition has a success marker, which is created after the write commits.
    Partial output from an interrupted run is ignored on read and overwritten by the next run. A ``bucketed``
    table further partitions each batch by a hash of the device ID.
    """

    spark: SparkSession
    path: str
    schema: StructType
    sort_by: str
    bucketed: bool = False

    def has(self, batch: Batch) -> bool:
        return exists(self.spark, f"{self.path}/{batch.folder}/{SUCCESS_MARKER}")

    def read(self, batches: Collection[Batch] | None = None) -> DataFrame:
        """Read all completed batches, optionally restricted to ``batches``."""
        folders = (
            self._complete()
            if batches is None
            else [batch.folder for batch in batches if self.has(batch)]
        )
        return read_partitions(self.spark, self.path, folders, self.schema)

    def read_device(
        self, device_id: str, first_day: date = date.min, last_day: date = date.max
    ) -> DataFrame:
        """Read one device's rows from a bucketed table, pruning partitions by date range and device bucket."""
        folders = [
            folder
            for folder in self._complete()
            if first_day <= date.fromisoformat(folder[-10:]) <= last_day
        ]
        df = read_partitions(
            self.spark,
            self.path,
            folders,
            StructType([*self.schema]).add("device_bucket", "long"),
        )
        predicate = (F.col("device_bucket") == device_bucket(F.lit(device_id))) & (
            F.col("device_id") == device_id
        )
        return df.filter(predicate).drop("device_bucket")

    def replace(self, rows: DataFrame, batches: Collection[Batch]) -> None:
        """Overwrite the partitions for ``batches``, which must exactly match the batches present in ``rows``.

        Files are sorted so that lookups can skip most row groups.
        """
        if not batches:
            return
        df = rows.select(
            *self.schema.names, topic_key(F.col("topic")).alias("topic_key")
        )
        partition_by = PARTITION_COLUMNS
        if self.bucketed:
            df = df.withColumn("device_bucket", device_bucket())
            partition_by = (*partition_by, "device_bucket")
        writer = (
            grid_writer
            if schemas.VECTOR_COLUMNS[0] in self.schema.names
            else narrow_writer
        )
        overwrite_partitions(
            writer(df.sortWithinPartitions(*partition_by, self.sort_by)),
            self.path,
            partition_by,
        )
        for batch in batches:
            touch(self.spark, f"{self.path}/{batch.folder}/{SUCCESS_MARKER}")

    def replace_with_nothing(self, batches: Collection[Batch]) -> None:
        """Clear the completed partitions among ``batches`` after a rerun that produced no rows."""
        for batch in filter(self.has, batches):
            clear_partition(
                self.read([]).drop(*PARTITION_COLUMNS), f"{self.path}/{batch.folder}"
            )

    def _complete(self) -> list[str]:
        markers = glob_paths(
            self.spark, self.path, f"topic_key=*/batch_date=*/{SUCCESS_MARKER}"
        )
        return [marker.rpartition("/")[0] for marker in markers]


def silver_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the silver table: one row per device and batch, with four normalised scalogram vectors."""
    return BatchTable(spark, path, schemas.SILVER_SCHEMA, "device_id")


def rejected_table(spark: SparkSession, silver_path: str) -> BatchTable:
    """Return the table of messages rejected during ingestion. The underscore prefix hides it from silver readers."""
    return BatchTable(
        spark,
        f"{silver_path}/_rejected",
        schemas.REJECTED_MESSAGES_SCHEMA,
        "msg_offset",
    )


def gold_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the gold table: silver rows enriched with the fault class and label."""
    return BatchTable(spark, path, schemas.GOLD_SCHEMA, "device_id", bucketed=True)


def gold_readings_table(spark: SparkSession, gold_path: str) -> BatchTable:
    """Return the table of usable readings with fault classes. The underscore prefix hides it from gold readers."""
    return BatchTable(
        spark,
        f"{gold_path}/_readings",
        schemas.GOLD_READINGS_SCHEMA,
        "device_id",
        bucketed=True,
    )
