"""Streaming aggregations built from mergeable partial aggregates.

Each micro-batch appends its partial aggregates to a table, where they are merged on read. Late rows are therefore
always included, and nothing is kept in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.time import DAY, HOUR, MINUTE, bucket_start
from sensorlens.operators.diagnostics import score_deviation
from sensorlens.operators.messages import decode
from sensorlens.operators.metrics import merge_utilization, utilization
from sensorlens.sources.incremental import MergeTable, by_time
from sensorlens.streaming.base import MicroBatchJob
from sensorlens.streaming.windows import WINDOW_KEYS


class DeviationAlertStream(MicroBatchJob):
    """Raise an alert when at least ``min_flagged`` of a device's readings in a window deviate from a fixed baseline."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        baseline: DataFrame,
        window_seconds: int = 10 * MINUTE,
        min_flagged: int = 3,
    ):
        super().__init__(spark, location)
        self.baseline = baseline
        self.window_seconds = window_seconds
        self.min_flagged = min_flagged
        schema = (
            "device_id string, window_start timestamp, n_scored long, n_flagged long, "
            "first_flagged_ts timestamp, max_abs_z double"
        )
        self.table = MergeTable(
            spark,
            f"{location}/alerts",
            schema,
            by_time("window_start", HOUR),
            _merge_deviation_partials,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return score_deviation(decode(stream), self.baseline).select(
            "device_id",
            bucket_start("ts", self.window_seconds).alias("window_start"),
            F.lit(1).alias("n_scored"),
            F.col("flagged").cast("int").alias("n_flagged"),
            F.when(F.col("flagged"), F.col("ts")).alias("first_flagged_ts"),
            F.col("abs_z").alias("max_abs_z"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(_merge_deviation_partials(batch), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("n_flagged") >= self.min_flagged)


def _merge_deviation_partials(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy(*WINDOW_KEYS).agg(
        F.sum("n_scored").alias("n_scored"),
        F.sum("n_flagged").alias("n_flagged"),
        F.min("first_flagged_ts").alias("first_flagged_ts"),
        F.max("max_abs_z").alias("max_abs_z"),
    )


class UtilizationStream(MicroBatchJob):
    """Incrementally compute per-minute worker utilisation for each application from streamed monitoring samples."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = (
            "application_id string, minute_start timestamp, running_workers double, idle_workers double, "
            "utilization_pct double"
        )
        day_partition = by_time("minute_start", DAY)
        self.table = MergeTable(
            spark, f"{location}/utilization", schema, day_partition, merge_utilization
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(utilization(batch), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
