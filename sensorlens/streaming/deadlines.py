"""Streams driven by the broker-time watermark: window finalisation and device silence detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.functions.readings import is_usable
from sensorlens.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_index,
    bucket_start,
)
from sensorlens.operators.messages import decode
from sensorlens.operators.scalograms import burst_energy
from sensorlens.schemas import READING_COLUMNS, READINGS_SCHEMA
from sensorlens.sources.incremental import AppendTable, MergeTable, by_time, latest_by
from sensorlens.sources.tables import device_bucket
from sensorlens.streaming.clock import ClockedJob, ClockTick, PendingRowsTable
from sensorlens.streaming.windows import WINDOW_KEYS
from sensorlens.workspace import materialize

_LOG_POSITION_COLUMNS = ("topic", "msg_partition", "broker_ts")


class ClosedWindowStream(ClockedJob):
    """Emit each window's fine-scale voltage energy once, ``grace_seconds`` after the window ends.

    Readings that reach the broker after the grace period, or enter the log after their window was emitted, are
    written to the ``late`` table instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window_seconds: int = HOUR,
        grace_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, location)
        self.window_seconds = window_seconds
        self.grace_seconds = grace_seconds
        reading_schema = READINGS_SCHEMA.toDDL()
        energy_schema = "device_id string, window_start timestamp, n_samples long, burst_energy double"
        self.waiting = PendingRowsTable(
            spark, f"{location}/waiting", reading_schema, "ts", window_seconds
        )
        self.late = AppendTable(
            spark,
            f"{location}/late",
            f"{reading_schema}, broker_ts timestamp",
            by_time("broker_ts", DAY),
        )
        self.energies = AppendTable(
            spark, f"{location}/energies", energy_schema, by_time("window_start", DAY)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode(stream).select(*READING_COLUMNS, *_LOG_POSITION_COLUMNS)

    def advance(self, batch: DataFrame, tick: ClockTick) -> None:
        first_closing_window = self._first_open(tick.before)
        first_open_window = self._first_open(tick.now)
        self.waiting.retire_below(first_closing_window)
        close_micros = (
            (bucket_index("ts", self.window_seconds) + 1) * self.window_seconds
            + self.grace_seconds
        ) * MICROS_PER_SECOND
        is_late = (
            F.greatest(F.unix_micros("broker_ts"), F.lit(tick.before)) >= close_micros
        )
        on_time_readings = batch.filter(is_usable() & ~is_late).select(*READING_COLUMNS)
        self.late.append(batch.filter(is_usable() & is_late), tick.batch_id)
        self.waiting.append(
            on_time_readings.filter(close_micros > tick.now), tick.batch_id
        )

        if first_closing_window < first_open_window:
            buffered_readings = self.waiting.read_periods(
                first_closing_window, first_open_window - 1
            )
            readings = on_time_readings.filter(close_micros <= tick.now).unionByName(
                buffered_readings
            )
            windowed_readings = readings.withColumn(
                "window_start", bucket_start("ts", self.window_seconds)
            )
            self.energies.append(
                burst_energy(windowed_readings, WINDOW_KEYS), tick.batch_id
            )

    def result(self) -> DataFrame:
        return self.energies.read()

    def _first_open(self, micros: int) -> int:
        return self.waiting.period_at(micros - self.grace_seconds * MICROS_PER_SECOND)


class SilenceDetectionStream(ClockedJob):
    """Record each device silence longer than ``timeout_seconds`` while it is ongoing, and update it when it ends.

    The state is one last-seen timestamp per device, plus the heartbeats that are ahead of the watermark. Messages
    are pre-aggregated to the first and last timestamp of each time bucket. Buckets are too short to contain a
    silence, and the pre-aggregation keeps high-volume devices from causing skew.
    """

    def __init__(
        self, spark: SparkSession, location: str, timeout_seconds: int = 15 * MINUTE
    ):
        super().__init__(spark, location)
        self.patience_seconds = timeout_seconds
        heartbeat_schema = "device_id string, broker_ts timestamp"
        last_seen_schema = "device_id string, last_seen_ts timestamp"
        self.waiting = PendingRowsTable(
            spark, f"{location}/waiting", heartbeat_schema, "broker_ts"
        )
        latest_per_device = latest_by(["device_id"], "last_seen_ts")
        self.last_seen = MergeTable(
            spark,
            f"{location}/last_seen",
            last_seen_schema,
            device_bucket(),
            latest_per_device,
        )
        self.silences = MergeTable(
            spark,
            f"{location}/silences",
            f"{last_seen_schema}, resumed_ts timestamp, withdrawn boolean",
            by_time("last_seen_ts", DAY),
            latest_by(["device_id", "last_seen_ts"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode(stream).select("device_id", *_LOG_POSITION_COLUMNS)

    def advance(self, batch: DataFrame, tick: ClockTick) -> None:
        batch_id, prev_watermark, watermark, _ = tick
        interval_endpoints = F.explode(F.array("first_seen_ts", "last_seen_ts")).alias(
            "broker_ts"
        )
        heartbeats = materialize(
            self._stretches(batch.filter(F.isnotnull("device_id"))).select(
                "device_id", interval_endpoints
            )
        )
        broker_micros = F.unix_micros("broker_ts")
        first_hour, last_hour = map(self.waiting.period_at, (prev_watermark, watermark))
        self.waiting.retire_below(first_hour)
        buffered_heartbeats = self.waiting.read_periods(
            first_hour, last_hour, batch_id
        ).filter(broker_micros > prev_watermark)
        active_intervals = materialize(
            self._stretches(
                heartbeats.unionByName(buffered_heartbeats).filter(
                    broker_micros <= watermark
                )
            )
        )
        if watermark < tick.latest:
            self.waiting.append(heartbeats.filter(broker_micros > watermark), batch_id)

        timeline = self.last_seen.read(before=batch_id).unionByName(
            active_intervals, allowMissingColumns=True
        )
        self.silences.append(
            self._changes(timeline, prev_watermark, watermark), batch_id
        )
        self.last_seen.append(
            active_intervals.groupBy("device_id").agg(
                F.max("last_seen_ts").alias("last_seen_ts")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.silences.read().filter(~F.col("withdrawn")).drop("withdrawn")

    def _stretches(self, heartbeats: DataFrame) -> DataFrame:
        return (
            heartbeats.groupBy(
                "device_id",
                bucket_index("broker_ts", self.patience_seconds).alias("stretch"),
            )
            .agg(
                F.min("broker_ts").alias("first_seen_ts"),
                F.max("broker_ts").alias("last_seen_ts"),
            )
            .drop("stretch")
        )

    def _changes(
        self, timeline: DataFrame, prev_watermark: int, watermark: int
    ) -> DataFrame:
        """Return the silences that start or end as the watermark advances, and those retracted by a late message."""
        device_window = Window.partitionBy("device_id")
        is_state_row = F.isnull("first_seen_ts")
        last_seen = F.col("last_seen_ts")
        deadline = F.unix_micros(last_seen) + self.patience_seconds * MICROS_PER_SECOND
        was_silent = is_state_row & (deadline < prev_watermark)
        is_silent = deadline < F.coalesce(F.unix_micros("resumed_ts"), F.lit(watermark))
        return (
            timeline.withColumn(
                "known_ts", F.max(F.when(is_state_row, last_seen)).over(device_window)
            )
            .filter(
                is_state_row | F.isnull("known_ts") | (last_seen > F.col("known_ts"))
            )
            .withColumn(
                "resumed_ts",
                F.lead("first_seen_ts").over(device_window.orderBy(last_seen)),
            )
            .filter(F.when(was_silent, F.isnotnull("resumed_ts")).otherwise(is_silent))
            .withColumn("withdrawn", ~is_silent)
        )
