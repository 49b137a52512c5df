"""A broker-time watermark: the time up to which a stream has consumed all messages.

Panel clocks are too unreliable for an event-time watermark: one that runs an hour fast would advance it past every
other panel's readings. The maximum broker timestamp is not sufficient either, because micro-batch size limits
split the log by offset or file, so some partitions are consumed ahead of others.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlens.functions.time import (
    MIN_TIMESTAMP_MICROS,
    HOUR,
    MICROS_PER_SECOND,
    bucket_index,
)
from sensorlens.sources.folders import exists, get_file_system, read_text, write_text
from sensorlens.sources.incremental import AppendTable
from sensorlens.sources.messages import ARRIVAL_SCHEMA, MessageLog, count_arrivals
from sensorlens.streaming.base import MicroBatchJob
from sensorlens.workspace import materialize


class ClockTick(NamedTuple):
    """The watermark before and after a micro-batch, and the maximum broker time seen, in epoch microseconds."""

    batch_id: int
    before: int = MIN_TIMESTAMP_MICROS
    now: int = MIN_TIMESTAMP_MICROS
    latest: int = MIN_TIMESTAMP_MICROS


class PendingRowsTable(AppendTable):
    """A buffer of rows partitioned by time period. Rows are only needed until the watermark passes their period."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        ts: str,
        period_seconds: int = HOUR,
    ):
        super().__init__(spark, path, schema, bucket_index(ts, period_seconds))
        self.period_seconds = period_seconds
        self._inherited = set(self.parts())
        self._retired_below: int | None = None

    def period_at(self, micros: int) -> int:
        return micros // (self.period_seconds * MICROS_PER_SECOND)

    def read_periods(
        self, first_period: int, last_period: int, before_batch_id: int | None = None
    ) -> DataFrame:
        """Read an inclusive range of periods. Only long ranges, as at startup or after an outage, need a listing."""
        periods = range(first_period, last_period + 1)
        return self.read(
            (
                periods
                if len(periods) <= 24
                else [partition for partition in self.parts() if partition in periods]
            ),
            before_batch_id,
        )

    def retire_below(self, period: int) -> None:
        """Delete the partitions before ``period`` that were created by this run."""
        if period != self._retired_below:
            for partition in set(self.parts()) - self._inherited:
                if partition < period:
                    fs, partition_path = get_file_system(
                        self.spark, f"{self.path}/part={partition}"
                    )
                    fs.delete(partition_path, True)
            self._retired_below = period


class ClockedJob(MicroBatchJob):
    """A job driven by the broker-time watermark, which never advances past the earliest unread message.

    The job needs the message log itself, not just its stream, to query the backlog. ``prepare`` must keep the
    ``topic``, ``msg_partition`` and ``broker_ts`` columns of every message.
    """

    log: MessageLog

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._arrivals = PendingRowsTable(
            spark, f"{location}/arrivals", ARRIVAL_SCHEMA, "minute"
        )

    @abstractmethod
    def advance(self, batch: DataFrame, tick: ClockTick) -> None:
        """Process a micro-batch. Messages later than ``tick.now`` may still be followed by earlier ones."""

    def start(
        self, source: MessageLog | DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        if isinstance(source, DataFrame):
            raise TypeError(
                f"{type(self).__name__} needs the message log itself, to ask it for its backlog"
            )
        self.log = source
        return super().start(source, interval)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        materialized_batch = materialize(batch)
        self.advance(
            materialized_batch,
            self._recorded(batch_id) or self._record(materialized_batch, batch_id),
        )

    def _record(self, batch: DataFrame, batch_id: int) -> ClockTick:
        """Compute and persist a micro-batch's watermark before processing it, so a replay uses the same value."""
        _, _, prev_watermark, max_broker_micros = self._recorded(
            batch_id - 1
        ) or ClockTick(batch_id - 1)
        batch_counts = materialize(count_arrivals(batch))
        self._arrivals.append(batch_counts, batch_id)
        max_broker_micros = batch_counts.agg(
            F.greatest(F.max(F.unix_micros("last_ts")), F.lit(max_broker_micros))
        ).first()[0]
        first_hour, last_hour = map(
            self._arrivals.period_at, (prev_watermark, max_broker_micros)
        )
        self._arrivals.retire_below(first_hour)
        backlog_start = self.log.backlog_start(
            batch_counts,
            self._arrivals.read_periods(first_hour, last_hour),
            prev_watermark,
        )
        tick = ClockTick(
            batch_id,
            prev_watermark,
            (
                max_broker_micros
                if backlog_start is None
                else max(prev_watermark, min(backlog_start, max_broker_micros))
            ),
            max_broker_micros,
        )
        write_text(self.spark, self._slot(batch_id), json.dumps(tick))
        return tick

    def _recorded(self, batch_id: int) -> ClockTick | None:
        if exists(self.spark, self._slot(batch_id)):
            # An interruption can leave a partially written file, but only for the micro-batch that will be replayed.
            with suppress(json.JSONDecodeError):
                tick = ClockTick(
                    *json.loads(read_text(self.spark, self._slot(batch_id)))
                )
                return tick if tick.batch_id == batch_id else None
        return None

    def _slot(self, batch_id: int) -> str:
        return f"{self.location}/clock-{batch_id % 2}.json"
