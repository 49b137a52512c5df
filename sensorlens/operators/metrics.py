"""Per-minute rollups of compute application monitoring samples for the capacity dashboard.

Each rollup is a single filtered pass with partial aggregation. The per-minute rollups also support streaming input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.readings import is_finite
from sensorlens.functions.time import MINUTE, add_seconds, bucket_index

# Mappings from output column names and short aliases to the monitoring service's metric and dimension values.
RESOURCE_METRICS = {
    "cpu_allocated": "CPUAllocated",
    "memory_allocated": "MemoryAllocated",
    "storage_allocated": "StorageAllocated",
}
JOB_STATE_METRICS = {
    "submitted_jobs": "SubmittedJobs",
    "pending_jobs": "PendingJobs",
    "scheduled_jobs": "ScheduledJobs",
    "running_jobs": "RunningJobs",
    "success_jobs": "SuccessJobs",
    "failed_jobs": "FailedJobs",
    "cancelling_jobs": "CancellingJobs",
    "cancelled_jobs": "CancelledJobs",
}
RUNNING_WORKERS = "RunningWorkerCount"
IDLE_WORKERS = "IdleWorkerCount"
WORKER_TYPES = {"drivers": "Spark_Driver", "executors": "Spark_Executor"}
CAPACITY_POOLS = {"preinit": "PreInitCapacity", "ondemand": "OnDemandCapacity"}


def _is_worker_metric(*metrics: str) -> Column:
    return (
        F.col("metric").isin(*metrics)
        & F.col("worker_type").isin(*WORKER_TYPES.values())
        & F.col("pool").isin(*CAPACITY_POOLS.values())
    )


def _is_application_metric(*metrics: str) -> Column:
    return F.col("metric").isin(*metrics) & F.isnull("worker_type") & F.isnull("pool")


def _is_running_worker_metric(pool: str, worker_type: str | None = None) -> Column:
    in_pool = _is_worker_metric(RUNNING_WORKERS) & (
        F.col("pool") == CAPACITY_POOLS[pool]
    )
    return (
        in_pool & (F.col("worker_type") == WORKER_TYPES[worker_type])
        if worker_type
        else in_pool
    )


def _is_idle_worker_metric() -> Column:
    return _is_application_metric(IDLE_WORKERS)


def _metric_value_when(condition: Column) -> Column:
    return F.when(condition, F.col("metric_value"))


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def _sum_metrics(metrics: Mapping[str, str]) -> list[Column]:
    return [
        F.sum(_metric_value_when(F.col("metric") == metric)).alias(name)
        for name, metric in metrics.items()
    ]


def _utilization_pct(running: Column, idle: Column) -> Column:
    return F.try_divide(100 * running, running + idle).alias("utilization_pct")


def _aggregate_by_minute(
    samples: DataFrame,
    metric_filter: Column,
    aggregates: Sequence[Column],
    dimensions: Sequence[str] = (),
) -> DataFrame:
    return (
        samples.filter(
            F.isnotnull("application_id") & is_finite("metric_value") & metric_filter
        )
        .groupBy(
            "application_id",
            F.window("ts", "1 minute").alias("minute_start"),
            *dimensions,
        )
        .agg(*aggregates)
        .withColumn("minute_start", F.col("minute_start.start"))
    )


def resources_by_worker(samples: DataFrame) -> DataFrame:
    """Sum allocated CPU, memory and storage, and running workers, by worker type and pool."""
    metrics = {**RESOURCE_METRICS, "running_workers": RUNNING_WORKERS}
    return _aggregate_by_minute(
        samples,
        _is_worker_metric(*metrics.values()),
        _sum_metrics(metrics),
        ["worker_type", "pool"],
    )


def resources_by_pool(samples: DataFrame) -> DataFrame:
    """Sum allocated CPU, memory and storage by pool, across both worker types."""
    return _aggregate_by_minute(
        samples,
        _is_worker_metric(*RESOURCE_METRICS.values()),
        _sum_metrics(RESOURCE_METRICS),
        ["pool"],
    )


def count_workers(samples: DataFrame) -> DataFrame:
    """Count idle, pre-initialized and on-demand workers. Only pre-initialized workers can be idle."""
    counts = [
        _coalesce_zero(F.sum(_metric_value_when(_is_idle_worker_metric()))).alias(
            "idle_workers"
        ),
        _coalesce_zero(
            F.sum(
                _metric_value_when(
                    _is_idle_worker_metric() | _is_running_worker_metric("preinit")
                )
            )
        ).alias("preinit_workers"),
        _coalesce_zero(
            F.sum(_metric_value_when(_is_running_worker_metric("ondemand")))
        ).alias("ondemand_workers"),
    ]
    return _aggregate_by_minute(
        samples, _is_worker_metric(RUNNING_WORKERS) | _is_idle_worker_metric(), counts
    )


def utilization(samples: DataFrame) -> DataFrame:
    """Compute the percentage of pre-initialized workers in use."""
    running = _coalesce_zero(
        F.sum(_metric_value_when(_is_running_worker_metric("preinit")))
    )
    idle = _coalesce_zero(F.sum(_metric_value_when(_is_idle_worker_metric())))
    aggregates = [
        running.alias("running_workers"),
        idle.alias("idle_workers"),
        _utilization_pct(running, idle),
    ]
    return _aggregate_by_minute(
        samples,
        _is_running_worker_metric("preinit") | _is_idle_worker_metric(),
        aggregates,
    )


def merge_utilization(partial_sums: DataFrame) -> DataFrame:
    """Merge partial ``utilization`` results into one row per application and minute."""
    running = F.sum("running_workers")
    idle = F.sum("idle_workers")
    return partial_sums.groupBy("application_id", "minute_start").agg(
        running.alias("running_workers"),
        idle.alias("idle_workers"),
        _utilization_pct(running, idle),
    )


def count_jobs(samples: DataFrame) -> DataFrame:
    """Count the jobs in each of the eight job states."""
    return _aggregate_by_minute(
        samples,
        _is_application_metric(*JOB_STATE_METRICS.values()),
        _sum_metrics(JOB_STATE_METRICS),
    )


def latest_snapshot(samples: DataFrame) -> DataFrame:
    """Return each application's worker counts, job counts and utilization for its latest minute.

    The utilization gauge is computed from sample averages rather than sums.
    """
    is_worker_count = _is_worker_metric(RUNNING_WORKERS) | _is_idle_worker_metric()

    def sum_workers(condition: Column) -> Column:
        return F.sum(_metric_value_when(condition).when(is_worker_count, 0.0))

    def avg_or_zero(condition: Column) -> Column:
        return _coalesce_zero(F.avg(_metric_value_when(condition)))

    aggregates = [
        sum_workers(
            _is_idle_worker_metric() | _is_running_worker_metric("preinit")
        ).alias("preinit_workers"),
        sum_workers(_is_running_worker_metric("ondemand")).alias("ondemand_workers"),
        *(
            F.sum(
                _metric_value_when(_is_running_worker_metric(pool, worker_type))
            ).alias(f"{pool}_{worker_type}")
            for worker_type in WORKER_TYPES
            for pool in CAPACITY_POOLS
        ),
        *_sum_metrics(JOB_STATE_METRICS),
        _utilization_pct(
            sum(
                avg_or_zero(_is_running_worker_metric("preinit", worker_type))
                for worker_type in WORKER_TYPES
            ),
            avg_or_zero(_is_idle_worker_metric()),
        ),
    ]
    per_minute = _aggregate_by_minute(
        samples,
        is_worker_count | _is_application_metric(*JOB_STATE_METRICS.values()),
        aggregates,
    )
    latest = F.max_by(
        F.struct(*per_minute.drop("application_id").columns), "minute_start"
    )
    return (
        per_minute.groupBy("application_id")
        .agg(latest.alias("latest"))
        .select("application_id", "latest.*")
    )


def idle_spells(samples: DataFrame) -> DataFrame:
    """Find periods of consecutive minutes in which pre-initialized workers were available but all idle.

    Each window partition has at most one row per minute, so its size depends on the time range, not sample volume.
    """
    application_window = Window.partitionBy("application_id").orderBy("minute_start")
    return (
        utilization(samples)
        .filter((F.col("idle_workers") > 0) & (F.col("running_workers") == 0))
        .withColumn(
            "spell",
            bucket_index("minute_start", MINUTE)
            - F.row_number().over(application_window),
        )
        .groupBy("application_id", "spell")
        .agg(
            F.min("minute_start").alias("spell_start"),
            add_seconds(F.max("minute_start"), MINUTE).alias("spell_end"),
            F.count("*").alias("n_minutes"),
            F.sum("idle_workers").alias("idle_worker_minutes"),
        )
        .drop("spell")
    )
