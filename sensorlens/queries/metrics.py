"""Cluster metrics queries for the capacity dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators import metrics
from sensorlens.sources.tables import read_table


def worker_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU, memory, storage and worker counts per minute by worker type and pool."""
    return metrics.resources_by_worker(_read_cluster_metrics(spark, data_dir))


def pool_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU, memory and storage per minute by pool."""
    return metrics.resources_by_pool(_read_cluster_metrics(spark, data_dir))


def worker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count idle, pre-initialised and on-demand workers per minute."""
    return metrics.count_workers(_read_cluster_metrics(spark, data_dir))


def worker_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute utilisation of pre-initialised workers."""
    return metrics.utilization(_read_cluster_metrics(spark, data_dir))


def job_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs in each state per minute."""
    return metrics.count_jobs(_read_cluster_metrics(spark, data_dir))


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's latest minute of metrics for the dashboard's top panel."""
    return metrics.latest_snapshot(_read_cluster_metrics(spark, data_dir))


def idle_capacity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the warm pool was fully idle, to assess whether it is cost-effective."""
    return metrics.idle_spells(_read_cluster_metrics(spark, data_dir))


def _read_cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_metrics")
