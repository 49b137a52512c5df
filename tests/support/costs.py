"""Measure how many rows Spark tasks read from and write to files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_OUTPUT_ROWS_METRIC = "number of output rows"


@contextmanager
def file_rows(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter that is populated on exit with Parquet rows ``read`` and ``written``, plus rows read per column name."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = Counter()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_execution_id() -> int:
        spark.range(0).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId() + 1

    first_execution_id = get_next_execution_id()
    seen_metric_ids = set()
    yield row_counts
    for execution_id in range(first_execution_id, get_next_execution_id()):
        metric_values = {
            entry._1(): entry._2()
            for entry in as_java(status_store.executionMetrics(execution_id).toList())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            is_scan = node.name().startswith("Scan parquet")
            if not is_scan and "InsertIntoHadoopFsRelation" not in node.name():
                continue
            [metric_id] = [
                entry.accumulatorId()
                for entry in as_java(node.metrics())
                if entry.name() == _OUTPUT_ROWS_METRIC
            ]
            if metric_id in metric_values and metric_id not in seen_metric_ids:
                seen_metric_ids.add(metric_id)
                columns = [
                    field.partition(":")[0]
                    for field in node.desc().rpartition("struct<")[2].split(",")
                ]
                for name in ["read", *columns] if is_scan else ["written"]:
                    row_counts[name] += int(metric_values[metric_id].replace(",", ""))
