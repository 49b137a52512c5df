"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date, datetime, timedelta

import pytest

from sensorlens.operators.series import compute_running_history
from sensorlens.plans.publish import publish_records
from sensorlens.queries import diagnostics, fleet, inputs, messages, metrics, readings
from sensorlens.queries.catalog import discover_queries
from sensorlens.sources.batches import Batch
from sensorlens.sources.messages import ParquetLog
from tests.support.tables import write_table


@pytest.fixture
def plan_of(spark, supplied, capsys):
    def explain(query, mode="simple"):
        result_df = query(spark, supplied("sf0.001"))
        capsys.readouterr()
        result_df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        messages.decode_messages,
        messages.message_quality_report,
        messages.batch_stream_reconcile,
    ],
)
def test_payloads_are_decoded_once(plan_of, query):
    assert plan_of(query).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [
        *discover_queries(readings, metrics),
        messages.parse_plant_json,
        diagnostics.vi_deviation,
        diagnostics.iv_curve,
    ],
)
def test_relational_queries_run_in_jvm_and_use_only_equi_joins(plan_of, query):
    plan = plan_of(query)
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_batch_filters_are_pushed_down_to_scan(plan_of):
    batch = Batch("solar.segment.01", date(2024, 2, 29))
    plan = plan_of(
        lambda spark, data_dir: inputs.message_log(data_dir).read(spark, [batch]),
        "formatted",
    )
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(topic,solar",
            "GreaterThanOrEqual(broker_ts",
            "LessThan(broker_ts",
        )
    )


def test_batch_read_of_published_log_prunes_partitions(spark, plan_of, tmp_path):
    noon = datetime(2024, 2, 28, 12)
    records = [
        (
            record_id,
            "ab"[record_id % 2],
            noon + timedelta(days=record_id % 3),
            "json",
            "{}",
        )
        for record_id in range(12)
    ]
    log = ParquetLog(str(tmp_path / "log"))
    batch = Batch("a", date(2024, 2, 29))
    publish_records(
        spark,
        write_table(tmp_path, "plant_records", records),
        log,
        str(tmp_path / "rejected"),
    )
    batch_df = log.read(spark, [batch])
    assert re.search(
        r"PartitionFilters: .*batch_date#\w+ = 2024-02-29",
        plan_of(lambda *_: batch_df, "formatted"),
    )
    assert all(batch.folder in file for file in batch_df.inputFiles())
    assert sorted(row.msg_offset for row in batch_df.collect()) == [4, 10]
    assert log.read(spark, [Batch("c", batch.day)]).isEmpty()


def test_device_count_prunes_payload_column(plan_of):
    assert "msg_value" not in plan_of(messages.reporting_devices_approx, "formatted")


def test_maintenance_priority_applies_partial_limit_before_shuffle(plan_of):
    assert "20, Partial" in plan_of(fleet.maintenance_priority)


def test_iv_curves_are_materialized_for_reuse(plan_of):
    assert "FileScan" not in plan_of(diagnostics.iv_curve)
