"""Small test cases with hand-computed results for operators that are otherwise checked against SQL."""

import math
from datetime import date, datetime, timedelta

import pytest

from sensorlens.operators import diagnostics, message_reports, metrics, quality
from sensorlens.schemas import (
    LABELS_SCHEMA,
    MESSAGES_SCHEMA,
    METRICS_SCHEMA,
    READINGS_SCHEMA,
)
from tests.support import wire
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe

DAY = date(2024, 2, 29)


def timestamp_at(seconds):
    return datetime(2024, 2, 29) + timedelta(seconds=seconds)


def test_metric_rollups(spark):
    pre_init = "PreInitCapacity"
    on_demand = "OnDemandCapacity"
    driver, executor = metrics.WORKER_TYPES.values()
    rows = [
        (0, "RunningWorkerCount", driver, pre_init, 1.0),
        (10, "RunningWorkerCount", executor, pre_init, 2.0),
        (59, "RunningWorkerCount", executor, on_demand, 5.0),
        (20, "IdleWorkerCount", None, None, 1.0),
        (20, "IdleWorkerCount", executor, None, 50.0),
        (30, "CPUAllocated", driver, pre_init, 4.0),
        (30, "CPUAllocated", executor, pre_init, 8.0),
        (31, "CPUAllocated", executor, pre_init, math.nan),
        (60, "IdleWorkerCount", None, None, 4.0),
        (120, "IdleWorkerCount", None, None, 3.0),
        (120, "FailedJobs", None, None, 1.0),
        (121, "FailedJobs", None, None, 1.0),
    ]
    samples_df = create_dataframe(
        spark,
        [(timestamp_at(seconds), "app", *rest) for seconds, *rest in rows],
        METRICS_SCHEMA,
    )
    job_counts = (None,) * 5 + (2.0, None, None)
    expected = {
        metrics.resources_by_worker: [
            (timestamp_at(0), driver, pre_init, 4.0, None, None, 1.0),
            (timestamp_at(0), executor, pre_init, 8.0, None, None, 2.0),
            (timestamp_at(0), executor, on_demand, None, None, None, 5.0),
        ],
        metrics.resources_by_pool: [(timestamp_at(0), pre_init, 12.0, None, None)],
        metrics.count_workers: [
            (timestamp_at(0), 1.0, 4.0, 5.0),
            (timestamp_at(60), 4.0, 4.0, 0.0),
            (timestamp_at(120), 3.0, 3.0, 0.0),
        ],
        metrics.utilization: [
            (timestamp_at(0), 3.0, 1.0, 75.0),
            (timestamp_at(60), 0.0, 4.0, 0.0),
            (timestamp_at(120), 0.0, 3.0, 0.0),
        ],
        metrics.count_jobs: [(timestamp_at(120), *job_counts)],
        metrics.latest_snapshot: [
            (timestamp_at(120), 3.0, 0.0, None, None, None, None, *job_counts, 0.0)
        ],
        metrics.idle_spells: [(timestamp_at(60), timestamp_at(180), 2, 7.0)],
    }
    for rollup, expected_rows in expected.items():
        assert_same_rows(rollup(samples_df), [("app", *row) for row in expected_rows])


def test_energy_shortfall_and_curves_compare_panels_in_same_irradiance_band(spark):
    # 270 W and 90 W average 180 W, which is 1 Wh over one 20-second sample. The third reading is at night.
    rows = [
        ("a", timestamp_at(0), 30.0, 9.0, 25.0, 800.0),
        ("b", timestamp_at(0), 30.0, 3.0, 29.0, 849.0),
        ("b", timestamp_at(20), 9, 9, 9, 49.0),
    ]
    readings_df = create_dataframe(spark, rows, READINGS_SCHEMA)
    expected_shortfalls = [
        ("a", DAY, 1, 1.5, 1.0, -0.5, -0.5),
        ("b", DAY, 1, 0.5, 1.0, 0.5, 0.5),
    ]
    assert_same_rows(
        diagnostics.compute_energy_shortfall(readings_df), expected_shortfalls
    )
    expected_curve_diffs = [
        ("a", 800, 20, 30, 1, 9.0, 2, 6.0, 3.0),
        ("b", 800, 20, 30, 1, 3.0, 2, 6.0, -3.0),
    ]
    assert_same_rows(diagnostics.compare_curves(readings_df), expected_curve_diffs)


def test_deviation_from_a_healthy_baseline(spark):
    # With 15 values one step below the mean, 15 one step above and one at the mean, the sample stddev is exactly one step.
    healthy_rows = [
        ("h", timestamp_at(0), 30.0 + 2 * step, 8.0 + step, 25.0, 500.0)
        for step in [-1, 1] * 15 + [0]
    ]
    anomalous_rows = [
        ("s", timestamp_at(0), 36.0, 8.0, 25.0, 510.0),
        ("s", timestamp_at(20), 30.0, 4.0, 25.0, 549.0),
        ("s", timestamp_at(40), 0, 0, 0, 550),
    ]
    readings_df = create_dataframe(
        spark, healthy_rows + anomalous_rows, READINGS_SCHEMA
    )
    baseline_df = diagnostics.fit_baseline(
        readings_df,
        create_dataframe(spark, [("h", DAY, 5, "train", None)], LABELS_SCHEMA),
    )
    assert_same_rows(baseline_df, [(10, 31, 30.0, 8.0, 2.0, 1.0)])
    expected = [("h", DAY, 31, 0, 0.0, 0.0), ("s", DAY, 2, 1, 1.5, -2.0)]
    assert_same_rows(
        diagnostics.summarize_daily_deviation(readings_df, baseline_df), expected
    )
    for invalid_baseline_df in (
        baseline_df.union(baseline_df),
        baseline_df.withColumn("band", baseline_df.band + 30),
    ):
        with pytest.raises(ValueError, match="one row for each band"):
            diagnostics.score_deviation(readings_df, invalid_baseline_df)


def test_message_reports(spark):
    def encode_payload(device_id, seconds, voltage=1.0):
        return wire.encode((device_id, timestamp_at(seconds), voltage, 1.0, 1.0, 1.0))

    # The last payload is intentionally truncated.
    messages = [
        (b"a", encode_payload("a", 0), 2),
        (b"a", encode_payload("a", 0), 5),
        (b"a", encode_payload("a", 9, None), 8),
        (b"b", encode_payload("a", -700), 10),
        (b"c", None, 11),
        (b"c", b"\2", 12),
    ]
    rows = [
        (key, value, "t", 0, 7 + i, timestamp_at(seconds), 1)
        for i, (key, value, seconds) in enumerate(messages)
    ]
    messages_df = create_dataframe(spark, rows, MESSAGES_SCHEMA)
    n_bytes = sum(len(value or b"") for _, value, _ in messages)
    assert_same_rows(
        message_reports.compute_offset_ranges(messages_df),
        [("t", 0, DAY, 7, 13, 6, n_bytes, timestamp_at(2), timestamp_at(12))],
    )
    assert_same_rows(
        message_reports.build_quality_report(messages_df),
        [("t", DAY, 6, 1, 1, 1, 3, 1, 1, 2)],
    )
    assert_same_rows(
        message_reports.compute_arrival_delays(messages_df),
        [("t", DAY, 4, 1, 1, 1, 2.0, 710.0, 710.0)],
    )
    expected_daily_counts = [
        ("a", DAY, 2, 2, 2, True),
        ("b", DAY, 1, 0, 0, False),
        ("b", date(2024, 2, 28), 0, 1, 0, False),
    ]
    assert_same_rows(
        message_reports.reconcile_daily_counts(messages_df), expected_daily_counts
    )


def test_sensor_quality(spark):
    time_offsets = [*range(0, 560, 20), 545, 640]
    rows = [
        ("a", timestamp_at(seconds), 5.0, float(i), 1.0 + i % 2, 0.0)
        for i, seconds in enumerate(time_offsets)
    ]
    readings_df = create_dataframe(
        spark,
        [*rows, ("b", timestamp_at(0), None, math.inf, 3.0, 4.0)],
        READINGS_SCHEMA,
    )
    expected_profiles = [
        ("a", DAY, "voltage", 0, 0, 30, 5.0, 5.0, 5.0, "stuck"),
        ("a", DAY, "amperage", 0, 0, 30, 0.0, 29.0, 14.5, "ok"),
        ("b", DAY, "voltage", 1, 0, 0, None, None, None, "dead"),
        ("b", DAY, "amperage", 0, 1, 0, None, None, None, "dead"),
    ]
    assert_same_rows(
        quality.profile_sensors(readings_df).filter(
            "sensor IN ('voltage', 'amperage')"
        ),
        expected_profiles,
    )
    expected_coverage = [
        ("a", DAY, 30, 0, 29, 1, 29 / 4320),
        ("b", DAY, 0, 1, 0, 0, 0.0),
    ]
    assert_same_rows(quality.compute_daily_coverage(readings_df), expected_coverage)
    assert_same_rows(
        quality.find_gaps(readings_df),
        [("a", timestamp_at(545), timestamp_at(640), 95.0, 3)],
    )
