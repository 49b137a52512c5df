"""Tests that approximate queries stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from sensorlens.operators.message_reports import estimate_reporting_devices
from sensorlens.operators.quality import find_overactive_devices
from sensorlens.queries import messages, readings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain import SENSORS


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, plain):
    groups = defaultdict(list)
    for _, ts, *values in plain.rows("panel_readings"):
        for sensor, value in zip(SENSORS, values):
            if ts and value is not None and math.isfinite(value):
                groups[ts.date(), sensor].append(value)
    for day, sensor, n_values, *estimates in collect_rows(
        readings.sensor_quantiles_approx(spark, data_dir)
    ):
        values = sorted(groups.pop((day, sensor)))
        assert n_values == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = n_values / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n_values <= max_rank + tolerance
            )
    assert not groups


def test_reporting_device_estimates_are_within_tolerance(spark, data_dir, plain):
    keys_by_hour = defaultdict(list)
    for key, _, topic, _, _, broker_ts, _ in plain.rows("topic_messages"):
        if key is not None:
            keys_by_hour[topic, broker_ts.date(), broker_ts.hour].append(key)
    estimates = collect_rows(messages.reporting_devices_approx(spark, data_dir))
    assert len(estimates) == len(keys_by_hour)
    for (
        topic,
        hour_start,
        n_messages,
        hourly_estimate,
        cumulative_estimate,
    ) in estimates:
        keys = [
            keys_by_hour[topic, hour_start.date(), hour]
            for hour in range(hour_start.hour + 1)
        ]
        assert n_messages == len(keys[-1])
        assert is_close(hourly_estimate, len(set(keys[-1]))) and is_close(
            cumulative_estimate, len(set().union(*keys))
        )


def test_reporting_device_estimates_at_high_cardinality(spark):
    messages_df = spark.range(400_000).selectExpr(
        "binary(string(id % 300000)) AS msg_key",
        "'t' AS topic",
        "timestamp_seconds(id DIV 200000 * 3600) AS broker_ts",
    )
    first_hour, second_hour = sorted(
        collect_rows(estimate_reporting_devices(messages_df))
    )
    assert (
        is_close(first_hour[4], 200_000)
        and is_close(second_hour[3], 200_000)
        and is_close(second_hour[4], 300_000)
    )


def test_overactive_devices_match_exact_counts(spark, data_dir, plain):
    counts = Counter(
        row[0] for row in plain.rows("panel_readings") if row[0] is not None
    )
    expected = [
        (*pair, counts.total())
        for pair in counts.items()
        if pair[1] > 0.02 * counts.total()
    ]
    assert_same_rows(readings.overactive_devices_approx(spark, data_dir), expected)


def test_finds_overactive_device_just_above_threshold_at_high_cardinality(spark):
    device_ids_df = spark.range(98_000, numPartitions=7).selectExpr(
        "if(id % 49 = 0, 'busy', string(id)) AS device_id"
    )
    assert collect_rows(find_overactive_devices(device_ids_df)) == [
        ("busy", 2000, 98_000)
    ]
