import math
from datetime import datetime, time, timedelta

import numpy as np

from sensorlens.queries import diagnostics, diagnostics_sql, fleet
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.plain import LABELS

ONE_DAY = timedelta(days=1)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def query_by_device_and_day(sql, data_dir):
    return {row[:2]: row[2:] for row in collect_rows(run_sql(sql, data_dir))}


def test_readings_are_joined_to_daily_fault_class(spark, data_dir, plain):
    expected = [
        (*row, plain.classes.get((row[0], row[1] and row[1].date())))
        for row in plain.rows("panel_readings")
    ]
    assert_same_rows(fleet.readings_with_fault_class(spark, data_dir), expected)


def test_device_status_uses_latest_day(spark, data_dir, plain):
    latest_status, last_fault_day = {}, {}
    for (device_id, day), fault_class in sorted(plain.classes.items()):
        latest_status[device_id] = (
            device_id,
            day,
            plain.length((device_id, day)),
            fault_class,
            LABELS[fault_class],
        )
        if fault_class != 5:
            last_fault_day[device_id] = day
    expected = [
        (*row, last_fault_day.get(device_id))
        for device_id, row in latest_status.items()
    ]
    assert_same_rows(fleet.device_status(spark, data_dir), expected)


def test_status_as_of_request_uses_only_published_results(spark, data_dir, plain):
    expected = []
    for request_id, request_ts, requested_device_id in set(
        plain.rows("lookup_requests")
    ):
        latest_result = (None, None, None)
        for day in sorted(
            day for device_id, day in plain.classes if device_id == requested_device_id
        ):
            age = request_ts - datetime.combine(day + ONE_DAY, time(13))
            if age >= timedelta(0):
                latest_result = (
                    day,
                    plain.classes[requested_device_id, day],
                    age // timedelta(seconds=1),
                )
        expected.append((request_id, requested_device_id, *latest_result))
    assert_same_rows(fleet.status_as_of_request(spark, data_dir), expected)


def test_fault_episodes(spark, data_dir, plain):
    expected = []
    for (device_id, start), fault_class in plain.classes.items():
        if (
            fault_class != 5
            and plain.classes.get((device_id, start - ONE_DAY)) != fault_class
        ):
            end = start
            while (
                next_class := plain.classes.get((device_id, end + ONE_DAY))
            ) == fault_class:
                end += ONE_DAY
            expected.append(
                (device_id, start, end, (end - start).days + 1, fault_class, next_class)
            )
    assert_same_rows(fleet.fault_episodes(spark, data_dir), expected)


def test_fault_transitions(spark, data_dir, plain):
    counts = np.zeros((6, 6), int)
    for (device_id, day), fault_class in plain.classes.items():
        if (device_id, day + ONE_DAY) in plain.classes:
            counts[fault_class, plain.classes[device_id, day + ONE_DAY]] += 1
    expected = [
        (*transition, count, safe_divide(count, counts[transition[0]].sum()))
        for transition, count in np.ndenumerate(counts)
    ]
    assert_same_rows(fleet.fault_transitions(spark, data_dir), expected)


def test_maintenance_priority(spark, data_dir, plain):
    losses = {
        key: row[3]
        for key, row in query_by_device_and_day(
            diagnostics_sql.POWER_LOSS, data_dir
        ).items()
    }
    candidates = [
        key for key, loss in losses.items() if loss > 0.001 and plain.classes[key] != 5
    ]
    expected = []
    for day in {day for _, day in candidates}:
        ranked_keys = sorted(
            (key for key in candidates if key[1] == day),
            key=lambda key: (-losses[key], key[0]),
        )
        for rank, key in enumerate(ranked_keys[:20], 1):
            expected.append(
                (
                    day,
                    key[0],
                    rank,
                    plain.classes[key],
                    LABELS[plain.classes[key]],
                    losses[key],
                )
            )
    assert_same_rows(fleet.maintenance_priority(spark, data_dir), expected)


def test_power_loss_by_fault(spark, data_dir, plain):
    losses = query_by_device_and_day(diagnostics_sql.POWER_LOSS, data_dir)
    expected = []
    for group in {(key[1], plain.classes[key]) for key in losses}:
        group_rows = [
            row[1:4]
            for key, row in losses.items()
            if (key[1], plain.classes[key]) == group
        ]
        actual_output, expected_output, loss = np.sum(group_rows, axis=0)
        expected.append(
            (
                *group,
                len(group_rows),
                actual_output,
                expected_output,
                loss,
                loss / expected_output if expected_output > 0 else None,
            )
        )
    assert_same_rows(diagnostics.power_loss_by_fault(spark, data_dir), expected)
