import json
import shutil
from datetime import date, datetime, time, timedelta, timezone

from sensorlens.operators.messages import encode
from sensorlens.plans.lookup import look_up_readings
from sensorlens.schemas import READINGS_SCHEMA
from tests.support.plain import LABELS, to_channels_last
from tests.support.tables import write_table

BATCH = ("solar.segment.01", date(2024, 2, 29))
BATCH_NAME = "solar.segment.01_2024-02-29T00-00-00_to_2024-02-29T23-59-59.parquet"
ONE_DAY = timedelta(days=1)
READING_TIME = datetime(2024, 2, 28, 9, 0, 0, 123456)


def expected_lookup_response(reference, device_id):
    matches = sorted(
        (day, topic, *result)
        for (topic, day, row_device_id), result in reference.gold.items()
        if row_device_id == device_id
    )
    body = {
        "deviceID": [device_id] * len(matches),
        "topic": [match[1] for match in matches],
        "batch_date": [match[0].isoformat() for match in matches],
        "n_samples": [match[2] for match in matches],
        "fault_class": [match[3] for match in matches],
    }
    return len(matches), json.dumps(body, ensure_ascii=False, separators=(",", ":"))


def get_classes_by_device(reference, topic, day):
    return {
        key[2]: fault_class
        for key, (_, fault_class) in reference.gold.items()
        if key[:2] == (topic, day)
    }


def build_local_time_gold(reference, tz):
    local_messages = [
        (topic, broker_ts.replace(tzinfo=timezone.utc).astimezone(tz), row)
        for topic, broker_ts, row in reference.delivered
    ]
    for (topic, day, device_id), (n_samples, grid) in reference.ingest(
        local_messages
    ).items():
        start_ms, end_ms = (
            int(datetime.combine(boundary, time(), tz).timestamp()) * 1000
            for boundary in (day, day + ONE_DAY)
        )
        batch_name = f"{topic}_{day}T00-00-00_to_{day}T23-59-59.parquet"
        fault_class = reference.classify(to_channels_last(grid))
        yield topic, day, device_id, batch_name, start_ms, end_ms - 1, n_samples, fault_class, LABELS[
            fault_class
        ]


def test_lookup_without_readings_returns_empty_columns(spark, tmp_path):
    response = look_up_readings(spark, str(tmp_path), "unknown").first()
    assert (
        response.status_code,
        response.n_rows,
        list(json.loads(response.body).values()),
    ) == (200, 0, [[]] * 9)
