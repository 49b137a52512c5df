"""Edge-case test data for a small solar plant. All rows, IDs and malformed records are synthetic."""

from __future__ import annotations

import math
import shutil
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np

from tests.support import wire
from tests.support.tables import write_table

NAN, INF = math.nan, math.inf
FACTORY_DEFAULT_ID = "PV00000000"
EDGE_CASE_IDS = [
    "",
    "pv00000001",
    " PV00000001",
    "PV0000001\n",
    'a"b\\c',
    "Größe",
    "Gro\u0308ße",
    "\U0001f31e",
    "x" * 400,
]
TOPIC = "solar.segment.01"
TOPICS = [
    TOPIC,
    "solar.segment.02",
    "SOLAR.SEGMENT.01",
    "",
    "01",
    "süd/west *=%",
    "t" * 300,
]

_VALID_JSON = (
    '{"deviceID":"PV00000001","timestamp":"2024-03-02T10:00:00Z",'
    '"voltage":30.5,"current":8,"temperature":-0.5,"irradiance":1000}'
)

TIMESTAMP_STRINGS = [
    "2024-03-02T10:00:00Z",
    "2024-02-29T23:59:59.999999-23:59",
    "2024-03-02T10:00:00.5+05:45",
    "1969-12-31T23:59:59.5Z",
    "0001-01-01T00:00:00Z",
    "1582-10-10T00:00:00Z",
    "9999-12-31T23:59:59.999999Z",
    "0001-01-01T00:00:00+01:00",
    "9999-12-31T23:59:59-01:00",
    "0000-12-31T23:59:59-01:00",
    "294247-01-10T04:00:00-23:59",
    "2023-02-29T10:00:00Z",
    "2024-13-02T10:00:00Z",
    "2024-03-02T24:00:00Z",
    "2024-03-02T10:00:60Z",
    "2024-03-02T10:00:00",
    "2024-03-02T10:00:00z",
    "2024-03-02 10:00:00Z",
    "2024-03-02T10:00Z",
    "2024-03-02T10:00:00.Z",
    "2024-03-02T10:00:00.1234567Z",
    "2024-03-02T10:00:00+0100",
    "2024-03-02T10:00:00+01:60",
    "2024-3-2T10:00:00Z",
    "",
]

NUMBER_STRINGS = [
    *(
        "0",
        "-0.0",
        "+1.5",
        "007",
        "8.125e2",
        "1E-50",
        "3.4028235e38",
        "16777217",
        "0.1",
        "1" + "0" * 25,
    ),
    *(
        "3.5e38",
        "1e999",
        "1" + "0" * 50,
        ".5",
        "5.",
        "1e",
        "0x10",
        "1f",
        "1_0",
        "٣",
        "NaN",
        "Infinity",
        "-Infinity",
    ),
    *('"NaN"', '"1.5"', '""', "true", "null", "[1]", "{}"),
]

JSON_LINES = [
    _VALID_JSON,
    f" \t{_VALID_JSON}\r\n",
    "{}",
    '{"deviceID":" a\\u00e9\\"\\n ","DeviceId":5,"Voltage":"x"}',
    '{"deviceID":"","note":{"voltage":"x","a":1,"a":[1e999,null]}}',
    '{"voltage":1,"voltage":2}',
    '{"voltage":"ERR","voltage":2,"current":3}',
    '{"voltage":{"current":7},"voltage":2,"deviceID":["a"],"deviceID":"b"}',
    '{"voltage":1,"voltage":null}',
    '{"voltage":1,"voltage":"ERR"}',
    '{"volt\\u0061ge":4}',
    '{"hash of the line":"failed","voltage":1}',
    '{"hash of the line":{"voltage":"x"},"voltage":1}',
    '{"voltage":1,"note":"' + "a\\n" * 5000 + '"}',
    '{"deviceID":7}',
    '{"deviceID":true}',
    '{"deviceID":{"a":1,"a":2}}',
    '{"timestamp":1709373600}',
    '{"note":NaN}',
    '{"note":"a\tb"}',
    '{"note":"\\x"}',
    '{"voltage":1,}',
    "{'voltage':1}",
    "{voltage:1}",
    '{"voltage":1 /* volts */}',
    _VALID_JSON[:-1],
    _VALID_JSON + "x",
    _VALID_JSON + "]",
    _VALID_JSON + ",",
    _VALID_JSON + _VALID_JSON,
    f"{_VALID_JSON},{_VALID_JSON}",
    _VALID_JSON + ',{"hash of the line":1}]',
    "\ufeff" + _VALID_JSON,
    f"[{_VALID_JSON}]",
    "[]",
    "null",
    "5",
    '""',
    " ",
    "",
    None,
    *(f'{{"timestamp":"{text}"}}' for text in TIMESTAMP_STRINGS),
    *(f'{{"deviceID":"PV00000002","irradiance":{text}}}' for text in NUMBER_STRINGS),
]

CSV_LINES = [
    "PV00000001,2024-03-02T10:00:00Z,30.5,8.25,41,1000",
    " PV00000001\t, 2024-03-02T10:00:00Z , 1 ,2,3,4\r\n",
    '"PV1",,1,2,3,4',
    "\u00a0PV1\x0b,,1,2,3,4",
    ",,,,,",
    "x" * 200 + ",,1,2,3,4",
    "PV1,,1,2,3",
    "PV1,,1,2,3,4,",
    'PV1,,"1,5",2,3,4',
    "device,time,volt,amp,temp,irr",
    "PV1;;1;2;3;4",
    "",
    None,
    *(f"PV1,{text},1,2,3,4" for text in TIMESTAMP_STRINGS),
    *(f"PV1,,{text},2,3,4" for text in NUMBER_STRINGS),
]

_VALID_PAYLOAD = wire.encode(
    ("PV00000001", datetime(2024, 2, 29, 9), 30.5, 8.25, 41.0, 1000.0)
)

PAYLOADS = [
    None,
    *(
        _VALID_PAYLOAD[:length]
        for length in (0, 1, 2, 11, 12, 13, 20, 21, 22, len(_VALID_PAYLOAD) - 1)
    ),
    _VALID_PAYLOAD + b"spare",
    b"\0" * 5,
    b"\0" * 6,
    b"\4" + _VALID_PAYLOAD[1:],
    b"\2\1" + b"\0" * 5,
    b"\2" + wire.encode_varint(2**62) + b"\0" * 5,
    b"\2\4\xc3\x28" + _VALID_PAYLOAD[12:],
    b"\2\6\xed\xa0\x80" + _VALID_PAYLOAD[12:],
    b"\2\x82\x00a" + _VALID_PAYLOAD[12:],
    b"\0\2" + b"\xff" * 11 + b"\0" * 5,
    b"\0\2" + b"\x80" * 9 + b"\2" + b"\0" * 4,
    b"\0\2" + wire.encode_varint(253_402_300_800_000_000) + b"\0" * 4,
    b"\0\2" + wire.encode_varint(-62_135_596_800_000_001) + b"\0" * 4,
    _VALID_JSON.encode(),
]


def make_panel_readings(
    device_id: str, start: datetime, length: int, seed: int, step: float = 20
) -> list[tuple]:
    """Generate realistic panel readings whose baseline and ripple depend on the seed."""
    rng = np.random.default_rng(seed)
    ripple = np.sin(np.arange(length) / rng.uniform(0.5, 6)) * rng.choice([0, 1, 6])
    irradiance = rng.choice([420, 480]) + rng.normal(0, 20, length)
    voltage = rng.choice([30, 30, 18]) + ripple + rng.normal(0, 0.2, length)
    values = np.array(
        [
            voltage,
            irradiance / 120 + ripple * rng.choice([0, 0.3]),
            15 + irradiance / 30,
            irradiance,
        ],
        np.float32,
    )
    return [
        (device_id, start + timedelta(seconds=step * i), *row)
        for i, row in enumerate(values.T.tolist())
    ]


def _make_readings(first_day: datetime, days: int) -> list[tuple]:
    midday = first_day + timedelta(hours=11, minutes=50)
    rows = []
    for seed, (device_number, day) in enumerate(product(range(1, 7), range(days))):
        if (device_number, day) != (2, 1):
            rows += make_panel_readings(
                f"PV{device_number:08}",
                midday + timedelta(days=day),
                40 + seed,
                seed // (1 + device_number % 2),
            )
    for seed, (device_id, length) in enumerate(
        zip(EDGE_CASE_IDS, (1, 2, 33, 34, 35, 63, 64, 65, 5))
    ):
        rows += make_panel_readings(
            device_id, midday + timedelta(days=1), length, 100 + seed
        )
    for seed in range(4):
        rows += make_panel_readings(
            FACTORY_DEFAULT_ID, midday + timedelta(days=1), 150, 200 + seed
        )
    rows += rows[-1:] * 50
    rows += make_panel_readings(
        "midnight", first_day + timedelta(days=1, seconds=-100), 10, 300
    )
    for start in (
        datetime(2000, 1, 1),
        datetime(1969, 12, 31, 23, 58, 30),
        datetime(1500, 3, 1),
        datetime(9998, 1, 1),
    ):
        rows += make_panel_readings("reset", start, 4, 301, step=45.5)
    time_offsets = np.cumsum([0, 39.999999, 40, 320, 340, 0.000001, 0])
    rows += [
        ("gaps", midday + timedelta(seconds=offset), 30.0 + i, 4.0, 30.0, 450.0)
        for i, offset in enumerate(time_offsets)
    ]
    for device_id, length, values in [
        ("stuck", 30, (30.0, 0.0, 25.0, 50.0)),
        ("dead", 29, (None, 1.0, NAN, 2.0)),
    ]:
        rows += [
            (device_id, midday + timedelta(seconds=20 * i), *values)
            for i in range(length)
        ]
    spike_readings = make_panel_readings("spike", midday, 120, 302)
    rows += [
        (*row[:2], 500.0, *row[3:]) if i == 60 else row
        for i, row in enumerate(spike_readings)
    ]
    for column_index, value in product(range(6), (None, NAN, INF, -INF, 0.0, -0.0)):
        if value is None or column_index >= 2:
            rows.append((*rows[0][:column_index], value, *rows[0][column_index + 1 :]))
    boundary_values = [
        (1500.0, 25.0, 1999.9),
        (0.0, -50.0, 2000.0),
        (0.0, -50.0, 50.0),
        (1.0, -0.5, 99.9),
        (1.0, 150.0, 49.9),
    ]
    rows += [
        ("edges", midday, voltage, -1.0, temperature, irradiance)
        for voltage, temperature, irradiance in boundary_values
    ]
    return [rows[index] for index in np.random.default_rng(0).permutation(len(rows))]


def _make_messages() -> list[tuple]:
    rng = np.random.default_rng(1)
    first_day = datetime(2024, 2, 28)
    messages = []
    for reading in _make_readings(first_day, 3):
        device_id, ts = reading[:2]
        event_time = ts if ts and ts.year == 2024 else first_day + timedelta(hours=9)
        delay = rng.choice(
            [0, 1.25, 600, 600.000001, 4000, 50_000, -3600], p=[0.3, 0.64, *[0.012] * 5]
        )
        topic = (
            TOPICS[EDGE_CASE_IDS.index(device_id) % len(TOPICS)]
            if device_id in EDGE_CASE_IDS
            else TOPIC
        )
        if device_id in ("PV00000001", "PV00000006") and rng.random() < 0.4:
            topic = TOPICS[1]
        key = None if device_id is None else device_id.encode()
        messages.append(
            (key, wire.encode(reading), topic, event_time + timedelta(seconds=delay))
        )
    morning = datetime(2024, 2, 29, 9, 5)
    messages += [
        (key, value, TOPIC, morning)
        for key, value in product((b"PV00000003", None, b"\xff\xfe"), PAYLOADS)
    ]
    for arrival_time in (
        "02-29T00:00",
        "02-29T10:09:59.999999",
        "02-29T10:10",
        "02-29T23:59:59.999999",
        "03-01T00:00",
    ):
        messages.append(
            (
                b"edge",
                _VALID_PAYLOAD,
                TOPIC,
                datetime.fromisoformat(f"2024-{arrival_time}"),
            )
        )
    for minutes in (0, 15, 30.001, 40):
        messages.append(
            (b"quiet", None, "only.tombstones", morning + timedelta(minutes=minutes))
        )
    messages.append((None, None, TOPIC, datetime(2024, 3, 2, 12)))
    return [
        (key, value, topic, i % 3, 2 * i, arrival_time, 1)
        for i, (key, value, topic, arrival_time) in enumerate(messages)
    ]


def _make_labels() -> list[tuple]:
    rows = [
        (
            f"PV{device_number:08}",
            date(2024, 2, 23 + day),
            min((device_number + day) % 8, 5),
            "test" if device_number > 4 else "train",
            None,
        )
        for device_number, day in product(range(1, 7), range(5))
    ]
    edge_case_labels = [
        (5, "train"),
        (None, "train"),
        (6, "test"),
        (-1, "train"),
        (1, "Train"),
        (2, None),
        (3, "test"),
    ]
    rows += [
        (device_id, date(2024, 2, 24), *label_and_split, "remark")
        for device_id, label_and_split in zip(EDGE_CASE_IDS, edge_case_labels)
    ]
    return rows + rows[::4]


def _make_metrics() -> list[tuple]:
    rng = np.random.default_rng(2)
    worker_types = ("Spark_Driver", "Spark_Executor")
    capacity_types = ("PreInitCapacity", "OnDemandCapacity")
    job_states = (
        "Submitted",
        "Pending",
        "Scheduled",
        "Running",
        "Success",
        "Failed",
        "Cancelling",
        "Cancelled",
    )
    series = [
        *product(
            (
                "CPUAllocated",
                "MemoryAllocated",
                "StorageAllocated",
                "RunningWorkerCount",
            ),
            worker_types,
            capacity_types,
        ),
        *((f"{state}Jobs", None, None) for state in job_states),
        *[("IdleWorkerCount", None, None)] * 8,
        ("IdleWorkerCount", None, capacity_types[0]),
        ("RunningWorkerCount", None, capacity_types[0]),
        ("RunningWorkerCount", worker_types[0], "Spot"),
        ("cpuallocated", worker_types[0], capacity_types[0]),
        ("FailedJobs", worker_types[1], None),
        (None, None, None),
    ]
    values = [0.0, 0.0, 1.0, 2.0, 2.5, 8.0, -1.0, None, NAN, INF]
    applications = ["app", "app", "app", "APP", "", None]
    start = datetime(2024, 2, 28, 23, 45)
    rows = [
        (
            start + timedelta(seconds=int(rng.integers(1800))),
            applications[rng.integers(len(applications))],
            *series[rng.integers(len(series))],
            values[rng.integers(len(values))],
        )
        for _ in range(1500)
    ]
    return [*rows, *rows[:40], (start, "jobs only", "FailedJobs", None, None, 1.0)]


def _make_requests() -> list[tuple]:
    device_ids = [
        *(f"PV{device_number:08}" for device_number in range(4)),
        *EDGE_CASE_IDS,
        "reset",
        "unknown",
        None,
    ]
    times = [
        "02-23T09:00",
        "02-24T12:59:59.999999",
        "02-24T13:00",
        "02-25T13:00:01.500",
        "02-26T08:00",
        "03-20T00:00",
    ]
    rows = [
        (i, datetime.fromisoformat(f"2024-{time}"), device_id)
        for i, (time, device_id) in enumerate(product(times, device_ids))
    ]
    return rows + rows[::7]


def _make_triggers() -> list[tuple]:
    times = [
        "03-01T13:00",
        "03-01T13:00",
        "03-01T00:00",
        "02-29T23:59:59.999",
        "02-20T13:00",
    ]
    runs = product([*TOPICS, "only.tombstones", "unknown"], times)
    return [
        (-i, topic, datetime.fromisoformat(f"2024-{time}"))
        for i, (topic, time) in enumerate(runs)
    ]


def _make_plant_records() -> list[tuple]:
    records = [
        *product(["json"], JSON_LINES),
        *product(["csv"], CSV_LINES),
        *product([None, "JSON", "frame"], [_VALID_JSON]),
    ]
    polled_at = datetime(2024, 3, 2, 10)
    return [
        (i, TOPICS[i % len(TOPICS)], polled_at, *record)
        for i, record in enumerate(records + records[:3])
    ]


def write_edge_case_tables(output_dir: Path, model_path: str) -> None:
    tables = {
        "panel_readings": _make_readings(datetime(2024, 2, 23), 5),
        "topic_messages": _make_messages(),
        "plant_records": _make_plant_records(),
        "fault_labels": _make_labels(),
        "cluster_metrics": _make_metrics(),
        "lookup_requests": _make_requests(),
        "run_triggers": _make_triggers(),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
    shutil.copyfile(model_path, output_dir / "model_weights.parquet")
