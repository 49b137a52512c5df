"""Row-at-a-time Python reference codec and line parsers, used to verify the columnar implementations."""

from __future__ import annotations

import io
import json
import re
import struct
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
NULL_READING = (None,) * 6


def encode_varint(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while remaining > 127:
        encoded.append(128 + remaining % 128)
        remaining //= 128
    return bytes([*encoded, remaining])


def encode(reading: tuple) -> bytes:
    device_id, ts, *sensors = reading
    fields = [
        (
            None
            if device_id is None
            else encode_varint(len(device_id.encode())) + device_id.encode()
        ),
        None if ts is None else encode_varint((ts - EPOCH) // MICROSECOND),
        *(None if value is None else struct.pack("<f", value) for value in sensors),
    ]
    return b"".join(b"\0" if field is None else b"\2" + field for field in fields)


def decode(payload: bytes) -> tuple | None:
    """Decode a payload into a reading, or return None if it is malformed."""
    stream = io.BytesIO(payload)

    def read_bytes(count: int) -> bytes:
        if not 0 <= count <= len(payload) - stream.tell():
            raise ValueError("cut short")
        return stream.read(count)

    def read_varint() -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            byte = read_bytes(1)[0]
            zigzag += (byte % 128) << shift
            if byte < 128:
                return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
        raise ValueError("endless number")

    def read_nullable(read_value):
        return {0: lambda: None, 2: read_value}[read_bytes(1)[0]]()

    try:
        return (
            read_nullable(lambda: read_bytes(read_varint()).decode()),
            read_nullable(lambda: EPOCH + read_varint() * MICROSECOND),
            *[
                read_nullable(lambda: struct.unpack("<f", read_bytes(4))[0])
                for _ in range(4)
            ],
        )
    except (ValueError, KeyError, OverflowError):
        return None


def _parse_timestamp(text: str) -> datetime:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)",
        text,
        re.ASCII,
    ):
        raise ValueError(text)
    timestamp_format = (
        "%Y-%m-%dT%H:%M:%S.%f%z" if "." in text else "%Y-%m-%dT%H:%M:%S%z"
    )
    return (
        datetime.strptime(text, timestamp_format)
        .astimezone(timezone.utc)
        .replace(tzinfo=None)
    )


def _cast_reading(device_id, ts, *sensors) -> tuple:
    for value, expected_type in zip(
        (device_id, ts, *sensors), (str, str, float, float, float, float), strict=True
    ):
        if value is not None and (
            not isinstance(value, expected_type)
            or value in (float("inf"), float("-inf"))
        ):
            raise ValueError(value)
    floats = [
        None if value is None else struct.unpack("<f", struct.pack("<f", value))[0]
        for value in sensors
    ]
    return device_id, None if ts is None else _parse_timestamp(ts), *floats


def _parse_float(text: str) -> float:
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII):
        raise ValueError(text)
    return float(text)


def parse_line(record_format: str, text: str | None) -> tuple | None:
    """Parse a JSON or CSV line into a reading, or return None if it is malformed."""
    try:
        if record_format == "json":
            record = json.loads(text, parse_int=float, parse_constant=_parse_float)
            field_names = (
                "deviceID",
                "timestamp",
                "voltage",
                "current",
                "temperature",
                "irradiance",
            )
            return _cast_reading(*map(record.get, field_names))
        fields = [field.strip(" \t\r\n") or None for field in text.split(",")]
        return _cast_reading(
            *fields[:2], *(field and _parse_float(field) for field in fields[2:])
        )
    except (ValueError, TypeError, AttributeError, OverflowError):
        return None
