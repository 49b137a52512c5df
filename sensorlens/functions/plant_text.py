"""Strict parsing of the control system's CSV and JSON lines, using only built-in expressions.

Spark's readers are permissive: they cast numbers to strings, accept timestamps without a time zone and ignore
trailing text after a JSON value. Such lines are more likely corrupt than loosely formatted, so they are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.functions.columns import all_of
from sensorlens.functions.time import (
    MIN_TIMESTAMP_MICROS,
    MAX_TIMESTAMP_MICROS,
    MICROS_PER_SECOND,
    MINUTE,
)
from sensorlens.schemas import READING_COLUMNS, SENSORS

# Maps each column name to its JSON key.
JSON_FIELDS = {
    "device_id": "deviceID",
    "ts": "timestamp",
    "voltage": "voltage",
    "amperage": "current",
    "temperature": "temperature",
    "irradiance": "irradiance",
}

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})\z"
_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_PLAIN_STRING = r'"([^"\\\x00-\x1f]*+)"'
_PLAIN_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+)"
_CANONICAL_JSON_PATTERN = r"\A\{%s\}\z" % ",".join(
    f'"{key}":{_PLAIN_NUMBER if name in SENSORS else _PLAIN_STRING}'
    for name, key in JSON_FIELDS.items()
)
_JSON_NUMBER_PATTERN = (
    r"(?<![\d\\])-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*+:)"
)
_JSON_STRING_OR_NUMBER_PATTERN = rf'"((?:[^"\\]++|\\.)*+)"|({_JSON_NUMBER_PATTERN})'
_CHECKSUM_FIELD = "hash of the line"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset; null if malformed or outside years 1 to 9999."""
    is_utc = text.endswith("Z")
    local_time = F.substring(text, 1, F.length(text) - F.when(is_utc, 1).otherwise(6))
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    offset = (
        F.when(is_utc, 0)
        .when(F.substring(text, -6, 1) == "-", -minutes)
        .otherwise(minutes)
    )
    micros = F.try_subtract(
        F.unix_micros(F.concat(local_time, F.lit("Z")).try_cast("timestamp")),
        offset * MINUTE * MICROS_PER_SECOND,
    )
    return F.when(
        text.rlike(_ISO_TIME_PATTERN)
        & micros.between(MIN_TIMESTAMP_MICROS, MAX_TIMESTAMP_MICROS),
        F.timestamp_micros(micros),
    )


def split_csv(text: Column) -> Column:
    """Split a CSV line into raw fields for ``csv_fields``. Quotes are treated as literal characters."""
    return F.split(text, ",", len(READING_COLUMNS) + 1)


def csv_fields(pieces: Column) -> dict[str, Column]:
    """Return ``well_formed``, the device ID, the timestamp string and the sensor values. Empty fields are null."""
    fields = {
        name: F.nullif(F.btrim(F.get(pieces, index), F.lit(" \t\r\n")), F.lit(""))
        for index, name in enumerate(READING_COLUMNS)
    }
    sensors_are_numeric = all_of(
        F.coalesce(fields[sensor].rlike(_DECIMAL_PATTERN), F.lit(True))
        for sensor in SENSORS
    )
    return {
        "well_formed": (F.array_size(pieces) == len(READING_COLUMNS))
        & sensors_are_numeric,
        **fields,
        **{sensor: fields[sensor].try_cast("float") for sensor in SENSORS},
    }


def _is_single_json_object(text: Column) -> Column:
    """Check that the line is exactly one JSON object.

    The line is wrapped in an array, followed by a sentinel holding its checksum. If the sentinel parses as the
    second element, the line was exactly one value. The schema omits the line's own fields because the parser
    tolerates errors inside requested fields.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_CHECKSUM_FIELD}":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped, f"array<struct<`{_CHECKSUM_FIELD}` string>>", _STRICT_JSON_OPTIONS
    )
    return text.rlike(r"\A\s*\{") & (F.get(parsed, 1)[_CHECKSUM_FIELD] == checksum)


def split_json(text: Column) -> Column:
    """Extract a line's six raw fields for ``json_fields``; null unless the line is a single valid JSON object.

    Strings are tagged as ``:text`` and numbers as ``digits:``, which preserves each value's type and a number's
    full precision. Nearly all lines have the canonical layout and take a regex fast path that skips the JSON
    parser. The parser limits nesting depth, as the JSON standard allows: a line 1,000 levels deep is rejected.
    """
    fast_path_values = F.nullif(
        F.regexp_replace(text, _CANONICAL_JSON_PATTERN, ":$1\n:$2\n$3:\n$4:\n$5:\n$6:"),
        text,
    )
    tagged_keys = [f":{key}" for key in JSON_FIELDS.values()]
    tagged_json = F.regexp_replace(text, _JSON_STRING_OR_NUMBER_PATTERN, '"$2:$1"')
    parsed = F.from_json(
        tagged_json,
        f"array<struct<{', '.join(f'`{key}` string' for key in tagged_keys)}>>",
    )
    parsed_values = F.flatten(
        F.transform(
            parsed, lambda record: F.array(*(record[key] for key in tagged_keys))
        )
    )
    return F.coalesce(
        F.split(fast_path_values, "\n"),
        F.when(_is_single_json_object(tagged_json), parsed_values),
    )


def json_fields(pieces: Column) -> dict[str, Column]:
    """Return ``well_formed``, the device ID, the timestamp string and the sensor values. Missing fields are null."""
    well_formed, fields = pieces.isNotNull(), {}
    for index, name in enumerate(JSON_FIELDS):
        tagged_value = F.get(pieces, index)
        if name in SENSORS:
            fields[name] = F.substring_index(tagged_value, ":", 1).try_cast("float")
        else:
            fields[name] = F.when(
                tagged_value.startswith(":"), F.substr(tagged_value, F.lit(2))
            )
        well_formed &= tagged_value.isNull() | fields[name].isNotNull()
    return {"well_formed": well_formed, **fields}
