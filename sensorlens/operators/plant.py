"""Parse raw text records polled from the plant into typed readings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.columns import all_of, evaluate_once
from sensorlens.functions.plant_text import (
    csv_fields,
    json_fields,
    parse_iso_time,
    split_csv,
    split_json,
)
from sensorlens.functions.readings import is_finite
from sensorlens.schemas import READING_COLUMNS, SENSORS

FORMAT_PARSERS = {"json": (split_json, json_fields), "csv": (split_csv, csv_fields)}


def parse_format(records: DataFrame, record_format: str) -> DataFrame:
    """Parse the records of one format, adding ``status`` and the six reading columns (null if malformed)."""
    return parse_records(
        records.filter(F.col("record_format") == record_format), [record_format]
    )


def parse_records(
    records: DataFrame, formats: Collection[str] = tuple(FORMAT_PARSERS)
) -> DataFrame:
    """Parse each record according to its format in a single pass. ``status`` is ok, malformed or unknown_format."""
    input_columns = records.columns
    record_format = F.col("record_format")
    split_exprs, struct_exprs = [], []
    for name in formats:
        split, extract_fields = FORMAT_PARSERS[name]
        fields = [
            field.alias(field_name)
            for field_name, field in extract_fields(F.col("pieces")).items()
        ]
        split_exprs.append(F.when(record_format == name, split(F.col("record_text"))))
        struct_exprs.append(F.when(record_format == name, F.struct(*fields)))
    tokenized = records.select(
        *input_columns, evaluate_once(pieces=F.coalesce(*split_exprs))
    )
    extracted = tokenized.select(
        *input_columns, F.inline(F.array(F.coalesce(*struct_exprs)))
    ).withColumnRenamed("ts", "ts_text")
    parsed = extracted.select("*", evaluate_once(ts=parse_iso_time(F.col("ts_text"))))
    is_valid = (
        F.col("well_formed")
        & (F.isnull("ts_text") | F.isnotnull("ts"))
        & all_of(F.isnull(sensor) | is_finite(sensor) for sensor in SENSORS)
    )
    status = (
        F.when(is_valid, "ok")
        .when(record_format.isin(*formats), "malformed")
        .otherwise("unknown_format")
    )
    return parsed.select(
        *input_columns,
        status.alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in READING_COLUMNS),
    )
