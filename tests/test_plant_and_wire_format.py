from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from sensorlens.operators.messages import decode, encode
from sensorlens.operators.plant import parse_format
from sensorlens.plans.publish import publish_records
from sensorlens.queries import messages
from sensorlens.schemas import (
    MESSAGES_SCHEMA,
    PLANT_RECORDS_SCHEMA,
    READING_COLUMNS,
    READINGS_SCHEMA,
)
from sensorlens.sources.messages import ParquetLog
from sensorlens.sources.tables import table_path
from tests.support import awkward, wire
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.costs import file_rows
from tests.support.tables import create_dataframe, read_rows, write_table

NOON = datetime(2024, 3, 2, 12)
KNOWN_READING = ("PV00000001", datetime(2024, 1, 1, 0, 0, 20), 30.5, 8.25, None, 1000.0)
KNOWN_BYTES = bytes.fromhex(
    "0214505630303030303030310280b49295e2f58606020000f4410200000441000200007a44"
)


def expected_decoded_row(row_id, reading):
    return (
        (row_id, "ok", *reading)
        if reading
        else (row_id, "malformed", *wire.NULL_READING)
    )


def generate_mutations(originals, alphabet, count):
    """Yield synthetic fuzz inputs by randomly deleting, inserting or replacing characters or bytes in the originals."""
    rng = np.random.default_rng(7)
    for _ in range(count):
        mutated = originals[rng.integers(len(originals))]
        for _ in range(rng.integers(1, 3)):
            position = rng.integers(len(mutated) + 1)
            char_index = rng.integers(len(alphabet))
            mutated = (
                mutated[:position]
                + alphabet[char_index : char_index + rng.integers(2)]
                + mutated[position + rng.integers(2) :]
            )
        yield mutated


@pytest.mark.parametrize(
    ("query", "record_format"),
    [(messages.parse_plant_json, "json"), (messages.parse_plant_csv, "csv")],
)
def test_parsed_lines_match_reference_parser(spark, data_dir, query, record_format):
    records = [
        row for row in read_rows(data_dir, "plant_records") if row[3] == record_format
    ]
    assert_same_rows(
        query(spark, data_dir),
        [expected_decoded_row(row[0], wire.parse_line(*row[3:])) for row in records],
        0,
    )


@pytest.mark.parametrize(
    ("record_format", "lines"),
    [("json", awkward.JSON_LINES), ("csv", awkward.CSV_LINES)],
)
def test_corrupted_lines_match_reference_parser(spark, record_format, lines):
    originals = [*filter(None, lines), *lines[:1] * 50]
    mutated_lines = list(
        generate_mutations(originals, '0123456789,.:"{}[]eE+-TZ \t\\', 8000)
    )
    records_df = create_dataframe(
        spark,
        [(i, "t", NOON, record_format, text) for i, text in enumerate(mutated_lines)],
        PLANT_RECORDS_SCHEMA,
    )
    parsed_df = parse_format(records_df, record_format).select(
        "record_text", "status", *READING_COLUMNS
    )
    assert_same_rows(
        parsed_df,
        [
            expected_decoded_row(text, wire.parse_line(record_format, text))
            for text in mutated_lines
        ],
        0,
    )


def test_corrupted_payloads_match_reference_decoder(spark):
    payloads = list(
        generate_mutations(
            [KNOWN_BYTES, *filter(None, awkward.PAYLOADS)],
            b"\0\0\2\2\1\4\x7f\x80\xff\xc3",
            5000,
        )
    )
    messages_df = create_dataframe(
        spark,
        [(None, value, "t", 0, i, NOON, 1) for i, value in enumerate(payloads)],
        MESSAGES_SCHEMA,
    )
    decoded_df = decode(messages_df).select("msg_offset", "status", *READING_COLUMNS)
    assert_same_rows(
        decoded_df,
        [
            expected_decoded_row(i, wire.decode(value))
            for i, value in enumerate(payloads)
        ],
        0,
    )


@pytest.mark.parametrize(("value", "status"), [(None, "tombstone"), (b"", "malformed")])
def test_decodes_batch_with_only_null_or_empty_payloads(spark, value, status):
    messages_df = create_dataframe(
        spark, [(b"a", value, "t", 0, 0, NOON, 1)], MESSAGES_SCHEMA
    )
    assert collect_rows(decode(messages_df).select("device_id", "status")) == [
        ("a", status)
    ]


def test_publish_reports_status_for_every_record(spark, data_dir):
    expected = []
    for record_id, topic, _, record_format, text in read_rows(
        data_dir, "plant_records"
    ):
        if record_format not in ("json", "csv"):
            expected.append((record_id, topic, "unknown_format", None, None))
        elif (reading := wire.parse_line(record_format, text)) is None:
            expected.append((record_id, topic, "malformed", None, None))
        else:
            key = None if reading[0] is None else reading[0].encode().hex()
            expected.append(
                (record_id, topic, "published", key, wire.encode(reading).hex())
            )
    assert_same_rows(messages.publish_readings_job(spark, data_dir), expected)


def test_publish_partitions_by_key_and_preserves_rejected_records(
    spark, awkward_dir, tmp_path
):
    log = ParquetLog(str(tmp_path / "log"))
    publish_records(
        spark, table_path(awkward_dir, "plant_records"), log, str(tmp_path / "rejected")
    )
    records_by_id = {row[0]: row for row in read_rows(awkward_dir, "plant_records")}

    partitions_by_key = defaultdict(set)
    for topic, key, partition in collect_rows(
        log.read(spark).select("topic", "msg_key", "msg_partition").dropna()
    ):
        partitions_by_key[topic, key].add(partition)
    assert {len(partitions) for partitions in partitions_by_key.values()} == {1}

    rejected_rows = collect_rows(spark.read.parquet(str(tmp_path / "rejected")))
    assert all(row[:-1] == records_by_id.pop(row[0]) for row in rejected_rows)
    decoded_df = decode(log.read(spark)).select("msg_offset", *READING_COLUMNS)
    assert_same_rows(
        decoded_df,
        [
            (record_id, *wire.parse_line(*row[3:]))
            for record_id, row in records_by_id.items()
        ],
        0,
    )


def test_json_parser_handles_long_numbers_and_deep_nesting(spark):
    digits = "1" * 1500
    expected_by_line = {
        f'{{"note":{digits},"voltage":2}}': ("ok", 2.0),
        f'{{"voltage": 0.{digits}}}': ("ok", float(np.float32(1 / 9))),
        f'{{"voltage":{digits}}}': ("malformed", None),
        f'{{"note":0{digits}}}': ("malformed", None),
        f"{{{digits}:2}}": ("malformed", None),
        '{"note":"\\1}': ("malformed", None),
        f'{{"note":{"[" * 990}{"]" * 990},"voltage":3}}': ("ok", 3.0),
    }
    records_df = create_dataframe(
        spark,
        [(0, "t", NOON, "json", text) for text in expected_by_line],
        PLANT_RECORDS_SCHEMA,
    )
    parsed_df = parse_format(records_df, "json").select(
        "record_text", "status", "voltage"
    )
    assert_same_rows(
        parsed_df, [(text, *result) for text, result in expected_by_line.items()], 0
    )


def test_publish_scans_input_once_and_rerun_appends_only_new_records(
    spark, awkward_dir, tmp_path
):
    records = read_rows(awkward_dir, "plant_records")
    log = ParquetLog(str(tmp_path / "log"))
    rejected_path = str(tmp_path / "rejected")
    for input_records in (records[::2], records, records):
        with file_rows(spark) as rows_scanned:
            publish_records(
                spark,
                write_table(tmp_path, "plant_records", input_records),
                log,
                rejected_path,
            )
        assert rows_scanned["record_text"] == len(input_records)
        processed_ids_df = (
            log.read(spark)
            .select("msg_offset")
            .union(spark.read.parquet(rejected_path).select("record_id"))
        )
        assert_same_rows(processed_ids_df, [row[:1] for row in input_records])
