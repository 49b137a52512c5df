"""Tests for reruns, missing input and mid-run failures in the daily jobs."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from sensorlens import cli
from sensorlens.queries.messages_sql import RUN_BATCH_PLAN
from sensorlens.schemas import SILVER_SCHEMA, TRIGGERS_SCHEMA
from sensorlens.sources.batches import Batch
from sensorlens.sources.messages import ParquetLog
from tests.support import wire
from tests.support.awkward import make_panel_readings
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_table

DAYS = [Batch("plant", date(2024, 2, day)) for day in (27, 28, 29)]
RUN_DATE = date(2024, 3, 1)


def write_message_log(log_dir, device_ids="ab", extra_messages=()):
    readings = [
        row
        for batch in DAYS
        for device_id in device_ids
        for row in make_panel_readings(
            device_id, batch.start.replace(tzinfo=None), 20, ord(device_id)
        )
    ]
    messages = [(row[0].encode(), wire.encode(row), row[1]) for row in readings] + list(
        extra_messages
    )
    log_dir.mkdir()
    rows = [
        (key, value, "plant", 0, offset, broker_ts, 1)
        for offset, (key, value, broker_ts) in enumerate(messages)
    ]
    return ParquetLog(write_table(log_dir, "topic_messages", rows))


def get_file_mtimes(path, batch):
    return {
        file: file.stat().st_mtime_ns for file in Path(path, batch.folder).iterdir()
    }


@pytest.fixture
def log(tmp_path):
    return write_message_log(tmp_path / "log")


def test_lookup_raises_when_gold_path_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.main(["lookup", "--gold", str(tmp_path / "nowhere"), "a"])


def test_cli_runs_catalog_query_by_name(spark, awkward_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "run_batch_plan" in [
        json.loads(line)["name"] for line in capsys.readouterr().out.splitlines()
    ]
    cli.main(
        [
            "query",
            "run_batch_plan",
            "--tables",
            awkward_dir,
            "--output",
            str(tmp_path / "plan"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "plan")), RUN_BATCH_PLAN, awkward_dir
    )
