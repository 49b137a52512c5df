"""Tests for the tensors checkpointed by jobs that make multiple passes over the scalograms."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sensorlens.operators.scalograms import (
    compute_scalogram_grids,
    flatten_sensor_grids,
)
from sensorlens.operators.segments import segment_series
from sensorlens.schemas import GRID_SHAPE, READINGS_SCHEMA
from sensorlens.workspace import get_checkpoint_dir
from tests.support.awkward import make_panel_readings
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe

START = datetime(2024, 2, 23, 6)
GRID_BYTES = 8 * 16_384


def test_stored_grid_size_is_comparable_to_input_readings(spark):
    rows = [
        row for i in range(40) for row in make_panel_readings(f"P{i}", START, 150, i)
    ]
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    stored = compute_scalogram_grids(
        create_dataframe(spark, rows, READINGS_SCHEMA), ["device_id"]
    ).stored(GRID_SHAPE)
    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        < 40 * GRID_BYTES / 20
    )
    assert stored.rows.count() == 40


@pytest.mark.parametrize("divisor", [1, 3], ids=["floats", "doubles"])
def test_storage_is_lossless_for_short_long_and_split_series(spark, divisor):
    rows = [
        row
        for length in (1, 150, 5_600, 6_100)
        for row in make_panel_readings(str(length), START, length, length, step=1)
    ]
    readings_df = create_dataframe(spark, rows, READINGS_SCHEMA).withColumn(
        "voltage", F.col("voltage") / divisor
    )
    grids = compute_scalogram_grids(readings_df, ["device_id"], max_samples=6_000).then(
        lambda tensors: tensors + 1
    )
    assert_same_rows(
        flatten_sensor_grids(grids.stored(GRID_SHAPE).stored(GRID_SHAPE)),
        flatten_sensor_grids(grids),
        0,
    )


def test_stored_series_compresses_evenly_spaced_timestamps(spark):
    readings_df = create_dataframe(
        spark, make_panel_readings("P", START, 2_000, 0), READINGS_SCHEMA
    )
    [row] = (
        compute_scalogram_grids(readings_df, ["device_id"])
        .stored(GRID_SHAPE)
        .rows.collect()
    )
    assert len(row.tensor) < 2_000 * 4 * 4


def test_stored_series_preserves_timestamps(spark):
    readings_df = create_dataframe(
        spark, make_panel_readings("P", START, 5, 0, step=0.123457), READINGS_SCHEMA
    )
    timestamps = segment_series(readings_df, ["device_id"]).sum(
        lambda segment: segment.micros.repeat(20), (100,)
    )
    assert_same_rows(
        timestamps.stored((100,)).to_frame("times array<double>"),
        timestamps.to_frame("times array<double>"),
        0,
    )
