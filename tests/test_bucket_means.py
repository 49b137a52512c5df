import re
from datetime import datetime

import pytest

from sensorlens.operators import series
from sensorlens.schemas import READINGS_SCHEMA
from tests.support.awkward import make_panel_readings
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe

START = datetime(2024, 2, 23, 23)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        row
        for seed, device_id in enumerate("aaabc")
        for row in make_panel_readings(device_id, START, 200, seed, step=50)
    ]
    return create_dataframe(spark, rows, READINGS_SCHEMA)


@pytest.mark.parametrize("operator", [series.regular_grid, series.downsample])
def test_buckets_are_aggregated_after_single_shuffle_into_bounded_partitions(
    readings, operator, monkeypatch, capsys
):
    monkeypatch.setattr(series, "BUCKETED_ROWS_PER_TASK", 2)
    operator(readings).explain()
    post_shuffle, pre_shuffle = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", pre_shuffle)[1]) >= 500


@pytest.mark.parametrize("operator", [series.regular_grid, series.downsample])
def test_skew_handling_preserves_bucket_means(readings, operator):
    assert_same_rows(operator(readings, max_rows=300), operator(readings))
