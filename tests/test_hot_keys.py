"""Tests that skew-handling plans, triggered on small data by low thresholds, match the default plans' results."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.kernels.wavelets import GAUSSIAN_DERIVATIVE
from sensorlens.operators import scalograms, series
from sensorlens.operators.examples import build_labelled_grids, get_valid_labels
from sensorlens.operators.ranks import exact_percentiles
from sensorlens.operators.scaling import with_cell_mean, scale_by_group
from sensorlens.operators.segments import SAMPLE_ORDER, segment_series
from sensorlens.operators.skew import (
    range_partition_groups,
    join_lookup,
    with_row_numbers,
    profile_skew,
)
from sensorlens.operators.tensors import FAN_IN, FETCH_BYTES, TensorRows, add
from sensorlens.schemas import DEVICE_DAY, GRID_SHAPE, LABELS_SCHEMA, READINGS_SCHEMA
from sensorlens.workspace import materialize
from tests.support import plain
from tests.support.awkward import NAN, make_panel_readings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_dataframe

START = datetime(2024, 2, 23, 6)
SHARED_ID_ROWS = [
    row for seed in range(3) for row in make_panel_readings("shared", START, 500, seed)
]
ROWS = [
    *(
        row if i % 301 else (*row[:2], 900.0, *row[3:])
        for i, row in enumerate(SHARED_ID_ROWS)
    ),
    *make_panel_readings("stuck clock", START, 600, 4, step=0),
    *make_panel_readings("copies", START, 1, 5) * 800,
    *make_panel_readings("exactly two segments", START, 400, 6),
    *(
        row
        for day in range(3)
        for row in make_panel_readings("small", START + timedelta(days=day), 50, day)
    ),
]


@pytest.fixture(scope="module")
def readings(spark):
    return materialize(
        series.get_usable_daily_readings(
            create_dataframe(spark, ROWS, READINGS_SCHEMA)
        ).repartition(8)
    )


def grids_as_table(*args, **kwargs):
    return scalograms.flatten_sensor_grids(
        scalograms.compute_scalogram_grids(*args, **kwargs)
    )


def coefficient_summary(readings, keys, **kwargs):
    blocks = scalograms.compute_coefficient_blocks(
        readings, keys, GAUSSIAN_DERIVATIVE, (1, 16, 128), **kwargs
    )
    return scalograms.summarize_coefficients(blocks, keys)


@pytest.mark.parametrize(
    "operator",
    [
        series.assemble_series,
        grids_as_table,
        partial(grids_as_table, nearest=True),
        coefficient_summary,
        scalograms.energy_by_scale,
        scalograms.strongest_scale,
        scalograms.find_bursts,
        scalograms.burst_energy,
    ],
)
def test_segmented_series_match_unsegmented_results(readings, operator):
    expected = collect_rows(operator(readings, DEVICE_DAY))
    assert expected
    assert_same_rows(operator(readings, DEVICE_DAY, max_samples=200), expected)


def test_segmented_series_coefficients_have_correct_sample_indices(readings):
    blocks = scalograms.compute_coefficient_blocks(
        readings, DEVICE_DAY, scales=(3, 64), element="double", max_samples=200
    )
    exploded_df = blocks.filter("device_id = 'shared' AND sensor = 'amperage'").select(
        "scale", "first_sample", F.posexplode("coefficients")
    )
    values = plain.group_series_by_key((row[0], row) for row in ROWS)["shared"]
    coefficients = plain.transform(values, scales=(3, 64))[1]
    expected = [
        (scale, *pair)
        for scale, row in zip((3, 64), coefficients)
        for pair in enumerate(row)
    ]
    assert_same_rows(
        exploded_df.selectExpr("scale", "first_sample + pos", "col"), expected
    )


def test_segmented_series_results_are_unchanged_after_executor_loss(spark, readings):
    energies_df = scalograms.burst_energy(readings, DEVICE_DAY, max_samples=200)
    expected = collect_rows(energies_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert_same_rows(energies_df, expected)


def test_segment_size_is_bounded(readings):
    segments_df = segment_series(readings, DEVICE_DAY, overlap=17, max_samples=100).rows
    assert collect_rows(
        segments_df.selectExpr("max(size(samples))", "sum(stop - start)")
    ) == [(134, len(ROWS))]


def test_segments_of_one_series_are_balanced_across_partitions(spark, readings):
    segments_df = segment_series(
        readings.filter("device_id = 'copies'"), DEVICE_DAY, max_samples=10
    ).cut
    partition_sizes = [
        size
        for _, size in collect_rows(
            segments_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    ]
    assert max(partition_sizes) == math.ceil(80 / spark.sparkContext.defaultParallelism)


def test_skew_profile_flags_large_groups(readings):
    profile = profile_skew(readings, DEVICE_DAY, 400)
    assert (
        profile.small_groups,
        profile.small_rows,
        profile.large_rows,
        profile.largest,
    ) == (4, 550, 2900, 1500)
    hot_keys_df = readings.filter(profile.is_large).select("device_id").distinct()
    assert_same_rows(hot_keys_df, [("shared",), ("stuck clock",), ("copies",)])
    assert profile_skew(readings, DEVICE_DAY, 1500).is_large is None


def test_duplicate_rows_span_partitions_and_get_unique_row_numbers(readings):
    duplicates_df = readings.filter("device_id = 'copies'")
    sizes_df = (
        range_partition_groups(duplicates_df, DEVICE_DAY, SAMPLE_ORDER, 4)
        .groupBy("part")
        .count()
    )
    assert max(size for _, size in collect_rows(sizes_df)) <= 400
    numbered_df = with_row_numbers(duplicates_df, DEVICE_DAY, SAMPLE_ORDER, 4).select(
        "position", "group_size"
    )
    assert_same_rows(numbered_df, [(position, 800) for position in range(800)])


@pytest.mark.parametrize("share_of_nulls", [0.1, 0.95, 1.0])
def test_running_history_continues_across_partitions(spark, share_of_nulls):
    rng = np.random.default_rng(3)
    values = [
        None if rng.random() < share_of_nulls else rng.choice([row[2], row[2], NAN])
        for row in ROWS
    ]
    df = create_dataframe(
        spark,
        [(*row[:2], value, *row[3:]) for row, value in zip(ROWS, values)],
        READINGS_SCHEMA,
    ).repartition(8)
    assert_same_rows(
        series.compute_running_history(df, max_rows=100),
        series.compute_running_history(df),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("max_rows", [100, 10_000])
def test_lookup_above_broadcast_threshold_uses_shuffle_join(spark, how, max_rows):
    facts_df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "id * 10 AS value")
    joined_df = join_lookup(
        facts_df, lookup_df, ["key"], how, broadcast_bytes=0, max_rows=max_rows
    )
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_labels_above_broadcast_threshold_are_joined_to_series(spark, readings):
    rows = [
        (device_id, START.date(), 2, "train", None)
        for device_id in ("shared", "small", "absent")
    ]
    labels_df = create_dataframe(spark, rows, LABELS_SCHEMA)
    expected = collect_rows(
        with_cell_mean(build_labelled_grids(readings, labels_df), "mean")
    )
    assert len(expected) == 2
    assert_same_rows(
        with_cell_mean(
            build_labelled_grids(readings, labels_df, broadcast_bytes=0), "mean"
        ),
        expected,
    )
    segmented_grids = scalograms.compute_scalogram_grids(
        readings, DEVICE_DAY, max_samples=200, wanted=get_valid_labels(labels_df)
    )
    assert_same_rows(with_cell_mean(segmented_grids, "mean"), expected)


def test_scaling_falls_back_from_broadcast_to_join_above_max_groups(readings):
    grids = scalograms.compute_scalogram_grids(readings, DEVICE_DAY).stored(GRID_SHAPE)
    joined = scale_by_group(grids, ["reading_day"], max_groups=2)
    assert_same_rows(
        with_cell_mean(joined, "mean"),
        with_cell_mean(scale_by_group(grids, ["reading_day"]), "mean"),
    )


def test_tree_reduce_merges_partial_aggregates_across_partitions_and_groups(spark):
    df = spark.range(9000, numPartitions=2 * FAN_IN + 1).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "array(double(id), 1d) AS pair"
    )
    tensors = TensorRows.from_columns(df, ["pair"], [2])
    sums = tensors.reduce(
        ["key"],
        lambda x: x.sum(axis=0),
        add,
        lambda total: total[:, None],
        "sum double, n double",
    )
    assert_same_rows(
        sums, df.groupBy("key").agg(F.sum(F.col("pair")[0]), F.sum(F.col("pair")[1]))
    )
    assert tensors.then(lambda x: x.sum(axis=0)).total().tolist() == [
        9000 * 8999 / 2,
        9000,
    ]


@pytest.mark.parametrize("n_bytes", [0, FETCH_BYTES])
def test_long_arrays_are_summed_in_chunks(spark, n_bytes):
    df = spark.range(100, numPartitions=FAN_IN + 1).selectExpr(
        "array(double(id)) AS value"
    )
    ramp = np.arange(150_000.0)
    arrays = TensorRows.from_columns(df, ["value"], [1]).then(
        lambda x: {"long": x.sum() * ramp, "short": x.sum(0)}
    )
    sums = arrays.sum_arrays(n_bytes)
    assert np.array_equal(sums["long"], 4950 * ramp) and sums["short"].tolist() == [
        4950
    ]


def test_exact_percentiles_over_full_value_range(spark):
    rng = np.random.default_rng(5)
    groups = defaultdict(list, one=[-7], equal=[2**20] * 50)
    for bits in (3, 21, 41, 62):
        groups[f"{bits} bits"] = rng.integers(-(2**bits), 2**bits, 201).tolist()
        groups["mixed"] += groups[f"{bits} bits"]
    df = create_dataframe(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name string, v long",
    )
    expected = [
        (name, percentile, sorted(values)[-(-percentile * len(values) // 100) - 1])
        for name, values in groups.items()
        for percentile in (1, 50, 99, 100)
    ]
    assert_same_rows(exact_percentiles(df, ["name"], "v", (1, 50, 99, 100)), expected)
