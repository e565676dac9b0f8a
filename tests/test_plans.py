"""Check that physical plans avoid unnecessary shuffles."""

import re
from dataclasses import replace

import numpy as np
import pytest

from millwatch.operators.charts import (
    ALL_CHART_COLUMNS,
    chart_points,
    init_charts,
    sweep_settings,
)
from millwatch.operators.joins import MAX_BROADCAST_ROWS
from millwatch.operators.limits import with_limits
from millwatch.operators.series import Series, SeriesSpec
from millwatch.operators.tracks import Tracks
from millwatch.plans import charts, ingest
from millwatch.session import create_small_df


def list_physical_operators(df) -> list[str]:
    """List the physical operators from the root of the plan down to the scans."""
    return re.findall(
        r"^[ :+-]*(\w.*)",
        df._jdf.queryExecution().executedPlan().toString(),
        re.MULTILINE,
    )


def test_csv_preview_limits_lines_per_file_before_shuffle(spark, odd_dir):
    plan = list_physical_operators(ingest.csv_preview(spark, odd_dir))
    (limit_index,) = (
        i
        for i, line in enumerate(plan)
        if line.startswith("WindowGroupLimit") and line.endswith("Partial")
    )
    scan_index = next(
        i for i in range(limit_index, len(plan)) if plan[i].startswith("FileScan")
    )
    assert not any(line.startswith("Exchange") for line in plan[limit_index:scan_index])


def test_short_series_are_charted_with_one_shuffle(spark, odd_dir):
    assert (
        sum(
            line.startswith("Exchange")
            for line in list_physical_operators(charts.cusum_chart(spark, odd_dir))
        )
        == 1
    )


@pytest.fixture(scope="module")
def few_blocks(tiny_blocks) -> Tracks:
    """Two tracks of several blocks each, one of them with a null key."""
    values = np.random.default_rng(0).normal(0, 1, 600).round(2).tolist()
    rows = [
        ("a" if index % 2 else None, index, value + index // 400)
        for index, value in enumerate(values)
    ]
    df = create_small_df(tiny_blocks, rows, "name string, id bigint, x double")
    return Tracks.of(Series.of(df, SeriesSpec(("name",), ("id",))), ["x"], ["id"])


@pytest.fixture(scope="module")
def many_blocks(few_blocks) -> Tracks:
    """The same tracks, with the block count set above the broadcast limit to disable broadcast joins."""
    return replace(few_blocks, n_blocks=MAX_BROADCAST_ROWS + 1)


def test_joins_above_broadcast_limit_do_not_shuffle_checkpointed_blocks(
    few_blocks, many_blocks
):
    broadcast_df, sort_merge_df = (
        chart_points(init_charts(with_limits(tracks)), ALL_CHART_COLUMNS)
        for tracks in (few_blocks, many_blocks)
    )
    plan = list_physical_operators(sort_merge_df)
    scan_index = next(
        i
        for i, line in enumerate(plan)
        if line.startswith("Scan ExistingRDD") and "value#" in line
    )
    assert sum(line.startswith("SortMergeJoin") for line in plan[:scan_index]) == 3
    assert not any(
        "Exchange" in line or line.startswith("Sort ") for line in plan[:scan_index]
    )
    assert sort_merge_df.orderBy("id").collect() == broadcast_df.orderBy("id").collect()
    assert sort_merge_df.count() == 600


def test_checkpointed_blocks_are_repartitioned_when_keys_change(
    few_blocks, many_blocks
):
    grid = {"cusum": ([0.5, 1.0], [4.0]), "ewma": ([0.2], [2.0, 3.0])}
    broadcast_rows, sort_merge_rows = (
        sweep_settings(with_limits(tracks), grid).collect()
        for tracks in (few_blocks, many_blocks)
    )
    assert len(sort_merge_rows) == 8 and set(sort_merge_rows) == set(broadcast_rows)
