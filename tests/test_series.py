"""Check that positions, halos and running aggregates are independent of partitioning and hot keys span tasks."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from millwatch.operators.joins import MAX_BROADCAST_ROWS, null_safe_join, salted_join
from millwatch.operators.pieces import SeriesPartitionPlan
from millwatch.operators.series import (
    FRAME_TO_PREVIOUS_ROW,
    POS,
    FRAME_TO_CURRENT_ROW,
    FRAME_ALL_ROWS,
    Running,
    Series,
    SeriesSpec,
)
from millwatch.session import create_small_df

SPEC = SeriesSpec(("key",), ("time", "id"))


def make_skewed_df(spark):
    """Build a hot series with tied and null times, a long series with a null key, short series, and duplicate rows."""
    rng = np.random.default_rng(0)
    keys = ["hot"] * 900 + [None] * 300 + [f"short {n % 40}" for n in range(200)]
    rows = [
        (
            key,
            None if n % 11 == 0 else min(int(rng.integers(90)), 50),
            n,
            None if n % 3 else int(rng.integers(99)),
        )
        for n, key in enumerate(keys)
    ]
    return create_small_df(
        spark, rows + rows[::7], "key string, time int, id bigint, value bigint"
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", [("key",), ()])
@pytest.mark.parametrize("halo", [1, 100])
def test_positions_lags_and_lengths_match_window_functions(either_way, keys, halo):
    df = make_skewed_df(either_way)
    spec = SeriesSpec(keys, SPEC.order)
    series = Series.of(df, spec, distinct=True, halo=halo)
    actual_df = series.with_columns(
        {"earlier": series.lag("id", halo), "n": series.length()}
    ).rows
    window_exprs = (
        f"row_number() {spec.over()} - 1",
        f"lag(id, {halo}) {spec.over()}",
        f"count(*) {spec.over(FRAME_ALL_ROWS)}",
    )
    assert Counter(actual_df.collect()) == Counter(
        df.distinct().selectExpr("*", *window_exprs).collect()
    )


def test_running_aggregates_match_window_functions(either_way):
    df = make_skewed_df(either_way)
    cases = [
        (function, frame)
        for function in ("sum", "min", "max", "last")
        for frame in (FRAME_TO_CURRENT_ROW, FRAME_TO_PREVIOUS_ROW, FRAME_ALL_ROWS)
    ]
    aggregates = {
        f"a{n}": Running(function, "value", frame)
        for n, (function, frame) in enumerate(cases)
    }
    actual_df = Series.of(df, SPEC, distinct=True).running(**aggregates).rows.drop(POS)
    window_exprs = [
        agg.along("value", SPEC.over(agg.frame)) for agg in aggregates.values()
    ]
    assert Counter(actual_df.collect()) == Counter(
        df.distinct().selectExpr("*", *window_exprs).collect()
    )


def test_map_blocks_passes_bounded_blocks_with_halo(tiny_blocks):
    def describe_block(block, n_halo):
        return pa.table({"positions": [block[POS].to_pylist()], "n_halo": [n_halo]})

    series = Series.of(
        make_skewed_df(tiny_blocks).where("key = 'hot'"), SPEC, distinct=True, halo=55
    )
    blocks = series.map_blocks(
        describe_block, "positions array<bigint>, n_halo bigint"
    ).collect()
    non_halo_positions = [block.positions[block.n_halo :] for block in blocks]
    assert sorted(sum(non_halo_positions, [])) == list(range(900))
    assert max(map(len, non_halo_positions)) <= 40
    for block, positions in zip(blocks, non_halo_positions):
        assert not positions or block.positions == list(
            range(max(positions[0] - 55, 0), positions[-1] + 1)
        )


@pytest.mark.parametrize(
    "columns",
    [
        pytest.param(("IF(id % 3 = 0, 0, id % 500)", "id", "id"), id="one series"),
        pytest.param(("IF(id % 3 = 0, 0, id % 500)", "0", "id"), id="one time"),
        pytest.param(
            ("IF(id % 3 = 0, 0, id % 500)", "0", "IF(id % 3 = 0, 0, id)"),
            id="one group of copies",
        ),
    ],
)
def test_skewed_input_does_not_produce_oversized_partitions(tiny_blocks, columns):
    df = tiny_blocks.range(30_000).selectExpr(*columns).toDF("key", "time", "id")
    series = Series.of(df, SPEC, distinct=True)
    partition_sizes = series.padded.groupBy("_piece").count().collect()
    assert series.rows.count() == df.distinct().count()
    assert max(count for _, count in partition_sizes) < 30_000 / 6
    assert (
        "HashAggregate(keys=[key"
        in get_physical_plan(series.rows).split("BroadcastExchange")[0]
    ) == ("IF" in columns[2])


def test_rows_are_shuffled_once_without_partition_boundary_column(tiny_blocks):
    series = Series.of(make_skewed_df(tiny_blocks), SPEC, distinct=True, halo=5)
    lagged = series.with_columns({"earlier": series.lag("value", 5)})
    plan = get_physical_plan(
        lagged.map_blocks(lambda block, _: block.select(["id"]), "id bigint")
    )
    assert series.n_pieces > 1
    assert plan.count("- Exchange") == 1
    assert "_firsts" not in plan


def test_lag_beyond_halo_raises(spark):
    with pytest.raises(ValueError, match="halo"):
        Series.of(make_skewed_df(spark), SPEC, halo=2).lag("value", 3)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    requests_df = spark.range(1000).selectExpr("id", "IF(id < 990, 0, id) AS piece")
    joined_df = salted_join(
        requests_df,
        spark.range(995).toDF("piece"),
        ["piece"],
        per_copy=20,
        per_task=100,
    )
    rows = joined_df.selectExpr("id", "spark_partition_id()").collect()
    assert sorted(row.id for row in rows) == list(range(995))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 330


@pytest.mark.parametrize(
    "bound, hinted", [(3, True), (MAX_BROADCAST_ROWS + 1, False), (None, False)]
)
def test_broadcast_hint_requires_known_row_count_within_limit(spark, bound, hinted):
    joined_df = null_safe_join(spark.range(9), spark.range(3), ["id"], max_facts=bound)
    assert (
        "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
    ) == hinted


def test_sampled_partition_boundaries_are_deterministic(spark):
    first, second = (
        SeriesPartitionPlan.sampled(spark.range(5000), (), ("id",), 500).entries
        for _ in range(2)
    )
    assert len(first) > 1 and first.equals(second)
