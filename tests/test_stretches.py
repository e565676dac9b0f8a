"""Check that storing windows as contiguous segments of readings is lossless. All readings are synthetic."""

import numpy as np
import pytest

from millwatch.models import sequence
from millwatch.models.linear import PackedDataset
from millwatch.models.sequence import SequenceSettings, fit_network, pool_windows
from millwatch.operators.series import SeriesSpec

SPEC = SeriesSpec(("circuit", "split"), ("id",))
INPUT_COLUMNS = [f"x{index}" for index in range(8)]
FEATURE_NAMES = [feature.name for feature in SequenceSettings().pooled(INPUT_COLUMNS)]


def readings(spark, n_rows):
    """Build readings with one circuit shorter than a window, one with a null key, and a unique target per row."""
    circuit_expr = (
        "CASE WHEN id < 100 THEN 1 WHEN id < 400 THEN NULL ELSE 2 END AS circuit"
    )
    input_exprs = (
        f"pmod(hash(id, '{name}'), 50) / 7 AS {name}" for name in INPUT_COLUMNS
    )
    return spark.range(n_rows).selectExpr(
        "id", circuit_expr, "'train' AS split", *input_exprs, "id / 1000 AS y"
    )


def matrices(dataset):
    return sorted(dataset.matrices.collect(), key=lambda matrix: matrix[0, -1])


def test_single_shard_group_matches_per_window_shuffle(spark):
    df = readings(spark, 2000)
    settings = SequenceSettings()
    expected = PackedDataset.shuffled(
        pool_windows(df, SPEC, INPUT_COLUMNS, settings),
        FEATURE_NAMES,
        ["y"],
        "id",
        n_shards=5,
    )
    actual = sequence.WindowDataset(SPEC, INPUT_COLUMNS, ["y"], settings).shuffled(
        df, n_shards=5
    )
    for actual_shard, expected_shard in zip(
        matrices(actual), matrices(expected), strict=True
    ):
        np.testing.assert_allclose(actual_shard, expected_shard, rtol=1e-12)


def test_shards_contain_each_window_once_regardless_of_partitioning(spark, tiny_blocks):
    dataset = sequence.WindowDataset(SPEC, INPUT_COLUMNS, ["y"], SequenceSettings())
    default_shards, tiny_block_shards = (
        matrices(dataset.shuffled(readings(session, 3000), n_shards=90))
        for session in (spark, tiny_blocks)
    )
    assert [shard.tolist() for shard in default_shards] == [
        shard.tolist() for shard in tiny_block_shards
    ]
    assert np.sort(np.vstack(default_shards)[:, -1]) * 1000 == pytest.approx(
        [*range(279, 400), *range(579, 3000)]
    )


def test_training_on_many_windows_does_not_materialise_pooled_features(
    spark, monkeypatch, shuffle_bytes
):
    shuffle_sizes = []
    original_fit_ridge = sequence.fit_ridge

    def spy_fit_ridge(examples, penalty):
        solution = original_fit_ridge(examples, penalty)
        shuffle_sizes.append(shuffle_bytes())
        return solution

    monkeypatch.setattr(sequence, "fit_ridge", spy_fit_ridge)
    settings = SequenceSettings(max_passes=1, shard_rows=500)
    network, _, _ = fit_network(
        readings(spark, 30_000), SPEC, INPUT_COLUMNS, ["y"], settings
    )
    assert (
        np.isfinite(network.parameters).all()
        and 0 < shuffle_sizes[0] < 30_000 * len(FEATURE_NAMES) * 8 / 2
    )
