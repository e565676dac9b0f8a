"""Tests for the disk and shuffle footprint of jobs. All readings and requests are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from millwatch.columns import PH_COL
from millwatch.models.linear import PackedDataset
from millwatch.operators import features, joins, tracks
from millwatch.plans import charts, charts_sql, ingest
from millwatch.session import estimate_task_count
from millwatch.sources import store
from millwatch.sources.store import Output
from tests import plant
from tests.support import assert_same_rows, run_sql


def get_size_bytes(directory) -> int:
    return sum(file.stat().st_size for file in Path(directory).rglob("part-*"))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the columns and size in bytes of every checkpoint."""
    records, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_uri = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        records.append((df.columns, get_size_bytes(urlparse(checkpoint_uri).path)))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return records


def test_requests_for_same_series_share_checkpointed_values(
    spark, tmp_path, checkpoints
):
    def measure_checkpoint_bytes(n_requests):
        requests = [
            (n, plant.HOT_CIRCUIT_ID, PH_COL, "cusum", None, None, None, None, None)
            for n in range(n_requests)
        ]
        input_dir = plant.write(
            tmp_path / str(n_requests),
            **plant.build_edge_case_tables() | {"chart_requests": requests},
        )
        checkpoints.clear()
        assert (
            charts.chart_on_demand(spark, input_dir).where("status = 'ok'").count()
            == n_requests
        )
        return sum(size for _, size in checkpoints)

    assert measure_checkpoint_bytes(100) < 1.1 * measure_checkpoint_bytes(1)


def test_chart_requests_above_broadcast_limit_match_sql(
    small_blocks, odd_dir, monkeypatch
):
    monkeypatch.setattr(tracks, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(tracks, "_REQUESTS_PER_COPY", 3)
    actual = charts.chart_on_demand(small_blocks, odd_dir).toArrow()
    assert_same_rows(actual, run_sql(charts_sql.CHART_ON_DEMAND, odd_dir))


def write_noisy_series(directory, n_requests):
    rng = np.random.default_rng(0)
    template = plant.build_edge_case_tables()["sensor_readings"][0] | {
        "circuit_id": plant.HOT_CIRCUIT_ID
    }
    samples = zip(
        rng.integers(1 << 40, size=9001).tolist(), rng.normal(size=9001).tolist()
    )
    readings = [
        template | {"reading_id": key, "ts": plant.at(n), PH_COL: value}
        for n, (key, value) in enumerate(samples)
    ]
    requests = [
        (n, plant.HOT_CIRCUIT_ID, PH_COL, "shewhart", 10 + n, None, None, None, None)
        for n in range(n_requests)
    ]
    return plant.write(directory, sensor_readings=readings, chart_requests=requests)


def test_additional_charts_of_same_series_add_little_storage(spark, tmp_path):
    def measure_output_bytes(n_requests):
        out_dir = tmp_path / f"charts_{n_requests}"
        charts.chart_on_demand(
            spark, write_noisy_series(tmp_path / str(n_requests), n_requests), out_dir
        )
        points_df = Output(spark, out_dir).table("chart_points").read()
        counts_df = points_df.groupBy(
            "reading_id", "ts", "t", "value", "statistic"
        ).count()
        assert [row["count"] for row in counts_df.collect()] == [n_requests] * 9001
        return get_size_bytes(out_dir)

    assert measure_output_bytes(30) < 1.5 * measure_output_bytes(1)


def test_shuffle_files_are_cleaned_up_before_writing_chart_points(
    spark, tmp_path, monkeypatch, shuffle_bytes
):
    shuffle_sizes, original_writer = [], store._writer
    monkeypatch.setattr(
        store,
        "_writer",
        lambda df: shuffle_sizes.append(shuffle_bytes()) or original_writer(df),
    )
    assert (
        charts.chart_on_demand(spark, write_noisy_series(tmp_path, 1)).first().n_points
        == 9001
    )
    assert len(shuffle_sizes) == 1 and shuffle_sizes[0] < 9001


def test_sequential_ids_compress_well(spark, tmp_path):
    published_df = Output(spark, tmp_path).publish(
        "ids", spark.range(100_000, numPartitions=1)
    )
    assert (
        published_df.distinct().count() == 100_000 and get_size_bytes(tmp_path) < 10_000
    )


def test_shards_contain_each_row_once_in_hash_order(spark):
    df = spark.range(500).selectExpr(
        "id", "double(id) AS x", "double(-id) AS y", "xxhash64(id) AS lot"
    )
    dataset = PackedDataset.shuffled(df, ["x"], ["y"], "id", n_shards=30)
    sorted_pdf = df.toPandas().sort_values("lot")
    expected = [
        group[["x", "y"]].to_numpy().tolist()
        for _, group in sorted_pdf.groupby(sorted_pdf.lot % 30)
    ]
    assert sorted(shard.tolist() for shard in dataset.matrices.collect()) == sorted(
        expected
    )
    dataset.release()
    assert dataset.total(
        lambda shards: np.array([sum(len(inputs) for inputs, _ in shards)])
    ) == [500]


def test_prefiltered_join_drops_unmatched_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", 100)
    left_df = spark.range(20_000).selectExpr(
        "nullif(id DIV 2, 7) AS key", "id AS value"
    )
    right_df = spark.range(0, 10_000, 20).selectExpr(
        "nullif(id, 40) AS key", "-id AS fact"
    )
    joined_df = joins.prefiltered_join(left_df, right_df, "key")
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    prefiltered_plan = joined_df._jdf.queryExecution().optimizedPlan().child().left()
    assert (
        998
        <= spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, prefiltered_plan
        ).count()
        < 1500
    )


@pytest.fixture
def wide_writes(monkeypatch):
    """Record the physical plan between feature computation and the write, for every feature table write."""
    plans, original_writer = [], store._writer

    def spy_writer(df):
        if len(df.columns) > 300:
            plans.append(get_physical_plan(df).partition("FlatMapGroupsInArrow")[0])
        return original_writer(df)

    monkeypatch.setattr(store, "_writer", spy_writer)
    return plans


def test_task_count_scales_with_row_width(spark):
    assert estimate_task_count(spark, 10**9, width=320) == 10 * estimate_task_count(
        spark, 10**9
    )


def test_exports_to_gold_writes_features_without_shuffle(spark, odd_dir, wide_writes):
    assert not ingest.exports_to_gold(spark, odd_dir).isEmpty()
    assert len(wide_writes) == 1 and "Exchange" not in wide_writes[0]


@pytest.fixture
def feature_cells(spark, monkeypatch):
    """Count the derived feature values returned from Python to Spark."""
    accumulator = spark.sparkContext.accumulator(0)
    original_nullable = features.nullable

    def spy_nullable(values):
        accumulator.add(len(values))
        return original_nullable(values)

    monkeypatch.setattr(features, "nullable", spy_nullable)
    return accumulator
