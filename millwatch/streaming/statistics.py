"""Streaming jobs that maintain statistics per time window.

Each micro-batch is reduced to partial aggregates, which are merged into the matching stored partitions.
Rows are therefore counted however late they arrive, and no window state is held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import KEY_SENSORS, SENSORS
from millwatch.functions.drift import psi, psi_band
from millwatch.functions.scalars import named_columns
from millwatch.functions.times import floor_time, interval_literal
from millwatch.operators.drift import (
    MIN_SAMPLE_SIZE,
    PSI_BINS,
    bin_counts,
    build_reference_histograms,
    with_bin,
)
from millwatch.operators.joins import null_safe_join, melt
from millwatch.operators.moments import SAMPLE_STDDEV, merge_moments
from millwatch.operators.splits import get_train_readings
from millwatch.session import checkpoint, run_concurrently
from millwatch.sources.arrivals import DEFAULT_BATCHES
from millwatch.sources.store import DatePartitionedTable
from millwatch.sources.tables import (
    IS_ON_TIME,
    PREDICTIONS,
    READINGS,
    read_timed_readings,
)
from millwatch.streaming.job import StreamJob, with_dedup_keys


def _merge_windows(
    table: DatePartitionedTable,
    readings: DataFrame,
    sensors: Sequence[str],
    length: timedelta,
    step: timedelta,
    batch_label: str,
) -> None:
    """Merge readings into windows of ``length`` that slide by ``step``. Only per-step aggregates are exploded."""
    keys = ["circuit_id", table.time, "sensor"]
    bucketed_df = readings.withColumn("_step", F.expr(floor_time("ts", step)))
    values_df = melt(bucketed_df, ["circuit_id", "_step"], sensors, "sensor")
    moments = named_columns(
        n="count(*)", mean="avg(value)", squares="count(*) * var_pop(value)"
    )
    min_max = named_columns(low="min(value)", high="max(value)")
    step_stats = checkpoint(
        values_df.groupBy("circuit_id", "_step", "sensor").agg(*moments, *min_max)
    )
    window_starts = f"explode(transform(sequence(0, {length // step - 1}), back -> _step - back * {interval_literal(step)}))"
    partial_stats = step_stats.withColumn(table.time, F.expr(window_starts)).drop(
        "_step"
    )
    table.merge(
        partial_stats,
        lambda df: merge_moments(df, keys, low="min(low)", high="max(high)"),
        batch_label,
    )


def _window_statistics(table: DatePartitionedTable) -> DataFrame:
    return table.read().selectExpr(
        "circuit_id",
        table.time,
        "sensor",
        "n AS n_values",
        "mean AS mean_value",
        f"IF(low < high, {SAMPLE_STDDEV}, 0D) AS std_value",
        "low AS min_value",
        "high AS max_value",
    )


class HourlyStats(StreamJob):
    """Maintains every sensor's statistics per circuit and clock hour in ``hourly_stats``."""

    sources = (READINGS.with_measures(*SENSORS),)

    def transform(self, readings: DataFrame) -> DataFrame:
        return with_dedup_keys(readings.filter("ts IS NOT NULL"), READINGS)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        hour = timedelta(hours=1)
        _merge_windows(
            self.output.daily("hourly_stats", "hour_start", "circuit_id"),
            batch_df,
            SENSORS,
            hour,
            hour,
            batch_label,
        )

    def result(self) -> DataFrame:
        return _window_statistics(self.output.daily("hourly_stats", "hour_start"))


class SlidingStats(StreamJob):
    """Maintains sliding-window statistics of the key sensors in ``sliding_stats``; late readings go to ``set_aside``."""

    sources = (READINGS.with_measures(*KEY_SENSORS),)
    length = timedelta(hours=3)
    step = timedelta(minutes=10)

    def transform(self, readings: DataFrame) -> DataFrame:
        return with_dedup_keys(readings, READINGS)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        stats_table = self.output.daily("sliding_stats", "window_start", "circuit_id")
        run_concurrently(
            self.spark,
            lambda: self.output.table("set_aside").append(
                batch_df.filter(f"NOT {IS_ON_TIME}").hint("rebalance"), batch_label
            ),
            lambda: _merge_windows(
                stats_table,
                batch_df.filter(IS_ON_TIME),
                KEY_SENSORS,
                self.length,
                self.step,
                batch_label,
            ),
        )

    def result(self) -> DataFrame:
        return _window_statistics(self.output.daily("sliding_stats", "window_start"))


class InputDrift(StreamJob):
    """Maintains each circuit's daily population stability index of the served key sensors in ``input_drift``."""

    sources = (PREDICTIONS.with_measures(*KEY_SENSORS),)

    def fix_reference(self, data_dir: str) -> InputDrift:
        """Build reference histograms from the training readings only once, since stored counts depend on their bins."""
        reference_table = self.output.table("reference")
        if not reference_table.exists():
            train_df = get_train_readings(
                read_timed_readings(self.spark, data_dir, KEY_SENSORS)
            )
            reference_table.replace(
                build_reference_histograms(train_df, KEY_SENSORS, "sensor"), "train"
            )
        return self

    def transform(self, predictions: DataFrame) -> DataFrame:
        columns = (
            "prediction_id",
            "logged_at",
            "circuit_id",
            "date(prediction_time) AS day",
            *KEY_SENSORS,
        )
        return with_dedup_keys(predictions.selectExpr(*columns), PREDICTIONS)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        values_df = self._with_reference(
            melt(batch_df, ["circuit_id", "day"], KEY_SENSORS, "sensor")
        )
        counts = named_columns(
            n_values="count(*)",
            n_outside="count_if(bin IS NULL)",
            cur_bins=bin_counts("1L"),
        )
        histograms = (
            with_bin(values_df).groupBy("circuit_id", "day", "sensor").agg(*counts)
        )
        self.output.daily("input_drift", "day").merge(
            checkpoint(histograms), self._add_up, batch_label
        )

    def _with_reference(self, df: DataFrame) -> DataFrame:
        return null_safe_join(
            df,
            self.output.table("reference").read(),
            ["sensor"],
            max_facts=len(KEY_SENSORS),
        )

    def _add_up(self, partial_histograms: DataFrame) -> DataFrame:
        bin_sums = f"array({', '.join(f'sum(cur_bins[{index}])' for index in range(PSI_BINS))})"
        sums = named_columns(
            n_values="sum(n_values)", n_outside="sum(n_outside)", cur_bins=bin_sums
        )
        totals = partial_histograms.groupBy("circuit_id", "day", "sensor").agg(*sums)
        return self._with_reference(totals).select(
            *totals.columns, *named_columns(psi=psi("ref_bins", "cur_bins", "edges"))
        )

    def result(self) -> DataFrame:
        drift_df = (
            self.output.daily("input_drift", "day")
            .read()
            .filter(f"n_values >= {MIN_SAMPLE_SIZE}")
        )
        return drift_df.drop("cur_bins").withColumn("band", F.expr(psi_band("psi")))


def stream_hourly_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the readings through :class:`HourlyStats`, and return every sensor's statistics per circuit and hour."""
    return HourlyStats(spark, out_dir).replay(data_dir, n_batches)


def stream_sliding_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the readings through :class:`SlidingStats`, and return three-hour window statistics every ten minutes."""
    return SlidingStats(spark, out_dir).replay(data_dir, n_batches)


def stream_input_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the predictions through :class:`InputDrift`, and return each circuit's daily drift."""
    return (
        InputDrift(spark, out_dir).fix_reference(data_dir).replay(data_dir, n_batches)
    )
