"""Data profiling and exploratory analysis jobs for the sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import INPUTS, KEY_SENSORS, MEASURES, READING_KEYS, TARGETS
from millwatch.functions.scalars import count_nulls, named_columns
from millwatch.functions.times import calendar
from millwatch.operators import profiling, screening
from millwatch.operators.features import CALENDAR_FEATURES
from millwatch.operators.gold import DERIVED_FEATURES, HISTORY_ROWS
from millwatch.operators.labels import is_fresh
from millwatch.operators.quantiles import describe
from millwatch.operators.series import CIRCUIT_SPEC, Series
from millwatch.operators.splits import SplitBoundaries
from millwatch.session import checkpoint, run_concurrently, create_small_df
from millwatch.sources.store import Output
from millwatch.sources.tables import IS_LATE, READINGS, read_timed_readings


def _with_interval_and_freshness(readings: DataFrame) -> DataFrame:
    """Deduplicate the readings and add ``interval_s`` and ``is_fresh``, which both depend on the previous row."""
    series = Series.of(readings, CIRCUIT_SPEC, distinct=True, halo=1)
    return series.with_columns(
        {"interval_s": profiling.interval_seconds(series), "is_fresh": is_fresh(series)}
    ).rows


def _compute_measure_statistics(readings: DataFrame) -> DataFrame:
    measure_names_df = create_small_df(
        readings.sparkSession, [(name,) for name in MEASURES], "measure_name string"
    )
    stats_df = measure_names_df.join(
        describe(readings, MEASURES, {"median_value": 0.5}), "measure_name", "left"
    )
    return stats_df.fillna(0, ["n_values", "n_missing"])


def _compute_interval_statistics(intervals_df: DataFrame) -> DataFrame:
    quartiles = {"p25_s": 0.25, "median_s": 0.5, "p75_s": 0.75}
    stats_df = describe(
        intervals_df.filter("interval_s IS NOT NULL"),
        ["interval_s"],
        quartiles,
        ["circuit_id"],
    )
    rename_map = {
        f"{stat}_value": f"{stat}_s" for stat in ("mean", "std", "min", "max")
    } | {"n_values": "n_intervals"}
    return stats_df.drop("measure_name", "n_missing").withColumnsRenamed(rename_map)


def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each circuit's coverage, sampling rate and percentage of fresh lab labels.

    Also writes ``measure_statistics``, ``interval_statistics``, ``histograms``, ``fresh_targets`` and
    ``mean_baseline``. The readings are sorted once and reused for every output.
    """
    readings = checkpoint(
        _with_interval_and_freshness(read_timed_readings(spark, data_dir))
    )
    output = Output(spark, out_dir)
    projected_df = checkpoint(
        readings.select(*READING_KEYS, *KEY_SENSORS, *TARGETS, "interval_s", "is_fresh")
    )
    report_df, *_ = run_concurrently(
        spark,
        lambda: output.publish(
            "circuit_profiles", profiling.extent(projected_df, ["circuit_id"])
        ),
        lambda: output.publish(
            "measure_statistics", _compute_measure_statistics(readings)
        ),
        lambda: output.publish(
            "interval_statistics", _compute_interval_statistics(projected_df)
        ),
        lambda: output.publish(
            "histograms", profiling.histograms(projected_df, KEY_SENSORS)
        ),
        lambda: output.publish(
            "fresh_targets",
            projected_df.filter("is_fresh").select(*READING_KEYS, *TARGETS),
        ),
        lambda: output.publish(
            "mean_baseline",
            profiling.mean_baseline(
                SplitBoundaries.of(projected_df).label(projected_df), TARGETS
            ),
        ),
    )
    return report_df


def fleet_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide row count, time span, most common sampling interval and percentage of fresh labels."""
    return profiling.extent(
        _with_interval_and_freshness(read_timed_readings(spark, data_dir, TARGETS)), []
    )


def reading_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each circuit's duplicate, late and incomplete readings, and those with null or tied timestamps."""
    quality_exprs = (
        f"({IS_LATE}) IS TRUE AS is_late",
        f"{count_nulls(MEASURES)} AS n_missing",
    )
    flagged_df = READINGS.read(spark, data_dir).selectExpr(
        *READING_KEYS, *quality_exprs
    )
    deduplicated_df = flagged_df.groupBy(flagged_df.columns).agg(
        *named_columns(n_copies="count(*)")
    )
    agg_exprs = {
        "n_stored": "sum(n_copies)",
        "n_readings": "count(*)",
        "n_without_ts": "count_if(ts IS NULL)",
        "n_tied": "IF(ts IS NULL, 0, count(*) - 1)",
        "n_late": "count_if(is_late)",
        "n_incomplete": "count_if(n_missing > 0)",
        "n_missing_values": "sum(n_missing)",
    }
    counts_by_ts_df = deduplicated_df.groupBy("circuit_id", "ts").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    return counts_by_ts_df.groupBy("circuit_id").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in agg_exprs)
    )


def sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the interval in seconds between each circuit's consecutive readings, with exact quartiles."""
    return _compute_interval_statistics(
        _with_interval_and_freshness(read_timed_readings(spark, data_dir, ()))
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact median of each measure across all circuits."""
    return _compute_measure_statistics(read_timed_readings(spark, data_dir).distinct())


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure per circuit in a single pass, with approximate quartiles and no deduplication."""
    return profiling.describe_approximately(
        READINGS.read(spark, data_dir), ["circuit_id"], MEASURES
    )


def sensor_histograms(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Compute an equal-width histogram for each key sensor."""
    return profiling.histograms(
        read_timed_readings(spark, data_dir, KEY_SENSORS).distinct(), KEY_SENSORS, bins
    )


def top_correlated_features(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the gold features most strongly correlated with each target."""
    series = Series.of(
        read_timed_readings(spark, data_dir),
        CIRCUIT_SPEC,
        distinct=True,
        halo=HISTORY_ROWS,
    )
    series = series.with_columns(calendar("ts"))
    correlations_df = screening.compute_correlations(
        series, [*INPUTS, *CALENDAR_FEATURES], list(DERIVED_FEATURES.values()), TARGETS
    )
    return screening.select_top_correlations(correlations_df, count)


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each target's training mean as a predictor on the test split, as a baseline for model comparison."""
    readings = read_timed_readings(spark, data_dir, TARGETS)
    return profiling.mean_baseline(
        SplitBoundaries.of(readings).label(readings.distinct()), TARGETS
    )
