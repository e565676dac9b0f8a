"""Drift detection jobs for the plant's measurements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import INPUTS, MEASURES, TARGETS
from millwatch.functions.scalars import is_in
from millwatch.functions.times import calendar, week_start
from millwatch.operators import drift, screening
from millwatch.operators.drift import REPORT_COLUMNS
from millwatch.operators.features import CALENDAR_FEATURES
from millwatch.operators.gold import (
    DERIVED_FEATURES,
    HISTORY_ROWS,
    compute_freshness_flags,
)
from millwatch.operators.past_drift import compare_with_history
from millwatch.operators.series import CIRCUIT_SPEC, Series
from millwatch.operators.splits import (
    IS_TEST,
    IS_TRAIN,
    IS_VAL,
    SplitBoundaries,
    split_per_series,
)
from millwatch.session import checkpoint, run_concurrently, create_small_df
from millwatch.sources.exports import LINE_KEYS, STANDARD_COLUMNS, typed_lines
from millwatch.sources.store import Output
from millwatch.sources.tables import (
    EXPORT_LINES,
    PREDICTIONS,
    READINGS,
    read_timed_readings,
)

_MEASURE_KEYS = ["measure_name"]
_COLUMN_DRIFT_SCHEMA = (
    "current_table string, column_name string, n_ref bigint, n_cur bigint, "
    "ks_stat double, ks_p double, psi double, drift boolean"
)


def _train_and_test_counts(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    readings = read_timed_readings(spark, data_dir, tuple(measures))
    boundaries = SplitBoundaries.of(readings)
    train_test_df = (
        readings.filter(boundaries.train | boundaries.test)
        .distinct()
        .withColumn("is_ref", boundaries.train)
    )
    return drift.value_counts(train_test_df, measures)


def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Test each measure for drift from train to test period. Writes ``drift_report`` and ``drift_summary``."""
    drift_results = drift.run_drift_tests(
        _train_and_test_counts(spark, data_dir, measures), _MEASURE_KEYS
    )
    output = Output(spark, out_dir)
    report = output.publish(
        "drift_report", drift_results.select("measure_name", *REPORT_COLUMNS)
    )
    output.publish("drift_summary", drift.drift_summary(report))
    return report


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide drift score: the share of measures that drifted between the train and test periods."""
    return drift.drift_summary(
        drift.run_drift_tests(_train_and_test_counts(spark, data_dir), _MEASURE_KEYS)
    )


def compare_tables(
    reference: DataFrame,
    tables: Mapping[str, DataFrame],
    output: Output,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Test each table for drift against a reference table, using the numeric columns they have in common.

    ID columns are excluded unless ``columns`` specifies what to compare. Writes ``column_drift``, which is returned,
    and ``table_drift`` with the share of each table's columns that drifted.
    """
    spark = reference.sparkSession

    def compare_table(name: str) -> DataFrame:
        return drift.drift_report(reference, tables[name], columns).select(
            F.lit(name), "*"
        )

    comparable_tables = [
        name
        for name, table in tables.items()
        if drift.common_numeric_columns(reference, table, columns)
    ]
    reports = run_concurrently(
        spark, *(partial(compare_table, name) for name in comparable_tables)
    )
    report = output.publish(
        "column_drift",
        reduce(
            DataFrame.union, reports, create_small_df(spark, [], _COLUMN_DRIFT_SCHEMA)
        ),
    )
    by_table = create_small_df(spark, zip(tables), "current_table string").join(
        report, "current_table", "left"
    )
    summary = drift.drift_summary(by_table, ["current_table"])
    output.publish("table_drift", summary.withColumnRenamed("n_measures", "n_columns"))
    return report


def drift_between_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Test the typed exports and the prediction log for drift against the historian's readings."""
    tables = {
        "exports": typed_lines(EXPORT_LINES.read(spark, data_dir)).select(
            *LINE_KEYS, "circuit_id", *STANDARD_COLUMNS
        ),
        "prediction_log": PREDICTIONS.read(spark, data_dir).distinct(),
    }
    reference = checkpoint(READINGS.read(spark, data_dir).distinct())
    return compare_tables(reference, tables, Output(spark, out_dir), columns)


def psi_bins(
    spark: SparkSession, data_dir: str, bins: int = drift.PSI_BINS
) -> DataFrame:
    """Return each measure's per-bin PSI breakdown between the train and test periods."""
    return drift.explode_psi_bins(
        drift.run_drift_tests(
            _train_and_test_counts(spark, data_dir), _MEASURE_KEYS, bins
        ),
        _MEASURE_KEYS,
    )


def wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's Wasserstein distance between the train and test periods, in the measure's units."""
    return drift.wasserstein_distance(
        _train_and_test_counts(spark, data_dir), _MEASURE_KEYS
    )


def drift_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every measure of every circuit for drift between that circuit's first 70% and last 15% of readings."""
    group_keys = ["circuit_id", "measure_name"]
    split_df = split_per_series(
        Series.of(read_timed_readings(spark, data_dir), CIRCUIT_SPEC, distinct=True)
    ).rows
    train_test_df = split_df.filter(f"NOT {IS_VAL}").withColumn(
        "is_ref", F.expr(IS_TRAIN)
    )
    counts = drift.value_counts(train_test_df, MEASURES, ["circuit_id"])
    return drift.run_drift_tests(counts, group_keys).select(
        *group_keys, "n_ref", "n_cur", "ks_stat", "ks_p", "psi", "band", "drift"
    )


def drift_summary_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each circuit's drift score (the share of drifted measures) and flag whether any target drifted."""
    circuits = read_timed_readings(spark, data_dir).select("circuit_id").distinct()
    report = circuits.join(drift_by_circuit(spark, data_dir), "circuit_id", "left")
    any_target_drifted = f"count_if(drift AND {is_in('measure_name', TARGETS)}) > 0"
    return drift.drift_summary(
        report, ["circuit_id"], target_drifted=any_target_drifted
    )


def target_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each week's fresh lab labels for drift against those of all earlier weeks."""
    fresh_readings = (
        compute_freshness_flags(read_timed_readings(spark, data_dir))
        .filter("is_fresh")
        .withColumn("week_start", F.expr(week_start("ts")))
    )
    drift_results = compare_with_history(
        fresh_readings, TARGETS, "week_start", "target_name"
    )
    n_ref, n_cur, *result_columns = REPORT_COLUMNS
    return drift_results.select(
        "week_start",
        "target_name",
        n_ref,
        n_cur,
        "ref_mean",
        "cur_mean",
        *result_columns,
    )


def gold_feature_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift between the train and test periods for all 309 features, within a stated error bound."""
    readings = read_timed_readings(spark, data_dir)
    series = Series.of(
        SplitBoundaries.of(readings).label(readings),
        CIRCUIT_SPEC,
        distinct=True,
        halo=HISTORY_ROWS,
    )
    reference_flag = {
        "is_ref": f"CASE WHEN {IS_TRAIN} THEN true WHEN {IS_TEST} THEN false END"
    }
    series = series.with_columns(calendar("ts") | reference_flag)
    return screening.approximate_drift(
        series, [*INPUTS, *CALENDAR_FEATURES], list(DERIVED_FEATURES.values())
    )
