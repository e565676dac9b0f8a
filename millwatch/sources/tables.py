"""Input table schemas, and readers that replace non-finite numbers with null."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millwatch.columns import (
    KEY_SENSORS,
    MEASURES,
    PREDICTED_COLUMNS,
    READING_KEYS,
    TARGETS,
)
from millwatch.functions.scalars import finite_or_null, quoted
from millwatch.functions.times import interval_literal
from millwatch.session import apply_tuning_defaults

# A reading that takes longer than this to arrive is late.
ALLOWED_LATENESS = timedelta(hours=2)
IS_LATE = f"received_at > ts + {interval_literal(ALLOWED_LATENESS)}"
IS_ON_TIME = f"(({IS_LATE}) IS FALSE)"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null; Spark would otherwise treat NaN as the greatest number."""
    return df.selectExpr(
        *(
            (
                f"{finite_or_null(quoted(name))} AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


@dataclass(frozen=True)
class Source:
    """An input table. ``identity`` is its deduplication key and ``arrival`` is its arrival time column.

    If ``parcel`` names a column, rows with the same value in it are treated as arriving together,
    at the latest arrival time in the group.
    """

    name: str
    schema: str
    identity: tuple[str, ...] = ()
    arrival: str | None = None
    parcel: str | None = None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows, including duplicates."""
        return nullify_non_finite(
            apply_tuning_defaults(spark)
            .read.schema(self.schema)
            .parquet(f"{data_dir}/{self.name}.parquet")
        )

    def with_measures(self, *names: str) -> Source:
        """Return a copy of this source with its double columns limited to ``names``."""
        non_double_columns = [
            column
            for column in self.schema.split(", ")
            if not column.endswith(" double")
        ]
        return replace(
            self, schema=", ".join([*non_double_columns, _double_columns_ddl(*names)])
        )


def _double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


READINGS = Source(
    "sensor_readings",
    f"reading_id bigint, circuit_id bigint, ts timestamp_ntz, received_at timestamp_ntz, {_double_columns_ddl(*MEASURES)}",
    identity=("reading_id",),
    arrival="received_at",
)
EXPORT_LINES = Source(
    "export_lines",
    "file_id bigint, line_no bigint, circuit_id bigint, file_name string, delivered_at timestamp_ntz, raw_text string",
    identity=("file_id", "line_no"),
    arrival="delivered_at",
)
# The same table batched by file, so that every line arrives with its file's header.
EXPORT_FILES = replace(EXPORT_LINES, parcel="file_id")
ASSAYS = Source(
    "lab_assays",
    f"assay_id bigint, circuit_id bigint, sampled_at timestamp_ntz, reported_at timestamp_ntz, {_double_columns_ddl(*TARGETS)}",
    identity=("assay_id",),
    arrival="reported_at",
)
PREDICTIONS = Source(
    "prediction_log",
    "prediction_id bigint, circuit_id bigint, prediction_time timestamp_ntz, logged_at timestamp_ntz, "
    f"model_version string, {_double_columns_ddl(*PREDICTED_COLUMNS.values(), 'latency_ms', *KEY_SENSORS)}",
    identity=("prediction_id",),
    arrival="logged_at",
)
API_REQUESTS = Source(
    "api_requests",
    "request_id bigint, received_at timestamp_ntz, endpoint string, body string",
    identity=("request_id",),
    arrival="received_at",
)
SCENARIOS = Source(
    "scenarios",
    "scenario_id bigint, circuit_id bigint, as_of timestamp_ntz, target_name string, hold_rows int, "
    "overrides array<struct<sensor: string, new_value: double>>",
)
CHART_REQUESTS = Source(
    "chart_requests",
    "chart_id bigint, circuit_id bigint, measure_name string, chart_type string, baseline_pct int, "
    + _double_columns_ddl("delta_sigma", "h_sigma", "ewma_lambda", "limit_width"),
)
MODEL_RUNS = Source(
    "model_runs",
    "run_id bigint, experiment string, target_name string, started_at timestamp_ntz, features array<string>, "
    + _double_columns_ddl("val_rmse", "test_rmse"),
)
TREE_NODES_SCHEMA = (
    "array<struct<feature: string, threshold: double, missing_left: boolean, "
    "left_node: int, right_node: int, leaf_value: double>>"
)
MODEL_TREES = Source(
    "model_trees",
    f"tree_id bigint, run_id bigint, tree_no int, nodes {TREE_NODES_SCHEMA}",
)
MODEL_ALIASES = Source(
    "model_aliases",
    "change_id bigint, target_name string, alias_name string, run_id bigint, set_at timestamp_ntz",
)


def read_timed_readings(
    spark: SparkSession, data_dir: str, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Read readings with a non-null timestamp. Duplicates are kept: ordering a series removes them at no extra cost."""
    return (
        READINGS.read(spark, data_dir)
        .filter("ts IS NOT NULL")
        .selectExpr(*READING_KEYS, *measures)
    )


def read_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the timestamped values of the event log, a single series with no partition key."""
    events = spark.read.parquet(f"{data_dir}/events.parquet").filter("ts IS NOT NULL")
    return nullify_non_finite(
        events.selectExpr("event_id", "CAST(ts AS timestamp_ntz) AS ts", "value")
    )
