"""Ingestion jobs for the plants' CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.functions.scalars import named_columns
from millwatch.operators.features import FeatureConfig, build_features
from millwatch.operators.layers import Layers, silver_rows
from millwatch.operators.series import SeriesSpec
from millwatch.session import checkpoint
from millwatch.sources import exports
from millwatch.sources.arrivals import DEFAULT_BATCHES, arrival_batches
from millwatch.sources.exports import LINE_KEYS, STANDARD_COLUMNS
from millwatch.sources.store import Output
from millwatch.sources.tables import EXPORT_FILES, EXPORT_LINES


def _write_typed_exports(lines: DataFrame, out_dir: str | None) -> DataFrame:
    typed_df = checkpoint(exports.typed_lines(lines).drop("raw_text"))
    sorted_df = typed_df.orderBy("circuit_id", F.asc_nulls_last("ts"), *LINE_KEYS)
    published_df = Output(lines.sparkSession, out_dir).publish(
        "typed_exports", sorted_df
    )
    return published_df.selectExpr(*LINE_KEYS, "circuit_id", *STANDARD_COLUMNS)


def csv_load_typed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each export line into typed columns using its file's header; unparseable values become null.

    Writes ``typed_exports``, sorted by circuit and timestamp, with unknown columns kept in ``extra_columns``.
    """
    return _write_typed_exports(EXPORT_LINES.read(spark, data_dir), out_dir)


def csv_load_files(
    spark: SparkSession, csv_path: str, out_dir: str | None = None, circuit_id: int = 0
) -> DataFrame:
    """Load the CSV files at a path like :func:`csv_load_typed`. Raises an error naming the path if it is missing."""
    return _write_typed_exports(
        exports.read_csv_lines(spark, csv_path, circuit_id), out_dir
    )


def csv_preview(spark: SparkSession, data_dir: str, n_rows: int = 20) -> DataFrame:
    """Parse the first ``n_rows`` rows of each export file and number them in timestamp order."""
    typed_df = exports.typed_lines(EXPORT_LINES.read(spark, data_dir), first=n_rows)
    position = "row_number() OVER (PARTITION BY file_id ORDER BY ts NULLS LAST, line_no) - 1 AS position"
    return typed_df.selectExpr(*LINE_KEYS, position, *STANDARD_COLUMNS)


def csv_infer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's column types to find the timestamp and numeric columns that can be charted."""
    return exports.infer_columns(EXPORT_LINES.read(spark, data_dir))


def csv_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the typed load coerces to null, by file, standard column and reason."""
    return exports.coercion_audit(EXPORT_LINES.read(spark, data_dir))


def bronze_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append the raw export lines to ``bronze`` exactly once and return the table's per-file statistics."""
    output = Output(spark, out_dir)
    layers = Layers(output)
    for batch_id, (lines,) in arrival_batches(
        output.table("bronze_progress"), data_dir, [EXPORT_LINES], n_batches
    ):
        layers.append_bronze(lines, batch_id)
    aggregates = named_columns(
        delivery_date="date(max(delivered_at))",
        n_lines="count(*)",
        n_blank="count_if(nvl(raw_text, '') = '')",
        n_bytes="nvl(sum(octet_length(raw_text)), 0)",
        has_header="any(line_no = 0)",
    )
    return (
        layers.bronze.read(empty_as=EXPORT_LINES.schema)
        .groupBy("file_id")
        .agg(*aggregates)
    )


def silver_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert typed export lines into ``silver``, keeping the latest delivery per key, and return the table.

    Lines without a valid timestamp are written to ``quarantine``.
    """
    output = Output(spark, out_dir)
    layers = Layers(output)
    for batch_id, (lines,) in arrival_batches(
        output.table("silver_progress"), data_dir, [EXPORT_FILES], n_batches
    ):
        layers.upsert_silver(lines, batch_id)
    return layers.silver.read(
        empty_as=silver_rows(
            exports.typed_lines(EXPORT_LINES.read(spark, data_dir))
        ).schema
    )


def exports_to_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Load the exports into ``bronze`` and ``silver``, then write their features to ``export_gold`` and return them."""
    output = Output(spark, out_dir)
    layers = Layers(output)
    layers.append_bronze(EXPORT_LINES.read(spark, data_dir))
    layers.upsert_silver(layers.bronze.read())
    features = build_features(
        layers.silver.read(), config, SeriesSpec(("circuit_id",), ("ts",))
    )
    return output.daily("export_gold", "ts").replace(features)
