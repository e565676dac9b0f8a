"""Streaming ingestion of export files and of each circuit's latest reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import INPUTS, MEASURES
from millwatch.functions.scalars import all_not_null, count_nulls, named_columns
from millwatch.operators.layers import QUARANTINE_COLUMNS
from millwatch.session import checkpoint, run_concurrently
from millwatch.sources.arrivals import DEFAULT_BATCHES
from millwatch.sources.exports import typed_lines
from millwatch.sources.tables import EXPORT_FILES, READINGS
from millwatch.streaming.job import StreamJob, with_dedup_keys


class ExportIngest(StreamJob):
    """Parses whole export files into ``typed_exports`` as they arrive; lines without a timestamp go to ``quarantine``.

    Redelivered lines are deduplicated. Later lines of a file are parsed with its header stored in ``ingested_files``.
    """

    sources = (EXPORT_FILES,)

    def transform(self, lines: DataFrame) -> DataFrame:
        return with_dedup_keys(lines, EXPORT_FILES)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        headers_table = self.output.table("ingested_files")
        headers = batch_df.filter("line_no = 0")
        parsed_df = checkpoint(
            typed_lines(
                batch_df,
                headers=headers.union(headers_table.read(empty_as=batch_df.schema)),
            )
        )
        accepted_df = parsed_df.filter("ts IS NOT NULL").drop("raw_text")
        quarantined_df = parsed_df.filter("ts IS NULL").select(*QUARANTINE_COLUMNS)
        run_concurrently(
            self.spark,
            lambda: self.output.table("typed_exports").append(accepted_df, batch_label),
            lambda: self.output.table("quarantine").append(quarantined_df, batch_label),
        )
        headers_table.append(headers, batch_label)

    def result(self) -> DataFrame:
        accepted_df = (
            self.output.table("typed_exports")
            .read()
            .selectExpr("file_id", "ts", f"{count_nulls(MEASURES)} AS nulls")
        )
        lines = accepted_df.unionByName(
            self.output.table("quarantine").read().select("file_id"),
            allowMissingColumns=True,
        )
        aggregates = named_columns(
            n_accepted="count(ts)",
            n_quarantined="count_if(ts IS NULL)",
            n_null_values="nvl(sum(nulls), 0)",
            first_ts="min(ts)",
            last_ts="max(ts)",
        )
        return lines.groupBy("file_id").agg(*aggregates)


class LatestState(StreamJob):
    """Upserts each circuit's latest reading with no null sensor or feed values into ``latest_state``."""

    sources = (READINGS,)
    output_mode = "update"

    def transform(self, readings: DataFrame) -> DataFrame:
        latest_expr = f"max_by(struct(reading_id, ts, received_at, {', '.join(MEASURES)}), struct(ts, reading_id)) AS newest"
        complete_df = readings.filter(all_not_null(["ts", *INPUTS]))
        return (
            complete_df.groupBy("circuit_id")
            .agg(F.expr(latest_expr))
            .select("circuit_id", "newest.*")
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self.output.table("latest_state").upsert(batch_df, ["circuit_id"], batch_label)

    def result(self) -> DataFrame:
        return self.output.table("latest_state").read()


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the exports through :class:`ExportIngest`, and count each file's accepted and quarantined lines."""
    return ExportIngest(spark, out_dir).replay(data_dir, n_batches)


def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the readings through :class:`LatestState`, and return each circuit's latest complete reading."""
    return LatestState(spark, out_dir).replay(data_dir, n_batches)
