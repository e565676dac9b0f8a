"""Streaming label jobs: detecting new lab values in the readings, and joining predictions to their assays."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import (
    IRON_COL,
    PREDICTED_COLUMNS,
    READING_KEYS,
    SILICA_COL,
    TARGETS,
)
from millwatch.functions.scalars import double, named_columns
from millwatch.functions.times import interval_literal, timestamp_literal
from millwatch.operators.labels import (
    LABEL_TOLERANCE,
    LABEL_VALIDITY,
    find_first_reported_assays,
)
from millwatch.operators.series import (
    FRAME_TO_PREVIOUS_ROW,
    Running,
    Series,
    SeriesSpec,
)
from millwatch.session import checkpoint, run_concurrently
from millwatch.sources.arrivals import DEFAULT_BATCHES
from millwatch.sources.tables import ASSAYS, PREDICTIONS, READINGS
from millwatch.streaming.job import StreamJob, get_final_flush_label, with_dedup_keys

_STATE_FIRST_SPEC = SeriesSpec(("circuit_id",), ("is_new", "received_at", "reading_id"))


class FreshLabels(StreamJob):
    """Appends a row to ``fresh_labels`` whenever a circuit's readings contain a new lab value.

    A reading older than one that arrived before it goes to ``out_of_order``. Each circuit's last accepted reading
    is saved as state for the next micro-batch, weighted by the number of readings since its last label.
    """

    sources = (READINGS.with_measures(*TARGETS),)

    def transform(self, readings: DataFrame) -> DataFrame:
        return with_dedup_keys(readings.filter("ts IS NOT NULL"), READINGS)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        state_table = self.output.table("last_accepted")
        new_df = batch_df.select("*", *named_columns(is_new="true", weight="1L"))
        classified_df = checkpoint(
            self._classify(state_table.read(empty_as=new_df.schema).unionByName(new_df))
        )
        n_filled = named_columns(
            n_filled_before="nvl(n_accepted - at_last_label - 1, 0)"
        )
        labels_df = classified_df.filter("is_fresh").select(
            *READING_KEYS, *TARGETS, *n_filled
        )
        out_of_order_df = classified_df.filter("NOT accepted").select(batch_df.columns)
        run_concurrently(
            self.spark,
            lambda: self.output.table("fresh_labels").append(labels_df, batch_label),
            lambda: self.output.table("out_of_order").append(
                out_of_order_df, batch_label
            ),
        )

        state_columns = named_columns(
            is_new="false", weight="IF(is_fresh, 0, n_accepted - nvl(at_last_label, 0))"
        )
        last_reading = F.max_by(
            F.struct(*batch_df.columns, *state_columns),
            F.struct(*_STATE_FIRST_SPEC.order),
        ).alias("last")
        state_table.replace(
            classified_df.filter("accepted")
            .groupBy("circuit_id")
            .agg(last_reading)
            .select("last.*"),
            batch_label,
        )

    @staticmethod
    def _classify(df: DataFrame) -> DataFrame:
        """Add ``accepted``, ``is_fresh``, the running count ``n_accepted``, and its value ``at_last_label``."""
        accepted_targets = f"IF(accepted, struct({', '.join(TARGETS)}), NULL)"
        has_changed = " OR ".join(
            f"abs({name} - previous.{name}) > {double(LABEL_TOLERANCE)}"
            for name in TARGETS
        )
        count_at_label = (
            "CASE WHEN NOT is_new THEN 0L WHEN is_fresh THEN n_accepted END"
        )
        return (
            Series.of(df, _STATE_FIRST_SPEC, positions=False)
            .running(newest=Running("max", "ts", FRAME_TO_PREVIOUS_ROW))
            .with_columns({"accepted": "nvl(ts >= newest, true)"})
            .running(
                previous=Running("last", accepted_targets, FRAME_TO_PREVIOUS_ROW),
                n_accepted=Running("sum", "IF(accepted, weight, 0L)"),
            )
            .with_columns(
                {
                    "is_fresh": f"is_new AND accepted AND (previous IS NULL OR {has_changed}) IS TRUE"
                }
            )
            .running(
                at_last_label=Running("last", count_at_label, FRAME_TO_PREVIOUS_ROW)
            )
            .rows
        )

    def result(self) -> DataFrame:
        return self.output.table("fresh_labels").read()


class LabelJoin(StreamJob):
    """Joins each prediction to the first reported assay sampled in the preceding hour, into ``labelled_predictions``.

    Both must arrive within ``deadline`` of the prediction, in either order; until then they are buffered in a table.
    A prediction that expires unmatched, or whose file arrives after that, goes to ``unlabelled_predictions``.
    Spark's stream-stream join would instead emit every pair of prediction and assay within that hour.
    """

    sources = (PREDICTIONS.with_measures(*PREDICTED_COLUMNS.values()), ASSAYS)
    deadline = timedelta(hours=6)

    def transform(self, predictions: DataFrame, assays: DataFrame) -> DataFrame:
        on_time_predictions = predictions.filter(
            f"logged_at <= prediction_time + {interval_literal(self.deadline)}"
        )
        valid_assays = with_dedup_keys(assays.filter("sampled_at IS NOT NULL"), ASSAYS)
        return with_dedup_keys(on_time_predictions, PREDICTIONS).unionByName(
            valid_assays, allowMissingColumns=True
        )

    def store(
        self, batch_df: DataFrame, batch_label: str, is_last: bool = False
    ) -> None:
        pending_table = self.output.table("waiting")
        deadline = interval_literal(self.deadline)
        combined_df = pending_table.read(empty_as=batch_df.schema).unionByName(batch_df)
        (max_times,) = combined_df.selectExpr(
            "max(logged_at)", "max(reported_at)"
        ).collect()
        max_logged_at, max_reported_at = (
            timestamp_literal(ts or datetime.min) for ts in max_times
        )
        predictions = combined_df.filter("prediction_id IS NOT NULL")
        assays = combined_df.filter("assay_id IS NOT NULL")
        joined_df = checkpoint(
            predictions.join(
                find_first_reported_assays(predictions, assays), "prediction_id", "left"
            )
        )

        # Another assay with the same reported_at as the latest one may still arrive.
        is_match_final = (
            "assay IS NOT NULL"
            if is_last
            else f"(assay.reported_at < {max_reported_at}) IS TRUE"
        )
        is_labelled = (
            f"({is_match_final} AND assay.reported_at <= prediction_time + {deadline})"
        )
        is_pending = f"(NOT ({is_match_final}) AND prediction_time + {deadline} >= {max_reported_at})"
        labelled_df = joined_df.filter(is_labelled).selectExpr(
            "prediction_id",
            "assay.assay_id",
            "circuit_id",
            "prediction_time",
            "model_version",
            f"assay.{IRON_COL} - {PREDICTED_COLUMNS[IRON_COL]} AS iron_error",
            f"assay.{SILICA_COL} - {PREDICTED_COLUMNS[SILICA_COL]} AS silica_error",
        )
        expired_df = joined_df.filter(f"NOT {is_labelled} AND NOT {is_pending}")
        expired_df = expired_df.select(
            "prediction_id", "circuit_id", "prediction_time", "model_version"
        )
        run_concurrently(
            self.spark,
            lambda: self.output.table("labelled_predictions").append(
                labelled_df, batch_label
            ),
            lambda: self.output.table("unlabelled_predictions").append(
                expired_df, batch_label
            ),
        )
        pending_predictions = joined_df.filter(is_pending)
        pending_assays = assays.filter(
            f"sampled_at + {interval_literal(LABEL_VALIDITY)} + {deadline} > {max_logged_at} OR reported_at = {max_reported_at}"
        )
        pending_table.replace(
            pending_assays.unionByName(pending_predictions.drop("assay")).hint(
                "rebalance"
            ),
            batch_label,
        )

    def finish(self) -> None:
        self.store(
            self.no_rows(),
            get_final_flush_label(self.output.table("waiting")),
            is_last=True,
        )

    def result(self) -> DataFrame:
        return self.output.table("labelled_predictions").read()


def stream_fresh_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the readings through :class:`FreshLabels`, and return the training labels found."""
    return FreshLabels(spark, out_dir).replay(data_dir, n_batches)


def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay predictions and assays through :class:`LabelJoin`, and return the errors of the labelled predictions."""
    return LabelJoin(spark, out_dir).replay(data_dir, n_batches)
