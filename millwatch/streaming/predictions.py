"""Live predictions from rolling features of the reading stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import PREDICTED_COLUMNS, READING_KEYS
from millwatch.functions.scalars import named_columns, text
from millwatch.functions.times import interval_literal, timestamp_literal
from millwatch.models.registry import PRODUCTION, ModelRegistry, filter_models_by_target
from millwatch.models.scoring import (
    inputs_from_columns,
    get_required_features,
    predict_by_key,
)
from millwatch.models.serving import run_id_map
from millwatch.operators.gold import HISTORY_ROWS, build_gold_rows
from millwatch.operators.series import POS
from millwatch.session import run_concurrently
from millwatch.sources.arrivals import DEFAULT_BATCHES
from millwatch.sources.tables import IS_ON_TIME, ALLOWED_LATENESS, READINGS
from millwatch.streaming.job import StreamJob, get_final_flush_label, with_dedup_keys


class LivePredictions(StreamJob):
    """Appends both targets' predictions and model run ids to ``predictions``; late readings go to ``set_aside``.

    A reading is scored once no earlier one can still arrive on time, so its features are final. Until then it
    is buffered in ``history``, along with its circuit's most recently scored readings. The history keeps all
    measures, so the job can be restarted with different models.
    """

    sources = (READINGS,)

    def __init__(
        self,
        spark: SparkSession,
        registry: ModelRegistry,
        out_dir: str | None = None,
        alias: str = PRODUCTION,
    ):
        super().__init__(spark, out_dir)
        self.models = filter_models_by_target(registry.models(alias))

    def transform(self, readings: DataFrame) -> DataFrame:
        return with_dedup_keys(readings, READINGS)

    def store(
        self, batch_df: DataFrame, batch_label: str, is_last: bool = False
    ) -> None:
        history_table = self.output.table("history")
        on_time_df = batch_df.filter(IS_ON_TIME).withColumn("is_scored", F.lit(False))
        max_received_at = timestamp_literal(
            batch_df.selectExpr("max(received_at)").first()[0] or datetime.min
        )
        combined_df = history_table.read(empty_as=on_time_df.schema).unionByName(
            on_time_df
        )
        is_final = f"({is_last} OR is_scored OR ts + {interval_literal(ALLOWED_LATENESS)} < {max_received_at})"
        run_concurrently(
            self.spark,
            lambda: self.output.table("predictions").append(
                self._predict(combined_df.filter(is_final)), batch_label
            ),
            lambda: self.output.table("set_aside").append(
                batch_df.filter(f"NOT {IS_ON_TIME}").hint("rebalance"), batch_label
            ),
        )
        # Spark applies this limit in every task before the shuffle, so a skewed circuit doesn't overload one task.
        recency_rank = F.expr(
            "row_number() OVER (PARTITION BY circuit_id ORDER BY ts DESC, reading_id DESC)"
        )
        recent_df = (
            combined_df.filter(is_final)
            .withColumn("age", recency_rank)
            .filter(f"age <= {HISTORY_ROWS}")
            .drop("age")
        )
        history_table.replace(
            recent_df.withColumn("is_scored", F.lit(True)).union(
                combined_df.filter(f"NOT {is_final}")
            ),
            batch_label,
        )

    def finish(self) -> None:
        self.store(
            self.no_rows(),
            get_final_flush_label(self.output.table("history")),
            is_last=True,
        )

    def result(self) -> DataFrame:
        return self.output.table("predictions").read().drop("run_ids")

    def _predict(self, finalized_df: DataFrame) -> DataFrame:
        features_df = build_gold_rows(
            finalized_df,
            get_required_features(self.models.values()),
            where="NOT is_scored",
        )
        inputs = inputs_from_columns(features_df)
        prediction_columns = [
            predict_by_key(text(target), self.models, inputs).alias(name)
            for target, name in PREDICTED_COLUMNS.items()
        ]
        metadata_columns = named_columns(
            warmed_up=f"{POS} >= {HISTORY_ROWS}", run_ids=run_id_map(self.models)
        )
        return features_df.select(*READING_KEYS, *prediction_columns, *metadata_columns)


def stream_live_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Replay the readings through :class:`LivePredictions`, and return a prediction for each on-time reading."""
    return LivePredictions(
        spark, ModelRegistry.read(spark, data_dir), out_dir, alias
    ).replay(data_dir, n_batches)
