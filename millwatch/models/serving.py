"""Batch scoring of prediction service requests and operators' what-if requests."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import (
    map_literal,
    named_columns,
    round_stat,
    text,
    string_array_literal,
)
from millwatch.models.registry import ModelRegistry
from millwatch.models.scoring import (
    ModelInputs,
    Model,
    get_required_features,
    predict_by_key,
)
from millwatch.operators.whatif import quick_inputs
from millwatch.session import run_concurrently


def with_predictions(
    rows: DataFrame, key: str, models: Mapping[Hashable, Model], **variants: ModelInputs
) -> DataFrame:
    """Add one prediction column per input variant, using the model that the SQL expression ``key`` selects per row."""
    return rows.withColumns(
        {name: predict_by_key(key, models, inputs) for name, inputs in variants.items()}
    )


def delta(counterfactual: str) -> str:
    """Return SQL for a counterfactual prediction minus the ``baseline`` column, rounded."""
    return round_stat(f"{counterfactual} - baseline")


def run_id_map(models: Mapping[str, Model]) -> str:
    """Return SQL for a map from model name to run ID."""
    return map_literal({name: model.run_id for name, model in models.items()}, "bigint")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their body and the rejection reason in ``status``."""
    return validated_df.filter("status <> 'ok'").select("request_id", "status", "body")


def _request_feature(name: str) -> str:
    return f"features[{text(name)}]"


class PredictionService:
    """Serves the models under one alias and validates requests against each model's required features."""

    def __init__(
        self,
        models: Mapping[str, Model],
        signatures: Mapping[str, Sequence[str]] | None = None,
    ):
        self.models = models
        self.features = get_required_features(models.values())
        signatures = {
            target: model.features for target, model in models.items()
        } | dict(signatures or {})
        self._signatures = map_literal(
            {target: string_array_literal(signatures[target]) for target in models},
            "array<string>",
        )
        self._run_ids = run_id_map(models)

    @classmethod
    def of(cls, registry: ModelRegistry, alias: str) -> PredictionService:
        """Load the models and their logged signatures."""
        spark = registry.runs.sparkSession
        return cls(
            *run_concurrently(
                spark,
                lambda: registry.models(alias),
                lambda: registry.signatures(alias),
            )
        )

    def _status(self, targets: str, feature_names: str, is_empty: str = "false") -> str:
        signature = f"{self._signatures}[target]"
        return (
            f"CASE WHEN NOT is_valid THEN 'invalid' WHEN {is_empty} THEN 'empty' "
            f"WHEN exists({targets}, target -> {signature} IS NULL) THEN 'no_model' "
            f"WHEN exists({targets}, target -> size(array_except({signature}, {feature_names})) > 0) THEN 'missing_feature' "
            "ELSE 'ok' END"
        )

    def check_predict(self, requests_df: DataFrame) -> DataFrame:
        """Add ``status`` to parsed prediction requests. A feature counts as present if any row of the request has it."""
        feature_names = (
            "flatten(transform(feature_rows, features -> map_keys(features)))"
        )
        return requests_df.withColumn(
            "status",
            F.expr(self._status("targets", feature_names, "size(feature_rows) = 0")),
        )

    def predict(self, validated_df: DataFrame) -> DataFrame:
        """Return one prediction per feature row and requested target for the accepted requests."""
        rows = validated_df.filter("status = 'ok'").selectExpr(
            "*", "posexplode(feature_rows) AS (row_no, features)"
        )
        rows = rows.selectExpr(
            "request_id",
            "row_no",
            "explode(targets) AS target_name",
            "status",
            "features",
        )
        rows = rows.withColumn("run_id", F.expr(f"{self._run_ids}[target_name]"))
        inputs = {name: _request_feature(name) for name in self.features}
        return with_predictions(
            rows, "target_name", self.models, predicted=inputs
        ).drop("features")

    def check_whatif(self, requests_df: DataFrame) -> DataFrame:
        """Add ``status`` to parsed what-if requests."""
        return requests_df.withColumn(
            "status", F.expr(self._status("array(target_name)", "map_keys(features)"))
        )

    def whatif(self, validated_df: DataFrame) -> DataFrame:
        """Return the baseline prediction, quick counterfactual and their delta for the accepted requests."""
        scored_df = with_predictions(
            validated_df.filter("status = 'ok'"),
            "target_name",
            self.models,
            baseline={name: _request_feature(name) for name in self.features},
            counterfactual=quick_inputs(
                self.features, _request_feature, _override_if_present
            ),
        )
        columns = ("request_id", "status", "target_name", "baseline", "counterfactual")
        return scored_df.selectExpr(
            *columns, f"{delta('counterfactual')} AS delta", "overrides"
        )

    def audit_signatures(self, requests_df: DataFrame) -> DataFrame:
        """For each target and feature, count the feature rows of valid requests where it is present and absent."""
        rows = requests_df.filter("is_valid").selectExpr(
            "explode(feature_rows) AS features", "targets"
        )
        rows = rows.selectExpr(
            "map_keys(features) AS names", "explode(targets) AS target_name"
        )
        rows = rows.filter(f"{self._signatures}[target_name] IS NOT NULL")
        totals_df = rows.groupBy("target_name").agg(*named_columns(n_rows="count(*)"))
        present_df = rows.selectExpr(
            "target_name", "explode(names) AS feature", "false AS expected"
        )
        expected_df = totals_df.selectExpr(
            "target_name",
            f"explode({self._signatures}[target_name]) AS feature",
            "true",
        )
        aggregates = named_columns(
            in_signature="max(expected)", n_present="count_if(NOT expected)"
        )
        counts_df = (
            present_df.union(expected_df)
            .groupBy("target_name", "feature")
            .agg(*aggregates)
            .join(totals_df, "target_name")
        )
        return counts_df.selectExpr(
            "target_name",
            "feature",
            "in_signature",
            "n_present",
            "n_rows - n_present AS n_absent",
        )


def _override_if_present(name: str) -> str:
    return f"IF({_request_feature(name)} IS NULL, NULL, overrides[{text(name)}])"
