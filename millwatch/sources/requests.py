"""Parse raw prediction service requests and validate them against each endpoint's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.columns import TARGETS
from millwatch.functions.json_values import (
    as_string,
    as_array,
    is_missing_or_null,
    as_map,
    as_double_map,
    parse_json_object,
)
from millwatch.functions.scalars import all_not_null, text, string_array_literal
from millwatch.session import checkpoint, setting


def _parse_requests(requests: DataFrame, endpoint: str, **parts: str) -> DataFrame:
    """Deduplicate an endpoint's requests, extract ``parts`` from the parsed ``message`` and checkpoint the result.

    If a JSON object has duplicate keys, the last value is used.
    """
    deduplicated = (
        requests.filter(f"endpoint = {text(endpoint)}")
        .select("request_id", "body")
        .distinct()
    )
    with setting(
        deduplicated.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        parsed = deduplicated.selectExpr("*", f"{parse_json_object('body')} AS message")
        return checkpoint(
            parsed.selectExpr(
                *deduplicated.columns,
                *(f"{expr} AS {name}" for name, expr in parts.items()),
            )
        )


def predict_requests(requests: DataFrame) -> DataFrame:
    """Parse each distinct prediction request into ``feature_rows``, the requested ``targets`` and ``is_valid``."""
    rows_expr = as_array("message['rows']")
    features_expr = as_double_map(as_map("item") + "['features']")
    parsed = _parse_requests(
        requests,
        "predict",
        feature_rows=f"transform({rows_expr}, item -> {features_expr})",
        target=as_string("message['target']"),
        has_no_target=is_missing_or_null("message['target']"),
    )
    is_valid_expr = "forall(feature_rows, item -> item IS NOT NULL) AND (target IS NOT NULL OR has_no_target)"
    targets_expr = (
        f"IF(target <> '', array(target), {string_array_literal(TARGETS)}) AS targets"
    )
    return parsed.selectExpr(
        "request_id",
        "body",
        "feature_rows",
        targets_expr,
        f"({is_valid_expr}) IS TRUE AS is_valid",
    )


def whatif_calls(requests: DataFrame) -> DataFrame:
    """Parse each distinct what-if request into ``target_name``, ``features``, ``overrides`` and ``is_valid``."""
    field_exprs = {
        "target_name": as_string("message['target']"),
        "features": as_double_map("message['current_features']"),
        "overrides": as_double_map("message['overrides']"),
    }
    return _parse_requests(requests, "whatif", **field_exprs).selectExpr(
        "*", f"{all_not_null(field_exprs)} AS is_valid"
    )
