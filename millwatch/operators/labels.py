"""Lab labels: distinguish new values from forward-filled ones, and align infrequent assays with high-frequency rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame

from millwatch.columns import ACTUAL_COLUMNS, TARGETS
from millwatch.functions.scalars import double, named_columns, quoted
from millwatch.functions.times import floor_time, interval_literal, to_micros
from millwatch.operators.asof import asof_join
from millwatch.operators.joins import unpivot_cases
from millwatch.operators.series import POS, Running, Series, SeriesSpec

LABEL_TOLERANCE = 1e-9
LABEL_VALIDITY = timedelta(hours=1)

ASSAY_ORDER = SeriesSpec(("circuit_id",), ("sampled_at", "reported_at", "assay_id"))
PREDICTION_ORDER = SeriesSpec(("circuit_id",), ("prediction_time", "prediction_id"))


def is_fresh(series: Series, targets: Iterable[str] = TARGETS) -> str:
    """Return a SQL predicate that is true for a series' first row or when a target changes. Nulls count as no change."""
    target_cols = [
        quoted(target) for target in targets if target in series.padded.columns
    ]
    change_conditions = [
        f"abs({target} - {series.lag(target)}) > {double(LABEL_TOLERANCE)}"
        for target in target_cols
    ]
    return f"({' OR '.join([f'{POS} = 0', *change_conditions])}) IS TRUE"


def label_predictions(predictions: DataFrame, assays: DataFrame) -> DataFrame:
    """Label each distinct prediction with its circuit's latest assay, if sampled within the preceding hour."""
    label_struct = {"_label": f"struct(assay_id, sampled_at, {', '.join(TARGETS)})"}
    matched_df = asof_join(
        predictions, PREDICTION_ORDER, assays, ASSAY_ORDER, label_struct
    )
    is_valid = (
        f"_label.sampled_at > prediction_time - {interval_literal(LABEL_VALIDITY)}"
    )
    field_aliases = {"assay_id": "assay_id", **ACTUAL_COLUMNS}
    label_exprs = {
        name: f"IF({is_valid}, _label.{field}, NULL)"
        for field, name in field_aliases.items()
    }
    return matched_df.select(*predictions.columns, *named_columns(**label_exprs))


def find_first_reported_assays(predictions: DataFrame, assays: DataFrame) -> DataFrame:
    """For each prediction, find its circuit's earliest reported assay among those sampled in the preceding hour.

    Returns ``prediction_id`` and an ``assay`` struct for predictions with a match. The lookback window spans the
    start of the prediction's clock hour and the end of the previous one, so a forward and a backward running
    minimum cover it without a range join between predictions and assays.
    """
    assay_struct = f"struct(reported_at, assay_id, {', '.join(TARGETS)}) AS assay"
    valid_assays = assays.filter("sampled_at IS NOT NULL").selectExpr(
        "circuit_id", "sampled_at", "assay_id", assay_struct
    )
    window_start = f"(prediction_time - {interval_literal(LABEL_VALIDITY)})"

    # Break timestamp ties so that the window includes an assay at its end but excludes one at its start.
    assay_sort_keys = {
        "forward": _place("sampled_at", 1, tie=0),
        "backward": _place("sampled_at", -1, tie=1),
    }
    boundary_sort_keys = {
        "forward": _place("prediction_time", 1, tie=1),
        "backward": _place(window_start, -1, tie=0),
    }
    events_df = unpivot_cases(
        valid_assays, ["circuit_id", "assay_id", "assay"], "direction", assay_sort_keys
    ).unionByName(
        unpivot_cases(
            predictions,
            ["circuit_id", "prediction_id"],
            "direction",
            boundary_sort_keys,
        ),
        allowMissingColumns=True,
    )
    scan_spec = SeriesSpec(
        ("circuit_id", "direction", "hour"),
        ("place", "tie", "assay_id", "prediction_id"),
    )
    matched_df = (
        Series.of(events_df, scan_spec, positions=False)
        .running(assay=Running("min", "assay"))
        .rows
    )
    matched_df = matched_df.filter("prediction_id IS NOT NULL AND assay IS NOT NULL")
    return matched_df.groupBy("prediction_id").agg(*named_columns(assay="min(assay)"))


def _place(time_expr: str, sign: int, tie: int) -> dict[str, str]:
    """Return SQL for a timestamp's hour bucket, sort key and tiebreaker. ``sign`` is 1 for forward, -1 for backward."""
    return {
        "hour": floor_time(time_expr, LABEL_VALIDITY),
        "place": f"{sign} * {to_micros(time_expr)}",
        "tie": str(tie),
    }
