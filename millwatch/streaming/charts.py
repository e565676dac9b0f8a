"""Streaming control charts that persist their state between micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import PH_COL
from millwatch.functions.scalars import named_columns
from millwatch.operators.charts import (
    ALL_CHART_COLUMNS,
    compute_block_states,
    chart_points,
    init_charts,
)
from millwatch.operators.limits import LIMIT_EXPRS
from millwatch.operators.moments import with_array_moments
from millwatch.operators.recurrences import CHART_STATE_SCHEMA
from millwatch.operators.series import BLOCK, POS, Series, SeriesSpec
from millwatch.operators.tracks import Tracks
from millwatch.session import checkpoint
from millwatch.sources.arrivals import DEFAULT_BATCHES
from millwatch.sources.tables import READINGS
from millwatch.streaming.job import StreamJob, with_dedup_keys

_ARRIVAL_ORDER_SPEC = SeriesSpec(("circuit_id",), ("received_at", "reading_id"))
_CIRCUIT_STATE_SCHEMA = (
    f"circuit_id bigint, baseline array<double>, state {CHART_STATE_SCHEMA}"
)


class ControlCharts(StreamJob):
    """Computes one sensor's control charts per circuit in arrival order, appending to ``chart_points``.

    A circuit's first ``baseline_values`` values are used only to compute its control limits.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        sensor: str = PH_COL,
        baseline_values: int = 100,
    ):
        super().__init__(spark, out_dir)
        self.sources = (READINGS.with_measures(sensor),)
        self.sensor = sensor
        self.baseline_values = baseline_values

    def transform(self, readings: DataFrame) -> DataFrame:
        return with_dedup_keys(readings.filter(f"{self.sensor} IS NOT NULL"), READINGS)

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        state_table = self.output.table("chart_state")
        series = Series.of(batch_df, _ARRIVAL_ORDER_SPEC)
        circuit_states = checkpoint(
            self._with_baselines_filled(
                state_table.read(empty_as=_CIRCUIT_STATE_SCHEMA), series
            )
        )
        charts = init_charts(self._past_baseline(series, circuit_states))
        points = chart_points(charts, ["t", "value", *ALL_CHART_COLUMNS])
        self.output.table("chart_points").append(
            points.select("reading_id", "circuit_id", "t", "value", *ALL_CHART_COLUMNS),
            batch_label,
        )

        final_states = (
            compute_block_states(charts)
            .groupBy("circuit_id")
            .agg(*named_columns(leaving=f"max_by(leaving, {BLOCK})"))
        )
        updated_states = circuit_states.join(final_states, "circuit_id", "left")
        state_table.replace(
            updated_states.selectExpr(
                "circuit_id", "baseline", "nvl(leaving, state) AS state"
            ),
            batch_label,
        )

    def result(self) -> DataFrame:
        return self.output.table("chart_points").read()

    def _with_baselines_filled(self, state_df: DataFrame, series: Series) -> DataFrame:
        """Fill each circuit's baseline from its first new values; ``n_lacking`` is how many were missing before."""
        first_values_expr = f"sort_array(collect_list(struct({POS}, {self.sensor} AS value))).value AS firsts"
        first_values = (
            series.rows.filter(f"{POS} < {self.baseline_values}")
            .groupBy("circuit_id")
            .agg(F.expr(first_values_expr))
        )
        return state_df.join(first_values, "circuit_id", "full").selectExpr(
            "circuit_id",
            "state",
            f"{self.baseline_values} - nvl(array_size(baseline), 0) AS n_lacking",
            f"slice(concat(nvl(baseline, array()), nvl(firsts, array())), 1, {self.baseline_values}) AS baseline",
        )

    def _past_baseline(self, series: Series, circuit_states: DataFrame) -> Tracks:
        """Return the new values after a complete baseline, with their control limits and the state to resume from."""
        complete_baselines = with_array_moments(
            circuit_states.filter(f"size(baseline) = {self.baseline_values}"),
            "baseline",
        )
        limits = complete_baselines.selectExpr(
            "circuit_id",
            "state",
            "n_lacking",
            *(f"{sql} AS {name}" for name, sql in LIMIT_EXPRS.items()),
        )
        tracks = Tracks.of(series, [self.sensor], keep=["reading_id"])
        offset_expr = f"int(greatest(n_lacking - {BLOCK}, 0))"
        sliced_columns = {
            name: F.expr(f"slice({name}, {offset_expr} + 1, int(n_rows))")
            for name in ("value", "reading_id")
        }
        return tracks.with_blocks(
            checkpoint(
                tracks.blocks.join(limits, "circuit_id").withColumns(sliced_columns)
            )
        )


def stream_control_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the readings through :class:`ControlCharts`, and return each circuit's pH control chart points."""
    return ControlCharts(spark, out_dir).replay(data_dir, n_batches)
