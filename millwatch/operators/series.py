"""Skew-tolerant window operations over ordered series of any length.

``Window.partitionBy(key)`` sends a whole series to one task, which fails when one circuit holds a third of
the rows or when there is no partition key. This module first range-partitions long series into pieces. Each
piece accesses the preceding ones in one of two ways:

* through a *halo*, overlap rows copied from just before the piece, for lags and rolling windows;
* through a *carry*, one row that aggregates all preceding pieces, for running totals and forward fills.

Either way the rows are shuffled once. If all series are short, the plan is an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwatch.functions.scalars import named_columns, quoted
from millwatch.operators.joins import null_safe_join
from millwatch.operators.pieces import (
    PIECE_LENGTH,
    MAX_PIECES,
    PIECE_COL,
    START_COL,
    SeriesPartitionPlan,
    add_unsplit_piece_columns,
)
from millwatch.session import get_block_rows, checkpoint, estimate_task_count

# Zero-based position of a row within its series.
POS = "_pos"
# Position of a block's first row. A block is the slice of a series passed to a single Python UDF call.
BLOCK = "_block"

FRAME_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_TO_PREVIOUS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FRAME_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_PIECES_PER_TASK = 8


@dataclass(frozen=True)
class SeriesSpec:
    """Partition keys and sort columns of a series. The order is ascending, nulls last, and must have no ties."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def over(self, frame: str = "") -> str:
        """Return the ``OVER`` clause for a window over one series."""
        partition_by = (
            f"PARTITION BY {', '.join(map(quoted, self.keys))}" if self.keys else ""
        )
        order_by = ", ".join(f"{quoted(name)} NULLS LAST" for name in self.order)
        return f"OVER ({partition_by} ORDER BY {order_by} {frame})"


CIRCUIT_SPEC = SeriesSpec(keys=("circuit_id",), order=("ts", "reading_id"))


class SeriesSizes(NamedTuple):
    """Number of series, total row count and row count of the longest series, including duplicates."""

    n_series: int
    total: int
    longest: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SeriesSizes:
        """Compute the sizes of the series in ``df``, grouped by ``keys``."""
        lengths_df = df.groupBy(*keys).agg(*named_columns(_length="count(*)"))
        return cls(
            *lengths_df.selectExpr(
                "count(*)", "nvl(sum(_length), 0)", "nvl(max(_length), 0)"
            ).collect()[0]
        )


class Running(NamedTuple):
    """A running aggregate: ``sum``, ``min``, ``max`` or ``last`` of ``value`` over a window frame, ignoring nulls."""

    function: str
    value: str
    frame: str = FRAME_TO_CURRENT_ROW

    def along(self, value: str, over_clause: str) -> str:
        """Return SQL that aggregates ``value`` over the given window."""
        return f"{self.function}({value}){' IGNORE NULLS' if self.function == 'last' else ''} {over_clause}"

    def continued(self, local: str, carry: str) -> str:
        """Return SQL that combines a piece's local aggregate with its carry."""
        if self.frame == FRAME_ALL_ROWS:
            return f"coalesce({carry}, {local})"
        if self.function == "sum":
            return f"coalesce({carry} + {local}, {carry}, {local})"
        return {"min": "least", "max": "greatest", "last": "coalesce"}[
            self.function
        ] + f"({local}, {carry})"


@dataclass(frozen=True)
class Series:
    """Rows ordered within their series, with each row's position in ``POS``.

    ``padded`` holds the rows plus their halo copies. ``split`` indicates whether a series may span multiple
    pieces or blocks. ``n_pieces`` is an upper bound on the number of pieces in the range-partitioned series,
    and ``n_blocks`` on the total number of blocks.
    """

    padded: DataFrame
    spec: SeriesSpec
    halo: int
    split: bool
    n_pieces: int
    n_blocks: int
    tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        spec: SeriesSpec,
        distinct: bool = False,
        halo: int = 0,
        positions: bool = True,
        sizes: SeriesSizes | None = None,
        width: int = 1,
    ) -> Series:
        """Partition and order ``df`` with a lookback of ``halo`` rows. ``distinct`` deduplicates rows that tie.

        The key and order columns are scanned more than once, so checkpoint an input that is expensive to compute.
        Setting ``positions=False`` skips one scan but supports only running aggregates, and passing precomputed
        ``sizes`` skips another. ``width`` is the expected number of columns downstream: wider rows get more
        tasks, so that each task can still sort its partition in memory.
        """
        n_series, total_rows, max_length = sizes or SeriesSizes.of(df, spec.keys)
        block_rows = get_block_rows(df.sparkSession)
        n_tasks = estimate_task_count(df.sparkSession, total_rows, width)
        piece_rows = max(
            total_rows // min(_PIECES_PER_TASK * n_tasks, MAX_PIECES),
            block_rows // 4,
            2 * halo,
            1,
        )
        should_partition = max_length > 2 * max(piece_rows, block_rows)
        plan = (
            SeriesPartitionPlan.sampled(df, spec.keys, spec.order, piece_rows)
            if should_partition
            else None
        )
        is_split = max_length > block_rows or not spec.keys
        n_pieces = len(plan.entries) if plan else 0
        if n_pieces:
            if distinct and plan.has_many_copies:
                df = df.dropDuplicates([*spec.keys, *spec.order])
            if positions or halo:
                plan = plan.counted(df, halo, distinct, n_tasks)
            df = plan.apply(df).repartitionById(n_tasks, PIECE_COL)
        elif is_split:
            df = add_unsplit_piece_columns(df, spec.keys).repartitionById(
                n_tasks, PIECE_COL
            )
        else:
            df = df.repartition(n_tasks, *spec.keys)
        series = cls(
            df,
            spec,
            halo,
            is_split,
            n_pieces,
            n_series + n_pieces + total_rows // block_rows,
            n_tasks,
        )
        return series._in_order(distinct, positions or halo > 0)

    @property
    def rows(self) -> DataFrame:
        """The rows without halo copies or internal piece columns."""
        unpadded_df = (
            self.padded.filter(f"{POS} >= {START_COL}")
            if self.n_pieces and self.halo
            else self.padded
        )
        return unpadded_df.drop(PIECE_COL, START_COL, PIECE_LENGTH)

    def over(self, frame: str = "") -> str:
        """Return the ``OVER`` clause for a window over one piece and its halo."""
        return SeriesSpec(self._piece_keys, self.spec.order).over(frame)

    def lag(self, value: str, steps: int = 1) -> str:
        """Return SQL for ``value`` lagged by ``steps`` rows."""
        if steps > self.halo:
            raise ValueError(
                f"Looking {steps} rows back needs a halo of as many, not of {self.halo}."
            )
        return f"lag({value}, {steps}) {self.over()}"

    def length(self) -> str:
        """Return SQL for the row count of the current row's series."""
        unsplit_length = f"(max({POS}) {self.over(FRAME_ALL_ROWS)} + 1)"
        return (
            f"coalesce({PIECE_LENGTH}, {unsplit_length})"
            if self.split
            else unsplit_length
        )

    def with_columns(self, columns: Mapping[str, str]) -> Series:
        """Add columns from SQL expressions, which may use :meth:`lag` and :meth:`length`."""
        return replace(
            self,
            padded=self.padded.withColumns(
                {name: F.expr(sql) for name, sql in columns.items()}
            ),
        )

    def running(self, **aggregates: Running) -> Series:
        """Add running aggregates over each full series, one column per keyword argument."""
        if self.halo:
            raise ValueError("Running aggregates would count halo rows twice.")
        local_exprs = {
            name: agg.along(agg.value, self.over(agg.frame))
            for name, agg in aggregates.items()
        }
        if not self.n_pieces:
            return self.with_columns(local_exprs)

        total_exprs = {
            name: agg.along(agg.value, self.over(FRAME_TO_CURRENT_ROW))
            for name, agg in aggregates.items()
        }
        partitioned = replace(self, padded=self.padded.filter(f"{PIECE_COL} >= 0"))
        piece_totals_df = partitioned.with_columns(
            total_exprs | {"_closes": f"lead(false, 1, true) {self.over()}"}
        ).padded.filter("_closes")
        carry_spec = SeriesSpec(self.spec.keys, (PIECE_COL,))
        carry_exprs = [
            f"{agg.along(name, carry_spec.over(FRAME_ALL_ROWS if agg.frame == FRAME_ALL_ROWS else FRAME_TO_PREVIOUS_ROW))} AS _carried_{name}"
            for name, agg in aggregates.items()
        ]
        carries_df = checkpoint(
            piece_totals_df.selectExpr(*map(quoted, self._piece_keys), *carry_exprs)
        )
        joined_df = null_safe_join(
            self.with_columns(local_exprs).padded,
            carries_df,
            self._piece_keys,
            "left",
            self.n_pieces,
        )
        result_cols = {
            name: F.expr(agg.continued(name, f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            padded=joined_df.withColumns(result_cols).drop(
                *(f"_carried_{name}" for name in aggregates)
            ),
        )

    def map_blocks(
        self, func: Callable[[pa.Table, int], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func(block, n_halo)`` to each block, a sorted Arrow table that starts with ``n_halo`` halo rows.

        The table has the columns of :attr:`rows` plus ``BLOCK``. Blocks never span pieces, so no shuffle is needed.
        """
        block_rows = get_block_rows(self.padded.sparkSession)
        block_sql = "0L"
        if self.split:
            first_block, last_block = (
                f"{START_COL} + greatest({POS} + {offset} - {START_COL}, 0) div {block_rows} * {block_rows}"
                for offset in (0, self.halo)
            )
            block_sql = (
                f"explode(sequence({first_block}, {last_block}, {block_rows}))"
                if self.halo
                else first_block
            )
        blocks_df = self.padded.withColumn(BLOCK, F.expr(block_sql)).drop(
            START_COL, PIECE_LENGTH
        )

        def process_block(table: pa.Table) -> pa.Table:
            positions = table[POS].to_numpy()
            if np.any(positions[1:] < positions[:-1]):
                table = table.take(np.argsort(positions))
            return func(table, int(table[BLOCK][0].as_py() - positions.min()))

        return blocks_df.groupBy(
            *self._piece_keys, *([BLOCK] if self.split else [])
        ).applyInArrow(process_block, schema)

    @property
    def _piece_keys(self) -> tuple[str, ...]:
        return (*self.spec.keys, PIECE_COL) if self.split else self.spec.keys

    def _in_order(self, distinct: bool, positions: bool) -> Series:
        columns = {
            "_is_copy": (
                f"row_number() {self.over()} > rank() {self.over()}"
                if distinct
                else "false"
            )
        }
        if positions:
            first_pos = (
                f"greatest({START_COL} - {self.halo}, 0)" if self.split else "0L"
            )
            columns[POS] = (
                f"{first_pos} + {'dense_rank' if distinct else 'row_number'}() {self.over()} - 1"
            )
        return replace(
            self,
            padded=self.with_columns(columns)
            .padded.filter("NOT _is_copy")
            .drop("_is_copy"),
        )
