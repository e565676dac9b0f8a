"""Chronological train, validation and test splits."""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millwatch.functions.scalars import double, named_columns, quoted
from millwatch.functions.times import floor_time, from_micros, to_micros
from millwatch.operators.series import (
    CIRCUIT_SPEC,
    POS,
    Series,
    SeriesSpec,
    SeriesSizes,
)

IS_TRAIN = "split = 'train'"
IS_VAL = "split = 'val'"
IS_TEST = "split = 'test'"
HOLDOUT_FRACTION = 0.15

_HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class SplitFractions:
    """Fractions of rows in the train and validation splits. The remainder is the test split."""

    train: float = 0.7
    val: float = 0.15

    def __post_init__(self) -> None:
        if not (0 < self.train < 1 and 0 < self.val < 1):
            raise ValueError(f"Each fraction must lie strictly between 0 and 1: {self}")
        if self.train + self.val >= 1:
            raise ValueError(f"The fractions must leave rows to test on: {self}")

    @property
    def ends(self) -> tuple[float, float]:
        """The cumulative fractions at which the train and validation splits end."""
        return self.train, self.train + self.val


def _split_label(in_train: Column, before_test: Column) -> Column:
    return F.when(in_train, "train").when(before_test, "val").otherwise("test")


def split_per_series(
    series: Series, fractions: SplitFractions = SplitFractions()
) -> Series:
    """Add a ``split`` column based on each row's position within its series. Boundaries round half to even."""
    in_train, before_test = (
        f"{POS} < rint({series.length()} * {double(end)})" for end in fractions.ends
    )
    return series.with_columns(
        {
            "split": f"CASE WHEN {in_train} THEN 'train' WHEN {before_test} THEN 'val' ELSE 'test' END"
        }
    )


@dataclass(frozen=True)
class SplitBoundaries:
    """Table-wide split boundaries: the sort keys of the first rows after the train and validation splits.

    The boundaries are plain predicates, so they apply to any DataFrame derived from the table without a join
    and are pushed down to the Parquet scan as time filters.
    """

    order: tuple[str, ...]
    first_val: Row | None = None
    first_test: Row | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        fractions: SplitFractions = SplitFractions(),
        order: tuple[str, ...] = CIRCUIT_SPEC.order,
    ) -> SplitBoundaries:
        """Compute the exact boundaries, counting duplicates once.

        Hourly row counts locate the hours that contain a boundary, so only those hours need sorting.
        """
        time_col = quoted(order[0])
        sort_keys_df = df.selectExpr(
            *map(quoted, order), f"{floor_time(time_col, _HOUR)} AS _hour"
        )
        key_counts_df = sort_keys_df.groupBy(sort_keys_df.columns).agg(
            *named_columns(_copies="count(*)")
        )
        hourly_counts = sorted(
            key_counts_df.groupBy("_hour").agg(F.count("*"), F.sum("_copies")).collect()
        )
        start_positions = list(
            accumulate((n_distinct for _, n_distinct, _ in hourly_counts), initial=0)
        )
        boundary_keys, counts_by_hour = [], {}
        for position in (round(start_positions[-1] * end) for end in fractions.ends):
            if position < start_positions[-1]:
                index = bisect_right(start_positions, position) - 1
                hour, _, counts_by_hour[hour] = hourly_counts[index]
                boundary_keys.append((hour, position - start_positions[index]))
        if not boundary_keys:
            return cls(order)
        candidates_df = sort_keys_df.filter(
            " OR ".join(
                f"{time_col} >= '{hour}' AND {time_col} < '{hour + _HOUR}'"
                for hour in counts_by_hour
            )
        )
        sizes = SeriesSizes(
            len(counts_by_hour),
            sum(counts_by_hour.values()),
            max(counts_by_hour.values()),
        )
        ranked_df = Series.of(
            candidates_df, SeriesSpec(("_hour",), order), distinct=True, sizes=sizes
        ).rows
        is_boundary = " OR ".join(
            f"_hour = '{hour}' AND {POS} = {offset}" for hour, offset in boundary_keys
        )
        boundary_rows = {
            (row["_hour"], row[POS]): row
            for row in ranked_df.filter(is_boundary).collect()
        }
        return cls(order, *(boundary_rows[key] for key in boundary_keys))

    @property
    def train(self) -> Column:
        """A predicate that matches rows in the train split."""
        return self._before(self.first_val)

    @property
    def test(self) -> Column:
        """A predicate that matches rows in the test split."""
        return ~self._before(self.first_test)

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column that labels each row ``train``, ``val`` or ``test``."""
        return df.withColumn(
            "split", _split_label(self.train, self._before(self.first_test))
        )

    def _before(self, boundary: Row | None) -> Column:
        if boundary is None:
            return F.lit(True)
        is_before = F.lit(False)
        for name in reversed(self.order):
            column = F.col(quoted(name))
            bound = F.lit(str(boundary[name]))
            is_before = (column < bound) | ((column == bound) & is_before)
        return is_before


def get_train_readings(df: DataFrame) -> DataFrame:
    """Return the deduplicated, timestamped readings in the train split."""
    return df.filter(SplitBoundaries.of(df).train).distinct()


def hold_out_latest(df: DataFrame) -> DataFrame:
    """Set ``split`` to ``val`` for the most recent of a model's stored rows and to ``train`` for the rest."""
    boundaries = SplitBoundaries.of(
        df, SplitFractions(train=1 - HOLDOUT_FRACTION, val=HOLDOUT_FRACTION / 2)
    )
    return df.withColumn("split", _split_label(boundaries.train, F.lit(True)))


def split_approximately(
    df: DataFrame,
    fractions: SplitFractions = SplitFractions(),
    time_col: str = "ts",
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``split`` and the cutoff times ``train_end`` and ``val_end``, with a rank error of about 1/accuracy."""
    percentiles = ", ".join(map(double, fractions.ends))
    ((cutoffs,),) = df.selectExpr(
        f"percentile_approx({to_micros(quoted(time_col))}, array({percentiles}), {accuracy})"
    ).collect()
    train_end, val_end = (
        F.expr(from_micros(str(cutoff))) for cutoff in cutoffs or ["NULL", "NULL"]
    )
    column = F.col(quoted(time_col))
    return df.withColumns(
        {
            "split": _split_label(column <= train_end, column <= val_end),
            "train_end": train_end,
            "val_end": val_end,
        }
    )
