"""Range partitioning of long series into pieces that separate tasks can process.

Planning reads only the key and order columns: a sample proposes the boundaries and, when row positions are
needed, one exact pass counts each piece. The plan has a bounded number of entries, and each row is assigned to
its piece by binary search. The full rows are then shuffled once, already tagged with their piece's start offset.
Spark's built-in range partitioning is unsuitable because a downstream window would not recognise it and would
shuffle again. Sampling affects only how balanced the pieces are, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millwatch.functions.scalars import named_columns, quoted
from millwatch.operators.joins import null_safe_join

# A row's piece ID, increasing in series order; negative for an unsplit series.
PIECE_COL = "_piece"
# The position of the piece's first row in its series.
START_COL = "_start"
# The length of the whole series if it was split and counted; otherwise null.
PIECE_LENGTH = "_cut_length"

MAX_PIECES = 100_000
SAMPLES_PER_PIECE = 32


@dataclass(frozen=True)
class SeriesPartitionPlan:
    """Partition boundaries for long series. ``entries`` has one row per piece, grouped by series and in order.

    An entry holds the piece's ``_series`` key, the order values of its ``first`` row, its ``start`` offset and
    the series ``length``. In a counted plan it also marks where the halo begins: the trailing rows that are
    replicated into the next piece.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    entries: pa.Table
    halo: int = 0

    @classmethod
    def sampled(
        cls,
        df: DataFrame,
        keys: tuple[str, ...],
        order: tuple[str, ...],
        rows_per_piece: int,
    ) -> SeriesPartitionPlan:
        """Sample boundaries for pieces of about ``rows_per_piece`` rows, for series well over that length."""
        sort_keys_df = df.selectExpr(
            f"struct({_key_list_sql(keys)}) AS _series", f"{_place(order)} AS first"
        )
        fraction = min(SAMPLES_PER_PIECE / rows_per_piece, 1.0)
        sample_df = (
            sort_keys_df.sample(fraction=fraction, seed=0)
            .groupBy("_series", "first")
            .count()
        )
        order_by = ", ".join(
            f"first.by_{index} NULLS LAST" for index in range(len(order))
        )
        ranked_df = sample_df.selectExpr(
            "_series",
            "first",
            "0L AS start",
            "bigint(NULL) AS length",
            f"row_number() OVER (PARTITION BY _series ORDER BY {order_by}) - 1 AS rank",
            f"count(*) OVER (PARTITION BY _series) > {1.5 * SAMPLES_PER_PIECE} AS is_long",
            f"max(count) OVER (PARTITION BY _series) >= {SAMPLES_PER_PIECE} AS has_many_copies",
        )
        boundaries_df = ranked_df.where(
            f"(is_long OR has_many_copies) AND rank % {SAMPLES_PER_PIECE} = 0"
        )
        return cls(
            keys,
            order,
            _collect_as_arrow(boundaries_df.sortWithinPartitions("_series", "rank")),
        )

    @property
    def has_many_copies(self) -> bool:
        """Whether the sample contains a row with enough duplicates to fill a piece on their own."""
        return any(self.entries["has_many_copies"].to_pylist())

    def counted(
        self, df: DataFrame, halo: int, distinct: bool, n_tasks: int
    ) -> SeriesPartitionPlan:
        """Count the rows of each piece exactly. A piece shorter than ``halo`` is merged with the next one."""
        indexed_df = self._locate(df, "inner")
        if distinct or halo:
            order_by_desc = ", ".join(
                f"{quoted(name)} DESC NULLS FIRST" for name in self.order
            )
            piece_window = f"OVER (PARTITION BY _index ORDER BY {order_by_desc})"
            ranked_df = indexed_df.repartitionById(n_tasks, "_index").selectExpr(
                "_index",
                f"{_place(self.order)} AS place",
                f"dense_rank() {piece_window} AS from_end",
                f"lead(false, 1, true) {piece_window} AS is_first",
            )
            piece_aggs = named_columns(
                n="bigint(max(from_end))",
                lends_from=f"max(IF(from_end = {halo}, place, NULL))",
            )
            pieces_df = (
                ranked_df.where(f"is_first OR from_end = {halo}")
                .groupBy("_index")
                .agg(*piece_aggs)
            )
        else:
            pieces_df = indexed_df.groupBy("_index").agg(
                *named_columns(n="count(*)", lends_from="int(NULL)")
            )

        series_window = "OVER (PARTITION BY _series ORDER BY _index)"
        entry = F.get(_as_array_column(df.sparkSession, self.entries), "_index")
        offsets_df = pieces_df.withColumns(
            {"_series": entry["_series"], "first": entry["first"]}
        ).selectExpr(
            "*",
            f"sum(n) {series_window} - n AS start",
            "sum(n) OVER (PARTITION BY _series) AS length",
            f"lag(lends_from) {series_window} AS borrows_from",
            f"nvl(lag(n) {series_window} >= {halo}, true) AS stays",
        )
        next_piece_exprs = (
            f"lead(start) {series_window} AS next_start",
            f"lead(borrows_from) {series_window} AS lends_from",
        )
        entries_df = offsets_df.where("stays").selectExpr(
            "_series", "first", "start", "length", *next_piece_exprs
        )
        return replace(
            self,
            entries=_collect_as_arrow(
                entries_df.sortWithinPartitions("_series", "start")
            ),
            halo=halo,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``PIECE_COL``, ``START_COL`` and ``PIECE_LENGTH``, and copy each piece's last ``halo`` rows into the next."""
        entry = F.get(_as_array_column(df.sparkSession, self.entries), "_index")
        own_piece = _piece_struct(
            f"nvl(_index, {_unsplit_piece_id_sql(self.keys)})",
            "nvl(_entry.start, 0)",
            "_entry.length",
        )
        target_pieces = F.array(own_piece)
        if self.halo:
            is_halo_row = F.expr("_entry.lends_from IS NOT NULL") & self._has_reached(
                F.col("_entry.lends_from")
            )
            next_piece = _piece_struct(
                "_index + 1", "_entry.next_start", "_entry.length"
            )
            target_pieces = F.when(
                is_halo_row, F.array(own_piece, next_piece)
            ).otherwise(target_pieces)
        return (
            self._locate(df, "left")
            .withColumn("_entry", entry)
            .select(*map(quoted, df.columns), F.inline(target_pieces))
        )

    def _has_reached(self, boundary: Column) -> Column:
        """Whether a row sorts at or after ``boundary``. Comparing field by field is much faster than comparing structs."""
        is_at_or_after = F.lit(True)
        for index, name in reversed(list(enumerate(self.order))):
            bound = boundary[f"by_{index}"]
            value = F.col(quoted(name))
            is_at_or_after = F.when(bound.eqNullSafe(value), is_at_or_after).otherwise(
                F.coalesce(bound < value, value.isNull())
            )
        return is_at_or_after

    def _locate(self, df: DataFrame, how: str) -> DataFrame:
        """Add ``_index``, the index of the plan entry for each row. A ``left`` join keeps series without entries."""
        spark = df.sparkSession
        n_entries = len(self.entries)
        if self.keys:
            entries_df = _create_df_from_arrow(
                spark,
                series=self.entries["_series"],
                _index=pa.array(range(n_entries), pa.int32()),
            )
            by_series = (
                entries_df.select("series.*", "_index")
                .coalesce(1)
                .groupBy(*map(quoted, self.keys))
            )
            ranges_df = by_series.agg(
                F.min("_index").alias("_low"), F.max("_index").alias("_high")
            )
            df = null_safe_join(df, ranges_df, self.keys, how, max_facts=n_entries)
        else:
            df = df.withColumns({"_low": F.lit(0), "_high": F.lit(n_entries - 1)})

        def binary_search(boundaries: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                candidate = index + step
                can_advance = (candidate <= F.col("_high")) & self._has_reached(
                    boundaries[candidate]
                )
                return F.when(can_advance, candidate).otherwise(index)

            return F.aggregate(
                F.lit([2**bit for bit in reversed(range(n_entries.bit_length()))]),
                "_low",
                advance,
            )

        # A subquery can't be written inside a higher-order function. Catalyst inlines it, so rows don't carry the array.
        df = df.withColumn(
            "_firsts",
            _as_array_column(spark, pa.Table.from_struct_array(self.entries["first"])),
        )
        index = F.when(
            F.col("_low").isNotNull(), F.transform(F.array("_firsts"), binary_search)[0]
        )
        return df.withColumn("_index", index).drop("_firsts")


def add_unsplit_piece_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the same columns as :meth:`SeriesPartitionPlan.apply` without splitting any series."""
    return df.select(
        "*",
        F.inline(
            F.array(_piece_struct(_unsplit_piece_id_sql(keys), "0L", "bigint(NULL)"))
        ),
    )


def _key_list_sql(keys: Sequence[str]) -> str:
    return ", ".join(map(quoted, keys)) or "0"


def _place(order: Sequence[str]) -> str:
    return f"struct({', '.join(f'{quoted(name)} AS by_{index}' for index, name in enumerate(order))})"


def _unsplit_piece_id_sql(keys: Sequence[str]) -> str:
    return f"-1 - pmod(hash({_key_list_sql(keys)}), {2**30})"


def _piece_struct(piece_sql: str, start_sql: str, length_sql: str) -> Column:
    return F.expr(
        f"struct({piece_sql} AS {PIECE_COL}, {start_sql} AS {START_COL}, {length_sql} AS {PIECE_LENGTH})"
    )


def _collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect to an Arrow table with all fields nullable, which Arrow requires for the fields of a null struct."""
    return (
        df.select(F.struct("*").cast(df.schema.toNullable()).alias("entry"))
        .select("entry.*")
        .toArrow()
    )


def _create_df_from_arrow(spark: SparkSession, **columns: Sequence) -> DataFrame:
    table = pa.table(columns)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def _as_array_column(spark: SparkSession, entries: pa.Table) -> Column:
    """Expose the entries to every task as an array-valued scalar subquery, to avoid embedding them as literals."""
    list_array = pa.ListArray.from_arrays(
        [0, len(entries)], entries.to_struct_array().combine_chunks()
    )
    return _create_df_from_arrow(spark, entries=list_array).scalar()
