"""Tracks: the values of one measure in one series, packed into one array per block.

Control charts are recurrences, which SQL window functions can't express. Packing gives Spark a few wide rows:
it plans, joins and aggregates per block, while tasks evaluate the recurrence over each block's array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from millwatch.functions.scalars import quoted
from millwatch.operators.features import numbers
from millwatch.operators.joins import MAX_BROADCAST_ROWS, null_safe_join, salted_join
from millwatch.operators.series import BLOCK, Series, SeriesSpec
from millwatch.session import checkpoint, checkpoint_by

_REQUESTS_PER_COPY = 256
_COPIES_PER_TASK = 8
# Struct of a block's keys and index, used as a null-safe join key.
_ARRAY_INDEX = "_place"


@dataclass(frozen=True)
class Tracks:
    """One row per track and block, with the array ``value``, its length ``n_rows`` and non-null count ``n_values``.

    ``keys`` identify a track. ``kept`` lists extra arrays, such as ids and timestamps, aligned with ``value``.
    ``n_blocks`` is an upper bound on the row count, and ``split`` is true if a track may span several blocks.
    ``stored_by`` lists the columns that the blocks are partitioned by, if any. ``shared`` is true if the tracks
    are exploded from arrays that are stored once for many tracks.
    """

    blocks: DataFrame
    keys: tuple[str, ...]
    kept: tuple[str, ...]
    n_blocks: int
    tasks: int
    split: bool
    stored_by: tuple[str, ...] = ()
    shared: bool = False

    @classmethod
    def of(
        cls,
        series: Series,
        measures: Sequence[str],
        keep: Sequence[str] = (),
        drop_missing: bool = False,
        label: str = "sensor",
    ) -> Tracks:
        """Pack each measure of each series into a track, storing the measure name in the ``label`` column."""
        input_schema = series.rows.schema.toNullable().add(BLOCK, "long")
        block_keys = [*series.spec.keys, BLOCK]
        schema = StructType(
            [
                *(input_schema[name] for name in block_keys),
                *StructType.fromDDL(
                    f"{label} string, n_rows bigint, n_values bigint, value array<double>"
                ),
                *(
                    StructField(name, ArrayType(input_schema[name].dataType))
                    for name in keep
                ),
            ]
        )
        column_names = schema.names

        def pack_block(block: pa.Table, _: int) -> pa.Table:
            tracks = [block.select([measure, *keep]) for measure in measures]
            if drop_missing:
                tracks = [track.filter(track[0].is_valid()) for track in tracks]
            lengths = [len(track) for track in tracks]
            offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
            arrays = [[track[0].cast(pa.float64(), safe=False) for track in tracks]]
            arrays += [
                [track[index + 1] for track in tracks] for index in range(len(keep))
            ]
            concatenated = [
                pa.concat_arrays([part.combine_chunks() for part in parts])
                for parts in arrays
            ]
            columns = [
                *(pa.repeat(block[name][0], len(tracks)) for name in block_keys),
                pa.array(measures),
                pa.array(lengths),
                pa.array([len(track) - track[0].null_count for track in tracks]),
                *(pa.ListArray.from_arrays(offsets, values) for values in concatenated),
            ]
            return pa.table(columns, names=column_names)

        packed = series.map_blocks(pack_block, schema)
        packed = checkpoint(packed) if series.split else packed
        keys = (*series.spec.keys, label)
        return cls(
            packed,
            keys,
            tuple(keep),
            series.n_blocks * len(measures),
            series.tasks,
            series.split,
        )

    @classmethod
    def for_requests(
        cls,
        series: Series,
        measures: Sequence[str],
        keep: Sequence[str],
        requests: DataFrame,
        key: str,
        label: str,
    ) -> Tracks:
        """Build one track per request, matching on the series keys and the measure name in the ``label`` column.

        Each block is stored once per batch of requests. The per-request copies exist only in memory.
        """
        keys = list(series.spec.keys)
        block_keys = [*series.spec.keys, BLOCK]
        packed = checkpoint(_pack_columns(series, measures, keep), release=True)
        batch_index_sql = f"(row_number() {SeriesSpec(series.spec.keys, (key,)).over()} - 1) DIV {_REQUESTS_PER_COPY}"
        request_struct = F.struct(
            *(quoted(name) for name in requests.columns if name not in keys)
        )
        batches = requests.withColumn("_turn", F.expr(batch_index_sql)).groupBy(
            *keys, "_turn"
        )
        requested_blocks = checkpoint(
            batches.agg(F.collect_list(request_struct).alias("_requests")).join(
                packed.select(*block_keys), keys
            )
        )
        n_copies, n_blocks = requested_blocks.selectExpr(
            "count(*)", "nvl(sum(size(_requests)), 0)"
        ).first()

        copies = salted_join(
            requested_blocks, packed, block_keys, _COPIES_PER_TASK, _COPIES_PER_TASK
        )
        if n_blocks <= MAX_BROADCAST_ROWS:
            copies = checkpoint(copies, release=True)
        else:
            n_tasks = max(series.tasks, n_copies // _COPIES_PER_TASK)
            copies = checkpoint_by(
                copies.withColumn(_ARRAY_INDEX, F.struct(*block_keys, "_turn")),
                _ARRAY_INDEX,
                n_tasks,
                release=True,
            )
        tracks = copies.select("*", F.inline("_tracks")).drop("_tracks", "_turn")
        matching_requests = F.filter(
            "_requests", lambda request: request[label] == F.col("_measure")
        )
        blocks = tracks.select("*", F.inline(matching_requests)).drop(
            "_requests", "_measure"
        )
        return cls(
            blocks,
            (key,),
            tuple(keep),
            n_blocks,
            series.tasks,
            series.split,
            shared=True,
        )

    def over(self, frame: str = "") -> str:
        """Return the ``OVER`` clause for a window partitioned by track and ordered by block."""
        return SeriesSpec(self.keys, (BLOCK,)).over(frame)

    def with_blocks(self, blocks: DataFrame) -> Tracks:
        """Return a copy with ``blocks`` replaced by a DataFrame that has different columns or fewer rows."""
        return replace(self, blocks=blocks)

    def with_columns(self, **columns: str) -> Tracks:
        """Add columns defined by SQL expressions that are evaluated per block."""
        return self.with_blocks(
            self.blocks.withColumns(
                {name: F.expr(sql) for name, sql in columns.items()}
            )
        )

    def point_schema(self, ddl: str) -> StructType:
        """Return a per-point schema: one element field for each ``kept`` array, followed by the ``ddl`` fields."""
        block_schema = self.blocks.schema
        element_fields = [
            StructField(name, block_schema[name].dataType.elementType)
            for name in self.kept
        ]
        return StructType([*element_fields, *StructType.fromDDL(ddl)])

    def with_facts(self, block_stats: DataFrame) -> Tracks:
        """Inner join a DataFrame with one row per block, adding its columns and dropping unmatched blocks.

        The statistics are computed without the arrays, so a window over a long track shuffles only summaries.
        If they are too large to broadcast, the blocks are partitioned once and later joins reuse that partitioning.
        """
        block_keys = (*self.keys, BLOCK)
        block_stats = checkpoint(block_stats)
        if self.n_blocks <= MAX_BROADCAST_ROWS:
            return self.with_blocks(
                null_safe_join(
                    self.blocks, block_stats, block_keys, max_facts=self.n_blocks
                )
            )
        key_struct = F.struct(*map(quoted, block_keys))
        blocks = self.blocks
        if self.shared:
            indexed_stats = (
                null_safe_join(
                    blocks.select(*block_keys, _ARRAY_INDEX), block_stats, block_keys
                )
                .withColumn("_for", F.array(key_struct))
                .drop(*block_keys)
            )
            # An equality predicate would become a join key, and Spark would shuffle every track's copy of the arrays.
            joined = blocks.join(
                indexed_stats.hint("shuffle_hash"), _ARRAY_INDEX
            ).where(F.array_contains("_for", key_struct))
            return self.with_blocks(joined.drop("_for"))
        if self.stored_by != block_keys:
            blocks = checkpoint_by(
                blocks.withColumn(_ARRAY_INDEX, key_struct), _ARRAY_INDEX, self.tasks
            )
        keyed_stats = block_stats.withColumn(_ARRAY_INDEX, key_struct).drop(*block_keys)
        return replace(
            self,
            blocks=blocks.join(keyed_stats.hint("merge"), _ARRAY_INDEX),
            stored_by=block_keys,
        )

    def for_each(self, variants_sql: str, keys: Sequence[str], count: int) -> Tracks:
        """Replicate every track for each of ``count`` variants, given as a SQL array of structs."""
        blocks = self.blocks.selectExpr("*", f"inline({variants_sql})")
        return replace(
            self,
            blocks=blocks,
            keys=(*self.keys, *keys),
            n_blocks=self.n_blocks * count,
        )

    def map(
        self,
        func: Callable[[dict[str, Any]], Mapping[str, Any]],
        inputs: Sequence[str],
        schema: StructType | str,
        repeat: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func`` to each block, adding the track keys and the ``repeat`` columns to every output row.

        ``func`` receives the block's ``inputs``: ``value`` as doubles with NaN for null, ``kept`` arrays as
        Arrow arrays, and the rest as Python values. It must return the columns of ``schema``, all of equal length.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        passthrough_cols = list(dict.fromkeys([*self.keys, *repeat]))
        array_cols = [name for name in inputs if name in ("value", *self.kept)]
        scalar_cols = [name for name in inputs if name not in array_cols]
        input_df = self.blocks.select(*dict.fromkeys([*passthrough_cols, *inputs]))
        arrow_schema = to_arrow_schema(schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    block = {name: batch[name][row].as_py() for name in scalar_cols}
                    block |= {name: batch[name][row].values for name in array_cols}
                    result = func(block | {"value": numbers(block["value"])})
                    result_arrays = [
                        pa.array(result[field.name], field.type, from_pandas=True)
                        for field in arrow_schema
                    ]
                    passthrough_arrays = [
                        pa.repeat(batch[name][row], len(result_arrays[0]))
                        for name in passthrough_cols
                    ]
                    yield pa.record_batch(
                        passthrough_arrays + result_arrays,
                        names=passthrough_cols + arrow_schema.names,
                    )

        return input_df.mapInArrow(
            process_batches,
            StructType(
                [*(input_df.schema[name] for name in passthrough_cols), *schema]
            ),
        )


def _pack_columns(
    series: Series, measures: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per block, with all measures nested in ``_tracks`` and each ``keep`` array stored once."""
    input_schema = series.rows.schema.toNullable().add(BLOCK, "long")
    block_keys = [*series.spec.keys, BLOCK]
    track_schema = StructType.fromDDL(
        "_measure string, n_rows bigint, n_values bigint, value array<double>"
    )
    extra_fields = [
        StructField(name, ArrayType(input_schema[name].dataType)) for name in keep
    ]
    schema = StructType(
        [
            *(input_schema[name] for name in block_keys),
            StructField("_tracks", ArrayType(track_schema)),
            *extra_fields,
        ]
    )
    column_names = schema.names
    track_field_names = track_schema.names

    def pack_block(block: pa.Table, _: int) -> pa.Table:
        values = [
            block[measure].cast(pa.float64(), safe=False).combine_chunks()
            for measure in measures
        ]
        offsets = pa.array(np.arange(len(values) + 1) * len(block), pa.int32())
        counts = [
            [len(array) for array in values],
            [len(array) - array.null_count for array in values],
        ]
        track_arrays = [
            *map(pa.array, [measures, *counts]),
            pa.ListArray.from_arrays(offsets, pa.concat_arrays(values)),
        ]
        arrays = [
            pa.StructArray.from_arrays(track_arrays, track_field_names),
            *(block[name].combine_chunks() for name in keep),
        ]
        list_columns = [
            pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        return pa.table(
            [*(block[name].slice(0, 1) for name in block_keys), *list_columns],
            names=column_names,
        )

    return series.map_blocks(pack_block, schema)
