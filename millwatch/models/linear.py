"""Ridge regression from sums that Spark aggregates in one pass; only the small normal equations are solved locally."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from millwatch.functions.scalars import quoted
from millwatch.models.scoring import LinearModel
from millwatch.operators.features import numbers
from millwatch.session import checkpoint

_SHARDS_PER_TASK = 12


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(list(map(numbers, columns)))


@dataclass(frozen=True)
class PackedDataset:
    """Rows without missing values, packed into bounded-size matrices (inputs first) to avoid converting on each pass."""

    matrices: RDD[np.ndarray]
    n_inputs: int
    n_targets: int

    @classmethod
    def of(
        cls, df: DataFrame, inputs: Sequence[str], targets: Sequence[str]
    ) -> PackedDataset:
        """Pack the rows into matrices and checkpoint them."""
        n_columns = len(inputs) + len(targets)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"matrix": [_to_matrix(batch.columns).tobytes()]})
                for batch in batches
            )

        packed_df = checkpoint(
            df.selectExpr(*map(quoted, [*inputs, *targets])).mapInArrow(
                pack_batches, "matrix binary"
            )
        )
        return cls(
            packed_df.rdd.map(
                lambda row: np.frombuffer(row.matrix).reshape(-1, n_columns)
            ),
            len(inputs),
            len(targets),
        )

    @classmethod
    def shuffled(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        targets: Sequence[str],
        id_column: str,
        n_shards: int,
    ) -> PackedDataset:
        """Pack the rows into one matrix per shard. A row's shard and sort order depend only on the hash of its ID.

        Shards that don't fit in memory are re-read from the shuffle files, which are their only copy on disk.
        """
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            min(parallelism, n_shards), math.ceil(n_shards / _SHARDS_PER_TASK)
        )

        def split_by_task(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                id_hashes, matrix = batch[0].to_numpy(), _to_matrix(batch.columns[1:])
                row_task_ids = (id_hashes % n_shards % n_tasks).astype(np.int32)
                order = np.argsort(row_task_ids, kind="stable")
                task_ids, offsets = np.unique(row_task_ids[order], return_index=True)
                task_indices = np.split(order, offsets[1:])
                payloads = (
                    [values[indices].tobytes() for indices in task_indices]
                    for values in (id_hashes, matrix)
                )
                yield pa.record_batch(
                    [task_ids, *payloads], names=["task", "lots", "matrix"]
                )

        def build_shards(chunks: Iterable[Row]) -> Iterator[np.ndarray]:
            id_hashes, matrix_bytes = bytearray(), bytearray()
            for chunk in chunks:
                id_hashes += chunk.lots
                matrix_bytes += chunk.matrix
            id_hashes = np.frombuffer(id_hashes, np.int64)
            order = np.argsort(id_hashes)
            shard_ids = id_hashes[order] % n_shards
            for shard_id in np.unique(shard_ids):
                yield np.frombuffer(matrix_bytes).reshape(len(id_hashes), -1)[
                    order[shard_ids == shard_id]
                ]

        hashed_df = df.selectExpr(
            f"xxhash64({quoted(id_column)}) AS _lot", *map(quoted, [*inputs, *targets])
        )
        partitioned_df = hashed_df.mapInArrow(
            split_by_task, "task int, lots binary, matrix binary"
        ).repartitionById(n_tasks, "task")
        return cls(
            partitioned_df.rdd.mapPartitions(build_shards).cache(),
            len(inputs),
            len(targets),
        )

    def total(
        self, partition_fn: Callable[[Iterator[list[np.ndarray]]], np.ndarray]
    ) -> np.ndarray:
        """Apply ``partition_fn`` to each partition's (inputs, targets) matrix pairs and sum the resulting vectors."""
        n_inputs = self.n_inputs
        partial_sums = self.matrices.mapPartitions(
            lambda partition: [
                partition_fn(np.hsplit(matrix, [n_inputs]) for matrix in partition)
            ]
        )
        return partial_sums.treeReduce(np.add)

    def release(self) -> None:
        """Unpersist the matrices and clean up their shuffle files. A later pass would recompute them."""
        self.matrices.unpersist().cleanShuffleDependencies(blocking=True)


def fit_ridge(examples: PackedDataset, penalty: float = 1.0) -> np.ndarray:
    """Minimise the sum of squared errors plus ``penalty`` times the squared weights. Requires at least one example.

    Returns one column per target: the unpenalised intercept, followed by one weight per input.
    """
    n_coefficients = 1 + examples.n_inputs
    n_targets = examples.n_targets

    def sum_cross_products(matrices: Iterator[list[np.ndarray]]) -> np.ndarray:
        total = np.zeros((n_coefficients, n_coefficients + n_targets))
        for inputs, actual in matrices:
            augmented = np.column_stack([np.ones(len(inputs)), inputs, actual])
            total += augmented[:, :n_coefficients].T @ augmented
        return total.ravel()

    sums = examples.total(sum_cross_products).reshape(n_coefficients, -1)
    return np.linalg.solve(
        sums[:, :n_coefficients] + np.diag([0.0] + [penalty] * examples.n_inputs),
        sums[:, n_coefficients:],
    )


def fit_linear(
    df: DataFrame, inputs: Sequence[str], targets: Sequence[str], penalty: float = 1.0
) -> dict[str, LinearModel]:
    """Fit a ridge regression for each target. Requires at least one row and no missing values."""
    coefficients = fit_ridge(PackedDataset.of(df, inputs, targets), penalty)
    return {
        target: LinearModel(dict(zip(inputs, weights)), intercept)
        for target, (intercept, *weights) in zip(targets, coefficients.T.tolist())
    }
