"""A sequence model that predicts all targets from a window of standardised readings.

Each window is mean-pooled over several spans that end at its last row, which preserves timing information at a
coarser resolution for older readings. A small neural network maps the pooled features to the targets. It is
initialised from a ridge regression; in each epoch, gradient descent runs on every shard and Spark averages the
parameters (Zinkevich et al. 2010). Shards have a fixed size and are assigned by ID hash, so the model doesn't depend
on the cluster. Windows are never materialised, so memory usage doesn't grow with window length.

Pooled features are many times larger than the raw readings. When they are too large for one task, segments of
readings are therefore hash-partitioned into shuffle groups, and in each epoch a task pools its group's windows and
splits them into shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millwatch.functions.scalars import named_columns, quoted
from millwatch.models.linear import PackedDataset, fit_ridge
from millwatch.models.scoring import Model, score_series
from millwatch.operators.features import Feature, add_features, numbers
from millwatch.operators.rolling import trailing_means
from millwatch.operators.series import POS, Series, SeriesSpec
from millwatch.operators.splits import IS_TRAIN, IS_VAL
from millwatch.session import checkpoint, create_small_df
from millwatch.sources.tables import nullify_non_finite

_WINDOWS_PER_SEGMENT = 512
_SHARDS_PER_SHUFFLE_GROUP = 20


@dataclass(frozen=True)
class SequenceSettings:
    """Window length, pooling spans, network size and training hyperparameters."""

    length: int = 180
    spans: tuple[int, ...] = (1, 30, 90, 180)
    hidden_units: int = 32
    weight_decay: float = 0.01
    learning_rate: float = 0.02
    batch_rows: int = 128
    shard_rows: int = 8192
    max_passes: int = 30
    patience: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(1 <= span <= self.length for span in self.spans):
            raise ValueError("Every span must lie within the window.")

    def pooled(self, inputs: Sequence[str]) -> list[Feature]:
        """Return the network's input features: the mean of each input over each span."""
        return [Feature(name, "mean", span) for span in self.spans for name in inputs]


def _in_order(rows: DataFrame, spec: SeriesSpec, settings: SequenceSettings) -> Series:
    return Series.of(rows, spec, distinct=True, halo=settings.length - 1)


def pool_windows(
    rows: DataFrame, spec: SeriesSpec, inputs: Sequence[str], settings: SequenceSettings
) -> DataFrame:
    """Return the last row of every full window, with the window's pooled features."""
    series = _in_order(rows, spec, settings)
    return add_features(
        series, settings.pooled(inputs), where=f"{POS} >= {series.halo}"
    )


def score_windows(
    rows: DataFrame,
    spec: SeriesSpec,
    inputs: Sequence[str],
    settings: SequenceSettings,
    models: Mapping[str, Model],
    keep: Sequence[str],
) -> DataFrame:
    """Pool the windows as in :func:`pool_windows` and score them for each target in the same pass."""
    series = _in_order(rows, spec, settings)
    scored_df = score_series(series, settings.pooled(inputs), models, [*keep, POS])
    return scored_df.filter(f"{POS} >= {series.halo}").drop(POS)


@dataclass(frozen=True)
class WindowDataset:
    """Segments of consecutive windows, stored as their underlying rows (no missing values) and pooled on each read."""

    spec: SeriesSpec
    inputs: Sequence[str]
    targets: Sequence[str]
    settings: SequenceSettings

    def stored(self, rows: DataFrame) -> PackedDataset:
        """Checkpoint the segments and return all windows, one matrix per segment."""
        segments_df = checkpoint(self._packed(rows).select("cells"), release=True)
        return PackedDataset(
            segments_df.rdd.map(self._pooled), self._n_features, len(self.targets)
        )

    def shuffled(self, rows: DataFrame, n_shards: int) -> PackedDataset:
        """Return all windows, one matrix per shard. Segments hash to shuffle groups, and window IDs hash to shards."""
        n_groups = math.ceil(n_shards / _SHARDS_PER_SHUFFLE_GROUP)
        shards_per_group = math.ceil(n_shards / n_groups)

        def build_shards(segments: Iterable[Row]) -> Iterable[np.ndarray]:
            segments = list(segments)
            id_hashes = np.frombuffer(
                b"".join(segment.lots for segment in segments), np.int64
            )
            dest_indices = np.argsort(
                np.lexsort([id_hashes, id_hashes % shards_per_group])
            )
            matrix = np.empty((len(id_hashes), self._n_features + len(self.targets)))
            for windows in map(self._pooled, segments):
                matrix[dest_indices[: len(windows)]], dest_indices = (
                    windows,
                    dest_indices[len(windows) :],
                )
            return filter(
                len,
                np.split(matrix, np.bincount(id_hashes % shards_per_group).cumsum()),
            )

        partitioned_df = self._packed(rows).repartitionById(
            n_groups, F.expr(f"int(pmod(place, {n_groups}))")
        )
        return PackedDataset(
            partitioned_df.rdd.mapPartitions(build_shards),
            self._n_features,
            len(self.targets),
        )

    @property
    def _n_features(self) -> int:
        return len(self.inputs) * len(self.settings.spans)

    def _packed(self, rows: DataFrame) -> DataFrame:
        """Return each segment's key hash (``place``), window ID hashes (``lots``) and compressed rows (``cells``)."""
        lookback = self.settings.length - 1

        def pack_segments(block: pa.Table, n_halo: int) -> pa.Table:
            positions, segment_hashes, id_hashes = (
                block[name].to_numpy() for name in (POS, "_place", "_lot")
            )
            values = np.array(
                [numbers(block[name]) for name in (*self.inputs, *self.targets)]
            )
            window_ends = np.arange(max(n_halo, lookback), len(block))
            segments = list(
                filter(
                    len,
                    np.split(
                        window_ends,
                        np.flatnonzero(
                            positions[window_ends] % _WINDOWS_PER_SEGMENT == 0
                        ),
                    ),
                )
            )
            payloads = (
                values[:, segment[0] - lookback : segment[-1] + 1].tobytes()
                for segment in segments
            )
            return pa.table(
                {
                    "place": pa.array(
                        [segment_hashes[segment[0]] for segment in segments], pa.int64()
                    ),
                    "lots": pa.array(
                        [id_hashes[segment].tobytes() for segment in segments],
                        pa.binary(),
                    ),
                    "cells": pa.array(
                        [
                            pa.compress(payload, "zstd", asbytes=True)
                            for payload in payloads
                        ],
                        pa.binary(),
                    ),
                }
            )

        segment_key = ", ".join(
            [*map(quoted, self.spec.keys), f"{POS} DIV {_WINDOWS_PER_SEGMENT}"]
        )
        hash_exprs = {
            "_place": f"xxhash64({segment_key})",
            "_lot": f"xxhash64({quoted(self.spec.order[-1])})",
        }
        series = _in_order(rows, self.spec, self.settings).with_columns(hash_exprs)
        return series.map_blocks(
            pack_segments, "place bigint, lots binary, cells binary"
        )

    def _pooled(self, segment: Row) -> np.ndarray:
        with pa.input_stream(pa.py_buffer(segment.cells), compression="zstd") as stream:
            values = (
                np.frombuffer(stream.read())
                .reshape(len(self.inputs) + len(self.targets), -1)
                .T
            )
        inputs, actual = np.hsplit(values, [len(self.inputs)])
        lookback = self.settings.length - 1
        return np.hstack(
            [
                *trailing_means(
                    np.ascontiguousarray(inputs), self.settings.spans, lookback
                ),
                actual[lookback:],
            ]
        )


def count_windows(
    rows: DataFrame, spec: SeriesSpec, settings: SequenceSettings
) -> dict[str, int]:
    """Count the rows :func:`pool_windows` would return per ``split``, without pooling. ``split`` must be a series key."""
    distinct_df = rows.select(*map(quoted, [*spec.keys, *spec.order])).distinct()
    counts_df = distinct_df.groupBy(*map(quoted, spec.keys)).agg(
        *named_columns(n=f"greatest(count(*) - {settings.length - 1}, 0)")
    )
    return dict(counts_df.groupBy("split").sum("n").collect())


@dataclass(frozen=True, eq=False)
class Network:
    """A linear map plus one hidden layer, from ``features`` to ``targets``, with all parameters in one flat vector."""

    features: tuple[str, ...]
    targets: tuple[str, ...]
    hidden_units: int
    parameters: np.ndarray

    @classmethod
    def from_frame(cls, df: DataFrame) -> Network:
        """Load a network serialised by :meth:`to_frame`."""
        row = df.first()
        return cls(
            tuple(row.features),
            tuple(row.targets),
            row.hidden_units,
            np.array(row.parameters),
        )

    def to_frame(self, spark: SparkSession, input_shape: tuple[int, int]) -> DataFrame:
        """Serialise the network to a single-row DataFrame, including the (rows, columns) shape of its input window."""
        row = (
            self.features,
            self.targets,
            self.hidden_units,
            self.parameters,
            input_shape,
        )
        schema = "features array<string>, targets array<string>, hidden_units int, parameters array<double>"
        return create_small_df(spark, [row], f"{schema}, input_shape array<int>")

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return the linear, hidden and output matrices as views of ``parameters``. The first two start with a bias row."""
        input_width = len(self.features) + 1
        n_targets = len(self.targets)
        linear, hidden, output = np.split(
            parameters,
            [input_width * n_targets, input_width * (n_targets + self.hidden_units)],
        )
        return [
            linear.reshape(input_width, -1),
            hidden.reshape(input_width, -1),
            output.reshape(self.hidden_units, -1),
        ]

    def forward(
        self, inputs: np.ndarray, parameters: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the predictions, the hidden activations and the inputs with a leading bias column of ones."""
        linear, hidden, output = self.layers(parameters)
        augmented = np.column_stack([np.ones(len(inputs)), inputs])
        activations = np.tanh(augmented @ hidden)
        return augmented @ linear + activations @ output, activations, augmented

    def heads(self) -> dict[str, Model]:
        """Return one model per target."""
        return {
            target: _NetworkHead(self, index)
            for index, target in enumerate(self.targets)
        }


@dataclass(frozen=True, eq=False)
class _NetworkHead(Model):
    network: Network
    index: int

    @property
    def features(self) -> tuple[str, ...]:
        return self.network.features

    def evaluate(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        inputs = np.column_stack([columns[name] for name in self.features])
        return self.network.forward(inputs, self.network.parameters)[0][:, self.index]


def _train_epoch(
    network: Network, train: PackedDataset, settings: SequenceSettings, number: int
) -> tuple[Network, float]:
    """Train for one epoch and return the updated network and the epoch's mean squared error."""

    def train_shard(inputs: np.ndarray, actual: np.ndarray) -> np.ndarray:
        parameters = network.parameters.copy()
        loss_sum = 0.0
        layers = network.layers(parameters)
        rng = np.random.default_rng([settings.seed, number])
        for batch_indices in np.array_split(
            rng.permutation(len(inputs)), max(len(inputs) // settings.batch_rows, 1)
        ):
            predicted, activations, augmented = network.forward(
                inputs[batch_indices], parameters
            )
            error = predicted - actual[batch_indices]
            gradients = (
                augmented.T @ error,
                augmented.T @ (error @ layers[2].T * (1 - activations**2)),
                activations.T @ error,
            )
            for layer, gradient in zip(layers, gradients):
                layer -= settings.learning_rate * np.clip(
                    gradient / len(batch_indices), -1, 1
                )
                layer[1:] *= 1 - settings.learning_rate * settings.weight_decay
            loss_sum += np.square(error).mean(axis=1).sum()
        return np.concatenate([[len(inputs), loss_sum], len(inputs) * parameters])

    totals = train.total(
        lambda shards: sum(
            starmap(train_shard, shards), np.zeros(2 + len(network.parameters))
        )
    )
    return replace(network, parameters=totals[2:] / totals[0]), float(
        totals[1] / totals[0]
    )


def _compute_validation_metrics(network: Network, val: PackedDataset) -> np.ndarray:
    """Return the RMSE, MAE and R2, one row per target."""

    def sum_error_stats(matrices: Iterator[list[np.ndarray]]) -> np.ndarray:
        sums = np.zeros((5, len(network.targets)))
        for inputs, actual in matrices:
            error = actual - network.forward(inputs, network.parameters)[0]
            centred = actual - network.layers(network.parameters)[0][0]
            sums += np.sum(
                [np.ones_like(error), error**2, np.abs(error), centred, centred**2],
                axis=1,
            )
        return sums.ravel()

    sums = val.total(sum_error_stats).reshape(5, -1)
    mse, mae, mean, mean_square = sums[1:] / sums[0]
    variance = np.where(
        np.isclose(mean_square, mean**2, rtol=1e-12, atol=0),
        np.nan,
        mean_square - mean**2,
    )
    return np.column_stack([np.sqrt(mse), mae, 1 - mse / variance])


def fit_network(
    rows: DataFrame,
    spec: SeriesSpec,
    inputs: Sequence[str],
    targets: Sequence[str],
    settings: SequenceSettings = SequenceSettings(),
) -> tuple[Network | None, int, DataFrame]:
    """Train the network with early stopping, keeping the epoch with the lowest validation RMSE.

    Returns the network (``None`` if there are no training windows), the best epoch number and the per-epoch metrics.
    Falls back to the training loss if there are no validation windows. ``split`` must be a series key, and the spec's
    last order column is used as the row ID.
    """
    spark, history = rows.sparkSession, []
    schema = "pass_no int, train_loss double, target_name string, val_rmse double, val_mae double, val_r2 double"
    window_counts = count_windows(rows, spec, settings)
    n_train = window_counts.get("train")
    n_val = window_counts.get("val")
    if not n_train:
        return None, 0, create_small_df(spark, history, schema)

    dataset = WindowDataset(spec, inputs, targets, settings)
    features = [feature.name for feature in settings.pooled(inputs)]
    n_shards = math.ceil(n_train / settings.shard_rows)
    # Shuffle the windows so every shard gets a similar sample of all circuits; parameter averaging works poorly otherwise.
    if n_shards > _SHARDS_PER_SHUFFLE_GROUP:
        train = dataset.shuffled(rows.filter(IS_TRAIN), n_shards)
    else:
        # Produces the same shards as a single shuffle group would, but distributed across the cluster.
        windows_df = pool_windows(rows.filter(IS_TRAIN), spec, inputs, settings)
        train = PackedDataset.shuffled(
            windows_df, features, targets, spec.order[-1], n_shards
        )
    val = dataset.stored(rows.filter(IS_VAL)) if n_val else None
    linear = fit_ridge(train, penalty=settings.weight_decay * n_train)
    hidden = np.random.default_rng(settings.seed).normal(
        0, len(linear) ** -0.5, len(linear) * settings.hidden_units
    )
    parameters = np.concatenate(
        [linear.ravel(), hidden, np.zeros(settings.hidden_units * len(targets))]
    )
    network = best_network = Network(
        tuple(features), tuple(targets), settings.hidden_units, parameters
    )
    best_epoch, best_error = 0, np.inf
    for epoch in range(1, settings.max_passes + 1):
        network, loss = _train_epoch(network, train, settings, epoch)
        metrics = (
            _compute_validation_metrics(network, val)
            if n_val
            else np.full((len(targets), 3), np.nan)
        )
        history += [
            (epoch, loss, target, *row) for target, row in zip(targets, metrics)
        ]
        error = np.square(metrics[:, 0]).mean() if n_val else loss
        if error < best_error:
            best_network = network
            best_epoch = epoch
            best_error = error
        elif epoch - best_epoch >= settings.patience:
            break
    train.release()
    return (
        best_network,
        best_epoch,
        nullify_non_finite(create_small_df(spark, history, schema)),
    )
