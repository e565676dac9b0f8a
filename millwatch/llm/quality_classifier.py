"""Score document quality with histogram-based gradient-boosted trees over document-level text statistics.

Texts are read once, for feature extraction. The trees are trained on a bounded sample of the labeled rows and
stored as flat arrays, so inference is vectorized across all rows in a batch and all trees.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import named_columns, quoted
from millwatch.llm.batches import (
    MAX_SLICE_ROWS,
    DictionaryEncodedLists,
    iter_text_slices,
)
from millwatch.llm.frames import unpack_struct
from millwatch.session import checkpoint

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "beyond_ascii": bytes(range(128, 256)),
}
# All features after the first four are fractions of the byte, word or line count.
STATISTICS = (
    "n_words",
    "n_lines",
    "bytes_per_word",
    "words_per_line",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "distinct_words",
    "distinct_word_pairs",
    "distinct_lines",
)

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SLICE_BYTES = 4 << 20
_ROW_INDEX_SHIFT = 63 - (MAX_SLICE_ROWS - 1).bit_length()
_SAMPLING_BUCKETS = 1 << 40


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text in a slice. Fractions with a zero denominator are zero."""
    words = DictionaryEncodedLists.of(pc.ascii_split_whitespace(texts))
    lines = DictionaryEncodedLists.of(pc.split_pattern(texts, "\n"))
    row_idx = np.arange(len(texts))
    word_lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    is_word = word_lengths > 0
    doc_idx = np.repeat(row_idx, words.lengths)[is_word]
    codes = words.codes[is_word]
    word_lengths = word_lengths[is_word]
    is_same_doc = doc_idx[1:] == doc_idx[:-1]
    bigrams = (codes[1:].astype(np.int64) * len(words.distinct) + codes[:-1]) % (
        1 << _ROW_INDEX_SHIFT
    )

    def count_per_doc(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def count_distinct_per_doc(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        keys = np.sort(indices << _ROW_INDEX_SHIFT | values)
        return count_per_doc(keys[np.diff(keys, prepend=-1) > 0] >> _ROW_INDEX_SHIFT)

    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
            for text in texts
        ]
    )
    n_bytes = byte_counts.sum(axis=1)
    n_words = count_per_doc(doc_idx)
    word_feature_counts = [
        count_per_doc(doc_idx[(word_lengths > 1) & (word_lengths < 4)]),
        count_per_doc(doc_idx[word_lengths > 9]),
        count_per_doc(doc_idx[1:][is_same_doc & (codes[1:] == codes[:-1])]),
        count_distinct_per_doc(doc_idx, codes),
        count_distinct_per_doc(doc_idx[1:][is_same_doc], bigrams[is_same_doc]),
    ]
    return np.column_stack(
        [
            n_words,
            lines.lengths,
            n_bytes / np.maximum(n_words, 1),
            n_words / lines.lengths,
            byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(n_bytes, 1)[:, None],
            *(word_feature_counts / np.maximum(n_words, 1)),
            count_distinct_per_doc(np.repeat(row_idx, lines.lengths), lines.codes)
            / lines.lengths,
        ]
    )


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with logistic loss on at most ``max_rows`` labeled rows.

    ``penalty`` is the L2 regularization term, which shrinks the values of leaves with few rows.
    """

    max_rows: int = 20_000
    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    penalty: float = 1.0


@dataclass(frozen=True)
class FlatTreeEnsemble:
    """An ensemble of complete binary trees, stored one per array row. Leaf values are log-odds added to ``bias``.

    Node 1 is the root. Node ``n`` routes a row to ``2n + 1`` if its feature exceeds the threshold, else to ``2n``.
    A node with no beneficial split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> FlatTreeEnsemble:
        """Grow each tree level by level, using gradient and Hessian histograms over quantile bins."""
        shape = settings.n_trees if len(samples) else 0, 1 << settings.depth
        bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        model = cls(
            bias, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
        )
        edges = _compute_bin_edges(samples, settings.n_bins)
        bins = np.column_stack(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, samples.T)
            ]
        )
        log_odds = np.full(len(samples), bias)
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probs = _sigmoid(log_odds)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(samples), np.intp)
            for width in 1 << np.arange(settings.depth):
                feature, split_bin = _find_best_splits(
                    bins, nodes, width, residuals, hessians, settings
                )
                features[width : 2 * width], thresholds[width : 2 * width] = (
                    feature,
                    edges[feature, split_bin],
                )
                nodes = 2 * nodes + (
                    bins[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = (
                settings.learning_rate * residual_sum / (hessian_sum + settings.penalty)
            )
            log_odds += leaves[nodes]
        return model

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        n_trees, n_leaves = self.leaves.shape
        tree_idx = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_idx, nodes])
        return _sigmoid(self.bias + self.leaves[tree_idx, nodes - n_leaves].sum(axis=1))


def _compute_bin_edges(samples: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each feature's upper bin edges, midway between a quantile and the next value. The last is infinity."""
    edges = np.full((samples.shape[1], n_bins), np.inf)
    for feature_edges, values in zip(edges, np.sort(samples.T) if len(samples) else ()):
        quantiles = values[np.arange(1, n_bins) * len(values) // n_bins]
        feature_edges[:-1] = (
            quantiles
            + np.append(values, np.inf)[
                np.searchsorted(values, quantiles, side="right")
            ]
        ) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the highest bin routed left. The final bin means no split."""
    shape = n_nodes, bins.shape[1], settings.n_bins
    histogram_idx = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * settings.n_bins + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(histogram_idx, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    left_score = cum_residual**2 / (cum_hessian + settings.penalty)
    right_score = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + settings.penalty
    )
    gain = np.where(cum_hessian > 0, left_score + right_score, -np.inf)
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), settings.n_bins)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class ClassificationResult(NamedTuple):
    """The scored ``documents`` and the trained ``model``."""

    documents: DataFrame
    model: FlatTreeEnsemble


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    settings: BoostingSettings = BoostingSettings(),
) -> ClassificationResult:
    """Train on the binary ``quality`` column of ``labels``, joined on ``doc_id``, and score every full ``text``.

    The output has the ``carry`` passthrough columns, a ``score`` from 0 to 1, and ``predicted``, which is 1 when the
    score is at least 0.5. These overwrite passthrough columns of the same names, and all other input columns are
    dropped. The training sample depends only on row values, not on row order.

    A null text is scored as empty, and duplicate rows get the same score. Null labels and IDs are excluded from
    training, and multiple labels for one ID are averaged. With no labels, every score is 0.5. Empty input returns
    an empty result.
    """
    features = checkpoint(_extract_features(docs, carry))
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_columns(label="avg(int(quality > 0))"))
    )
    labeled = checkpoint(features.drop("row").join(mean_labels, "doc_id"))
    # Downsample first so the single task that merges the sample doesn't receive max_rows rows from every partition.
    fraction = 2 * settings.max_rows / max(labeled.count(), 1)
    candidates = labeled.withColumn(
        "lot",
        F.expr(f"pmod(xxhash64(doc_id), {_SAMPLING_BUCKETS}) / {_SAMPLING_BUCKETS}"),
    ).filter(F.col("lot") < fraction)
    sample = (
        candidates.orderBy("lot", "statistics", "label")
        .limit(settings.max_rows)
        .toArrow()
    )
    model = FlatTreeEnsemble.fit(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["label"].to_numpy(),
        settings,
    )
    return ClassificationResult(_score_features(features, model, carry), model)


def score_quality(
    docs: DataFrame, model: FlatTreeEnsemble, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score new documents in one pass with a model from :func:`classify_quality`, using the same output schema."""
    return _score_features(_extract_features(docs, carry), model, carry)


def _extract_features(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        values = [
            compute_text_statistics(text_slice).ravel()
            for _, text_slice in iter_text_slices(texts, _SLICE_BYTES)
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0), *values]))

    passthrough = named_columns(row=f"struct({', '.join(map(quoted, carry))})")
    return docs.select(
        "doc_id", *passthrough, featurize(F.expr("string(text)")).alias("statistics")
    )


def _score_features(
    features: DataFrame, model: FlatTreeEnsemble, carry: Sequence[str]
) -> DataFrame:
    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(statistics)))

    scored = features.select("row", score("statistics").alias("score"))
    return scored.select(
        *unpack_struct("row", carry, score="score", predicted="int(score >= 0.5)")
    )


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
