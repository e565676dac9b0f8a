"""Boosted-tree models in the registry's storage format: one list of nodes per tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.functions.scalars import NULL_DOUBLE, named_columns, quoted, round_stat
from millwatch.models.scoring import Model, inputs_from_columns, get_required_features
from millwatch.operators.features import numbers
from millwatch.operators.series import (
    FRAME_TO_PREVIOUS_ROW,
    FRAME_TO_CURRENT_ROW,
    FRAME_ALL_ROWS,
    SeriesSpec,
)

EARLY_STOPPING_ROUNDS = 30
TOP_FEATURES = 20


class TreeNode(NamedTuple):
    """A leaf, which has only ``leaf_value``, or a split that routes values <= ``threshold`` to ``left_node``."""

    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


def make_split(
    feature: str, threshold: float, left: Sequence[TreeNode], right: Sequence[TreeNode]
) -> list[TreeNode]:
    """Combine two subtrees under a new split node. Missing values go left."""

    def reindex(tree: Sequence[TreeNode], offset: int) -> list[TreeNode]:
        return [
            (
                node._replace(
                    left_node=node.left_node + offset,
                    right_node=node.right_node + offset,
                )
                if node.feature
                else node
            )
            for node in tree
        ]

    return [
        TreeNode(feature, threshold, True, 1, 1 + len(left)),
        *reindex(left, 1),
        *reindex(right, 1 + len(left)),
    ]


def predict_tree(
    tree: Sequence[TreeNode], columns: Mapping[str, np.ndarray], n_rows: int
) -> np.ndarray:
    """Return the leaf value for each row in a batch."""
    leaf_indices = np.zeros(n_rows, dtype=np.min_scalar_type(len(tree)))
    stack = [(0, np.ones(n_rows, dtype=bool))]
    while stack:
        node_index, mask = stack.pop()
        node = tree[node_index]
        if node.feature is None:
            leaf_indices += mask * leaf_indices.dtype.type(node_index)
        elif mask.any():
            values = columns[node.feature]
            left_mask = mask & (
                ~(values > node.threshold)
                if node.missing_left
                else values <= node.threshold
            )
            stack += [(node.left_node, left_mask), (node.right_node, mask ^ left_mask)]
    return np.array([node.leaf_value for node in tree], dtype=float).take(leaf_indices)


@dataclass(frozen=True)
class TreeModel(Model):
    """An additive ensemble of regression trees, in boosting order."""

    trees: tuple[tuple[TreeNode, ...], ...]
    run_id: int | None = None

    @classmethod
    def from_nodes(
        cls, trees: Iterable[Iterable[Sequence]], run_id: int | None = None
    ) -> TreeModel:
        """Build a model from the ``nodes`` of its stored trees."""
        return cls(
            tuple(tuple(TreeNode(*node) for node in nodes) for nodes in trees), run_id
        )

    @cached_property
    def features(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(
                node.feature
                for tree in self.trees
                for node in tree
                if node.feature is not None
            )
        )

    def evaluate(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        return sum(
            (predict_tree(tree, columns, n_rows) for tree in self.trees),
            np.zeros(n_rows),
        )


def count_feature_splits(trees_df: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
    """Return each run's ``top_n`` features, ranked by split count."""
    splits_df = trees_df.selectExpr(
        "run_id", "explode(nodes.feature) AS feature"
    ).filter("feature IS NOT NULL")
    counts_df = splits_df.groupBy("run_id", "feature").agg(
        *named_columns(n_splits="count(*)")
    )
    ranked_df = counts_df.selectExpr(
        "run_id",
        "row_number() OVER (PARTITION BY run_id ORDER BY n_splits DESC, feature) AS place",
        "feature",
        "n_splits",
        "n_splits / sum(n_splits) OVER (PARTITION BY run_id) AS split_share",
    )
    return ranked_df.filter(f"place <= {top_n}")


def compute_error_curves(
    df: DataFrame,
    models: Mapping[str, TreeModel],
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Return each target's RMSE after every tree, marking where early stopping with ``patience`` would end training."""
    feature_names = get_required_features(models.values())
    inputs = inputs_from_columns(df)
    required_columns = list(dict.fromkeys([*models, *feature_names]))
    input_df = df.selectExpr(
        "0",
        *(
            f"double({inputs.get(name, NULL_DOUBLE)}) AS f{i}"
            for i, name in enumerate(required_columns)
        ),
    )

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(required_columns, map(numbers, batch.columns[1:])))
            for target, model in models.items():
                predicted, sse_by_round = np.zeros(len(batch)), []
                for tree in model.trees:
                    predicted += predict_tree(tree, columns, len(batch))
                    sse_by_round.append(np.square(columns[target] - predicted).sum())
                rounds = np.arange(1, len(sse_by_round) + 1, dtype=np.int32)
                base_columns = {
                    "target_name": [target] * len(rounds),
                    "n_trees": rounds,
                    "n": [len(batch)] * len(rounds),
                }
                yield pa.record_batch(base_columns | {"squares": sse_by_round})

    errors_df = input_df.mapInArrow(
        sum_squared_errors, "target_name string, n_trees int, n bigint, squares double"
    )
    curve_df = errors_df.groupBy("target_name", "n_trees").agg(
        *named_columns(val_rmse=round_stat("sqrt(sum(squares) / sum(n))"))
    )
    over = SeriesSpec(("target_name",), ("n_trees",)).over
    early_stopping_exprs = {
        "_improves": f"nvl(val_rmse < min(val_rmse) {over(FRAME_TO_PREVIOUS_ROW)}, true)",
        "_waited": f"n_trees - max(IF(_improves, n_trees, NULL)) {over(FRAME_TO_CURRENT_ROW)}",
        "reached": f"nvl(max(_waited) {over(FRAME_TO_PREVIOUS_ROW)}, 0) < {patience}",
        "is_best": f"n_trees = max(IF(_improves AND reached, n_trees, NULL)) {over(FRAME_ALL_ROWS)}",
    }
    for name, sql in early_stopping_exprs.items():
        curve_df = curve_df.selectExpr("*", f"{sql} AS {quoted(name)}")
    return curve_df.drop("_improves", "_waited")
