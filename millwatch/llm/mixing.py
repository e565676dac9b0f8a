"""Sample a corpus to target mixture weights with hierarchical token budgets, in pure Spark SQL.

The token budget is allocated down a hierarchy, such as domain, language and source. Each leaf then takes its
documents in a seeded order, epoch by epoch, until its budget is met. Only counts are shuffled: a leaf's final
partial epoch reduces to a single cutoff, so documents are filtered within their existing partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import double, map_literal, named_columns, quoted
from millwatch.llm.frames import WORDS, skew_safe_join, unpack_struct
from millwatch.session import checkpoint

# Radix selection: split a leaf's sort keys into 128 buckets, then split the bucket where its budget runs out the same
# way. Only the sub-bucket containing the cutoff is sorted. Each value is the number of low bits that a pass ignores.
_RADIX_SHIFTS = (57, 50, 0)
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy. Siblings split their parent's budget by the weights of their ``column`` values.

    Null and unlisted values use the ``default`` weight. A weight of zero excludes the value.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight(self, value_sql: str) -> str:
        """Return a SQL expression that looks up the weight of ``value_sql``."""
        weight_map = map_literal(
            {name: double(weight) for name, weight in self.weights.items()}, "double"
        )
        return f"nvl(try_element_at({weight_map}, {value_sql}), {double(self.default)})"


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``total_tokens`` (default: the corpus size), using each row at most ``max_epochs`` times.

    ``tokens`` is a SQL expression for a row's token count. It defaults to the word count, but can reference,
    for example, a column of precomputed tokenizer counts.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0
    tokens: str = f"size({WORDS})"

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "A recipe needs a level, an epoch, and a total that isn't negative."
            )

    def draw(self, epoch_sql: str) -> str:
        """Return a SQL expression for a row's seeded sort key within an epoch."""
        return f"xxhash64(identity, bigint({epoch_sql}), {self.seed}L)"


class Mixture(NamedTuple):
    """The sampled ``documents``, and ``budgets`` with the ``available`` tokens and ``budget`` of each ``leaf``."""

    documents: DataFrame
    budgets: DataFrame


def sample_mixture(docs: DataFrame, config: MixtureConfig) -> Mixture:
    """Sample rows so that their token counts match the configured weights as closely as the corpus allows.

    A node's shortfall is redistributed to its siblings first, and only the remainder to its parent's siblings. If
    the whole corpus is too small, all of it is used ``max_epochs`` times. Each leaf takes the shortest prefix of its
    epochs that meets its budget, so it overshoots by less than one document. A sampled row appears once per epoch,
    with all its columns plus ``n_tokens``, ``epoch`` (zero-based) and ``draw``, its sort key within that epoch.
    These three overwrite input columns of the same names.

    Rows with no tokens, such as null or empty texts, are never sampled. Null is treated as a regular value at each
    level. Rows with the same ``doc_id`` and ``text`` share a sort key in every epoch: each counts towards the budget,
    and they are sampled together. Empty input returns an empty result.
    """
    leaf_sql = f"array({', '.join(f'string({quoted(level.column)})' for level in config.levels)})"
    columns = named_columns(
        leaf=leaf_sql,
        identity="xxhash64(doc_id, text)",
        n_tokens=f"bigint({config.tokens})",
        row="struct(*)",
    )
    keyed_docs = docs.select(*columns)
    token_counts = checkpoint(keyed_docs.drop("row")).filter("n_tokens > 0")
    budgets = _allocate_leaf_budgets(
        checkpoint(
            token_counts.groupBy("leaf").agg(*named_columns(available="sum(n_tokens)"))
        ),
        config,
    )
    n_leaves = budgets.count()
    cutoffs = checkpoint(
        _compute_sampling_cutoffs(token_counts, budgets, n_leaves, config)
    )

    with_cutoffs = skew_safe_join(
        keyed_docs, cutoffs, "leaf", "identity", "inner", n_leaves
    )
    n_epochs_sql = (
        f"full_epochs + int(({config.draw('full_epochs')} <= cutoff) IS TRUE)"
    )
    epochs_sql = f"filter(sequence(0, int({n_epochs_sql})), epoch -> epoch < {n_epochs_sql} AND n_tokens > 0)"
    sampled = with_cutoffs.selectExpr(
        "row", "identity", "n_tokens", f"explode({epochs_sql}) AS epoch"
    )
    output_columns = dict(n_tokens="n_tokens", epoch="epoch", draw=config.draw("epoch"))
    return Mixture(
        sampled.select(*unpack_struct("row", docs.columns, **output_columns)), budgets
    )


def _allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget top-down. A node's capacity is the sum of its leaves', which keeps shortfalls local."""
    total_tokens = config.total_tokens
    if total_tokens is None:
        (total_tokens,) = leaves.selectExpr("nvl(sum(available), 0)").first()
    is_included = " AND ".join(
        f"{level.weight(f'leaf[{depth}]')} > 0"
        for depth, level in enumerate(config.levels)
    )
    aggs = named_columns(
        available="sum(available)",
        capacity=f"sum(IF({is_included}, available * {config.max_epochs}, 0))",
    )
    parents = None
    for depth, level in enumerate(config.levels):
        nodes = (
            leaves.groupBy(*named_columns(node=f"slice(leaf, 1, {depth + 1})"))
            .agg(*aggs)
            .filter("capacity > 0")
        )
        nodes = nodes.select(
            "*",
            *named_columns(
                parent=f"slice(node, 1, {depth})", weight=level.weight(f"node[{depth}]")
            ),
        )
        if parents is None:
            nodes = nodes.withColumn("shared", F.lit(total_tokens))
        else:
            nodes = nodes.join(
                parents.selectExpr("node AS parent", "budget AS shared"), "parent"
            )
        parents = _water_fill_budgets(nodes)
    return checkpoint(parents.selectExpr("node AS leaf", "available", "budget"))


def _water_fill_budgets(nodes: DataFrame) -> DataFrame:
    """Assign siblings integer budgets of ``rate * weight``, capped at ``capacity``, that sum to ``shared``.

    Siblings are sorted in the order they saturate. Each gives a candidate rate by assuming that all earlier siblings
    are saturated and the rest split the remainder. No candidate exceeds the true rate and one equals it, so the true
    rate is their maximum.
    """
    sibling_window = "PARTITION BY parent ORDER BY capacity / weight, node"
    derived_columns = dict(
        dry=f"nvl(sum(capacity) OVER ({sibling_window} {_PRECEDING_ROWS_FRAME}), 0)",
        rate=f"(shared - dry) / sum(weight) OVER ({sibling_window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)",
        share="least(capacity, weight * max(rate) OVER (PARTITION BY parent))",
        so_far=f"bigint(round(sum(share) OVER ({sibling_window} ROWS UNBOUNDED PRECEDING)))",
        budget=f"least(capacity, so_far - lag(so_far, 1, 0) OVER ({sibling_window}))",
    )
    for name, sql in derived_columns.items():
        nodes = nodes.selectExpr("*", f"{sql} AS {name}")
    return nodes


def _compute_sampling_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, n_leaves: int, config: MixtureConfig
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and ``cutoff``, the largest ``draw`` sampled in its final partial epoch."""
    epochs = budgets.selectExpr(
        "leaf", "budget DIV available AS full_epochs", "budget % available AS wanted"
    )
    candidates = skew_safe_join(
        token_counts, epochs.filter("wanted > 0"), "leaf", "identity", "inner", n_leaves
    )
    candidates = candidates.selectExpr(
        "leaf", "n_tokens", "wanted", f"{config.draw('full_epochs')} AS draw"
    )
    for shift in _RADIX_SHIFTS:
        bucket_sql = f"shiftright(draw, {shift})"
        buckets = candidates.groupBy(
            "leaf", "wanted", *named_columns(part=bucket_sql)
        ).agg(*named_columns(n="sum(n_tokens)"))
        remaining_sql = f"wanted - nvl(sum(n) OVER (PARTITION BY leaf ORDER BY part {_PRECEDING_ROWS_FRAME}), 0) AS wanted"
        cutoffs = (
            buckets.selectExpr("leaf", "part AS cutoff", "n", remaining_sql)
            .filter("wanted BETWEEN 1 AND n")
            .drop("n")
        )
        if shift:
            candidates = skew_safe_join(
                candidates.drop("wanted"), cutoffs, "leaf", "draw", "inner", n_leaves
            )
            candidates = checkpoint(
                candidates.filter(f"{bucket_sql} = cutoff").drop("cutoff")
            )
    return epochs.drop("wanted").join(cutoffs.drop("wanted"), "leaf", "left")
