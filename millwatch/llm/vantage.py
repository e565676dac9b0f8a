"""Exact Hamming-distance search over 64-bit fingerprints, using a sharded vantage-point tree.

Each tree node (Yianilos 1993) splits its fingerprints into those inside and outside a radius around its vantage
point. By the triangle inequality, a query that is ``n`` bits from the other side of that boundary differs from
every point there in at least ``n`` bits. Distances between fingerprints concentrate around 32, so a single bound
prunes little. Each level therefore measures distance on a disjoint range of bits, which makes the bounds along a
path additive: a query's slack (its remaining distance budget) starts at the maximum distance and decreases at
every boundary it crosses. The number of leaves visited is then polynomial in the tree's depth rather than its size.

The top of the tree is built from a sample, and its leaves are the shards. Each task builds the subtree for one
shard and searches it for every fingerprint that reaches the shard with non-negative slack.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from millwatch.llm.batches import gathered, lengths_to_offsets
from millwatch.llm.components import contract_edge_batches

FINGERPRINT_BITS = 64
SHARD_SIZE = 2_000_000

_LEAF_SIZE = 32
_MIN_SHARD_SIZE = 1024
_MAX_SHARD_DEPTH = 14
_SAMPLES_PER_SHARD = 64
_MAX_FRONTIER = 1 << 15
# Sentinel slack value that marks a shard's members and sorts them before its queries.
_MEMBER_SLACK = -1


@dataclass(frozen=True)
class VantagePointTree:
    """A complete binary tree rooted at node 1. Node ``n`` has child ``2n`` inside its radius and ``2n + 1`` outside."""

    masks: tuple[np.uint64, ...]
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, bits: range, depth: int) -> VantagePointTree:
        """Build a tree, dividing ``bits`` among its levels.

        Each node picks one of its points at random as the vantage point and uses the median distance as the radius.
        """
        bit_bounds = (
            np.linspace(bits.start, bits.stop, depth + 1).round().astype(int).tolist()
        )
        masks = tuple(
            np.uint64((1 << high) - (1 << low)) for low, high in pairwise(bit_bounds)
        )
        tree = cls(
            masks, np.zeros(1 << depth, np.uint64), np.zeros(1 << depth, np.int8)
        )
        points = points[np.random.default_rng(0).permutation(len(points))]
        nodes = np.ones(len(points), np.intp)
        for level, mask in enumerate(masks):
            level_start = 1 << level
            n_bins = int(np.bitwise_count(mask)) + 1
            tree.vantages[nodes] = points
            distances = tree._distances(points, nodes, mask)
            histogram = np.bincount(
                (nodes - level_start) * n_bins + distances,
                minlength=level_start * n_bins,
            )
            cum_counts = histogram.reshape(level_start, n_bins).cumsum(axis=1)
            tree.radii[level_start : 2 * level_start] = np.abs(
                2 * cum_counts - cum_counts[:, -1:]
            ).argmin(axis=1)
            nodes = 2 * nodes + (distances > tree.radii[nodes])
        return tree

    @property
    def n_leaves(self) -> int:
        return 1 << len(self.masks)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        nodes = np.ones(len(points), np.intp)
        for mask in self.masks:
            nodes = 2 * nodes + (
                self._distances(points, nodes, mask) > self.radii[nodes]
            )
        return nodes - self.n_leaves

    def reach(
        self, queries: np.ndarray, slack: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the tree, yielding size-limited batches of (query index, candidate leaf, remaining slack)."""
        stack = [(0, np.arange(len(queries)), np.ones(len(queries), np.intp), slack)]
        while stack:
            level, query_idx, nodes, slack = stack.pop()
            if len(query_idx) > _MAX_FRONTIER:
                stack += [
                    (level, query_idx[half::2], nodes[half::2], slack[half::2])
                    for half in (0, 1)
                ]
            elif level == len(self.masks):
                yield query_idx, nodes - self.n_leaves, slack
            else:
                margin = (
                    self._distances(queries[query_idx], nodes, self.masks[level])
                    - self.radii[nodes]
                )
                near = 2 * nodes + (margin > 0)
                far_slack = slack - np.maximum(margin, 1 - margin)
                crossing = np.flatnonzero(far_slack >= 0)
                branches = (
                    (query_idx, query_idx[crossing]),
                    (near, near[crossing] ^ 1),
                    (slack, far_slack[crossing]),
                )
                stack.append((level + 1, *map(np.concatenate, branches)))

    def _distances(
        self, points: np.ndarray, nodes: np.ndarray, mask: np.uint64
    ) -> np.ndarray:
        return np.bitwise_count((points ^ self.vantages[nodes]) & mask).view(np.int8)


class Shard:
    """The fingerprints of one shard, indexed by a subtree over the given bits."""

    def __init__(self, members: np.ndarray, bits: range):
        self.tree = VantagePointTree.grow(
            members, bits, min(_tree_depth(len(members) / _LEAF_SIZE), len(bits))
        )
        leaves = self.tree.leaves_of(members)
        self._leaf_starts = lengths_to_offsets(
            np.bincount(leaves, minlength=self.tree.n_leaves)
        )
        # A window may extend into the following leaves. This is safe because every candidate's distance is checked.
        self._windows = sliding_window_view(
            np.pad(members[np.argsort(leaves)], (0, _LEAF_SIZE), "edge"), _LEAF_SIZE
        )

    def matches(
        self, queries: np.ndarray, slack: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield arrays of shape (2, n) that pair queries with the members within ``max_distance`` of them."""
        for query_idx, leaves, _ in self.tree.reach(queries, slack):
            active_queries = queries[query_idx]
            start = self._leaf_starts[leaves]
            end = self._leaf_starts[leaves + 1]
            while (has_more := start < end).any():
                active_queries = active_queries[has_more]
                start = start[has_more]
                end = end[has_more]
                candidates = self._windows[start]
                match_idx = np.flatnonzero(
                    np.bitwise_count(candidates ^ active_queries[:, None])
                    <= max_distance
                )
                yield np.stack(
                    [
                        active_queries[match_idx // _LEAF_SIZE],
                        candidates.ravel()[match_idx],
                    ]
                )
                start = start + _LEAF_SIZE


@dataclass(frozen=True)
class _ShardRouter:
    """Routes fingerprints to shards using the top of the tree.

    A skewed shard is salted into several partitions (``parts``), and its queries are replicated to each of them.
    """

    top: VantagePointTree
    parts: np.ndarray
    shard_bits: range
    max_distance: int

    @classmethod
    def plan(
        cls, fingerprints: DataFrame, max_distance: int, shard_size: int
    ) -> _ShardRouter:
        n_points = fingerprints.count()
        min_shards = min(
            fingerprints.sparkSession.sparkContext.defaultParallelism * 2,
            n_points / _MIN_SHARD_SIZE,
        )
        full_depth = _tree_depth(n_points / min(_LEAF_SIZE, shard_size))
        depth = min(
            _tree_depth(max(n_points / shard_size, min_shards)), _MAX_SHARD_DEPTH
        )
        n_samples = min(_SAMPLES_PER_SHARD << depth, n_points // 4)
        sample_table = fingerprints.sample(
            n_samples / max(n_points, 1), seed=0
        ).toArrow()
        sample = sample_table["fingerprint"].to_numpy().view(np.uint64)
        top_bits = FINGERPRINT_BITS * depth // max(full_depth, 1)
        top = VantagePointTree.grow(sample, range(top_bits), depth)
        skew_ratio = (
            np.bincount(top.leaves_of(sample), minlength=top.n_leaves)
            * top.n_leaves
            // max(len(sample), 1)
        )
        return cls(
            top,
            np.maximum(skew_ratio // 2, 1),
            range(top_bits, FINGERPRINT_BITS),
            max_distance,
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each fingerprint to its own shard as a member, and to candidate shards as a query."""
        part_offsets = lengths_to_offsets(self.parts)
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            home_shards = self.top.leaves_of(points)
            part = (
                part_offsets[home_shards]
                + batch["salt"].to_numpy() % self.parts[home_shards]
            )
            yield _pack_points(
                points, part, np.full(len(points), _MEMBER_SLACK, np.int8)
            )
            for query_idx, shards, slack in self.top.reach(
                points, np.full(len(points), self.max_distance, np.int8)
            ):
                n_copies = self.parts[shards] * _should_query_shard(
                    home_shards[query_idx], shards
                )
                copy_idx = np.repeat(np.arange(len(query_idx)), n_copies)
                part = (
                    part_offsets[shards[copy_idx]]
                    + np.arange(len(copy_idx))
                    - lengths_to_offsets(n_copies)[copy_idx]
                )
                yield _pack_points(points[query_idx[copy_idx]], part, slack[copy_idx])

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search one task's shards and drop redundant edges. The input must be sorted by ``part`` and ``slack``."""
        return contract_edge_batches(
            edges.view(np.int64) for edges in self._matches(batches)
        )

    def _matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        packed_rows = (
            (part.as_py(), slack.as_py(), points.values.to_numpy().view(np.uint64))
            for batch in batches
            for part, slack, points in zip(*batch.columns)
        )
        current_part, shard = None, None
        for (part, slack), group in groupby(packed_rows, itemgetter(0, 1)):
            arrays = map(itemgetter(2), group)
            if slack == _MEMBER_SLACK:
                current_part = part
                shard = Shard(np.concatenate(list(arrays)), self.shard_bits)
            elif part == current_part:
                for queries in gathered(arrays, _MAX_FRONTIER):
                    yield from shard.matches(
                        queries,
                        np.full(len(queries), slack, np.int8),
                        self.max_distance,
                    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting ``fingerprint`` values that differ in at most ``max_distance`` bits.

    The input should be deduplicated and materialized. The edges have the same connected components as the full set
    of matching pairs, but a dense cluster yields only about one edge per member. Planning samples about 64
    fingerprints per shard, capped at roughly one million in total.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS:
        raise ValueError(
            f"Fingerprints differ in 0 to {FINGERPRINT_BITS} bits, not in {max_distance}."
        )
    router = _ShardRouter.plan(fingerprints, max_distance, shard_size)
    salted = fingerprints.selectExpr("fingerprint", "xxhash64(fingerprint) AS salt")
    routed = salted.mapInArrow(
        router.deal, "part bigint, slack tinyint, points array<bigint>"
    )
    partitioned = routed.repartition(
        int(router.parts.sum()), "part"
    ).sortWithinPartitions("part", "slack")
    return partitioned.mapInArrow(router.link, "a bigint, b bigint")


def _tree_depth(n_leaves: float) -> int:
    return math.ceil(math.log2(max(n_leaves, 1)))


def _should_query_shard(home_shard: np.ndarray, target_shard: np.ndarray) -> np.ndarray:
    """Choose one query direction per pair of shards, since an edge only needs to be found from one endpoint.

    A hash of the pair picks the direction, which balances the load across shards.
    """
    has_even_parity = (
        np.bitwise_count((home_shard + target_shard) * 0x9E3779B1) % 2 == 0
    )
    return (home_shard == target_shard) | (
        (home_shard < target_shard) == has_even_parity
    )


def _pack_points(
    points: np.ndarray, parts: np.ndarray, slack: np.ndarray
) -> pa.RecordBatch:
    """Pack points into one row per partition and slack, so that each shuffled copy costs little over eight bytes."""
    order = np.lexsort((slack, parts))
    parts, slack = parts[order], slack[order]
    starts = np.flatnonzero(np.diff(parts, prepend=-1) | np.diff(slack, prepend=0))
    lists = pa.ListArray.from_arrays(
        np.append(starts, len(order)).astype(np.int32), points[order].view(np.int64)
    )
    return pa.record_batch(dict(part=parts[starts], slack=slack[starts], points=lists))
