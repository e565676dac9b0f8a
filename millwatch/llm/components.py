"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.functions.scalars import named_columns
from millwatch.llm.batches import gathered
from millwatch.llm.frames import skew_safe_join
from millwatch.session import checkpoint

EDGES_PER_TASK = 1 << 19


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array into star graphs that link each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[roots[is_leaf]]])


def contract_edge_batches(
    edge_arrays: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into star edges with columns ``a`` and ``b``, one bounded batch at a time."""
    return (
        pa.record_batch(list(contract_to_stars(batch)), ["a", "b"])
        for batch in gathered(edge_arrays, EDGES_PER_TASK)
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` in the edge list ``a``, ``b`` with a representative node as its ``component``.

    In each iteration, tasks contract their local edges into stars, then every node merges into the neighbour with
    the lowest priority value (Łącki et al. 2018). Priorities alternate between node IDs, which collapse a star in
    one step, and random hashes, which shrink any graph by a constant fraction. Every iteration is checkpointed.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edge_batches(
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )

    edges = checkpoint(edges.filter("a != b").select("a", "b"))
    merge_history = []
    while n_directed_edges := 2 * edges.count():
        stars_df = edges.coalesce(
            math.ceil(n_directed_edges / 2 / edges_per_task)
        ).mapInArrow(contract_partition, "a bigint, b bigint")
        adjacency_df = checkpoint(
            stars_df.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        )
        node_priority, neighbour_priority = (
            (
                f"xxhash64({endpoint}, {len(merge_history)})"
                if len(merge_history) % 2
                else endpoint
            )
            for endpoint in ("node", "other")
        )
        merge_target = f"min_by(IF({node_priority} < {neighbour_priority}, node, other), least({node_priority}, {neighbour_priority}))"
        mapping_df = checkpoint(
            adjacency_df.groupBy("node").agg(*named_columns(component=merge_target))
        )
        merge_history.append((mapping_df, n_directed_edges))
        for _ in ("node", "other"):
            adjacency_df = skew_safe_join(
                adjacency_df, mapping_df, "node", "other", "inner", n_directed_edges
            )
            adjacency_df = adjacency_df.selectExpr(
                "other AS node", "component AS other"
            )
        edges = checkpoint(
            adjacency_df.filter("node < other").distinct().toDF("a", "b")
        )

    components_df, max_component_rows = (
        merge_history.pop() if merge_history else (edges.toDF("node", "component"), 0)
    )
    for mapping_df, n_directed_edges in reversed(merge_history):
        joined_df = skew_safe_join(
            mapping_df,
            components_df.toDF("component", "later"),
            "component",
            "node",
            n_facts=max_component_rows,
        )
        components_df = checkpoint(
            joined_df.selectExpr("node", "nvl(later, component) AS component")
        )
        max_component_rows = n_directed_edges
    return components_df
