"""Tests that SimHash fingerprints and their connected components match a brute-force all-pairs reference."""

import re

import numpy as np
import pytest
import xxhash

from millwatch.llm import frames
from millwatch.llm.components import connected_components, contract_to_stars
from millwatch.llm.simhash import drop_near_duplicates, find_near_duplicates
from millwatch.llm.vantage import Shard, VantagePointTree, find_hamming_edges
from millwatch.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, frame, sorted_rows, generate_text


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def find_close_pairs(points, max_distance):
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return set(zip(points[left].tolist(), points[right].tolist()))


def groups_of(edges):
    groups = {}
    for edge in edges:
        smaller, larger = sorted(
            (groups.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            groups |= dict.fromkeys(smaller, larger)
    return {
        frozenset(group)
        for group in {id(group): group for group in groups.values()}.values()
        if len(group) > 1
    }


def generate_fingerprints(n_random):
    """Generate random fingerprints, neighbours at Hamming distance 1 to 6, a long chain and a dense cluster.

    Fingerprints in the cluster differ only in their top 12 bits.
    """
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 64, n_random, np.uint64).tolist()

    def random_bitmask(n_bits):
        return sum(1 << bit for bit in rng.choice(64, n_bits, replace=False).tolist())

    points += [
        point ^ random_bitmask(1 + n % 6)
        for n, point in enumerate(points[: n_random // 2])
    ]
    for _ in range(60):
        points.append(points[-1] ^ random_bitmask(4))
    points += [
        high_bits << 52
        for high_bits in rng.integers(0, 1 << 12, n_random // 2).tolist()
    ]
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_shard_search_matches_brute_force(max_distance):
    points = generate_fingerprints(1000)
    match_batches = Shard(points, range(64)).matches(
        points, np.full(len(points), max_distance, np.int8), max_distance
    )
    assert set(
        zip(*np.concatenate(list(match_batches), axis=1).tolist())
    ) == find_close_pairs(points, max_distance)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(2).integers(0, 1 << 64, 1 << 18, np.uint64)
    tree = VantagePointTree.grow(points, range(64), depth=13)
    n_visits = sum(
        len(query_indices)
        for query_indices, _, _ in tree.reach(points[:200], np.full(200, 4, np.int8))
    )
    assert n_visits / 200 < 0.07 * tree.n_leaves


def test_star_contraction_preserves_connectivity():
    edges = np.random.default_rng(3).integers(-300, 300, (2, 400))
    stars = contract_to_stars(edges)
    assert groups_of(stars.T.tolist()) == groups_of(edges.T.tolist())
    assert len(set(stars[0])) == stars.shape[1] and (stars[1] < stars[0]).all()


@pytest.mark.parametrize("shard_size", [40, 1_000_000])
def test_edges_preserve_connectivity_across_shards_without_pair_explosion(
    spark, shard_size
):
    points = generate_fingerprints(2000)
    fingerprints_df = create_small_df(
        spark, zip(points.view(np.int64).tolist()), "fingerprint bigint"
    )
    edges = [
        [node % (1 << 64) for node in edge]
        for edge in find_hamming_edges(fingerprints_df, 4, shard_size).collect()
    ]
    pairs = find_close_pairs(points, 4)
    assert groups_of(edges) == groups_of(pairs)
    assert len(edges) < len(pairs) / 10


def test_connected_components_of_chain_and_hub_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(100, n) for n in range(101, 400)]
        + [(7, 6), (500, 500), (-1, -2)]
    )
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint").repartition(3), 4
    ).collect()
    assert groups_of(actual) == groups_of(edges)
    assert len({component for _, component in actual}) == 3 and len(actual) == 315


def test_fingerprints_and_components_match_reference(spark):
    rows = [
        (n, generate_text(n % 10, 400) + " " + generate_text(n, n // 10))
        for n in range(60)
    ]
    rows += [
        (70, "A  b\tC"),
        (71, "a b c"),
        (72, "É"),
        (73, "é"),
        (None, rows[0][1]),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = groups_of(find_close_pairs(np.array(fingerprints, np.uint64), 4))
    components = [
        next((min(group) for group in groups if fingerprint in group), fingerprint)
        for fingerprint in fingerprints
    ]
    members = [
        (component, doc_id)
        for component, (doc_id, _) in zip(components, rows)
        if doc_id is not None
    ]
    min_doc_ids = {
        key: min(
            (doc_id for component, doc_id in members if component == key), default=None
        )
        for key in components
    }
    assert groups

    docs = frame(spark, rows)
    actual = [
        (doc_id, fingerprint % (1 << 64), min_doc_id)
        for doc_id, fingerprint, min_doc_id in find_near_duplicates(docs).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        zip(next(zip(*rows)), fingerprints, map(min_doc_ids.get, components))
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(row[:1] for row in deduplicated_df.collect()) == sorted_rows(
        zip(min_doc_ids.values())
    )


def test_drop_near_duplicates_keeps_one_row_of_skewed_group(spark):
    duplicated_text = generate_text(7, 2000)
    duplicate_rows = [
        (doc_id, duplicated_text + " ka" * (n % 3))
        for n, doc_id in enumerate([None, 5, 5, *range(6, 200)])
    ]
    unique_rows = [
        (300, generate_text(8, 60)),
        (300, generate_text(9, 60)),
        (None, generate_text(10, 60)),
    ]
    actual = (
        drop_near_duplicates(frame(spark, duplicate_rows + unique_rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(row for row in actual if row.doc_id != 5) == sorted_rows(
        unique_rows
    )
    assert len(actual) == len(unique_rows) + 1


@pytest.mark.parametrize("operator", [find_near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(frame(spark, [])).collect() == []
