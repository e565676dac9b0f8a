"""Tests for mixture sampling: weighted token budgets, shortfall redistribution and seeded per-leaf sampling."""

from dataclasses import replace
from itertools import accumulate

import pytest

from millwatch.llm import frames
from millwatch.llm.mixing import Level, MixtureConfig, sample_mixture
from tests.llm.corpus import EDGE_CASE_ROWS, frame, sorted_rows

SCHEMA = "doc_id bigint, text string, domain string, lang string, source string"
LEVELS = [
    Level("domain", {"web": 3, "books": 1, "spam": 0}),
    Level("lang", {"en": 2}),
    Level("source"),
]
RECIPE = MixtureConfig(LEVELS, total_tokens=12_000, max_epochs=2)
# The number of documents per leaf. Document lengths cycle through 5, 10 and 15 words, averaging 10.
TOKENS_BY_LEAF = {
    ("web", "en", "hot"): 9000,
    ("web", "en", "scarce"): 30,
    ("web", "fr", "hot"): 210,
    ("books", "en", "shelf"): 60,
    ("books", None, None): 600,
    ("spam", "en", "hot"): 300,
}
ROWS = [
    (10_000 * leaf_index + n, "word " * (5 + n % 3 * 5), *leaf)
    for leaf_index, (leaf, n_docs) in enumerate(TOKENS_BY_LEAF.items())
    for n in range(n_docs)
]


def collect_budgets(mixture):
    return {tuple(row.leaf): row.budget for row in mixture.budgets.collect()}


def collect_sampled_documents(mixture):
    return mixture.documents.select(
        "domain", "lang", "source", "epoch", "draw", "n_tokens", "doc_id"
    ).collect()


@pytest.fixture(scope="module")
def everything(spark):
    return collect_sampled_documents(
        sample_mixture(frame(spark, ROWS, SCHEMA), replace(RECIPE, total_tokens=10**15))
    )


def test_undersized_corpus_is_repeated_and_reshuffled_each_epoch(everything):
    expected_ids = [row[0] for row in ROWS if row[2] != "spam"]
    ordered_rows = sorted(everything, key=lambda row: row.draw)
    first_epoch, second_epoch = (
        [row.doc_id for row in ordered_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert (
        sorted(first_epoch) == sorted(second_epoch) == expected_ids
        and first_epoch != second_epoch
    )


@pytest.mark.parametrize("max_broadcast", [1000, 0], ids=["few leaves", "many leaves"])
def test_redistributes_leaf_shortfall_to_siblings_and_samples_prefix(
    spark, everything, monkeypatch, max_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast)
    mixture = sample_mixture(frame(spark, ROWS[::-1], SCHEMA), RECIPE)
    budgets = collect_budgets(mixture)
    assert budgets == dict(zip(TOKENS_BY_LEAF, [5400, 600, 3000, 1200, 1800]))

    expected = []
    for leaf, budget in budgets.items():
        ordered_rows = sorted(
            (row for row in everything if row[:3] == leaf),
            key=lambda row: (row.epoch, row.draw),
        )
        token_offsets = accumulate((row.n_tokens for row in ordered_rows), initial=0)
        expected += [
            row for row, offset in zip(ordered_rows, token_offsets) if offset < budget
        ]
    assert sorted_rows(collect_sampled_documents(mixture)) == sorted_rows(expected)


def test_redistributes_branch_shortfall_and_seed_changes_sample(spark, everything):
    mixture = sample_mixture(
        frame(spark, ROWS, SCHEMA), replace(RECIPE, total_tokens=60_001, seed=1)
    )
    assert collect_budgets(mixture) == dict(
        zip(TOKENS_BY_LEAF, [42_001, 600, 4200, 1200, 12_000])
    )
    assert not set(collect_sampled_documents(mixture)) & set(everything)


def test_samples_all_edge_case_rows_with_tokens(spark):
    docs = frame(spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA)
    sampled_rows = sample_mixture(
        docs, replace(RECIPE, total_tokens=None)
    ).documents.collect()
    assert sorted_rows(row[:2] for row in sampled_rows) == sorted_rows(
        row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    )
    assert {(row.epoch, row.leaf) for row in sampled_rows} == {(0, "extra")}


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            frame(spark, [], SCHEMA), replace(RECIPE, total_tokens=None)
        ).documents.collect()
        == []
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        Level("source", {"a": -1})
