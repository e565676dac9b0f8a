"""Tests for the quality rules and classifier: text metrics, estimated rule accuracies and held-out predictions."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millwatch.llm.quality_classifier import (
    STATISTICS,
    FlatTreeEnsemble,
    BoostingSettings,
    classify_quality,
    score_quality,
    compute_text_statistics,
)
from millwatch.llm.quality_rules import (
    QUALITY_RULES,
    LabelModel,
    QualityRule,
    apply_quality_rules,
)
from millwatch.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, frame, sorted_rows, generate_text

# Synthetic corruptions used to generate low-quality texts for these tests.
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:10] for _ in range(12)),
)
CLEAN_ROWS = [(n, generate_text(n, 60 + n)) for n in range(160)]
LOW_QUALITY_ROWS = [
    (n, TEXT_CORRUPTIONS[n % 4](generate_text(n, n - 100))) for n in range(200, 260)
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat,
    )
    return (
        doc_id,
        len(words),
        *metrics,
        len(words) < 50 or 100 * n_repeat > 50 * len(words),
    )


def test_metrics_match_reference_and_only_clean_texts_are_kept(spark):
    edge_case_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "a\n\n\na\n a\n \n \na",
        "<#>*$%&|",
        "a b a b a",
    ]
    rows = (
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + list(enumerate(edge_case_texts, start=300))
        + EDGE_CASE_ROWS
    )
    scored_df = apply_quality_rules(
        frame(spark, rows), carry=["doc_id", "kept", "a.b"]
    ).documents
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = scored_df.select(*base_columns, "kept", "quality", "`a.b`").collect()
    assert sorted_rows(row[:7] for row in actual) == sorted_rows(
        reference_quality_metrics(*row) for row in rows
    )

    kept_ids = {row.doc_id for row in actual if row.kept}
    assert (
        kept_ids >= dict(CLEAN_ROWS).keys()
        and not kept_ids & dict(LOW_QUALITY_ROWS).keys()
    )
    assert all(
        row.kept == (row.quality >= 0.5 and not row.base_failed) for row in actual
    )


def test_label_model_downweights_noisy_rule(spark):
    noisy_rule = QualityRule("coin", "n_words % 2", 0.5, 0.5)
    scored_df, model = apply_quality_rules(
        frame(spark, CLEAN_ROWS + LOW_QUALITY_ROWS), rules=[*QUALITY_RULES, noisy_rule]
    )
    assert {row.doc_id for row in scored_df.filter("kept").collect()} == dict(
        CLEAN_ROWS
    ).keys()
    assert (
        model.accuracies[-1].on_good == pytest.approx(0.5, abs=0.05)
        and model.accuracies[0].on_good > 0.95
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array(
        [[0.95, 0.9], [0.9, 0.6], [0.7, 0.8], [0.99, 0.5], [0.6, 0.6]]
    )
    is_bad = rng.random(50_000) < 0.25
    is_correct = rng.random((5, len(is_bad))) < accuracies[:, is_bad.astype(int)]
    votes = np.where(is_correct != is_bad, 1, -1) * (rng.random(is_correct.shape) < 0.8)
    model = LabelModel.fit(Counter(map(tuple, votes.T.tolist())), 5)
    assert model.prior == pytest.approx(0.75, abs=0.02)
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.03)


def test_rules_keep_entire_clean_corpus_and_handle_empty_input(spark):
    assert (
        apply_quality_rules(frame(spark, CLEAN_ROWS[:20]))
        .documents.filter("kept")
        .count()
        == 20
    )
    assert apply_quality_rules(frame(spark, [])).documents.collect() == []


def test_text_statistics_match_expected_values_regardless_of_batch():
    text = "To be be\nTo be be\n#extraordinary é7!"
    single_stats = compute_text_statistics(pa.array([text]))[0]
    byte_fractions = np.array([23, 2, 1, 7, 0, 1, 1, 2]) / 37
    assert single_stats == pytest.approx(
        [8, 3, 37 / 8, 8 / 3, *byte_fractions, 6 / 8, 1 / 8, 2 / 8, 4 / 8, 5 / 8, 2 / 3]
    )
    batch_stats = compute_text_statistics(pa.array(["be To", "", text, " é7! "]))
    assert (
        batch_stats.shape == (4, len(STATISTICS))
        and (batch_stats[2] == single_stats).all()
    )


def test_tree_ensemble_learns_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = (rows[:, 0] > 0.3) != (rows[:, 2] > 0.6)
    model = FlatTreeEnsemble.fit(rows[:2000], labels[:2000].astype(float))
    assert ((model.predict(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97

    def get_leaf_value(row, tree, node=1):
        if node >= 16:
            return model.leaves[tree, node - 16]
        return get_leaf_value(
            row,
            tree,
            2 * node
            + int(row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    log_odds = np.array(
        [
            model.bias + sum(get_leaf_value(row, tree) for tree in range(60))
            for row in rows[:20]
        ]
    )
    np.testing.assert_allclose(model.predict(rows[:20]), 1 / (1 + np.exp(-log_odds)))


def test_classifier_trained_on_bounded_sample_predicts_held_out_labels(spark):
    true_labels = {
        doc_id: int(doc_id < 200) for doc_id, _ in CLEAN_ROWS + LOW_QUALITY_ROWS
    }
    label_rows = [
        label_row for label_row in true_labels.items() if label_row[0] % 3
    ] + [(1, 1), (3, None), (None, 0), (5000, 1)]
    rows = CLEAN_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS
    settings = BoostingSettings(max_rows=120)
    scored_df, model = classify_quality(
        frame(spark, rows),
        create_small_df(spark, label_rows, LABELS_SCHEMA),
        settings=settings,
    )
    predictions = scored_df.collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in predictions
                if row.doc_id in range(0, 260, 3)
            ]
        )
        > 0.95
    )

    _, reordered_model = classify_quality(
        frame(spark, rows[::-1]),
        create_small_df(spark, label_rows, LABELS_SCHEMA),
        settings=settings,
    )
    assert (reordered_model.leaves == model.leaves).all()
    assert sorted_rows(
        score_quality(frame(spark, rows), model).collect()
    ) == sorted_rows(predictions)


def test_classifier_without_labels_returns_neutral_score_and_handles_empty_input(spark):
    empty_labels_df = create_small_df(spark, [], LABELS_SCHEMA)
    assert classify_quality(
        frame(spark, [(1, None)]), empty_labels_df
    ).documents.collect() == [(1, 0.5, 1)]
    assert classify_quality(frame(spark, []), empty_labels_df).documents.collect() == []
