"""Tests for cross-parsing language identification: phrase counts and predictions on held-out texts."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.llm.language import (
    SEGMENT_BYTES,
    CrossParser,
    LanguageModel,
    normalise_text,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, frame, generate_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (n, generate_text(n, 80, lang), lang) for n in range(40) for lang in SYLLABLES
]


def reference_phrase_count(text: bytes, reference: bytes) -> int:
    n_phrases = 0
    for offset, byte in enumerate(text):
        if (
            offset % SEGMENT_BYTES == 0
            or (phrase := phrase + bytes([byte])) not in reference
        ):
            n_phrases, phrase = n_phrases + 1, bytes([byte])
    return n_phrases


@settings(deadline=None, max_examples=60)
@given(
    st.text("ab é", min_size=1),
    st.lists(st.text("abc é"), min_size=1),
    st.sampled_from([1, 150]),
)
def test_code_lengths_match_naive_substring_search(reference, texts, n_repeats):
    reference, texts = normalise_text(reference), [text * n_repeats for text in texts]
    actual = LanguageModel({"xx": CrossParser.of(reference)}).code_lengths(
        pa.array(texts)
    )[:, 0]
    expected = [
        reference_phrase_count(normalise_text(text), reference)
        * math.log2(len(reference) + 256)
        for text in texts
    ]
    assert actual == pytest.approx(expected)


def test_identifies_held_out_languages_using_full_text(spark):
    degenerate_rows = [
        (1, None, "ka"),
        (2, "123", "digits"),
        (3, generate_text(3, 50), None),
        (4, "k", "tiny"),
    ]
    model = LanguageModel.fit(
        frame(spark, TRAINING_ROWS * 2 + degenerate_rows, LABELLED_SCHEMA)
    )
    assert list(model.parsers) == ["el", "ka", "tiny", "zh"]

    held_out = [
        (n, generate_text(n, 12, lang), lang)
        for n in range(100, 130)
        for lang in SYLLABLES
    ]
    held_out += [
        (1, generate_text(1, 300, "el") + generate_text(2, 3000, "zh"), "zh"),
        (2, generate_text(7, 30, "el").upper(), "el"),
    ]
    held_out += [(3, text, "und") for text in (None, "", " \n", "12 + 3 = 15 ½ 😀")]
    predictions = model.identify(
        frame(
            spark, held_out + [(*row, None) for row in EDGE_CASE_ROWS], LABELLED_SCHEMA
        )
    ).collect()
    assert len(predictions) == len(held_out) + len(EDGE_CASE_ROWS)
    for row in predictions:
        assert row.lang_pred == (row.lang or row.lang_pred) and row.found == "extra"
        assert (
            row.score == 0
            if row.lang_pred == "und"
            else (0.9 if row.lang else 0.25) <= row.score <= 1
        )


def test_model_is_bounded_and_independent_of_row_order(spark):
    model, reordered_model = (
        LanguageModel.fit(frame(spark, rows, LABELLED_SCHEMA), 500)
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1])
    )
    for parser, reordered_parser in zip(
        model.parsers.values(), reordered_model.parsers.values(), strict=True
    ):
        assert (parser.edges == reordered_parser.edges).all() and parser.edges.shape[
            1
        ] <= 3 * 500
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(frame(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_languages=2)


def test_ties_are_broken_by_label_order(spark):
    model = LanguageModel.fit(
        frame(spark, [(1, "same text", "yy"), (2, "same text", "xx")], LABELLED_SCHEMA)
    )
    assert model.identify(frame(spark, [(1, "same")])).select(
        "lang_pred", "score"
    ).collect() == [("xx", 0.5)]


def test_filtering_on_score_evaluates_udf_once(spark):
    filtered_df = (
        LanguageModel({"xx": CrossParser.of(b" x ")})
        .identify(frame(spark, [(1, "x")]))
        .filter("score > 0.5")
    )
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_empty_model_predicts_undetermined_and_handles_empty_input(spark):
    model = LanguageModel.fit(frame(spark, [], LABELLED_SCHEMA))
    assert model.identify(frame(spark, [(1, "text")])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert model.identify(frame(spark, [])).collect() == []
