"""Tests that sequence packing places every token exactly once and matches a naive best-fit implementation."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwatch.llm.batches import iter_text_slices
from millwatch.llm.packing import BinPacker, assemble_sequences, pack_documents
from millwatch.llm.tokens import BatchTokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    sorted_rows,
    generate_text,
    tokenizer_path,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def batch_tokenizer(tokenizer):
    return BatchTokenizer(tokenizer.to_str())


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 4))
def test_bin_packer_selects_best_fit_and_closes_fullest_bin(lengths, max_open):
    packer, fill_levels, used_by_bin = BinPacker(20, max_open), [], {}
    for length in lengths:
        best_level = max(
            (level for level in fill_levels if level + length <= 20), default=0
        )
        if best_level:
            fill_levels.remove(best_level)
        fill_levels = sorted(
            level for level in [*fill_levels, best_level + length] if level < 20
        )[:max_open]
        bin_id, offset = packer.place(length)
        assert offset == best_level == used_by_bin.get(
            bin_id, 0
        ) and packer.n_open == len(fill_levels)
        used_by_bin[bin_id] = offset + length


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aBé ßÿ\n\t\x1c\x85\xa0.,!'s1\u0301Σ-")))
def test_encode_by_word_matches_tokenizer_ids(tokenizer, batch_tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        batch_tokenizer.encode_by_word(pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_slices_respect_size_limit_without_splitting_texts():
    texts = pa.array(["aa", None, "bbb", "c" * 9, "d", "e"])
    actual = [
        (start, text_slice.to_pylist())
        for start, text_slice in iter_text_slices(texts, 5)
    ]
    assert actual == [(0, ["aa", "", "bbb"]), (3, ["c" * 9]), (4, ["d", "e"])]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_preserves_token_ids_and_fills_sequences_without_gaps(
    spark, name, by_word
):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    capacity = 128
    assert BatchTokenizer(tokenizer.to_str()).works_by_word() == by_word
    boundary_rows = [(1000 + n, " ".join(["a"] * n)) for n in (126, 127, 128, 255)]
    rows = (
        [(n, generate_text(n, n % 70)) for n in range(300)]
        + boundary_rows
        + EDGE_CASE_ROWS
    )
    packed_df = (
        pack_documents(frame(spark, rows), tokenizer_path(name), capacity)
        .coalesce(1)
        .cache()
    )
    pieces = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        parts = [
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
        expected += [
            (doc_id, n, start, len(part), part.tobytes())
            for n, (start, part) in enumerate(parts)
        ]
    assert sorted_rows(piece[:5] for piece in pieces) == sorted_rows(expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_df.unpersist()
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * capacity
        for row in sequences.values()
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert len(sequences) <= 1.01 * math.ceil(
        sum(piece.length for piece in pieces) / capacity
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(frame(spark, []), tokenizer_path()).collect() == []
