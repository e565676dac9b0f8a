"""Batch tokenization using any ``tokenizers`` file.

Most words in a batch occur many times. If the tokenizer encodes words independently, each distinct word is
encoded only once, and alphabetic words are passed directly to the BPE model. The resulting token ids are
identical to the tokenizer's own output.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millwatch.llm.batches import (
    DictionaryEncodedLists,
    release_memory,
    lengths_to_offsets,
)

# Latin-1 letters, whose category and case are stable across Unicode versions, and the punctuation that may follow them.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,:;!?*#$%&"
_WORD_PARTS_PATTERN = (
    f"(?s)^(?:(?P<stem>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)|(?P<other>.*))$"
)
_PROBE_TEXT = " \t".join(
    f"{letter}a{letter} A{letter}{mark}\r\n\n{mark}it's 12"
    for letter in _LETTERS
    for mark in _PUNCTUATION
)
_WORD_BATCH_SIZE = 20_000


class BatchTokenizer:
    """Encodes texts without special tokens, padding or truncation, given the contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}

    def works_by_word(self) -> bool:
        """Check that per-word and full-text encoding agree on a probe of all supported letters and punctuation."""
        probe = pa.array([_PROBE_TEXT])
        return self.encode_by_word(probe).to_pylist() == self.encode(probe).to_pylist()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return _encode_in_batches(texts, self._whole_texts, at_once=256)

    def encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Return the same ids as :meth:`encode` about ten times faster. Requires :meth:`works_by_word` to be true."""
        words = DictionaryEncodedLists.of(pc.ascii_split_whitespace(texts))
        ids_by_word = self._words(words.distinct.cast(pa.string()))
        release_memory()
        encoded = _concat_lists(ids_by_word.take(words.codes), words.lengths)
        release_memory()
        return encoded

    def _words(self, words: pa.Array) -> pa.ListArray:
        stem, punctuation, other = pc.extract_regex(
            words, _WORD_PARTS_PATTERN
        ).flatten()
        stems = pc.utf8_lower(stem).dictionary_encode()
        suffixes = pc.binary_join_element_wise(
            punctuation, other, ""
        ).dictionary_encode()
        part_ids = pa.concat_arrays(
            [
                _encode_in_batches(stems.dictionary, self._stems),
                self.encode(suffixes.dictionary),
            ]
        )
        index_pairs = np.column_stack(
            [
                stems.indices.to_numpy(),
                suffixes.indices.to_numpy() + len(stems.dictionary),
            ]
        )
        return _concat_lists(
            part_ids.take(index_pairs.ravel()), np.full(len(index_pairs), 2)
        )

    def _spell(self, letter: str) -> str:
        """Return the pre-tokenized form of a letter, as expected by the BPE model."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _whole_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _stems(self, stems: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(stem.translate(self._spelling))]
            for stem in stems
        ]


def _encode_in_batches(
    texts: pa.Array,
    encode: Callable[[list[str]], list[list[int]]],
    at_once: int = _WORD_BATCH_SIZE,
) -> pa.ListArray:
    """Encode texts in batches of ``at_once``, because Python lists of ids use ten times the memory of Arrow arrays."""
    batches = (
        texts.slice(start, at_once).to_pylist()
        for start in range(0, len(texts) or 1, at_once)
    )
    return pa.concat_arrays(
        [pa.array(encode(batch), pa.list_(pa.uint32())) for batch in batches]
    )


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes, without copying their values."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(group_sizes)), lists.values
    )
