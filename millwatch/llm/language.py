"""Language identification by cross-parsing (Ziv and Merhav 1993).

A text is greedily split into the longest phrases that also occur in a language's reference text. Fewer phrases
mean lower cross-entropy under that language. A suffix automaton of the reference finds the longest matches with
one transition per byte, vectorized across thousands of segments in NumPy.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import map_literal, named_columns
from millwatch.llm.batches import lengths_to_offsets, iter_text_slices
from millwatch.llm.frames import unpack_struct

UNDETERMINED = "und"
# Texts are parsed in segments of this length. Each segment starts a new phrase.
SEGMENT_BYTES = 512

_EXCERPT_CHARS = 200
_MIN_EXCERPTS = 30
_SAMPLING_BUCKETS = 1 << 62
_SLICE_BYTES = 12 << 20
_SEGMENT_BATCH_SIZE = 8192
# Softmax temperature: a code shorter by this many bits (about one phrase) makes a language e times as likely.
_BITS_PER_NAT = 16
_PADDING = b"\0"
_WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_IGNORED_BYTES = bytes(
    code
    for code in range(128)
    if chr(code) not in string.ascii_letters + string.whitespace
)


def normalise_text(text: str) -> bytes:
    """Return lowercase, space-padded UTF-8 with whitespace collapsed and ASCII digits and symbols removed."""
    data = f" {text.lower()} ".encode().translate(_WHITESPACE_TABLE, _IGNORED_BYTES)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data


def build_suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 match exactly the substrings (Blumer et al. 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths = [-1], [0]

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    last_state = 0
    for symbol in symbols:
        state = last_state
        last_state = add_state({}, 0, max_lengths[last_state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state][symbol]
        if max_lengths[next_state] == max_lengths[state] + 1:
            suffix_links[last_state] = next_state
            continue
        clone = add_state(
            dict(transitions[next_state]),
            suffix_links[next_state],
            max_lengths[state] + 1,
        )
        suffix_links[next_state] = suffix_links[last_state] = clone
        while state >= 0 and transitions[state].get(symbol) == next_state:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class CrossParser:
    """Suffix automaton for one reference text, stored as ``edges`` of (state, symbol, next state).

    ``symbols`` is a byte translation table: padding maps to 0, unseen bytes to 1, and reference bytes to 2 and up.
    """

    symbols: bytes
    edges: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, reference: bytes) -> CrossParser:
        """Build the parser. Each phrase costs the bits needed to encode a reference offset or a literal byte."""
        byte_to_symbol = {
            byte: symbol for symbol, byte in enumerate(sorted(set(reference)), start=2)
        }
        symbols = bytes(
            byte_to_symbol.get(byte, int(byte != _PADDING[0])) for byte in range(256)
        )
        automaton = build_suffix_automaton(reference.translate(symbols))
        edges = [
            (state, *transition)
            for state, transitions in enumerate(automaton)
            for transition in transitions.items()
        ]
        return cls(
            symbols, np.array(edges, np.int32).T, math.log2(len(reference) + 256)
        )

    def count_phrases(self, blocks: list[bytes]) -> np.ndarray:
        """Count the phrases in each segment. Blocks are column-major: byte 0 of every segment, then byte 1, etc."""
        table, width = self._table()
        counts = []
        for block in blocks:
            symbols_by_position = np.frombuffer(
                block.translate(self.symbols), np.uint8
            ).reshape(SEGMENT_BYTES, -1)
            row_offsets = np.zeros(symbols_by_position.shape[1], np.int32)
            n_phrases = np.zeros(symbols_by_position.shape[1], np.uint16)
            for symbols in symbols_by_position:
                row_offsets = table.take(row_offsets + symbols, mode="wrap")
                n_phrases += row_offsets < width * width
            counts.append(n_phrases)
        return np.concatenate(counts)

    def _table(self) -> tuple[np.ndarray, int]:
        """Build a flat transition table that maps a row offset plus a symbol to the next row offset.

        A symbol that cannot extend the match starts a new phrase and transitions to one of the first ``width``
        rows. These duplicate the states reached after one symbol, so the offset alone identifies a phrase start.
        """
        width = max(self.symbols) + 1
        states, symbols, targets = self.edges
        table = np.empty((width + targets.max() + 1, width), np.int32)
        table[:] = np.arange(width) * width
        table[:, 0] = width * width
        table[width + states, symbols] = (width + targets) * width
        table[symbols[states == 0]] = table[width + targets[states == 0]]
        return table.ravel(), width


@dataclass(frozen=True)
class LanguageModel:
    """One parser per language. Uses about 25 bytes per reference byte; tasks build one transition table at a time."""

    parsers: Mapping[str, CrossParser]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        reference_bytes: int = 100_000,
        max_languages: int = 200,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, using a bounded sample that is independent of row order.

        Each language's reference is capped at ``reference_bytes`` and built from 200-character excerpts at arbitrary
        offsets in hash-sampled texts. Rows without a label or any letters are skipped, and duplicate texts count once.
        To bound the model size, raises ``ValueError`` if there are more than ``max_languages`` labels.
        """
        training_df = labelled_df.selectExpr(
            "string(lang) AS lang",
            "text",
            f"pmod(xxhash64(text), {_SAMPLING_BUCKETS}) AS lot",
        )
        training_df = training_df.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
        text_counts = dict(
            training_df.groupBy("lang")
            .agg(F.approx_count_distinct("lot"))
            .take(max_languages + 1)
        )
        if len(text_counts) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages.")

        # Oversample by 2x, since some texts are shorter than a full excerpt.
        sample_size = 2 * math.ceil(reference_bytes / _EXCERPT_CHARS) + _MIN_EXCERPTS
        thresholds = map_literal(
            {
                lang: _SAMPLING_BUCKETS * sample_size // max(n, sample_size)
                for lang, n in text_counts.items()
            },
            "bigint",
        )
        start = f"int(1 + lot % (greatest(length(text) - {_EXCERPT_CHARS}, 0) + 1))"
        excerpts = f"sort_array(collect_set(struct(lot, substr(text, {start}, {_EXCERPT_CHARS}) AS excerpt))).excerpt"
        samples_by_lang = training_df.filter(
            f"lot < try_element_at({thresholds}, lang)"
        ).groupBy("lang")
        references = sorted(
            samples_by_lang.agg(
                *named_columns(reference=f"array_join({excerpts}, ' ')")
            ).collect()
        )
        return cls(
            {
                lang: CrossParser.of(normalise_text(text)[:reference_bytes])
                for lang, text in references
            }
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length (phrase count times bits per phrase) for each text and language."""
        padded, n_segments = bytearray(), []
        for text in texts:
            normalised = normalise_text(text.as_py())
            n_segments.append(math.ceil(len(normalised) / SEGMENT_BYTES))
            padded += normalised.ljust(n_segments[-1] * SEGMENT_BYTES, _PADDING)
        segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES)
        blocks = [
            batch.T.tobytes()
            for batch in np.array_split(
                segments, math.ceil(len(segments) / _SEGMENT_BATCH_SIZE)
            )
        ]
        segment_offsets = lengths_to_offsets(n_segments)[:-1]
        return np.column_stack(
            [
                np.add.reduceat(
                    parser.count_phrases(blocks), segment_offsets, dtype=np.int64
                )
                * parser.bits_per_phrase
                for parser in self.parsers.values()
            ]
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the language with the shortest code length for ``text``, and ``score``, its probability.

        Ties are broken alphabetically. Null texts and texts without letters get ``und`` and 0, as do all texts if
        the model is empty. Predictions depend only on the text, so duplicate rows get the same result. Input columns
        are preserved unless they share a name with the new ones. Empty input returns an empty DataFrame.
        """

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            langs = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.parsers and len(texts):
                has_letter = np.asarray(
                    pc.match_substring_regex(texts, r"\pL").fill_null(False)
                )
                bits = np.vstack(
                    [
                        self.code_lengths(batch)
                        for _, batch in iter_text_slices(texts, _SLICE_BYTES)
                    ]
                )[has_letter]
                langs[has_letter] = np.array(list(self.parsers), object)[
                    bits.argmin(axis=1)
                ]
                scores[has_letter] = 1 / np.exp(
                    (bits.min(axis=1, keepdims=True) - bits) / _BITS_PER_NAT
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), scores], ["lang", "score"]
            )

        # Mark the UDF nondeterministic so Spark doesn't inline it into downstream filters and parse every text twice.
        prediction = predict_language.asNondeterministic()(F.expr("string(text)"))
        predictions_df = docs.select(
            *named_columns(row="struct(*)"), prediction.alias("found")
        )
        return predictions_df.select(
            *unpack_struct(
                "row", docs.columns, lang_pred="found.lang", score="found.score"
            )
        )
