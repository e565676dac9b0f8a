"""Corpus-wide deduplication of multi-line passages, in pure Spark SQL.

Texts are split into content-defined chunks of lines, so a passage gets the same boundaries wherever it appears,
except near its ends. Passage ends, and passages shorter than a chunk, are covered by also matching every pair of
adjacent lines. Hashes identify candidate duplicate chunks and pairs; only those candidates are shuffled and
compared byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millwatch.functions.scalars import named_columns
from millwatch.llm.frames import DOC_KEY, let, skew_safe_join, unpack_struct
from millwatch.session import checkpoint

# The modulus and base of the rolling hash, small enough that no product overflows.
_HASH_MODULUS = (1 << 31) - 1
_HASH_BASE = 48_271
# Spans are packed as start * base + length, because set operations on arrays of structs take quadratic time.
_SPAN_PACKING_BASE = 1 << 32
_EMPTY_SPANS = "CAST(array() AS array<struct<start: int, stop: int>>)"


@dataclass(frozen=True)
class LineChunker:
    """Content-defined chunker that splits texts at line breaks.

    Each line break gets a polynomial rolling hash over ``window`` line hashes, ending with the line after the break.
    A break is a boundary if its hash is a strict minimum within ``radius`` breaks on either side. Chunks thus have
    more than ``radius`` lines, and ``2 * radius + 1`` on average. Blank lines are not counted and attach to the line
    above. ``digest`` is the SQL hash of a ``chunk`` or line pair; a weak hash affects performance, not correctness.
    """

    window: int = 2
    radius: int = 1
    digest: str = "xxhash64(chunk)"

    def __post_init__(self) -> None:
        if self.window < 1 or self.radius < 1:
            raise ValueError("The window and the radius are at least one line.")

    def spans(self, lines: str) -> str:
        """Return SQL for each chunk's ``start`` and exclusive ``stop`` in a line array. One line yields no chunks."""
        terms = (
            f"nvl(get(hashes, i - {lag}), 0) * {pow(_HASH_BASE, lag, _HASH_MODULUS)} % {_HASH_MODULUS}"
            for lag in range(self.window)
        )
        local_min_conditions = [
            f"rolled[i] < least(rolled[i - {offset}], rolled[i + {offset}])"
            for offset in range(1, self.radius + 1)
        ]
        is_boundary = " AND ".join(
            [f"i > {self.radius} AND i < n - {self.radius}", *local_min_conditions]
        )
        return let(
            f"IF(n > 1, {_zip_spans('array(0) || cuts', f'cuts || array(size({lines}))')}, {_EMPTY_SPANS})",
            filled=_non_blank_indices(lines),
            n="size(filled)",
            hashes=f"transform(filled, i -> pmod(xxhash64({lines}[i]), {_HASH_MODULUS}))",
            rolled=f"transform(sequence(0, n - 1), i -> ({' + '.join(terms)}) % {_HASH_MODULUS})",
            cuts=f"filter(filled, (line_no, i) -> {is_boundary})",
        )


def remove_repeated_lines(
    docs: DataFrame, chunker: LineChunker = LineChunker()
) -> DataFrame:
    """Remove every passage of at least two non-blank lines that exactly duplicates an earlier one in the corpus.

    Passages are ordered by ``doc_id`` (nulls last), then by position in the text. All rows and columns are
    preserved, though ``text`` may end up empty. ``removed_lines`` lists the zero-based ``start`` and exclusive
    ``stop`` of each contiguous removed range, and ``n_removed_lines`` is their total length. Input columns with
    these two names are overwritten. Blank lines around a passage are removed only as part of a duplicate chunk.

    Null, empty and single-line texts are unchanged. Rows with the same ID and text are treated as one document and
    get the same result; rows sharing only an ID are ordered by text hash. Empty input returns an empty DataFrame.
    """
    # Wrap the row in an array to prevent column pruning, so both branches of the plan can reuse one shuffle.
    wrapped_df = docs.selectExpr(f"{DOC_KEY} AS doc_key", "array(struct(*)) AS sealed")
    row = "element_at(sealed, 1)"
    lines = rf"split({row}.text, '\n')"
    with_candidates_df = wrapped_df.join(
        checkpoint(_find_candidate_spans(docs, chunker)), "doc_key", "left"
    )

    candidate_chunks = f"transform(suspects, span -> named_struct('span', span, 'chunk', {_join_lines(_span_line_numbers('span'))}))"
    chunks_df = with_candidates_df.filter("suspects IS NOT NULL").selectExpr(
        "doc_key", f"inline({let(candidate_chunks, lines=lines)})"
    )
    first_occurrences_df = chunks_df.groupBy(
        *named_columns(digest=chunker.digest), "chunk"
    ).agg(*named_columns(first="min(struct(doc_key, span))"))
    original_spans_df = first_occurrences_df.groupBy("first.doc_key").agg(
        *named_columns(originals="collect_list(first.span)")
    )

    duplicate_spans = f"nvl({_merge_spans('array_except(suspects, nvl(originals, array()))')}, {_EMPTY_SPANS}) AS repeats"
    with_duplicates_df = with_candidates_df.join(
        original_spans_df, "doc_key", "left"
    ).selectExpr("sealed", duplicate_spans)
    gap_text = _join_lines("sequence(gap.start, gap.stop - 1)")
    deduped_text = let(
        rf"array_join(transform(filter(gaps, gap -> gap.start < gap.stop), gap -> {gap_text}), '\n')",
        lines=lines,
        gaps=_zip_spans(
            "array(0) || repeats.stop", "repeats.start || array(size(lines))"
        ),
    )
    outputs = dict(
        text=f"IF(size(repeats) = 0, {row}.text, {deduped_text})",
        removed_lines="repeats",
        n_removed_lines="aggregate(repeats, 0L, (total, span) -> total + span.stop - span.start)",
    )
    return with_duplicates_df.select(*unpack_struct(row, docs.columns, **outputs))


def _find_candidate_spans(docs: DataFrame, chunker: LineChunker) -> DataFrame:
    """Collect, per ``doc_key``, the packed spans of chunks and line pairs whose digest occurs more than once."""
    digest = let(chunker.digest, chunk=_join_lines(_span_line_numbers("span")))
    digests = let(
        f"transform(spans, span -> named_struct('span', span, 'digest', {digest}))",
        lines=r"split(nvl(text, ''), '\n')",
        spans=f"array_union({_packed(chunker.spans('lines'))}, {_packed(_line_pair_spans('lines'))})",
    )
    keyed_df = docs.selectExpr(f"{DOC_KEY} AS doc_key", "text")
    chunks_df = checkpoint(keyed_df.selectExpr("doc_key", f"inline({digests})"))
    duplicate_digests_df = (
        chunks_df.groupBy("digest").count().filter("count > 1").drop("count")
    )
    candidates_df = skew_safe_join(
        chunks_df,
        duplicate_digests_df,
        "digest",
        spread_by="doc_key, span",
        how="inner",
    )
    return candidates_df.groupBy("doc_key").agg(
        *named_columns(suspects="collect_set(span)")
    )


def _non_blank_indices(lines: str) -> str:
    return rf"filter(sequence(0, size({lines}) - 1), i -> {lines}[i] RLIKE '\\S')"


def _line_pair_spans(lines: str) -> str:
    """Return SQL for the span of each consecutive pair of non-blank lines. Duplicate pairs cover any duplicate passage."""
    pair = "named_struct('start', filled[i], 'stop', line_no + 1)"
    return let(
        f"transform(slice(filled, 2, size(filled)), (line_no, i) -> {pair})",
        filled=_non_blank_indices(lines),
    )


def _packed(spans: str) -> str:
    return f"transform({spans}, span -> span.start * {_SPAN_PACKING_BASE} + (span.stop - span.start))"


def _span_line_numbers(packed_span: str) -> str:
    """Return SQL for the line numbers in a packed span."""
    return f"sequence(int({packed_span} DIV {_SPAN_PACKING_BASE}), int({packed_span} DIV {_SPAN_PACKING_BASE} + {packed_span} % {_SPAN_PACKING_BASE}) - 1)"


def _merge_spans(packed_spans: str) -> str:
    """Return SQL that merges an array of packed spans into sorted, contiguous line ranges."""
    return let(
        _zip_spans(
            "sort_array(array_except(covered, below))",
            "sort_array(array_except(below, covered))",
        ),
        covered=f"flatten(transform({packed_spans}, span -> {_span_line_numbers('span')}))",
        below="transform(covered, line_no -> line_no + 1)",
    )


def _zip_spans(starts: str, stops: str) -> str:
    return f"zip_with({starts}, {stops}, (a, b) -> named_struct('start', a, 'stop', b))"


def _join_lines(line_numbers: str) -> str:
    # Avoid slice(), which would copy the text's entire line array for every chunk.
    return rf"array_join(transform({line_numbers}, i -> lines[i]), '\n')"
