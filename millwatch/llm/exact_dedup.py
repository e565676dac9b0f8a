"""Exact deduplication using chunk signatures, in pure Spark SQL.

Texts are split into content-defined chunks. The distinct chunks are shuffled once to check for hash collisions.
Each document is then represented by its signature (the ``recipe`` column), an ordered list of chunk identifiers
about 1% of the document's size. Matches never rely on an unverified hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import named_columns
from millwatch.llm.frames import DOC_KEY, let, skew_safe_join, filter_by_doc_keys
from millwatch.session import checkpoint

# Skip the slower second regex when there is no consecutive whitespace, which is the common case.
_NORMALISED_TEXT = let(
    "IF(contains(spaced, '  '), regexp_replace(spaced, ' {2,}', ' '), spaced)",
    spaced=r"regexp_replace(nvl(text, ''), '[\\x09-\\x0D]', ' ')",
)


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker used to build document signatures.

    Each sentence's hash determines whether it ends a chunk, with a probability that yields chunks of about
    ``target_bytes``. A run of that many characters without a sentence terminator also ends a chunk.
    ``identifier`` is a SQL expression that maps a ``chunk`` to a numeric ID. Chunks with colliding IDs are stored
    verbatim in the signature; if more than ``max_clashes`` IDs collide, every chunk is stored verbatim. A 64-bit
    hash produces a few hundred collisions in 100 TB.
    """

    target_bytes: int = 1024
    identifier: str = "xxhash64(chunk)"
    max_clashes: int = 10_000

    def __post_init__(self) -> None:
        if self.target_bytes < 1:
            raise ValueError("A chunk holds at least one byte.")

    def chunks(self, text: str) -> str:
        """Return SQL that splits a text into chunks whose concatenation is the original text."""
        is_boundary = f"i = n OR pmod(xxhash64(sentences[i - 1]), {self.target_bytes}) < octet_length(sentences[i - 1])"
        chunk = "array_join(transform(sequence(nvl(get(ends, k - 1), 0), stop - 1), i -> sentences[i]), '')"
        return let(
            f"transform(ends, (stop, k) -> {chunk})",
            sentences=f"regexp_extract_all({text}, '(?s)[^.。]{{0,{self.target_bytes - 1}}}.', 0)",
            n="size(sentences)",
            ends=f"filter(sequence(0, n), i -> i > 0 AND ({is_boundary}))",
        )


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group rows whose texts are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the lowest ID in the group), ``group_size``,
    ``kept`` (whether this row is the one retained) and ``text_sha256`` (the hash of the normalised text).

    Null text is treated as empty. Duplicate rows all count toward the group size, but only one is kept. A null
    ``doc_id`` sorts last. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _assign_duplicate_groups(docs, chunker).selectExpr(
        "row.doc_key.doc_id",
        "first.doc_key.doc_id AS keep_id",
        "group_size",
        "row = first AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns unchanged."""
    return filter_by_doc_keys(
        docs,
        _aggregate_duplicate_groups(_compute_signatures(docs, chunker)).select(
            "first.doc_key"
        ),
    )


def _assign_duplicate_groups(docs: DataFrame, chunker: Chunker) -> DataFrame:
    signatures_df = _compute_signatures(docs, chunker)
    return skew_safe_join(
        signatures_df,
        _aggregate_duplicate_groups(signatures_df),
        "recipe",
        spread_by="row",
    )


def _aggregate_duplicate_groups(signatures_df: DataFrame) -> DataFrame:
    return signatures_df.groupBy("recipe").agg(
        *named_columns(first="min(row)", group_size="count(*)")
    )


def _compute_signatures(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Checkpoint each row's signature as ``recipe``. Signatures match if and only if the normalised texts do."""
    normalised_df = docs.selectExpr(
        f"{DOC_KEY} AS doc_key", f"{_NORMALISED_TEXT} AS normalised"
    )
    signature = let(
        "named_struct('identifiers', identifiers, 'spelled_out', spelled_out)",
        chunks=chunker.chunks("normalised"),
        identifiers=f"transform(chunks, chunk -> {chunker.identifier})",
        spelled_out=f"filter(chunks, chunk -> {_build_collision_check(normalised_df, chunker)})",
    )
    row_key = (
        "named_struct('doc_key', doc_key, 'number', monotonically_increasing_id())"
    )
    return checkpoint(
        normalised_df.select(
            *named_columns(
                row=row_key, recipe=signature, text_sha256="sha2(normalised, 256)"
            )
        )
    )


def _build_collision_check(normalised_df: DataFrame, chunker: Chunker) -> str:
    """Compare all chunks byte for byte and return a SQL predicate for whether a ``chunk`` has a colliding ID."""
    distinct_chunks_df = normalised_df.selectExpr(
        f"explode({chunker.chunks('normalised')}) AS chunk"
    ).distinct()
    id_counts_df = distinct_chunks_df.groupBy(
        *named_columns(identifier=chunker.identifier)
    ).count()
    colliding_ids = [
        row.identifier
        for row in id_counts_df.filter(F.col("count") > 1).take(chunker.max_clashes + 1)
    ]
    if len(colliding_ids) > chunker.max_clashes:
        return "true"
    return (
        f"({chunker.identifier}) IN ({', '.join(map(str, colliding_ids))})"
        if colliding_ids
        else "false"
    )
