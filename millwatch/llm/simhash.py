"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and a vantage-point tree search."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import named_columns
from millwatch.llm.components import connected_components
from millwatch.llm.frames import DOC_KEY, skew_safe_join, filter_by_doc_keys
from millwatch.llm.vantage import FINGERPRINT_BITS, SHARD_SIZE, find_hamming_edges
from millwatch.session import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Largest batch of hashes whose per-bit counts cannot overflow uint16.
_HASH_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed integer: the bitwise majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as a single
    shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    The search is exact, and ``shard_size`` only affects partitioning. Fingerprints are deduplicated before the search.

    Null texts and texts with no words all have fingerprint zero. Duplicate rows are preserved. A row with a null
    ``doc_id`` is matched like any other, but ``component_id`` is null only if the component has no non-null id.
    Other columns are ignored, and empty input produces empty output.
    """
    hashed = checkpoint(_compute_fingerprints(docs, shingle_words))
    clusters = checkpoint(_cluster_fingerprints(hashed, max_distance, shard_size))
    min_keys = skew_safe_join(
        clusters.drop("first_key"),
        _firsts(clusters),
        "component",
        spread_by="fingerprint",
    )
    labelled = skew_safe_join(
        hashed, min_keys.drop("component"), "fingerprint", spread_by="doc_key"
    )
    return labelled.selectExpr(
        "doc_key.doc_id", "fingerprint", "first_key.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per connected component: the one with the smallest ``doc_id``.

    Ties are broken by the hash of the text. All columns are preserved.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, shard_size
    )
    return filter_by_doc_keys(
        docs, _firsts(clusters).selectExpr("first_key AS doc_key")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``doc_key`` and ``fingerprint`` of each row."""
    if shingle_words < 1:
        raise ValueError("A shingle holds at least one word.")

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return docs.select(
        *named_columns(doc_key=DOC_KEY),
        simhash_udf(F.expr("binary(string(text))")).alias("fingerprint"),
    )


def _cluster_fingerprints(
    hashed: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest document key (``first_key``) and its ``component``."""
    distinct = checkpoint(
        hashed.groupBy("fingerprint").agg(*named_columns(first_key="min(doc_key)"))
    )
    components = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance, shard_size)
    )
    clusters = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return clusters.withColumn("component", F.expr("nvl(component, fingerprint)"))


def _firsts(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("component").agg(*named_columns(first_key="min(first_key)"))
