"""Recipes group exactly the texts that are equal, even when identifiers collide."""

import hashlib
import re

import pytest

from millwatch.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, frame, sorted_rows, generate_text

ROWS = [
    *(
        (n, generate_text(n % 7, 300).replace(" ", " \n"[n % 2] * (1 + n % 3)))
        for n in range(30)
    ),
    *enumerate(
        [
            "a b",
            "a\t\r\nb",
            " a b",
            "a b ",
            "A b",
            "a\u00a0b",
            "x. y.",
            "y. x.",
            ".",
            "..",
            " ",
        ],
        start=40,
    ),
    (None, "a b"),
    *EDGE_CASE_ROWS,
]


def reference_duplicate_groups(rows):
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "chunker",
    [Chunker(), Chunker(16, "length(chunk)"), Chunker(1, "0", max_clashes=0)],
    ids=["usual", "some identifiers collide", "too many collide"],
)
def test_duplicate_groups_match_full_text_comparison(spark, chunker):
    actual = find_exact_duplicates(frame(spark, ROWS), chunker).collect()
    assert sorted_rows(actual) == sorted_rows(reference_duplicate_groups(ROWS))


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = generate_text(1, 5000)
    docs = frame(
        spark, [(1, text), (2, "Inserted in front. " + text), (3, "x" * 1000)]
    ).orderBy("doc_id")
    original, shifted, fixed_size = (
        row[0] for row in docs.selectExpr(Chunker(256).chunks("text")).collect()
    )
    assert "".join(original) == text and 128 < len(text) / len(original) < 512
    assert len(set(original) - set(shifted)) <= 2
    assert list(map(len, fixed_size)) == [256, 256, 256, 232]


def test_drop_exact_duplicates_keeps_one_unmodified_row_per_group(spark):
    docs = frame(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and {row[:2] for row in rows} <= set(
        ROWS
    )
    assert sorted_rows(row[:1] for row in rows) == sorted_rows(
        row[:1] for row in reference_duplicate_groups(ROWS) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(frame(spark, [])).collect() == []
