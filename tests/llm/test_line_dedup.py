"""Tests that line deduplication removes repeated passages at any offset and preserves all other lines."""

from itertools import groupby, product

import pytest
import xxhash

from millwatch.llm.line_dedup import LineChunker, remove_repeated_lines
from tests.llm.corpus import EDGE_CASE_ROWS, frame, sorted_rows, lines

PASSAGE = lines(77, 30)
ROWS = [
    *((n, "\n".join(lines(n, n) + PASSAGE + lines(100 + n, 3))) for n in range(1, 9)),
    (20, "\n".join(lines(20, 12) * 3)),
    (21, "\n".join(lines(21, 7)) + "\n"),
    (22, "\n".join(lines(21, 7)) + "\n"),
    (None, "\n".join(lines(21, 7)) + "\n"),
    (23, "a single line"),
    (24, "a single line"),
    (25, "\n\n \nword\n"),
    (26, "\n\n \nword\n"),
    (27, "two\nlines"),
    (27, "two\nlines"),
    (28, "two\nlines "),
    (29, "before\nupper\n\nlower\n\nafter"),
    (30, "\nupper\n\nlower\nother"),
    (31, "upper\n \nlower"),
    *EDGE_CASE_ROWS,
]


def reference_chunks(text_lines, window, radius):
    prime = 2**31 - 1
    non_blank_indices = [i for i, line in enumerate(text_lines) if line.strip()]
    hashes = [
        int.from_bytes(xxhash.xxh64(text_lines[i], seed=42).digest(), signed=True)
        % prime
        for i in non_blank_indices
    ]
    rolling_hashes, window_hash = [], 0
    for i, incoming in enumerate(hashes):
        outgoing = hashes[i - window] if i >= window else 0
        window_hash = (
            window_hash * 48_271 + incoming - outgoing * 48_271**window
        ) % prime
        rolling_hashes.append(window_hash)
    candidates = range(radius + 1, len(non_blank_indices) - radius)
    boundaries = [
        non_blank_indices[i]
        for i in candidates
        if rolling_hashes[i]
        < min(rolling_hashes[i - radius : i] + rolling_hashes[i + 1 : i + radius + 1])
    ]
    return list(zip([0, *boundaries], [*boundaries, len(text_lines)]))


def reference_dedup(rows, window, radius):
    seen_chunks = set()
    seen_passages = set()
    results = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        text_lines, removed_indices = (text or "").split("\n"), set()
        for start, stop in reference_chunks(text_lines, window, radius):
            chunk = tuple(text_lines[start:stop])
            if chunk in seen_chunks and sum(bool(line.strip()) for line in chunk) > 1:
                removed_indices.update(range(start, stop))
            seen_chunks.add(chunk)
        non_blank_indices = [i for i, line in enumerate(text_lines) if line.strip()]
        for position, start in enumerate(non_blank_indices):
            for last in non_blank_indices[position + 1 : position + 8]:
                passage = tuple(text_lines[start : last + 1])
                if passage in seen_passages:
                    removed_indices.update(range(start, last + 1))
                seen_passages.add(passage)
        retained_lines = [
            line for i, line in enumerate(text_lines) if i not in removed_indices
        ]
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(text_lines)), removed_indices.__contains__
            )
            if is_removed
        ]
        removed_ranges = [(run[0], run[-1] + 1) for run in removed_runs]
        n_removed = sum(stop - start for start, stop in removed_ranges)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            removed_ranges,
            n_removed,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    "chunker",
    [LineChunker(), LineChunker(window=3, radius=2, digest="length(chunk) % 3")],
    ids=["usual", "colliding"],
)
def test_matches_reference_regardless_of_hash_collisions(spark, chunker):
    actual = remove_repeated_lines(frame(spark, ROWS), chunker).collect()
    summary = [
        (row.doc_id, row.text, list(map(tuple, row.removed_lines)), row.n_removed_lines)
        for row in actual
    ]
    assert sorted_rows(summary) == sorted_rows(
        reference_dedup(ROWS, chunker.window, chunker.radius)
    )
    assert {(row["a.b"], row.lines) for row in actual} == {("extra", "extra")}

    n_removed = {row.doc_id: row.n_removed_lines for row in actual}
    assert all(n_removed[doc_id] == len(PASSAGE) for doc_id in range(2, 9))
    assert n_removed[22] == 8 and not any(
        n_removed[doc_id] for doc_id in (1, 21, 24, 26, 27, 28, 905)
    )


def test_removes_entire_short_passage_at_any_offset(spark):
    rows, expected = [], {}
    for n, (length, n_before, n_after) in enumerate(
        product(range(2, 9), range(4), (0, 3))
    ):
        passage = lines(1000 + n, length)
        unique_lines = lines(2000 + n, n_before + n_after)
        original = "\n".join(lines(3000 + n, 2) + passage + lines(4000 + n, 2))
        rows += [
            (n, original),
            (
                100 + n,
                "\n".join(unique_lines[:n_before] + passage + unique_lines[n_before:]),
            ),
        ]
        expected |= {
            n: (original, []),
            100 + n: ("\n".join(unique_lines), [(n_before, n_before + length)]),
        }
    actual = remove_repeated_lines(frame(spark, rows)).collect()
    assert {row.doc_id: (row.text, row.removed_lines) for row in actual} == expected


def test_keeps_first_of_consecutive_identical_lines(spark):
    lengths = (3, 6, 181, 50_000)
    rows = [
        (n, "\n".join([f"above {n}", *[f"again {n}"] * n, f"below {n}"]))
        for n in lengths
    ]
    actual = remove_repeated_lines(frame(spark, rows)).collect()
    expected = {n: (f"above {n}\nagain {n}\nbelow {n}", [(2, n + 1)]) for n in lengths}
    assert {row.doc_id: (row.text, row.removed_lines) for row in actual} == expected


def test_texts_are_shuffled_once(spark):
    result = remove_repeated_lines(frame(spark, ROWS[:8]))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert any(
        "ReusedExchange" in line and "sealed" in line for line in plan.splitlines()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(frame(spark, [])).collect() == []
