"""Executor-side helpers for the text operators: size-bounded batching and dictionary encoding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_ROWS = 1 << 14


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Yield consecutive ``(start_row, slice)`` pairs. Only a single-text slice can exceed ``max_bytes``.

    Nulls are replaced with empty strings. Unused Arrow memory is released after each slice is processed.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
            )
            - 1
            - start
        )
        n_rows = min(max(rows_within_limit, 1), MAX_SLICE_ROWS)
        yield start, texts.slice(start, n_rows)
        start += n_rows
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. The allocator would otherwise retain it, even in an idle worker."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the final element."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def gathered(arrays: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays along the last axis into batches of at least ``min_size``. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for array in arrays:
        if array.size:
            buffer.append(array)
            n_buffered += array.shape[-1]
        if n_buffered >= min_size:
            yield np.concatenate(buffer, axis=-1)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=-1)


class DictionaryEncodedLists(NamedTuple):
    """Dictionary-encoded string lists, where each code is an index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> DictionaryEncodedLists:
        """Encode all lists with a shared dictionary. ``codes`` holds the flattened result."""
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lists.value_lengths().to_numpy(),
        )
