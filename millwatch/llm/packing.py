"""Pack documents into training sequences with bounded-space online best-fit bin packing (Csirik and Johnson 2001).

Each task tokenizes and packs its own partition, so tokens are never shuffled. Sequences never span tasks, so a
retried task rebuilds all of its own sequences without affecting any others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.functions.scalars import named_columns
from millwatch.llm.batches import lengths_to_offsets, iter_text_slices
from millwatch.llm.tokens import BatchTokenizer

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"

_LOOK_AHEAD_BYTES = 12 << 20
_TOKEN_ID_DTYPE = np.dtype("<u4")


class BinPacker:
    """Online best-fit bin packer with at most ``max_open`` open bins. Bin IDs start at ``first_id``.

    ``_rooms`` is a bitmask in which bit ``n`` is set while some open bin has exactly ``n`` free slots. An item's best
    fit is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int, first_id: int = 0):
        self.capacity = capacity
        self.max_open = max_open
        self.n_open = 0
        self._next_id = first_id
        self._rooms = 0
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin ID and offset. Close the fullest bin if ``max_open`` is exceeded."""
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self._next_id
            self._next_id += 1
        if free_space > length:
            self._put(free_space - length, bin_id)
        if self.n_open > self.max_open:
            self._take(_lowest_set_bit(self._rooms))
        return bin_id, self.capacity - free_space

    def _put(self, free_space: int, bin_id: int) -> None:
        self._bins_by_room[free_space].append(bin_id)
        self._rooms |= 1 << free_space
        self.n_open += 1

    def _take(self, free_space: int) -> int:
        bin_ids = self._bins_by_room[free_space]
        if len(bin_ids) == 1:
            self._rooms ^= 1 << free_space
        self.n_open -= 1
        return bin_ids.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    eos_id: int = 1,
    max_open: int = 1024,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``eos_id``, and pack the results into sequences of ``capacity`` tokens.

    A document is split only if it exceeds ``capacity``, into full-length pieces and a remainder. The result has one
    row per piece: its index ``piece``, its ``start`` and ``length`` within the document, its token ``ids`` as
    little-endian 32-bit integers, and its ``sequence_id`` and ``offset``. Pieces are contiguous within a sequence.
    They are packed in slices of about 12 MB of text, longest first, with ties broken by row order.

    A null or empty text becomes the single token ``eos_id``. Every row is packed, including those with a null or
    duplicate ``doc_id``. Other columns are ignored. Empty input returns an empty result.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("A sequence must hold a token, and a bin must be open.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    can_encode_by_word = BatchTokenizer(tokenizer_json).works_by_word()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = packer = None
        for batch in filter(len, batches):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_json)
            packer = packer or BinPacker(
                capacity, max_open, first_id=batch["part"][0].as_py() << 32
            )
            encode = (
                tokenizer.encode_by_word if can_encode_by_word else tokenizer.encode
            )
            for start, texts in iter_text_slices(batch["text"], _LOOK_AHEAD_BYTES):
                yield _assign_to_sequences(
                    _split_into_pieces(
                        batch["doc_id"].slice(start), encode(texts), capacity, eos_id
                    ),
                    packer,
                )

    columns = named_columns(
        doc_id="bigint(doc_id)", text="string(text)", part="spark_partition_id()"
    )
    return docs.select(*columns).mapInArrow(pack_partition, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    """Append ``eos_id`` to each document's token IDs and split them into pieces of at most ``capacity`` tokens."""
    n_tokens = encoded.value_lengths().to_numpy()
    token_ids = np.insert(
        encoded.flatten().to_numpy(), lengths_to_offsets(n_tokens)[1:], eos_id
    ).astype(_TOKEN_ID_DTYPE, copy=False)
    n_pieces = n_tokens // capacity + 1
    doc_idx = np.repeat(np.arange(len(encoded)), n_pieces)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
    start = piece_idx * capacity
    length = np.minimum(n_tokens[doc_idx] + 1 - start, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    token_bytes = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        dict(
            doc_id=doc_ids.take(doc_idx),
            piece=piece_idx.astype(np.int32),
            start=start,
            length=length,
            ids=token_bytes,
        )
    )


def _assign_to_sequences(pieces: pa.RecordBatch, packer: BinPacker) -> pa.RecordBatch:
    lengths = pieces["length"].to_numpy()
    order = np.argsort(-lengths, kind="stable")
    placements = np.empty((2, len(order)), dtype=np.int64)
    placements[:, order] = np.transpose(
        [packer.place(length) for length in lengths[order].tolist()]
    )
    return pieces.append_column("sequence_id", placements[0]).append_column(
        "offset", placements[1]
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, and list its pieces' ``doc_ids`` and ``lengths`` for attention masking."""
    sorted_pieces = named_columns(
        pieces="sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    )
    concat_sql = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"
    sequences = pieces.groupBy("sequence_id").agg(*sorted_pieces)
    return sequences.select(
        "sequence_id",
        *named_columns(
            ids=concat_sql, doc_ids="pieces.doc_id", lengths="pieces.length"
        ),
    )
