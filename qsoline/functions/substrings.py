"""Finding many terms in text, by hashes of fixed-length substrings.

A term is known by its key: its first ``KEY_BYTES`` bytes, or all of it if it is shorter.  A bit
filter holds the keys of all terms and, of each, its first ``FIRST_BYTES`` bytes.  A text is tested at every
byte for such a beginning, and only where there is one for the keys of each length.  What
passes the filter is a key or, seldom, looks like one, so a join with the terms decides.

Texts and terms are compared as UTF-8 bytes, where a term can only start at a character.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Needs only NumPy and Arrow, so it travels to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_BYTES, KEY_BYTES = 3, 16
STRETCH = 1 << 20  # bytes of text that are tested at once

_FACTOR, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, with spare ones at the end, and where each value starts and ends."""
    column = pa.concat_arrays([column.cast(pa.large_binary()).fill_null(b"")])
    ends = np.frombuffer(column.buffers()[1], np.int64)[:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[:ends[-1]]
    return np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)]), ends


def _slots(data: np.ndarray, at: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``KEY_BYTES``, the filter bits of the substrings that start ``at`` places."""
    state = np.zeros(len(at), np.uint64)
    for length in range(1, KEY_BYTES + 1):
        state = state * _FACTOR + data[at + length - 1] + np.uint64(1)
        if length >= FIRST_BYTES:
            yield length, ((state * _MIX) >> np.uint64(64 - bits)).astype(np.int64)


def term_slots(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow batches of one binary column of terms to the ``slot`` numbers that they set in a filter of 2^``bits`` bits."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _bytes_of(batch.column(0))
            sizes = np.minimum(np.diff(ends), KEY_BYTES)
            found = [slot[(sizes == length) | ((length == FIRST_BYTES) & (sizes > length))]
                     for length, slot in _slots(data, ends[:-1], bits)]
            yield pa.RecordBatch.from_pydict({"slot": np.unique(np.concatenate(found))})

    return slots


def possible_keys(filter_: np.ndarray, bits: int, lengths: frozenset[int],
                  longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow batches whose last column is a binary text to their other columns with each ``key`` found.

    ``filter_`` holds the bits set by :func:`term_slots`, eight a byte, lowest first; ``lengths`` are the
    lengths of keys.  ``found`` is the text from the key on, as long as the ``longest`` term.
    """

    def is_set(slot: np.ndarray) -> np.ndarray:
        return (filter_[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _bytes_of(batch.column(batch.num_columns - 1))
            rows, keys, found = [], [], []
            for start in range(0, ends[-1], STRETCH):
                at = np.arange(start, min(start + STRETCH, ends[-1]))
                at = at[is_set(next(_slots(data, at, bits))[1])]
                row = np.searchsorted(ends, at, "right") - 1
                for length, slot in _slots(data, at, bits):
                    if length in lengths:
                        hits = np.flatnonzero(is_set(slot) & (at + length <= ends[row + 1]))
                        size = longest if length == KEY_BYTES else length
                        for r, a in zip(row[hits].tolist(), at[hits].tolist(), strict=True):
                            rows.append(r)
                            keys.append(data[a:a + length].tobytes())
                            found.append(data[a:min(a + size, ends[r + 1])].tobytes())
            kept = [column.take(pa.array(rows, pa.int64())) for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(keys, pa.binary()), pa.array(found, pa.binary())],
                                             [*batch.schema.names[:-1], "key", "found"])

    return search
