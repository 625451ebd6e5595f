"""Texts as flat byte arrays, for models that read every word or byte of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BUFFER_BYTES = 1_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15
_PLACES = np.array([pow(_MULTIPLIER, i + 1, 2**64) for i in range(64)], dtype=np.uint64)


def lowered_buffers(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole lower-cased texts joined into buffers of about BUFFER_BYTES.

    Yields (number of the first text, bytes, start of each text); a blank
    follows each text.  One longer text makes a buffer of its own.
    """
    first, parts, size = 0, [], 0
    for number, text in enumerate(texts):
        parts.append((text or "").lower().encode() + b" ")
        size += len(parts[-1])
        if size >= BUFFER_BYTES or number == len(texts) - 1:
            starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
            yield first, np.frombuffer(b"".join(parts), dtype=np.uint8), starts
            first, parts, size = number + 1, [], 0


def letter_mask(data: np.ndarray) -> np.ndarray:
    """True for a-z and every byte of a non-ASCII character."""
    return (data >= 128) | ((data >= 97) & (data <= 122))


def word_hashes(data: np.ndarray, stem_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each run of letters, a 64-bit hash of it, and one of its first bytes."""
    letters = letter_mask(data)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letters, [False]))))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        none = np.zeros(0, dtype=np.uint64)
        return starts, none, none
    at = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(at, lengths)
    values = _PLACES[place & 63] * (data[letters].astype(np.uint64) + np.uint64(1))
    whole = np.add.reduceat(values, at)
    stem = np.add.reduceat(values * (place < stem_bytes), at)
    return starts, whole ^ (whole >> np.uint64(32)), stem ^ (stem >> np.uint64(29))


def row_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows in which the text or binary column has about ``limit`` bytes, or one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        edges = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)).tolist()
        for start, end in zip(edges, [*edges[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def joined_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches, each closed once the text column reaches ``limit`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += pc.sum(pc.binary_length(batch[column])).as_py() or 0
        if size >= limit:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
