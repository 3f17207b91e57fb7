"""Flat NumPy representations of the texts, words and sets in an Arrow batch."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Small enough for a slice's temporary arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 48


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, keeping every row."""
        indices = np.flatnonzero(mask)
        return Ragged(np.searchsorted(indices, self.offsets), self.values[indices])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        sizes = self.sizes[indices]
        return Ragged(
            sizes_to_offsets(sizes),
            self.values[concat_ranges(self.offsets[indices], sizes)],
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray | None = None) -> np.ndarray:
        """Reduce each row with ``ufunc``, using ``values`` instead if given. Empty rows yield 0."""
        values = self.values if values is None else values
        nonempty_rows = np.flatnonzero(self.sizes)
        result = np.zeros(len(self.offsets) - 1, values.dtype)
        result[nonempty_rows] = ufunc.reduceat(values, self.offsets[nonempty_rows])
        return result

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order and deduplicated."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(self.offsets, values).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Pack each row into a binary value, which Spark transfers without per-element overhead."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_ragged_bytes(column: pa.Array, dtype: np.dtype | type = np.uint8) -> Ragged:
    """View the bytes of each string or binary value as ``dtype``. Nulls become empty rows."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged((offsets - offsets[0]) // values.itemsize, values)


def decode_strings(column: pa.Array) -> list[str]:
    """Decode each value as UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [value.decode(errors="replace") for value in values]


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``max_bytes`` per slice, to bound task memory."""
    return slices(to_ragged_bytes(texts).sizes, max_bytes)


def map_text_slices(
    func: Callable[[pa.Array], Ragged], texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Ragged:
    """Apply ``func`` to ``texts`` in slices of about ``max_bytes`` and concatenate the results."""
    parts = [func(texts[part]) for part in iter_text_slices(texts, max_bytes)] or [
        func(texts)
    ]
    sizes = np.concatenate([part.sizes for part in parts])
    return Ragged(
        sizes_to_offsets(sizes), np.concatenate([part.values for part in parts])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedWords:
    """A batch of texts split into words on ASCII whitespace, with ASCII letters lowercased."""

    def __init__(self, texts: pa.Array) -> None:
        text_offsets, data = to_ragged_bytes(texts)
        is_word_byte = np.zeros(len(data) + 2, bool)
        is_word_byte[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
        continues_word = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
        self._lengths = (
            np.flatnonzero(is_word_byte[:-1] & ~continues_word) - self._starts
        )
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self._data = np.zeros(len(data) + 8, np.uint8)
        self._data[:-8] = data + (data - np.uint8(65) < 26) * np.uint8(32)
        self._eight_at = np.ndarray(len(data) + 1, "<u8", self._data, strides=(1,))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_at[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each full word, with one row per text."""
        starts, lengths = self._starts, self._lengths
        hashes = mix64(
            self._read(starts, lengths) + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self._read(starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index in pending.tolist():
            start = starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + lengths[index]]
            )
        return Ragged(self.offsets, hashes)

    def endings(self, num_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of each word's suffix of ``num_bytes`` bytes (at most 8)."""
        lengths = np.minimum(self._lengths, num_bytes)
        return mix64(self._read(self._starts + self._lengths - lengths, lengths))


def hash_distinct_words(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's distinct words."""
    return TokenizedWords(texts).hashes().as_sets()


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's distinct shingles of ``width`` words. A shorter text forms one shingle."""
    word_hashes = TokenizedWords(texts).hashes()
    sizes = word_hashes.sizes
    starts = sizes_to_offsets(sizes + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = word_hashes.values
    shingles = padded[: starts[-1]].copy()
    for shift in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[shift : starts[-1] + shift]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return Ragged(
        sizes_to_offsets(counts), mix64(shingles[concat_ranges(starts[:-1], counts)])
    ).as_sets()


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each ``left`` and ``right`` index pair (vectorised union-find).

    Both ``labels`` and the result map each index to the smallest index in its component.
    """
    while (is_unmerged := labels[left] != labels[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        left_root = labels[left]
        right_root = labels[right]
        labels = labels.copy()
        np.minimum.at(
            labels, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels
