"""Vectorized tokenization and hashing of text batches within a task, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()

# Each table maps every byte to a class. A token is a run of bytes of the same class, and class 0 marks delimiters.
WORD_BYTE_CLASSES = bytes(byte not in _SPACE for byte in range(256))
BARE_WORD_BYTE_CLASSES = bytes(byte not in _SPACE + _PUNCTUATION for byte in range(256))
WORD_AND_SYMBOL_BYTE_CLASSES = bytes(
    0 if byte in _SPACE else 2 if byte in _PUNCTUATION else 1 for byte in range(256)
)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_TAIL_MASKS = np.array([(1 << 8 * (length or 8)) - 1 for length in range(8)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges. The spans of text ``i`` are at indices ``firsts[i]:firsts[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


class TextBatch:
    """Texts in one contiguous UTF-8 buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls become empty."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        raw_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        self.offsets = raw_offsets - raw_offsets[0]
        self._padded = b"".join(
            [memoryview(data_buffer)[raw_offsets[0] : raw_offsets[-1]], bytes(8)]
        )
        self.data = np.frombuffer(self._padded, np.uint8, self.offsets[-1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def tokens(self, class_table: bytes) -> Spans:
        byte_classes = np.frombuffer(
            self._padded.translate(class_table), np.uint8, len(self.data)
        )
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[token_indices]
        return Spans(
            starts, boundaries[token_indices + 1], np.searchsorted(starts, self.offsets)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each non-empty byte range, mixing its 8-byte blocks with their positions."""
        lengths = ends - starts
        block_counts = (lengths + 7) >> 3
        block_offsets = counts_to_offsets(block_counts)
        positions = places(block_counts)
        blocks = self._limbs()[np.repeat(starts, block_counts) + 8 * positions]
        blocks[block_offsets[1:] - 1] &= _TAIL_MASKS[lengths & 7]
        blocks += (positions + (seed << 32) + 1).view(np.uint64) * GOLDEN_RATIO
        return splitmix64(
            np.add.reduceat(splitmix64(blocks), block_offsets[:-1])
            + lengths.view(np.uint64)
        )

    def head_hashes(
        self, starts: np.ndarray, ends: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes (at most 8) of each non-empty range."""
        prefixes = (
            self._limbs()[starts]
            & _TAIL_MASKS[np.minimum(ends - starts, prefix_length) & 7]
        )
        return splitmix64(prefixes * GOLDEN_RATIO + np.uint64(prefix_length))

    def cut_at(self, boundaries: np.ndarray) -> pa.Array:
        """Return a zero-copy array of the strings between consecutive boundaries."""
        return pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self._padded)
        )

    def _limbs(self) -> np.ndarray:
        """Return a strided view of the 8 bytes starting at each position, read as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    return concat_ranges(np.zeros(len(counts), np.int64), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group of integers delimited by ``offsets``. An empty group sums to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def grouped_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct values in ascending order, their counts within it, and the new group offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    run_starts = find_run_starts(values, counts_to_group_ids(np.diff(offsets)))
    return (
        values[run_starts],
        np.diff(run_starts, append=len(values)),
        np.searchsorted(run_starts, offsets),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array without nulls. This is the inverse of ``to_list_array``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )
