"""Vectorized tokenization and hashing of Arrow text batches, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Words and n-grams are identified by 64-bit hashes, so two distinct values collide with a
probability of about one in 2**64.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process about a megabyte of text at a time to keep the temporary arrays in the CPU cache.
SLICE_BYTES = 1 << 20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_MIX_SHIFTS = np.uint64(30), np.uint64(27), np.uint64(31)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class Words(NamedTuple):
    """Flattened word hashes for a batch: text `i` has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, start index and text index of each `width`-word n-gram within a text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        starts = ranges(self.bounds[:-1], counts)
        return (
            window_hashes(self.hashes, width)[starts],
            starts,
            lengths_to_segment_ids(counts),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column changes value."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def bit_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count: 0 for 0, 1 for 1, 2 for 2-3, 3 for 4-7, and so on."""
    return np.frexp(counts)[1]


def to_hash_list_array(hashes: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive pieces of an array of hashes as a column of type `array<bigint>`."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), hashes.view(np.int64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = values ^ (values >> _MIX_SHIFTS[0])
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> _MIX_SHIFTS[1]
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> _MIX_SHIFTS[2]
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes by combining two possibly overlapping halves."""
    if width == 1:
        return hashes
    half_hashes = window_hashes(hashes, (width + 1) // 2)
    shift = width // 2
    return mix64(
        half_hashes[:-shift] * _GOLDEN_GAMMA + half_hashes[shift:] + np.uint64(width)
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES`. Each row adds overhead, even if null or empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 512
    slice_starts = np.flatnonzero(run_starts(np.cumsum(sizes) // SLICE_BYTES))
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches using `text_slices` on its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


class WordSpans(NamedTuple):
    """Byte ranges of the words in `data`. `bounds` holds per-text offsets, as in `Words`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def locate_words(texts: pa.Array) -> WordSpans:
    """Find the word spans in each text. Null texts have no words."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], dtype=np.uint8, count=offsets[-1])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def tokenize_and_hash(texts: pa.Array) -> Words:
    """Hash the words of each text after lowercasing ASCII letters."""
    data, starts, ends, bounds = locate_words(pc.ascii_lower(texts))
    # Hash words in 8-byte chunks, mixing in each chunk's distance to the end of the word.
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(content + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    num_extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, num_extra_chunks)
    positions = starts[word_indices] + 8 * ranges(
        np.ones_like(num_extra_chunks), num_extra_chunks
    )
    np.add.at(
        hashes, word_indices, hash_chunks(positions, ends[word_indices] - positions)
    )
    return Words(hashes, bounds)
