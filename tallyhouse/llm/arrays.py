"""NumPy views of Arrow text batches, and vectorised hashing for use in Spark tasks."""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate amount of text a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 1 << 20

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def build_word_byte_table(pattern: bytes) -> bytes:
    """Build a byte lookup table for `split_words` from a regex matching one word character."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_WHITE_SPACE = build_word_byte_table(rb"[^\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * GOLDEN_RATIO_64 + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = False
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers between each pair of adjacent bounds, wrapping on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    if not len(starts):
        return starts, ends
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `unpack`. Packed binary rows are much cheaper to shuffle than individual values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_bounds(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int]]:
    """Yield the start row and row count of each chunk of a text column."""
    return (
        (a, b - a)
        for a, b in pairwise(run_bounds(unpack(texts)[1][:-1] // CHUNK_BYTES))
    )


def release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the memory used to process a large group, then return its result."""
    release_memory()
    return result


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by `text` size to bound a task's working memory."""
    for batch in batches:
        yield from (batch.slice(*bounds) for bounds in chunk_bounds(batch["text"]))
    release_memory()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


class TokenizedTexts(NamedTuple):
    """Word byte ranges for a batch of texts. `firsts[i]` indexes the first word of text `i`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, in eight-byte blocks."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tails = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            pair_hash(offsets.view(np.uint64), tails), lengths_to_offsets(n_tail_blocks)
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        lengths = self.ends[indices] - self.starts[indices]
        return pack(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes = NOT_WHITE_SPACE
) -> TokenizedTexts:
    """Split a binary text column into words, lower-casing ASCII letters only."""
    data, offsets = unpack(texts)
    # A space before each text and after the last keeps words from crossing text boundaries.
    joined = b" ".join(
        [b"", *(data[a:b] for a, b in pairwise(offsets.tolist())), b""]
    ).lower()
    offsets = offsets + np.arange(1, len(offsets) + 1)
    is_word_byte = np.frombuffer(joined.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    first_word_idx = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        np.frombuffer(joined, np.uint8), offsets, starts, ends, first_word_idx
    )


def window_hashes(hashes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the word n-gram hashes at every start position, for n from 1 to `max_length`."""
    ngram_hashes = hashes
    yield ngram_hashes
    for length in range(1, max_length):
        ngram_hashes = pair_hash(ngram_hashes[:-1], hashes[length:])
        yield ngram_hashes


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a fast stable argsort. Each key and its index must fit in 63 bits together."""
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map each hash to one of `n_buckets` equal-width ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def pack_by_shard(
    shard: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Pack each column into one row per `shard`, preserving the input order within a shard."""
    order = stable_argsort(shard)
    bounds = run_bounds(shard[order])
    packed = {name: pack(values[order], bounds) for name, values in columns.items()}
    return {"shard": shard[order[bounds[:-1]]], **packed}
