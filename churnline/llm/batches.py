"""Array helpers for processing Arrow record batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches the seed of Spark's `xxhash64`, so hashes can be reproduced in SQL.
HASH_SEED = 42

# Bytes of text processed per slice. Intermediate arrays use roughly 30x as much memory.
SLICE_BYTES = 2 << 20


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is at most `limit`."""
    starts = run_starts(sizes_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `target_bytes` each, without splitting any text."""
    return slices_by_weight(pc.binary_length(texts).to_numpy(), target_bytes)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `min_rows` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        return words.filter(~is_empty), offsets - np.searchsorted(
            np.flatnonzero(is_empty), offsets
        )
    return words, offsets


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join words with single spaces, producing one text per pair of adjacent offsets."""
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), " ")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string as a signed integer, matching Spark."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit integers."""
    mixed = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += second.view(np.uint64)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(change_mask(*columns))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative values, downcasting so small ones use radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), stable=True
    )
