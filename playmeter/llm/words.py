"""Vectorised tokenisation and hashing helpers that operate on flat arrays inside tasks.

The items of all texts in a batch are concatenated, and ``offsets`` has one more entry than there are
texts: the items of text ``i`` are ``items[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

# The odd-valued constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about ``SLICE_BYTES`` of a text or list column."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(change_mask(slice_ids)), len(slice_ids)]
        ):
            yield batch.slice(start, end - start)
    # Spark reuses Python workers, which would otherwise retain their peak memory allocation across tasks.
    pa.default_memory_pool().release_unused()


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first entry and wherever any column differs from its previous entry."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert per-text item counts to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges and return the values and their offsets."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the items covered by at least one half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index of each maximal run of true values, and its start and exclusive end within that text."""
    parents = parent_indices(offsets)
    boundaries = np.append(np.flatnonzero(change_mask(mask, parents)), len(mask))
    is_true_run = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_true_run]
    ends = boundaries[1:][is_true_run]
    text_indices = parents[starts]
    return text_indices, starts - offsets[text_indices], ends - offsets[text_indices]


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Group flat items into one Arrow list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def flatten_lists(list_array: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten Arrow lists into items and offsets, treating null lists as empty."""
    return list_array.flatten(), sizes_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, without normalising, and return the non-empty words and their offsets."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), sizes_to_offsets(non_empty)[offsets])
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words of each text with single spaces."""
    return pc.binary_join(to_list_array(words, offsets), pa.scalar(" ", words.type))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute the same hashes as ``hash_strings``, but faster when there are many duplicates."""
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on every input bit."""
    for multiplier in MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * multiplier
    return values ^ (values >> np.uint64(31))


def ngram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of all n-grams that fit within a single text, and their offsets."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position. Results are valid only at the positions from ``ngram_starts``."""
    combined = hashes.copy()
    for shift in range(1, n):
        combined *= GOLDEN_RATIO_64
        combined[:-shift] += hashes[shift:]
    return mix64(combined)
