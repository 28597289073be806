"""Helpers for ragged arrays stored flat, where list i spans ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of scalars or rows, returning zero for empty lists."""
    non_empty = np.diff(offsets) > 0
    totals = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    sums = np.zeros((len(non_empty), *values.shape[1:]), totals.dtype)
    sums[non_empty] = totals
    return sums


def list_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the flat index of the first maximum in each list. All lists must be non-empty."""
    maxima = np.maximum.reduceat(values, offsets[:-1])
    max_indices = np.flatnonzero(values == np.repeat(maxima, np.diff(offsets)))
    return max_indices[np.searchsorted(max_indices, offsets[:-1])]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once, grouped by value."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    return order[~(is_run_start & np.roll(is_run_start, -1))]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up each query key by binary search in sorted ``keys``, using ``default`` if missing."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser (Steele et al. 2014)."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``n_slots`` slots using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(n_slots) >> 32).view(np.int64)
