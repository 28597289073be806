"""Vectorized XXH64 over many slices of one byte array, several times faster than per-slice calls."""

from __future__ import annotations

import numpy as np

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of each ``data[start:end]``. Slices may overlap."""
    # Overlapping view of the eight bytes at each offset as a little-endian uint64.
    u64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = ends - starts
    hashes = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    hashes[long_indices] = _hash_stripes(
        u64_view, starts[long_indices], lengths[long_indices] // _STRIPE_BYTES, seed
    )
    hashes += lengths.astype(np.uint64)

    tail_lengths = lengths & _STRIPE_BYTES - 1
    for offset in (0, 8, 16):
        active = np.flatnonzero(tail_lengths >= offset + 8)
        lane = _round(0, u64_view[ends[active] - tail_lengths[active] + offset])
        hashes[active] = _rotate_left(hashes[active] ^ lane, 27) * _P1 + _P4
    active = np.flatnonzero(tail_lengths & 4 > 0)
    lane = (u64_view[ends[active] - (tail_lengths[active] & 7)] & 0xFFFFFFFF) * _P1
    hashes[active] = _rotate_left(hashes[active] ^ lane, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        active = np.flatnonzero(tail_lengths & 3 >= remaining)
        hashes[active] = (
            _rotate_left(
                hashes[active] ^ data[ends[active] - remaining] * np.uint64(_P5), 11
            )
            * _P1
        )

    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


def _hash_stripes(
    u64_view: np.ndarray, starts: np.ndarray, n_stripes: np.ndarray, seed: int
) -> np.ndarray:
    initial_state = [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)]
    lanes = np.repeat(np.array(initial_state, np.uint64)[:, None], len(starts), axis=1)
    active = np.arange(len(starts))
    lane_offsets = np.arange(0, _STRIPE_BYTES, 8)[:, None]
    for stripe in range(n_stripes.max(initial=0)):
        active = active[n_stripes[active] > stripe]
        lanes[:, active] = _round(
            lanes[:, active],
            u64_view[starts[active] + stripe * _STRIPE_BYTES + lane_offsets],
        )
    hashes = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
    for lane in lanes:
        hashes = (hashes ^ _round(0, lane)) * _P1 + _P4
    return hashes


def _round(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    return _rotate_left(state + values * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
