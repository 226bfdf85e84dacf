"""SimHash fingerprints of sliding windows, and an index that finds every fingerprint within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from ordermill.llm.hashing import concat_ranges

MAX_WINDOW_SIZE = 64
_COUNTER_BITS = 7
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16


def window_fingerprints(
    hashes: np.ndarray, n_windows: int, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size up to `max_size` with the fingerprints of the windows starting at the first `n_windows` hashes.

    Each bit is a majority vote over the window's hashes. A window's 64 vote counters are stored as bit planes, so one
    ripple-carry pass updates them all as the window grows. They start one below the value of the top bit and are
    decremented on every second hash, which makes the top plane the fingerprint. The yielded array is overwritten on the
    next iteration.
    """
    padded = np.concatenate(
        [hashes[: n_windows + max_size], np.zeros(max_size, np.uint64)]
    )
    planes = [np.full(n_windows, ~np.uint64(0)) for _ in range(_COUNTER_BITS - 1)]
    top_plane, carry, next_carry = np.zeros((3, n_windows), np.uint64)
    for size in range(1, max_size + 1):
        incoming = padded[size - 1 : size - 1 + n_windows]
        if size % 2:
            carry[:] = incoming
            for plane in planes:
                np.bitwise_and(plane, carry, out=next_carry)
                plane ^= carry
                carry, next_carry = next_carry, carry
        else:
            np.invert(incoming, out=carry)
            for plane in planes:
                plane ^= carry
                carry &= plane
        top_plane ^= carry
        yield size, top_plane


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) over four 16-bit blocks.

    `radius + 1` is split into per-block thresholds. Two fingerprints within the radius must have a distance below the
    threshold in at least one block, so indexing each fingerprint under all such block values gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block, values in enumerate(_split_into_blocks(fingerprints)):
            flip_masks = _bit_flip_masks((radius + _BLOCKS - block) // _BLOCKS)
            keys = (values[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(
                np.min_scalar_type(len(keys))
            )
            postings = np.repeat(
                np.arange(len(values), dtype=np.int32), len(flip_masks)
            )[np.argsort(keys, kind="stable")]
            self._tables.append((counts > 0, offsets, postings))

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius, once per matching block."""
        query_indices, candidate_indices = [], []
        for values, (occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(values, mode="wrap"))
            keys = values[hits].astype(np.intp)
            starts = offsets[keys].astype(np.intp)
            counts = offsets[1:][keys] - starts
            query_indices.append(np.repeat(hits, counts))
            candidate_indices.append(postings[concat_ranges(starts, counts)])
        query_indices = np.concatenate(query_indices)
        candidate_indices = np.concatenate(candidate_indices)
        is_match = (
            np.bitwise_count(
                queries[query_indices] ^ self._fingerprints[candidate_indices]
            )
            <= self._radius
        )
        return query_indices[is_match], candidate_indices[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


@cache
def _bit_flip_masks(bits: int) -> np.ndarray:
    masks = np.arange(_BLOCK_VALUES).astype(np.uint16)
    return masks[np.bitwise_count(masks) < bits]
