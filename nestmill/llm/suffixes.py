"""Bounded-depth suffix arrays and longest previous factors (Crochemore and Ilie, 2008)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sort order and the LCP array: each suffix's longest common prefix length with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    lcp: np.ndarray, positions: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, or 0 if below ``min_length``.

    Both arrays are in suffix order, where match length never grows with distance, so the best match is
    at the previous or next smaller position. Equal positions do not count as earlier.
    """
    previous_lengths = _match_with_previous_smaller(lcp, positions, min_length)
    next_lengths = _match_with_previous_smaller(
        np.roll(lcp, -1)[::-1], positions[::-1], min_length
    )[::-1]
    return np.maximum(previous_lengths, next_lengths)


def _match_with_previous_smaller(
    lcp: np.ndarray, positions: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the previous smaller position, using pointer jumping and a running minimum."""
    pointers = np.arange(len(lcp)) - 1
    match_lengths = np.where(lcp >= min_length, lcp, 0)
    active = np.flatnonzero(match_lengths)
    while len(active):
        active = active[
            (match_lengths[active] > 0)
            & (positions[pointers[active]] >= positions[active])
        ]
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
    return match_lengths
