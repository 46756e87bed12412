"""Shingle sets, MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples shared
by two texts cancel out in the XOR of their sketches, so its popcount reflects only their differences.
The estimate is therefore most precise for similar texts, at 1/16 the size of the MinHash signature.
"""

from __future__ import annotations

import math

import numpy as np

from nestmill.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    WordBatch,
    lists,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    window_hashes,
)

SKETCH_SCHEMA = "n_shingles bigint, bands array<bigint>, sketch binary"

NUM_MINHASHES = 256
SKETCH_BITS = 512

# Maximum probability that LSH banding misses a pair exactly at the similarity threshold.
_FALSE_NEGATIVE_RATE = 3e-7
# How far such a pair's Hamming distance may exceed its mean, in standard deviations.
_ERROR_MARGIN = 5.5

_MINHASH_SEEDS = mix64(
    np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64) * GOLDEN_RATIO_64
)


def compute_shingle_sets(
    texts: TextBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, and the count per text.

    A text with fewer than ``shingle_size`` words produces a single shingle containing all of them.
    """
    words = WordBatch.of(texts)
    shingle_lengths = np.repeat(np.minimum(words.counts, shingle_size), words.counts)
    hashes = np.empty(len(shingle_lengths), np.uint64)
    for length, windows in window_hashes(words.hashes(), shingle_size):
        np.copyto(hashes, windows, where=shingle_lengths == length)
    is_complete = words.remaining() >= shingle_lengths
    hashes = mix64(hashes[is_complete])
    row_ids = np.repeat(np.arange(len(texts)), words.counts)[is_complete]
    for row_hashes in np.split(hashes, np.flatnonzero(run_start_mask(row_ids))):
        row_hashes.sort()
    is_distinct = run_start_mask(row_ids, hashes)
    return hashes[is_distinct], np.bincount(row_ids[is_distinct], minlength=len(texts))


def choose_lsh_params(percent: int) -> tuple[int, int]:
    """Return (band count, band width) for the widest bands that meet the false negative rate at ``percent``."""
    for band_width in range(8, 0, -1):
        for num_bands in range(1, NUM_MINHASHES // band_width + 1):
            if (1 - (percent / 100) ** band_width) ** num_bands <= _FALSE_NEGATIVE_RATE:
                return num_bands, band_width
    raise ValueError(
        f"{NUM_MINHASHES} samples cannot find pairs that are only {percent} percent similar"
    )


def sketch_texts(
    texts: TextBatch, shingle_size: int, percent: int
) -> dict[str, object]:
    """Compute the ``SKETCH_SCHEMA`` columns. A text without shingles has no bands."""
    shingles, sizes = compute_shingle_sets(texts, shingle_size)
    nonempty_rows = np.flatnonzero(sizes)
    odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
    starts = lengths_to_offsets(sizes)[nonempty_rows]
    minhashes = [
        np.minimum.reduceat(odd_hashes * multiplier, starts)
        for multiplier in _MINHASH_SEEDS.astype(np.uint32) | np.uint32(1)
    ]
    signatures = mix64(np.stack(minhashes, axis=1) + _MINHASH_SEEDS)

    num_bands, band_width = choose_lsh_params(percent)
    bands = (
        signatures[:, : num_bands * band_width]
        .reshape(-1, band_width)
        .sum(axis=1, dtype=np.uint64)
    )
    bit_indices = nonempty_rows[:, None] * SKETCH_BITS + (
        signatures % np.uint64(SKETCH_BITS)
    ).astype(np.int64)
    parity = np.packbits(
        np.bincount(bit_indices.ravel(), minlength=len(texts) * SKETCH_BITS) & 1
    )
    return {
        "n_shingles": sizes,
        "bands": lists(bands.view(np.int64), np.where(sizes > 0, num_bands, 0)),
        "sketch": TextBatch(
            parity, np.arange(len(texts) + 1) * (SKETCH_BITS // 8)
        ).to_arrow(),
    }


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the sketches in ``left`` (rows) and ``right`` (columns)."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, np.ascontiguousarray(right.T)):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def sketches_to_matrix(sketches: TextBatch) -> np.ndarray:
    """View sketches as rows of 64-bit words."""
    return sketches.data.view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def estimate_jaccard(distance: np.ndarray | float) -> np.ndarray:
    """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
    decay = np.maximum(
        1 - 2 * np.asarray(distance, float) / SKETCH_BITS, np.finfo(float).tiny
    )
    return np.maximum(0, 1 + SKETCH_BITS / (4 * NUM_MINHASHES) * np.log(decay))


def candidate_distance_mask(percent: int) -> np.ndarray:
    """Return a mask of the Hamming distances whose estimated similarity reaches ``percent``, allowing for error."""
    jaccard_distance = 1 - percent / 100
    expected_flips = 2 * NUM_MINHASHES * jaccard_distance
    flip_variance = 4 * NUM_MINHASHES * jaccard_distance * (1 - jaccard_distance)
    decay = math.exp(-2 * expected_flips / SKETCH_BITS)
    mean = SKETCH_BITS / 2 * (1 - decay)
    variance = (
        SKETCH_BITS / 4 * (1 - decay**2) + (flip_variance - expected_flips) * decay**2
    )
    min_similarity = estimate_jaccard(mean + _ERROR_MARGIN * math.sqrt(variance))
    return estimate_jaccard(np.arange(SKETCH_BITS + 1)) >= min_similarity


def find_exact_roots(texts: TextBatch, shingle_size: int, percent: int) -> np.ndarray:
    """Return the lowest index in each text's connected component, using exact Jaccard similarity for edges.

    Each text is compared only with unvisited texts, so a group of near-duplicates resolves in one step.
    """
    shingles, sizes = compute_shingle_sets(texts, shingle_size)
    _, shingles, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingles] > 1
    shared_counts = np.bincount(
        np.repeat(np.arange(len(texts)), sizes)[is_shared], minlength=len(texts)
    )
    shingles = shingles[is_shared]
    offsets = lengths_to_offsets(shared_counts)

    is_candidate = (100 * shared_counts >= percent * sizes) & (shared_counts > 0)
    unvisited = np.flatnonzero(is_candidate)
    unvisited_shingles = shingles[np.repeat(is_candidate, shared_counts)]
    roots = np.arange(len(texts))
    in_current = np.zeros(len(doc_freqs), np.int64)
    frontier = []
    while len(unvisited):
        current = frontier.pop() if frontier else unvisited[0]
        current_shingles = shingles[offsets[current] : offsets[current + 1]]
        in_current[current_shingles] = 1
        overlap = np.add.reduceat(
            in_current[unvisited_shingles],
            lengths_to_offsets(shared_counts[unvisited])[:-1],
        )
        in_current[current_shingles] = 0
        is_match = (
            100 * overlap >= percent * (sizes[current] + sizes[unvisited] - overlap)
        ) | (unvisited == current)
        if is_match.any():
            roots[unvisited[is_match]] = roots[current]
            frontier.extend(unvisited[is_match & (unvisited != current)])
            unvisited, unvisited_shingles = (
                unvisited[~is_match],
                unvisited_shingles[np.repeat(~is_match, shared_counts[unvisited])],
            )
    return roots
