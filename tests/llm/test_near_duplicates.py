"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from nestmill.llm import near_duplicates, sketches
from nestmill.llm.arrays import TextBatch
from nestmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.inputs import assert_rows
from tests.llm.corpus import (
    documents,
    lower,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)


def shingles(text):
    words = split_words(lower(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def expected_groups(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def near_duplicate_edge_cases():
    """Return a long chain of near duplicates, pairs on either side of the threshold, and variants of a template."""
    words = generate_text(1, 400).split()
    rng = random.Random(2)
    texts = [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        generate_text(seed, length)
        for seed in range(10, 20)
        for length in (44, 34 - seed % 2)
    ]
    texts += [
        f"{generate_text(3, 40)} {generate_text(100 + seed, rng.randint(3, 14))}"
        for seed in range(90)
    ]
    rng.shuffle(texts)
    return texts


def check(spark, rows, similarity):
    grouped_df = group_near_duplicates(documents(spark, rows), similarity)
    assert_rows(
        grouped_df.select("doc_id", "n_shingles", "component_id", "kept"),
        expected_groups(rows),
    )


def test_groups_match_reference_on_sample_data_and_edge_cases(spark, data_dir):
    check(
        spark,
        [
            *read_sample_rows(data_dir),
            *enumerate(near_duplicate_edge_cases(), 1000),
            *edge_case_rows(),
        ],
        SimilarityConfig(),
    )


def test_oversized_buckets_do_not_lose_matching_pairs(spark, monkeypatch):
    original_rare_shingle_buckets = near_duplicates._rare_shingle_buckets
    calls = []
    monkeypatch.setattr(
        near_duplicates,
        "_rare_shingle_buckets",
        lambda *args: calls.append(1) or original_rare_shingle_buckets(*args),
    )
    check(
        spark,
        list(enumerate(near_duplicate_edge_cases())),
        SimilarityConfig(block_weight=2000),
    )
    assert calls


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 60)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (2, f"{text} other"),
        (None, text),
        (7, ""),
        (8, ""),
    ]
    docs = documents(spark, [*rows, (9, generate_text(2, 60))])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "theirs") for doc_id in (2, 7, 8, 9)],
    )


@pytest.mark.parametrize(("shorter", "error"), [(97, 0.015), (90, 0.025), (75, 0.04)])
def test_odd_sketches_estimate_high_jaccard_similarity_accurately(shorter, error):
    def build_sketches(num_shingles):
        texts = TextBatch.of(
            pa.array([generate_text(seed, num_shingles + 4) for seed in range(400)])
        )
        columns = sketches.sketch_texts(texts, 5, 75)
        return sketches.sketches_to_matrix(TextBatch.of(columns["sketch"])), np.array(
            columns["bands"].to_pylist()
        )

    (left, left_bands), (right, right_bands) = build_sketches(100), build_sketches(
        shorter
    )
    distances = sketches.hamming_distances(left, right)
    estimates = sketches.estimate_jaccard(distances.diagonal())
    assert np.sqrt(np.mean((estimates - shorter / 100) ** 2)) < error
    assert (
        sketches.candidate_distance_mask(75)[distances] == np.eye(400, dtype=bool)
    ).all()
    assert (left_bands == right_bands).any(axis=1).all()
