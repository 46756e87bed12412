"""Tests for hash factorization and for the round trip of rows packed for a shuffle."""

import numpy as np
import pyarrow as pa

from nestmill.llm.arrays import (
    assign_buckets,
    factorize_hashes,
    pack_buckets,
    unpack_buckets,
)


def test_pack_unpack_round_trip_with_mixed_bucket_counts():
    rng = np.random.default_rng(1)
    batches = []
    expected = []
    for num_rows, num_buckets in (
        (5000, 3),
        (5000, 30_000_000),
        (0, 3),
        (1, 1),
        (5000, 500),
        (900, 1),
    ):
        keys = np.sort(rng.integers(2**64, size=num_rows, dtype=np.uint64))
        values = rng.random(num_rows)
        batches.append(pack_buckets(assign_buckets(keys, num_buckets), keys, values))
        expected.append(np.stack([keys, values.view(np.uint64)]))
        assert batches[-1]["bucket"].to_pylist() == sorted(
            set(assign_buckets(keys, num_buckets))
        )
    packed = pa.Table.from_batches(batches)["packed"]
    assert {row["compressed"] for row in packed.to_pylist()} == {False, True}
    assert np.array_equal(unpack_buckets(packed, 2), np.hstack(expected))
    assert unpack_buckets(pa.chunked_array([], packed.type), 2).shape == (2, 0)


def test_factorize_distinguishes_hashes_differing_only_in_low_bits():
    rng = np.random.default_rng(1)
    random_hashes = rng.integers(2**64, size=300, dtype=np.uint64)
    similar_hashes = rng.choice(random_hashes, 5000) ^ rng.integers(
        8, size=5000, dtype=np.uint64
    )
    for keys in (
        random_hashes[:0],
        random_hashes[:1],
        random_hashes[:256],
        similar_hashes,
    ):
        for actual, expected in zip(
            factorize_hashes(keys), np.unique(keys, return_inverse=True), strict=True
        ):
            assert np.array_equal(actual, expected)
