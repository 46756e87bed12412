"""Tests for substring deduplication, checked against a brute-force index of all fixed-length substrings."""

import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestmill.llm import queries
from nestmill.llm.repeats import remove_duplicate_substrings
from nestmill.llm.suffixes import longest_previous_factors, suffix_array
from tests.inputs import assert_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows


def expected(rows, min_length=50):
    texts = [
        (math.inf if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_ranks = {}
    for rank, text in sorted(texts):
        for start in range(len(text) - min_length + 1):
            min_ranks.setdefault(text[start : start + min_length], rank)
    for row, (rank, text) in zip(rows, texts):
        keep_mask = [True] * len(text)
        for start in range(len(text) - min_length + 1):
            if min_ranks[text[start : start + min_length]] < rank:
                keep_mask[start : start + min_length] = [False] * min_length
        num_spans = sum(not keep for keep, _ in itertools.groupby(keep_mask))
        yield row[0], len(text), keep_mask.count(False), num_spans, bytes(
            itertools.compress(text, keep_mask)
        )


def rows_with_repeats():
    rng = random.Random(1)
    passage = generate_text(5, 80).replace("é", "e")
    texts = [
        f"<{n}>{passage[start : start + n]}[{n}]"
        for n in range(45, 130)
        if (start := rng.randrange(300))
    ]
    texts += [
        passage[:25],
        passage[25:],
        "y" * 49,
        "y" * 49,
        "z" * 50,
        "z" * 50,
        "ha " * 300,
        "aha " + "ha " * 99,
    ]
    texts += [
        f"{generate_text(6, 20)} | {generate_text(6, 20)}",
        "ä" + "ö" * 40,
        "Ĥ" + "ö" * 40 + "ü",
        "\x00" * 60,
        "\x00" * 70,
    ]
    texts += ["".join(rng.choices(["ab", "b", "aab"], k=200)) for _ in range(20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("length", "hot_texts", "extra"),
    [(50, 1000, edge_case_rows()), (50, 2, []), (21, 5, [])],
)
def test_removes_duplicate_substrings_and_keeps_first_occurrence(
    spark, length, hot_texts, extra
):
    rows = rows_with_repeats() + extra
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, rows), length, hot_texts
    )
    assert_rows(
        deduplicated_df.select(
            "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept_bytes"
        ),
        expected(rows, length),
    )


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    data = np.frombuffer(text.encode() + bytes(len(text)), np.uint8)
    order, lcp = suffix_array(data, np.arange(len(text)), len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lpf = [
        max(
            (len(os.path.commonprefix([text[j:], text[i:]])) for j in range(i)),
            default=0,
        )
        for i in order
    ]
    assert longest_previous_factors(lcp, order).tolist() == expected_lpf


def test_report_matches_reference_on_sample_data(spark, data_dir):
    rows = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in expected(read_sample_rows(data_dir))
    ]
    assert_rows(queries.repeated_passages(spark, str(data_dir / "sf0.001")), rows)
