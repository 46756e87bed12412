"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from nestmill.llm import decontamination, queries
from nestmill.llm.decontamination import decontaminate, find_contamination
from tests.inputs import assert_rows
from tests.llm.corpus import (
    documents,
    lower,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(1, 20)
BENCHMARK = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Two, THREE!"),
    (3, "..."),
    (4, None),
    (None, "b c d"),
]
ROWS = [
    (
        1,
        f"{generate_text(2, 40)} {QUESTION.upper().replace('É', 'é').replace(' ', ' - ')}. {generate_text(3, 5)}",
    ),
    (2, " ".join(QUESTION.split()[:12])),
    (3, " ".join(QUESTION.split()[12:])),
    (4, f"{generate_text(4, 38)} two three"),
    (5, f"{generate_text(4, 39)} two three"),
    (6, "two three two three; stop two_three"),
    *edge_case_rows(),
]


def expected(rows, benchmark):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ids_by_ngram[words[start : start + 13]].add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), 0 < len(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def check(result_df):
    actual_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "string(item_ids)", "contaminated"
    )
    assert_rows(
        actual_df,
        [(*row[:3], str(row[3]), row[4]) for row in expected(ROWS, BENCHMARK)],
    )


@pytest.mark.parametrize("limit", [100_000, 130])
def test_matches_are_exact_regardless_of_broadcast_limit(spark, limit):
    benchmark = spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
    check(
        find_contamination(documents(spark, ROWS), benchmark, max_broadcast_bytes=limit)
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_window_hashes = decontamination.window_hashes

    def colliding_window_hashes(hashes, max_length):
        return (
            (length, keys % np.uint64(500))
            for length, keys in original_window_hashes(hashes, max_length)
        )

    monkeypatch.setattr(decontamination, "window_hashes", colliding_window_hashes)
    check(
        find_contamination(
            documents(spark, ROWS), spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
        )
    )


def test_drops_contaminated_documents_or_removes_matched_spans(spark):
    rows = [
        (1, "é One, two three. Two\nthree! four two three"),
        (2, "clean"),
        (3, None),
    ]
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
    filtered_df = decontaminate(docs, benchmark)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "spans"),
        [(*row, "theirs") for row in rows[1:]],
    )
    spans_removed_df = decontaminate(docs, benchmark, cut_spans=True)
    assert_rows(
        spans_removed_df.select("doc_id", "text"), [(1, "é One, ! four "), *rows[1:]]
    )


def test_small_benchmark_uses_one_pass_and_no_shuffle(spark, capsys):
    docs = spark.range(5).selectExpr("string(id) AS text")
    decontaminate(docs, spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert_rows(result_df.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])


def test_report_matches_reference_on_sample_data(spark, data_dir):
    rows = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in expected(
            read_sample_rows(data_dir), read_sample_rows(data_dir, "benchmark")
        )
    ]
    assert any(row[-1] for row in rows)
    assert_rows(queries.benchmark_contamination(spark, str(data_dir / "sf0.001")), rows)
