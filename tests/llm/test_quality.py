"""Tests for the quality rules, checked against a plain Python implementation and held-out labels."""

import math
import random
import re
import unicodedata
from collections import Counter

import pytest

from nestmill.llm import queries
from nestmill.llm.quality import (
    filter_quality,
    evaluate_quality,
    build_language_references,
)
from nestmill.operators.staging import materialize
from tests.inputs import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_metrics(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    counts = (
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def jensen_shannon_distance(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    pairs = [
        *zip(observed_probs, reference_probs, strict=True),
        *zip(reference_probs, observed_probs),
    ]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def class_of(character):
    category = unicodedata.category(character)
    conditions = [
        "a" <= character <= "z",
        character == " ",
        category in ("Lu", "Lt"),
        category[0] in "LM",
        category[0] == "N",
    ]
    conditions += ["\t" <= character <= "\r", character in ".,;:", character in "!?"]
    return [
        *conditions,
        character in "\"'()" or category in ("Pd", "Pi", "Pf"),
        True,
    ].index(True)


@pytest.fixture(scope="module")
def references(spark, data_dir):
    return materialize(
        build_language_references(documents(spark, read_sample_rows(data_dir)))
    )


def test_base_metrics_on_edge_cases(spark):
    ngram = "p q r s t"
    rows = [
        (1, f"{ngram} {generate_text(1, 40)} {ngram}"),
        (2, f"{ngram} {generate_text(1, 39)} {ngram}"),
        (3, "a a a a a a b"),
    ]
    rows += edge_case_rows()
    assert_rows(
        evaluate_quality(documents(spark, rows)).select(BASE_COLUMNS),
        [expected_base_metrics(*row) for row in rows],
    )


def test_detects_repeated_ngrams_at_any_position(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(20))))
        for doc_id in range(600)
    ]
    assert_rows(
        evaluate_quality(documents(spark, rows)).select(BASE_COLUMNS),
        [expected_base_metrics(*row) for row in rows],
    )


def test_top_words_limit_is_applied_per_partition(spark, capsys):
    build_language_references(documents(spark, [(1, "some words", "en")])).explain()
    assert re.search(r"WindowGroupLimit .* 24, Partial", capsys.readouterr().out)


def test_references_contain_most_frequent_words(references, data_dir):
    for reference in references.collect():
        counts = Counter(
            word
            for row in read_sample_rows(data_dir)
            if row[2] == reference.lang
            for word in split_words(row[1])
        )
        assert (
            reference.common_words
            == sorted(counts, key=lambda word: (-counts[word], word))[:24]
        )
        assert reference.word_shares[:-1] == pytest.approx(
            [counts[w] / counts.total() for w in reference.common_words]
        )


def test_finds_long_frequent_words_grouped_with_rare_words(spark):
    rng = random.Random(1)
    long_words = [f"lengthy{i}" for i in range(30)]
    vocabularies = {
        "mixed": [*"abcdefghijklmnopqrstuvwxyz", *long_words],
        "long": long_words,
    }
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *rng.choices(vocabulary, k=300),
                    *(f"rare{doc_id}.{n}" for n in range(300)),
                ]
            ),
            lang,
        )
        for lang, vocabulary in vocabularies.items()
        for doc_id in range(10)
    ]
    rows += [
        (
            doc_id,
            " ".join([*"bcdefghijklmnopqrstuvwxy", "aaaaaaaa", "zzzzzzzz"]),
            "tied",
        )
        for doc_id in range(10)
    ]
    reference_rows = build_language_references(documents(spark, rows)).collect()
    assert len(reference_rows) == 3
    for reference in reference_rows:
        counts = Counter(
            word
            for _, text, lang in rows
            if lang == reference.lang
            for word in split_words(text)
        )
        assert (
            reference.common_words
            == sorted(counts, key=lambda word: (-counts[word], word))[:24]
        )
        assert reference.word_shares[:-1] == pytest.approx(
            [counts[w] / counts.total() for w in reference.common_words]
        )


def test_distances_require_minimum_length_and_language_reference(
    spark, references, data_dir
):
    by_language = {reference.lang: reference for reference in references.collect()}
    rows = [
        *read_sample_rows(data_dir),
        (-1, generate_text(1, 99), "unheard"),
        (-2, generate_text(1, 99), None),
    ]
    expected = []
    for doc_id, text, lang, *_ in rows:
        words, class_counts, distances = (
            split_words(text),
            Counter(map(class_of, text)),
            [None, None],
        )
        if (reference := by_language.get(lang)) and len(text) >= 200:
            distances[0] = jensen_shannon_distance(
                [class_counts[index] for index in range(10)], reference.class_shares
            )
        if reference and len(words) >= 50:
            counts = [words.count(word) for word in reference.common_words]
            distances[1] = jensen_shannon_distance(
                [*counts, len(words) - sum(counts)], reference.word_shares
            )
        expected.append((doc_id, *distances))
    result_df = evaluate_quality(documents(spark, rows), references)
    assert_rows(result_df.select("doc_id", "class_distance", "word_distance"), expected)


def test_supports_up_to_255_common_words_including_commas(spark):
    rng = random.Random(1)
    vocabulary = [
        ",",
        "a",
        "a,",
        ",a",
        "a,b",
        "b",
        "é,",
        *generate_text(1, 300).split(),
    ]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary + vocabulary[:7] * 9, k=400)), "xx")
        for doc_id in range(12)
    ]
    references_df = materialize(
        build_language_references(documents(spark, rows), common_words=255)
    )
    reference, expected = references_df.first(), []
    for doc_id, text, _ in rows:
        counts = [split_words(text).count(word) for word in reference.common_words]
        expected.append(
            (
                doc_id,
                jensen_shannon_distance(
                    [*counts, 400 - sum(counts)], reference.word_shares
                ),
            )
        )
    assert_rows(
        evaluate_quality(documents(spark, rows), references_df).select(
            "doc_id", "word_distance"
        ),
        expected,
    )
    with pytest.raises(ValueError, match="at most 255"):
        build_language_references(documents(spark, rows), common_words=256)


def test_filters_out_uppercase_and_wrong_language_documents(
    spark, references, data_dir
):
    text = next(
        row[1]
        for row in read_sample_rows(data_dir)
        if row[2] == "de" and row[1].count(" der ") > 20
    )
    docs = documents(
        spark,
        [(1, text, "de"), (2, text.upper(), "de"), (3, text, "en"), (4, None, "de")],
    )
    filtered_df = filter_quality(docs, references)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "kept"), [(1, "theirs")])


def test_report_agrees_with_labels_and_uses_no_python_udfs(spark, data_dir, capsys):
    report_df = queries.quality_verdicts(spark, str(data_dir / "sf0.01"))
    rows = collect_rows(report_df.select(*BASE_COLUMNS, "kept"))
    assert_rows(
        [row[:-1] for row in rows],
        [
            expected_base_metrics(*row)
            for row in read_sample_rows(data_dir, scale="sf0.01")
        ],
    )
    predictions = {row[0]: row[-1] for row in rows if not row[-2]}
    confusion_matrix = Counter(
        (label, predictions.get(doc_id))
        for doc_id, label, _ in read_sample_rows(data_dir, "labels", "sf0.01")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
