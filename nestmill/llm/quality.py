"""Filter out documents whose character or common-word distribution is atypical for their language.

Two histograms are computed per document: one over character classes and one over the most common
words of its language. Both are compared with the language reference using the base-2 Jensen-Shannon
distance, which ranges from 0 (identical) to 1 (disjoint). All logic uses Spark SQL expressions.
"""

from __future__ import annotations

import functools
import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestmill.llm.frames import (
    apply_session_settings,
    text_or_empty,
    with_struct_fields,
    join_lookup,
)
from nestmill.operators.staging import materialize, materialize_result

# Mutually exclusive classes. The histogram also has bins for a-z, spaces and all other characters.
_CHAR_CLASSES = {
    "upper_case": r"[\p{Lu}\p{Lt}]",
    "other_letters": r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]",
    "digits": r"\p{N}",
    "breaks": r"[\x09-\x0D]",
    "stops": r"[.,;:]",
    "marks": r"[!?]",
    "quotes_and_dashes": r"""["'()\p{Pd}\p{Pi}\p{Pf}]""",
}
_PLAIN_TEXT_PATTERN = f"[{string.ascii_lowercase} ]+"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_REPEAT_WINDOW = 5
_SHARE_DIGITS = 3
_MAX_COMMON_WORDS = 255
_SHORT_WORD_CHARS = 5
_LONG_WORD_BUCKETS = 1024


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated n-grams. The distance checks apply only to texts with at least ``min_class_chars`` characters
    or ``min_histogram_words`` words, respectively. Their limits are relaxed to allow for the sampling
    noise expected at the text's word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.25
    max_word_distance: float = 0.28
    min_class_chars: int = 200
    min_histogram_words: int = 50


def build_language_references(
    docs: DataFrame, common_words: int = 24, min_documents: int = 10
) -> DataFrame:
    """Compute (lang, class_shares, common_words, word_shares) from all rows of ``docs`` (text, lang).

    Class shares are medians across documents, so a minority of low-quality documents does not skew the
    reference. Word shares are pooled across documents, with ties broken lexicographically; the last
    share covers all other words. Languages with fewer than ``min_documents`` non-empty texts get no
    reference. Texts with a NULL language may be in any language, so their reference has class shares only.
    """
    if common_words > _MAX_COMMON_WORDS:
        raise ValueError(
            f"a histogram has room for at most {_MAX_COMMON_WORDS} common words"
        )
    texts = (
        apply_session_settings(docs)
        .select(F.col("lang").cast("string"), text_or_empty().alias("text"))
        .filter("text != ''")
    )
    histogram = _with_char_class_counts(
        F.col("text"), lambda counts, _: _normalize_counts(counts)
    )
    shares_df = with_struct_fields(texts, F.struct(histogram.alias("shares")))
    # Rounding keeps cardinality low, so exact medians need only a small, mergeable aggregation state.
    medians = [
        F.median(F.round(F.col("shares")[index], _SHARE_DIGITS))
        for index in range(len(_CHAR_CLASSES) + 3)
    ]
    class_stats_df = shares_df.groupBy("lang").agg(
        F.array(*medians).alias("medians"), F.count("*").alias("documents")
    )

    word_stats_df = _count_words(texts.filter(F.isnotnull("lang")), common_words)
    language_stats_df = class_stats_df.filter(F.col("documents") >= min_documents).join(
        word_stats_df, "lang", "left"
    )
    return language_stats_df.select(
        "lang",
        _normalize_counts(F.col("medians")).alias("class_shares"),
        F.col("top.word").alias("common_words"),
        _normalize_counts(
            _append_remainder_bin(F.col("top.count"), F.col("total"))
        ).alias("word_shares"),
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document (text, lang).

    ``references`` is the output of ``build_language_references`` and is computed from ``docs`` by default.
    Words are split on ASCII whitespace. The added columns are ``n_words``; ``word_chars``; ``n_symbols``,
    the count of ``#*$%&|<>`` characters; ``n_dup_lines``, the non-blank lines that duplicate an earlier
    line; ``n_repeat_words``, the words in 5-grams that occur more than once; ``base_failed``; and
    ``class_distance`` and ``word_distance``, which are NULL if the text is too short or has no reference.

    Texts are not truncated. A NULL or empty text has no words and fails the base rules. Duplicate rows
    and NULL ids are preserved, empty input returns no rows, and columns of the same name are overwritten.
    """
    join_key = F.struct(F.col("lang").cast("string").alias("lang"))

    def build_lookup() -> DataFrame:
        references_df = (
            build_language_references(docs) if references is None else references
        )
        return references_df.select(
            join_key.alias("key"), "class_shares", "common_words", "word_shares"
        )

    lookup_df = materialize_result(docs.sparkSession, build_lookup)
    return join_lookup(
        apply_session_settings(docs),
        join_key,
        lookup_df,
        functools.partial(_evaluate_rules, rules=rules),
    )


def filter_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with their original columns."""
    wrapped_df = docs.select(F.struct("*").alias("row"), "text", "lang")
    return (
        evaluate_quality(wrapped_df, references, rules).filter("kept").select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two arrays of probabilities."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
            / 2
        )
    )


def _count_words(texts: DataFrame, common_words: int) -> DataFrame:
    """Compute each language's exact ``total`` word count and ``top`` words without shuffling its vocabulary.

    Long words have high cardinality and are mostly rare, so the first pass counts them by hash bucket.
    Any buckets large enough to contain a top word are recounted by word in a second pass.
    """
    word, is_short = F.col("word"), F.col("group") < 0

    def explode_words(df: DataFrame) -> DataFrame:
        bucket = F.when(
            F.length(word) > _SHORT_WORD_CHARS, F.pmod(F.hash(word), _LONG_WORD_BUCKETS)
        ).otherwise(-1)
        return df.select(
            "lang", F.explode(_words(F.col("text"))).alias("word")
        ).withColumn("group", bucket)

    def get_top_words(counts_df: DataFrame) -> DataFrame:
        # Spark applies the rank limit before the shuffle, so no single task receives a language's full vocabulary.
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "word")
        )
        return counts_df.withColumn("rank", rank).filter(F.col("rank") <= common_words)

    bucketed_df = explode_words(texts).withColumn(
        "word", F.when(is_short, word).otherwise("")
    )
    bucketed_df = materialize(bucketed_df.groupBy("lang", "group", "word").count())
    word_counts_df = bucketed_df.filter(is_short)
    cutoff_df = (
        get_top_words(word_counts_df)
        .filter(F.col("rank") == common_words)
        .select("lang", F.col("count").alias("needed"))
    )
    candidates_df = (
        bucketed_df.filter(~is_short)
        .join(cutoff_df, "lang", "left")
        .filter("needed IS NULL OR count >= needed")
    )
    candidates_df = materialize(candidates_df.select("lang", "group"))
    if not candidates_df.isEmpty():
        long_words_df = explode_words(texts.join(candidates_df, "lang", "semi")).join(
            candidates_df, ["lang", "group"], "semi"
        )
        word_counts_df = word_counts_df.union(
            long_words_df.groupBy("lang", "group", "word").count()
        )

    top_words = F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
        "top"
    )
    totals_df = bucketed_df.groupBy("lang").agg(F.sum("count").alias("total"))
    return (
        get_top_words(word_counts_df)
        .groupBy("lang")
        .agg(top_words)
        .join(totals_df, "lang")
    )


def _evaluate_rules(reference: Column, rules: QualityRules) -> Column:
    text = text_or_empty()

    def compute_metrics(
        words: Column, class_counts: Column, residual: Column
    ) -> Column:
        n_chars = _array_sum(class_counts)
        n_whitespace = (
            class_counts[1] + class_counts[2 + list(_CHAR_CLASSES).index("breaks")]
        )
        class_distance = jensen_shannon_distance(
            _normalize_counts(class_counts), reference["class_shares"]
        )
        word_counts = _common_word_counts(words, reference["common_words"])
        word_distance = jensen_shannon_distance(
            _normalize_counts(word_counts), reference["word_shares"]
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": n_chars - n_whitespace,
            "n_symbols": F.length(F.regexp_replace(residual, _NON_SYMBOL_PATTERN, "")),
            "n_dup_lines": _let(
                F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
                ),
                _count_duplicates,
            ),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            F.when(n_chars >= rules.min_class_chars, class_distance).alias(
                "class_distance"
            ),
            F.when(F.size(words) >= rules.min_histogram_words, word_distance).alias(
                "word_distance"
            ),
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        class_limit = _adjust_limit_for_sample_size(
            rules.max_class_distance, reference["class_shares"], n_words
        )
        word_limit = _adjust_limit_for_sample_size(
            rules.max_word_distance, reference["word_shares"], n_words
        )
        is_outlier = (metrics["class_distance"] > class_limit) | (
            metrics["word_distance"] > word_limit
        )
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & ~is_outlier.eqNullSafe(True)
        )

    return _let(
        _let(
            _words(text),
            lambda words: _with_char_class_counts(
                text, functools.partial(compute_metrics, words)
            ),
        ),
        apply_thresholds,
    )


def _adjust_limit_for_sample_size(
    limit: float, shares: Column, sample_size: Column
) -> Column:
    """Relax a distance limit by the expected divergence of ``sample_size`` draws from the reference itself."""
    return F.sqrt(
        limit**2 + F.try_divide(F.array_size(shares) - 1, 8 * math.log(2) * sample_size)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, including those inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _words(text: Column) -> Column:
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    def divide_by_total(bins: Column) -> Column:
        return _let(
            _array_sum(bins),
            lambda total: F.transform(bins, lambda count: F.try_divide(count, total)),
        )

    return _let(counts, divide_by_total)


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    """Append a bin so that the counts sum to ``total``."""
    return _let(
        counts.cast("array<double>"),
        lambda bins: F.concat(bins, F.array(total - _array_sum(bins))),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _with_char_class_counts(
    text: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Call ``body`` with the character class counts and the short residual text left after removing a-z and spaces."""

    def count_classes(residual: Column, n_chars: Column, n_spaces: Column) -> Column:
        match_counts = [
            F.length(residual) - F.length(F.regexp_replace(residual, f"{pattern}+", ""))
            for pattern in _CHAR_CLASSES.values()
        ]
        counts = _append_remainder_bin(
            F.array(n_chars - F.length(residual) - n_spaces, n_spaces, *match_counts),
            n_chars,
        )
        return _let(counts, lambda class_counts: body(class_counts, residual))

    sizes = F.array(
        F.length(text),
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))),
    )
    return _let(
        F.regexp_replace(text, _PLAIN_TEXT_PATTERN, ""),
        lambda residual: _let(sizes, lambda n: count_classes(residual, n[0], n[1])),
    )


def _common_word_counts(words: Column, common_words: Column) -> Column:
    """Count each common word, with a final bin for all other words, most of which are ruled out by length.

    Spark searches strings much faster than arrays, so each short word is encoded as one character
    whose code is the word's rank.
    """

    def replace_commas(word: Column) -> Column:
        return F.replace(word, F.lit(","), F.lit(" "))

    def encode_ranks(word_list: Column, max_bytes: Column) -> Column:
        short_words = F.filter(words, lambda word: F.octet_length(word) <= max_bytes)
        return F.concat_ws(
            "",
            F.transform(
                short_words,
                lambda word: F.char(F.find_in_set(replace_commas(word), word_list)),
            ),
        )

    def count_ranks(ranks: Column) -> Column:
        return F.transform(
            common_words,
            lambda _, index: F.length(ranks)
            - F.length(F.replace(ranks, F.char(index + 1))),
        )

    max_word_bytes = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    common_words_csv = F.array_join(F.transform(common_words, replace_commas), ",")
    encoded_ranks = _let(
        common_words_csv,
        lambda word_list: _let(
            max_word_bytes, functools.partial(encode_ranks, word_list)
        ),
    )
    return _append_remainder_bin(_let(encoded_ranks, count_ranks), F.size(words))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    In most texts every n-gram hash is unique. Otherwise, the hashes are sorted to find the few
    candidates that need to be compared as strings.
    """

    def extend_ngrams(ngrams: Column, length: int) -> Column:
        if not (offset := min(length, _REPEAT_WINDOW - length)):
            return count_repeated_words(ngrams)
        extended = F.transform(
            ngrams, lambda ngram, index: F.hash(ngram, F.get(ngrams, index + offset))
        )
        return _let(extended, lambda hashes: extend_ngrams(hashes, length + offset))

    def resolve_ngram(entry: Column) -> Column:
        position = entry.bitwiseAND(2**31 - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(words[position + step] for step in range(_REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("window"), position.alias("place"))

    def count_covered_words(positions: Column) -> Column:
        ngram_size = F.lit(_REPEAT_WINDOW)
        return _array_sum(
            F.transform(
                positions,
                lambda position, index: F.least(
                    F.get(positions, index + 1) - position, ngram_size
                ),
            )
        )

    def count_repeated_words(hashes: Column) -> Column:
        full_ngram_hashes = F.slice(hashes, 1, F.size(words) - _REPEAT_WINDOW + 1)
        packed = F.transform(
            full_ngram_hashes,
            lambda value, position: F.shiftleft(value.cast("bigint"), 32) + position,
        )
        candidates = F.transform(
            _filter_duplicate_keys(packed, lambda entry: F.shiftright(entry, 32)),
            resolve_ngram,
        )
        repeated_positions = F.sort_array(
            _filter_duplicate_keys(candidates, lambda entry: entry["window"])["place"]
        )
        return F.when(
            _count_duplicates(hashes) > 0, _let(repeated_positions, count_covered_words)
        ).otherwise(0)

    return F.when(F.size(words) > _REPEAT_WINDOW, extend_ngrams(words, 1)).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def filter_adjacent_duplicates(sorted_entries: Column, keys: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: (F.get(keys, i - 1) == keys[i])
            | (F.get(keys, i + 1) == keys[i]),
        )

    return _let(
        F.sort_array(entries),
        lambda items: _let(
            F.transform(items, key),
            functools.partial(filter_adjacent_duplicates, items),
        ),
    )
