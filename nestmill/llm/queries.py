"""Queries that run each corpus operator on full tables, given a Spark session and a data directory.

Each report has one row per document. Texts and token lists are replaced with digests, so results are
cheap to store and compare across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.llm.boilerplate import find_boilerplate
from nestmill.llm.bpe import encode_texts
from nestmill.llm.chunks import resolve_tokenizer_path
from nestmill.llm.decontamination import find_contamination
from nestmill.llm.frames import text_or_empty
from nestmill.llm.near_duplicates import group_near_duplicates
from nestmill.llm.quality import evaluate_quality
from nestmill.llm.repeats import remove_duplicate_substrings
from nestmill.llm.sharding import ShardSet, equal_capacities, reshard, row_size
from nestmill.llm.tables import read_corpus, table_path
from nestmill.llm.token_counts import count_tokens
from nestmill.session import scratch_path

BPE_MODEL = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and which items it matches."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its distances from the language reference and whether it passes."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = evaluate_quality(read_corpus(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "class_distance", "word_distance"
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    num_shards: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebalance the document files into shards of near-equal size and report each document's shard and slot."""
    source_shards = ShardSet.of_files(
        spark, table_path(data_dir, "documents"), num_shards
    )
    rebalanced_shards = reshard(
        source_shards,
        equal_capacities(source_shards, num_shards),
        output_dir or scratch_path(spark, "shards"),
    )
    return rebalanced_shards.read().select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing 50-byte substrings found in an earlier document."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation under a SentencePiece model.

    For a unigram model, this matches the tokenizer's count. The default file is a BPE model, whose own
    encoder merges greedily and therefore produces different counts.
    """
    counts_df = count_tokens(
        read_corpus(spark, data_dir), model_path or resolve_tokenizer_path(PIECE_MODEL)
    )
    return counts_df.select("doc_id", "n_tokens", "score")


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the boilerplate lines of its source removed."""
    cleaned_df = find_boilerplate(read_corpus(spark, data_dir), F.col("source"))
    return cleaned_df.select(
        "doc_id",
        "source",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        "clean_text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its group of exact and near duplicates."""
    return group_near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and the decoded text."""
    return tokenize_with_digests(read_corpus(spark, data_dir), tokenizer_path).drop(
        "ids"
    )


def tokenize_with_digests(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return encode_texts(
        docs, tokenizer_path or resolve_tokenizer_path(BPE_MODEL), with_decoded=True
    ).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("bigint")
