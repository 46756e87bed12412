"""Find and remove benchmark passages in training documents.

The hashes of all benchmark word windows (n-grams) are broadcast as a set. Documents are scanned without
a shuffle, and each window whose hash is in the set is verified against the benchmark window's text. If
the window texts are small enough to broadcast too, verification runs in the same pass. Otherwise the
candidate windows are joined to the benchmark windows, and few documents without hits are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
``window_words`` consecutive words of an item; a shorter item with at least one word is a single window.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.llm.arrays import (
    TextBatch,
    WordBatch,
    lists,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)
from nestmill.llm.frames import (
    apply_session_settings,
    fingerprint,
    apply_text_kernel,
    text_or_empty,
    with_struct_fields,
    join_sparse_lookup,
)
from nestmill.operators.staging import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WINDOWS_SCHEMA = "windows array<struct<span: bigint, length: bigint, hash: bigint, spelling: binary>>"
_HITS_SCHEMA = "n_words bigint, n_hit bigint, spans array<struct<start: bigint, end: bigint>>, rest binary"
_PREFIX_BITS = 24
_BYTES_PER_NUMBER = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    hit_percent: int = 5,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` (item_id, text).

    The added columns are ``n_words``; ``n_hit``, the number of words covered by a matching window;
    ``spans``, the UTF-8 byte ranges of consecutive hit words; ``clean_text``, the text without those
    spans; ``item_ids``; and ``contaminated``, true if there is a hit and at least ``hit_percent`` of the
    words are hit. If the hashes alone exceed ``max_broadcast_bytes``, they are broadcast in chunks, with
    one document scan per chunk.

    Each row is evaluated independently on its full text, so duplicate rows and NULL ids each produce an
    output row. A NULL or empty text has no words and is clean, as is every text when the benchmark is
    empty. Item ids are deduplicated, and an item with a NULL id produces hits but is not listed. Input
    columns with conflicting names are replaced.
    """
    extracted = apply_text_kernel(
        functools.partial(_extract_benchmark_windows, window_words=window_words),
        _WINDOWS_SCHEMA,
        text_or_empty(),
    )
    item_windows = apply_session_settings(benchmark).select(
        "item_id", F.inline(extracted["windows"])
    )
    windows = materialize(
        item_windows.groupBy("hash", "length", "spelling").agg(
            F.collect_set("item_id").alias("item_ids")
        )
    )
    row_bytes = (
        F.length("spelling")
        + _BYTES_PER_NUMBER * (3 + F.size("item_ids"))
        + F.octet_length(F.to_json("item_ids"))
    )

    def build_result(stats: Column, item_ids: Column) -> Column:
        n_words, n_hit = stats["n_words"], stats["n_hit"]
        return F.struct(
            *(stats[name].alias(name) for name in ("n_words", "n_hit", "spans")),
            F.coalesce(stats["rest"].cast("string"), "text").alias("clean_text"),
            F.ifnull(F.sort_array(item_ids), F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= hit_percent * n_words)).alias(
                "contaminated"
            ),
        )

    def build_joined_result(hits: Column) -> Column:
        return build_result(
            apply_text_kernel(
                _compute_hit_stats, _HITS_SCHEMA, text_or_empty(), hits["spans"]
            ),
            hits["item_ids"],
        )

    if (windows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        hit_stats = _find_hits_by_broadcast(windows)
        return with_struct_fields(docs, build_result(hit_stats, hit_stats["item_ids"]))
    hits = _find_hits_by_join(
        docs, windows, max_broadcast_bytes // (2 * _BYTES_PER_NUMBER)
    )
    return join_sparse_lookup(
        docs, fingerprint(text_or_empty()), hits, build_joined_result
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, cut_spans: bool = False, **options: int
) -> DataFrame:
    """Drop contaminated documents, or with ``cut_spans`` keep all documents and remove the matching spans.

    The input columns are preserved. See ``find_contamination`` for options and edge cases.
    """
    annotated = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, **options
    )
    if cut_spans:
        return annotated.select(
            F.col("row").withField("text", F.col("clean_text")).alias("row")
        ).select("row.*")
    return annotated.filter(~F.col("contaminated")).select("row.*")


def _find_hits_by_broadcast(windows: DataFrame) -> Column:
    """Broadcast the windows and return a struct of each document's ``_HITS_SCHEMA`` fields and ``item_ids``."""
    table = windows.toArrow().sort_by("hash").combine_chunks()
    broadcast_index = windows.sparkSession.sparkContext.broadcast(
        (_build_hash_index(table), table["spelling"], table["item_ids"])
    )

    def find_hits(texts: TextBatch) -> dict[str, object]:
        (lengths, prefix_filter, benchmark_hashes), benchmark_texts, item_ids = (
            broadcast_index.value
        )
        words = WordBatch.of(texts, _SEPARATORS)
        candidates = _find_candidate_windows(
            words, lengths, prefix_filter, benchmark_hashes
        )
        spans, _, hashes, candidate_texts = candidates.flatten().flatten()
        starts, ends = (
            np.searchsorted(benchmark_hashes, hashes, side)
            for side in ("left", "right")
        )
        candidate_idx = np.repeat(np.arange(len(hashes)), ends - starts)
        benchmark_idx = concat_ranges(starts, ends - starts)
        hit_idx = np.flatnonzero(
            pc.equal(
                candidate_texts.take(candidate_idx), benchmark_texts.take(benchmark_idx)
            )
        )
        candidate_idx = candidate_idx[hit_idx]
        benchmark_idx = benchmark_idx[hit_idx]

        counts = np.bincount(
            pc.list_parent_indices(candidates).take(candidate_idx), minlength=len(texts)
        )
        hits_by_doc = np.split(benchmark_idx, lengths_to_offsets(counts)[1:-1])
        matched_ids = [
            (
                pc.list_flatten(item_ids.take(np.unique(hits))).unique()
                if len(hits)
                else None
            )
            for hits in hits_by_doc
        ]
        return _compute_hit_stats(
            texts, lists(spans.take(candidate_idx), counts), words
        ) | {"item_ids": matched_ids}

    return apply_text_kernel(
        find_hits,
        f"{_HITS_SCHEMA}, item_ids {windows.schema['item_ids'].dataType.simpleString()}",
        text_or_empty(),
    )


def _find_hits_by_join(
    docs: DataFrame, windows: DataFrame, max_hashes: int
) -> DataFrame:
    """Materialize the matching word spans and item ids of each distinct text with at least one hit."""
    candidate_dfs = [
        _scan_candidate_windows(docs, chunk)
        for chunk in _split_by_hash_bits(windows.select("hash", "length"), max_hashes)
    ]
    verified = functools.reduce(DataFrame.union, candidate_dfs).join(
        windows, "spelling"
    )
    item_hits = verified.select(
        "key", "span", F.explode_outer("item_ids").alias("item_id")
    )
    aggregations = F.collect_set("span").alias("spans"), F.collect_set("item_id").alias(
        "item_ids"
    )
    return materialize(item_hits.groupBy("key").agg(*aggregations))


def _split_by_hash_bits(
    windows: DataFrame, max_hashes: int, bit: int = 0
) -> list[DataFrame]:
    """Recursively split windows on hash bits until each chunk has at most ``max_hashes`` distinct hashes."""
    if windows.select("hash").distinct().count() <= max_hashes:
        return [windows]
    halves = (windows.filter(F.getbit("hash", F.lit(bit)) == value) for value in (0, 1))
    return [
        chunk
        for half in halves
        for chunk in _split_by_hash_bits(half, max_hashes, bit + 1)
    ]


def _scan_candidate_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Materialize the document windows whose hash matches one of the given benchmark windows."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_hash_index(windows.toArrow())
    )
    text = text_or_empty()

    def find_candidates(texts: TextBatch) -> dict[str, pa.Array]:
        return {
            "windows": _find_candidate_windows(
                WordBatch.of(texts, _SEPARATORS), *broadcast_index.value
            )
        }

    scanned = docs.select(
        fingerprint(text).alias("key"),
        apply_text_kernel(find_candidates, _WINDOWS_SCHEMA, text).alias("found"),
    )
    candidates = materialize(
        scanned.select("key", F.inline("found.windows")).select(
            "key", "span", "spelling"
        )
    )
    broadcast_index.destroy()
    return candidates


def _build_hash_index(windows: pa.Table) -> tuple[set[int], np.ndarray, np.ndarray]:
    """Return the distinct window lengths, a boolean lookup table of hash prefixes, and the sorted hashes."""
    hashes = np.sort(windows["hash"].to_numpy())
    prefix_filter = np.zeros(1 << _PREFIX_BITS, bool)
    prefix_filter[hashes >> (64 - _PREFIX_BITS)] = True
    return set(windows["length"].unique().to_pylist()), prefix_filter, hashes


def _find_candidate_windows(
    words: WordBatch, lengths: set[int], prefix_filter: np.ndarray, hashes: np.ndarray
) -> pa.Array:
    """Return each text's windows whose hash is in ``hashes``. The prefix filter rejects most before the binary search."""
    remaining, window_arrays = words.remaining(), []
    for length, unsigned_keys in window_hashes(words.hashes(), max(lengths, default=0)):
        if length in lengths:
            keys = unsigned_keys.view(np.int64)
            starts = np.flatnonzero(
                prefix_filter[keys >> (64 - _PREFIX_BITS)] & (remaining >= length)
            )
            starts = starts[
                hashes.take(np.searchsorted(hashes, keys[starts]), mode="clip")
                == keys[starts]
            ]
            window_arrays.append((starts, np.full(len(starts), length), keys[starts]))
    return _build_window_lists(words, window_arrays)


def _extract_benchmark_windows(
    texts: TextBatch, window_words: int
) -> dict[str, pa.Array]:
    words = WordBatch.of(texts, _SEPARATORS)
    window_lengths = np.repeat(np.minimum(words.counts, window_words), words.counts)
    remaining = words.remaining()
    window_arrays = []
    for length, keys in window_hashes(words.hashes(), window_words):
        starts = np.flatnonzero((window_lengths == length) & (remaining >= length))
        window_arrays.append(
            (starts, window_lengths[starts], keys[starts].view(np.int64))
        )
    return {"windows": _build_window_lists(words, window_arrays)}


def _build_window_lists(
    words: WordBatch, window_arrays: list[tuple[np.ndarray, ...]]
) -> pa.Array:
    """Build one list of window structs per text from arrays of start word indices, lengths and hashes."""
    table = np.hstack([np.empty((3, 0), np.int64), *map(np.stack, window_arrays)])
    starts, lengths, hashes = table[:, np.argsort(table[0])]
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    positions = starts - words.offsets[rows]
    columns = [
        positions << 32 | (positions + lengths),
        lengths,
        hashes,
        words.joined(starts, lengths),
    ]
    windows = pa.StructArray.from_arrays(
        columns, ["span", "length", "hash", "spelling"]
    )
    return lists(windows, np.bincount(rows, minlength=len(words.counts)))


def _compute_hit_stats(
    texts: TextBatch, word_spans: pa.Array, words: WordBatch | None = None
) -> dict[str, object]:
    words = words or WordBatch.of(texts, _SEPARATORS)
    rows, starts, ends = merge_spans(word_spans, words.offsets)
    byte_spans = rows, words.starts[starts], words.ends[ends - 1]
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        "spans": texts.span_lists(*byte_spans),
        "rest": texts.without(*byte_spans),
    }
