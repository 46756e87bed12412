"""Deduplicate exact substrings across documents, keeping the first occurrence.

The corpus suffix array is built in buckets. Suffixes are partitioned by their anchor (minimizer): the
minimum hash over the substrings of about ``min_bytes / 2`` bytes within their first ``min_bytes`` bytes.
Suffixes with the same prefix share an anchor. Adjacent suffixes in a text usually do too, so they are
shuffled together as one segment.

1. Shuffle only the anchors to find those shared by multiple texts. No other suffix can have a match.
2. Shuffle the segments with shared anchors. In each bucket, the longest-previous-factor array identifies
   the suffixes whose first ``min_bytes`` bytes occur in an earlier document.
3. Remove the matching byte ranges from the texts.

Identical texts are shuffled once, as are identical anchors and segments within a task's chunk. To avoid
skew, suffixes with a hot anchor are partitioned by the hash of their first ``min_bytes`` bytes instead.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.llm.arrays import (
    GOLDEN_RATIO_64,
    PACKED_SCHEMA,
    TextBatch,
    assign_buckets,
    uint64_windows,
    group_by_size,
    merge_spans,
    mix64,
    lengths_to_offsets,
    pack_buckets,
    concat_ranges,
    run_start_mask,
    unpack_buckets,
)
from nestmill.llm.frames import (
    choose_bucket_count,
    apply_session_settings,
    fingerprint,
    hint_large_table,
    apply_text_kernel,
    iter_text_slices,
    text_or_empty,
    join_lookup,
)
from nestmill.llm.suffixes import longest_previous_factors, suffix_array
from nestmill.operators.staging import materialize, materialize_result

_SEGMENTS_SCHEMA = "label bigint, owner bigint, start bigint, suffixes bigint, segment binary, bucket int"
_SPANS_SCHEMA = "label bigint, owner bigint, span bigint"
_REMOVAL_SCHEMA = (
    "n_removed bigint, spans array<struct<start: bigint, end: bigint>>, rest binary"
)

_MAX_DOC_ID = 2**63 - 1
_SLICE_BYTES = 256 << 10
_CHUNK_BYTES = 16 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_SUFFIXES_PER_BUCKET = 1 << 17
_SUFFIXES_PER_SEGMENT = 128

# Run one task per anchor bucket, capped at a number that Spark can schedule efficiently.
_MAX_TASKS = 100_000


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, hot_anchor_threshold: int = 1000
) -> DataFrame:
    """Remove from ``text`` every ``min_bytes``-byte substring that also occurs under a smaller ``doc_id``.

    Matching uses the full UTF-8 bytes of the original texts. The added columns are ``n_bytes``;
    ``n_removed``; ``spans``, the maximal removed byte ranges; and ``kept_bytes``, which is binary because
    a span may split a character. ``hot_anchor_threshold`` only controls skew handling, not the results.

    Duplicates within a document, or between rows with the same id, are kept. NULL ids sort last and NULL
    texts are treated as empty. Empty input returns no rows, and columns of the same name are overwritten.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    join_key = fingerprint(text_or_empty())
    doc_id = F.ifnull(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    text = text_or_empty().cast("binary")
    # The label is a compact hash that identifies a text in shuffles. (label, owner) is as unique as the full key.
    texts = (
        apply_session_settings(docs)
        .select(join_key, doc_id, F.xxhash64(text), text)
        .toDF("key", "owner", "label", "text")
    )
    spans_df = materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_spans(texts, min_bytes, hot_anchor_threshold),
    )

    def remove_duplicates(match: Column) -> Column:
        size = match["size"].cast("bigint")
        is_exact_duplicate = (doc_id > match["owner"]) & (size >= min_bytes)
        result = apply_text_kernel(
            _remove_spans,
            _REMOVAL_SCHEMA,
            text_or_empty(),
            F.when(is_exact_duplicate, F.array(size)).otherwise(match["spans"]),
        )
        kept_bytes = F.ifnull(result["rest"], text_or_empty().cast("binary")).alias(
            "kept_bytes"
        )
        return F.struct(
            size.alias("n_bytes"),
            result["n_removed"].alias("n_removed"),
            result["spans"].alias("spans"),
            kept_bytes,
        )

    return join_lookup(docs, join_key, hint_large_table(spans_df), remove_duplicates)


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, hot_anchor_threshold: int
) -> DataFrame:
    """Return each distinct text's lowest document id, size and duplicate spans, packed as ``start << 32 | end``."""
    by_text = texts.groupBy("key", "label", F.length("text").alias("size"))
    distinct_df = materialize(by_text.agg(F.min("owner").alias("owner")))
    shared_anchors_df = materialize_result(
        texts.sparkSession,
        lambda: _find_shared_anchors(
            texts, distinct_df, min_bytes, hot_anchor_threshold
        ),
    )

    # Each anchor covers about ``min_bytes / 4`` consecutive suffixes.
    estimated_suffixes = shared_anchors_df.agg(
        F.sum(F.size("anchors")) * (min_bytes // 4)
    ).first()[0]
    buckets = choose_bucket_count(texts, estimated_suffixes, _SUFFIXES_PER_BUCKET)
    emit_segments = functools.partial(
        _emit_segments, min_bytes=min_bytes, buckets=buckets
    )
    segments_df = (
        texts.drop("key")
        .join(hint_large_table(shared_anchors_df), ["label", "owner"])
        .mapInArrow(emit_segments, _SEGMENTS_SCHEMA)
    )
    matches_df = materialize(
        segments_df.groupBy("bucket").applyInArrow(
            lambda bucket: _find_bucket_spans(bucket, min_bytes), _SPANS_SCHEMA
        )
    )
    spans_df = matches_df.groupBy("label", "owner").agg(
        F.collect_set("span").alias("spans")
    )
    return distinct_df.join(spans_df, ["label", "owner"], "left").drop("label")


def _find_shared_anchors(
    texts: DataFrame, distinct_df: DataFrame, min_bytes: int, hot_anchor_threshold: int
) -> DataFrame:
    """Return the shared anchors and hot anchors of each distinct text, keyed by (label, owner)."""
    buckets = choose_bucket_count(
        texts, distinct_df.agg(F.sum("size")).first()[0], _TEXT_BYTES_PER_BUCKET
    )
    emit_anchors = functools.partial(
        _emit_anchors, min_bytes=min_bytes, buckets=buckets
    )
    packed_df = (
        texts.select("label", "text")
        .mapInArrow(emit_anchors, PACKED_SCHEMA)
        .repartitionById(min(buckets, _MAX_TASKS), "bucket")
    )
    shared_df = materialize(
        packed_df.groupBy("bucket").applyInArrow(
            _filter_shared_anchors, "anchor bigint, label bigint"
        )
    )

    hot_df = materialize(
        shared_df.groupBy("anchor")
        .count()
        .filter(F.col("count") > hot_anchor_threshold)
    )
    hot_anchors = F.collect_set(F.when(F.isnotnull("count"), F.col("anchor"))).alias(
        "hot_anchors"
    )
    by_text = shared_df.join(hot_df, "anchor", "left").groupBy("label")
    anchor_sets_df = by_text.agg(F.collect_set("anchor").alias("anchors"), hot_anchors)
    return anchor_sets_df.join(distinct_df.select("label", "owner"), "label")


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring starting at each position."""
    window_hashes = mix64(
        uint64_windows(np.concatenate([data, np.zeros(length, np.uint8)])).copy()
    )
    hashes = window_hashes[length - 8 :][: len(data)].copy()
    for offset in range(0, length - 8, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += window_hashes[offset:][: len(data)]
    return hashes


def _find_anchor_runs(
    texts: TextBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start, suffix count and anchor of each run of consecutive suffixes with the same anchor."""
    anchor_bytes = max(8, min_bytes // 16 * 8)
    min_hashes = _substring_hashes(texts.data, anchor_bytes)
    width = 1
    window_size = min_bytes - anchor_bytes + 1
    while width < window_size:
        step = min(width, window_size - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    start_limits = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[: len(min_hashes)] = run_start_mask(min_hashes)
    is_boundary[texts.offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    runs = np.flatnonzero(boundaries[:-1] < start_limits[rows])
    return (
        rows[runs],
        boundaries[runs],
        np.diff(boundaries)[runs],
        mix64(min_hashes[boundaries[runs]]),
    )


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one (anchor, label) pair for each anchor in a chunk to that anchor's bucket.

    If an anchor has multiple labels in the chunk, all its pairs also go to a bucket salted with the first label.
    """

    def extract_anchor_pairs(texts: TextBatch, batch: pa.RecordBatch) -> np.ndarray:
        rows, _, _, anchors = _find_anchor_runs(texts, min_bytes)
        return np.stack([anchors, batch["label"].to_numpy().view(np.uint64)[rows]])

    for chunk in group_by_size(
        (
            extract_anchor_pairs(*text_slice)
            for text_slice in iter_text_slices(batches, _SLICE_BYTES)
        ),
        _CHUNK_BYTES,
    ):
        pairs = np.hstack(chunk)
        pairs = pairs[:, np.argsort(pairs[0])]
        anchors, labels = pairs[:, run_start_mask(*pairs)]
        is_first = run_start_mask(anchors)
        yield pack_buckets(
            assign_buckets(anchors[is_first], buckets),
            anchors[is_first],
            labels[is_first],
        )
        shared_indices = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        salts = labels[is_first][np.cumsum(is_first)[shared_indices] - 1]
        salted_buckets = assign_buckets(mix64(anchors[shared_indices] + salts), buckets)
        order = np.argsort(salted_buckets, kind="stable")
        yield pack_buckets(
            salted_buckets[order],
            anchors[shared_indices[order]],
            labels[shared_indices[order]],
        )


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    pairs = unpack_buckets(bucket["packed"], 2).view(np.int64)
    pairs = pairs[:, np.argsort(pairs[0])]
    anchors, labels = pairs[:, run_start_mask(*pairs)]
    is_first = run_start_mask(anchors)
    is_shared = ~(is_first & np.roll(is_first, -1))
    return pa.table({"anchor": anchors[is_shared], "label": labels[is_shared]})


def _extract_segments(
    texts: TextBatch, batch: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    """Extract the runs with shared anchors from ``texts`` as segments of bounded length."""
    rows, starts, counts, anchors = _find_anchor_runs(texts, min_bytes)
    shared_runs = np.flatnonzero(
        pc.is_in(anchors.view(np.int64), batch["anchors"].flatten())
    )
    segments_per_run = -(-counts[shared_runs] // _SUFFIXES_PER_SEGMENT)
    runs = np.repeat(shared_runs, segments_per_run)
    offsets = concat_ranges(0, segments_per_run) * _SUFFIXES_PER_SEGMENT
    rows = rows[runs]
    starts = starts[runs] + offsets
    counts = np.minimum(counts[runs] - offsets, _SUFFIXES_PER_SEGMENT)
    return pa.record_batch(
        {
            "label": batch["label"].take(rows),
            "owner": batch["owner"].take(rows),
            "start": starts - texts.offsets[rows],
            "suffixes": counts,
            "segment": texts.pieces(starts, starts + counts + min_bytes - 1)
            .to_arrow()
            .cast(pa.binary()),
            "anchor": anchors[runs],
            "hot": pc.is_in(
                anchors[runs].view(np.int64), batch["hot_anchors"].flatten()
            ),
        }
    )


def _emit_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit segments to their buckets, omitting the bytes of any that duplicate an earlier document's in the chunk."""

    def with_bucket(
        rows: pa.RecordBatch, keys: np.ndarray, **overrides: object
    ) -> pa.RecordBatch:
        columns = {
            name: rows[name]
            for name in ("label", "owner", "start", "suffixes", "segment")
        }
        return pa.record_batch(
            {**columns, **overrides, "bucket": assign_buckets(keys, buckets)}
        )

    for chunk in group_by_size(
        (
            _extract_segments(*text_slice, min_bytes)
            for text_slice in iter_text_slices(batches, _SLICE_BYTES)
        ),
        _CHUNK_BYTES,
    ):
        rows = pa.concat_batches(chunk)
        segment_codes = rows["segment"].dictionary_encode().indices.to_numpy()
        doc_ids = rows["owner"].to_numpy()
        min_doc_ids = np.full(len(rows), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, segment_codes, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[segment_codes]
        is_hot = rows["hot"].to_numpy(zero_copy_only=False)

        duplicate_rows, regular_rows, hot_rows = map(
            rows.filter, (is_duplicate, ~is_duplicate & ~is_hot, ~is_duplicate & is_hot)
        )
        scatter_keys = mix64(
            (
                duplicate_rows["label"].to_numpy() + duplicate_rows["start"].to_numpy()
            ).view(np.uint64)
        )
        yield with_bucket(
            duplicate_rows,
            scatter_keys,
            segment=pa.nulls(len(duplicate_rows), pa.binary()),
        )
        yield with_bucket(regular_rows, regular_rows["anchor"].to_numpy())
        for texts, batch in iter_text_slices(
            [hot_rows.append_column("text", hot_rows["segment"])],
            _SLICE_BYTES // min_bytes * 4,
        ):
            counts = batch["suffixes"].to_numpy()
            starts = concat_ranges(texts.offsets[:-1], counts)
            yield with_bucket(
                batch.take(np.repeat(np.arange(len(batch)), counts)),
                _substring_hashes(texts.data, min_bytes)[starts],
                start=concat_ranges(batch["start"].to_numpy(), counts),
                suffixes=np.ones(len(starts), np.int64),
                segment=texts.pieces(starts, starts + min_bytes)
                .to_arrow()
                .cast(pa.binary()),
            )


def _find_bucket_spans(bucket: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of a bucket's suffixes whose longest previous factor is at least ``min_bytes``."""
    labels, doc_ids, starts, counts = (
        bucket[name].to_numpy() for name in ("label", "owner", "start", "suffixes")
    )
    segments = bucket["segment"].combine_chunks()
    duplicate_rows = np.flatnonzero(segments.is_null())
    candidate_rows = np.flatnonzero(segments.is_valid())
    rows = duplicate_rows
    run_starts = np.zeros_like(duplicate_rows)
    run_ends = counts[duplicate_rows]
    if len(candidate_rows):
        match_indices, *bounds = _find_repeated_suffixes(
            segments.drop_null(), doc_ids[candidate_rows], min_bytes
        )
        rows, run_starts, run_ends = np.hstack(
            [(rows, run_starts, run_ends), (candidate_rows[match_indices], *bounds)]
        )
    spans = (starts[rows] + run_starts) << 32 | (
        starts[rows] + run_ends + min_bytes - 1
    )
    return pa.table({"label": labels[rows], "owner": doc_ids[rows], "span": spans})


def _find_repeated_suffixes(
    segments: pa.Array, doc_ids: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and end of each run of suffixes whose prefix occurs in an earlier document.

    Identical segments from the same document are deduplicated before sorting.
    """
    segment_codes = segments.dictionary_encode().indices.to_numpy().astype(np.int64)
    group_ids = (
        segment_codes * len(doc_ids) + np.unique(doc_ids, return_inverse=True)[1]
    )
    _, unique_indices, group_ids = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    texts = TextBatch.of(segments.take(unique_indices))
    counts = np.diff(texts.offsets) - min_bytes + 1
    starts = concat_ranges(texts.offsets[:-1], counts)
    suffix_groups = np.repeat(np.arange(len(unique_indices)), counts)

    order, lcp = suffix_array(texts.data, starts, min_bytes)
    lpf = longest_previous_factors(
        lcp, doc_ids[unique_indices][suffix_groups[order]], min_bytes
    )
    repeated = np.sort(order[lpf >= min_bytes])

    is_run_start = run_start_mask(starts[repeated] - np.arange(len(repeated)))
    positions = starts - texts.offsets[suffix_groups]
    run_starts = positions[repeated[is_run_start]]
    run_ends = positions[repeated[np.roll(is_run_start, -1)]] + 1
    run_counts = np.bincount(
        suffix_groups[repeated[is_run_start]], minlength=len(unique_indices)
    )
    runs = concat_ranges(
        lengths_to_offsets(run_counts)[group_ids], run_counts[group_ids]
    )
    return (
        np.repeat(np.arange(len(group_ids)), run_counts[group_ids]),
        run_starts[runs],
        run_ends[runs],
    )


def _remove_spans(texts: TextBatch, spans: pa.Array) -> dict[str, object]:
    rows, starts, ends = merge_spans(spans, texts.offsets)
    return {
        "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        "spans": texts.span_lists(rows, starts, ends),
        "rest": texts.without(rows, starts, ends),
    }
