"""Group near-duplicate documents using MinHash LSH, odd sketches and exact verification on shingle sets.

Identical texts map to one node. Nodes that agree on a band share a bucket, whose pairs are never enumerated:

1. Each member is compared only with its bucket's pivot, the lowest node. This resolves groups of
   near-identical texts of any size.
2. A bucket that still spans several components is unresolved. Its outsiders, the members outside its
   largest component, are compared with all members in tiles of bounded size.
3. A bucket with many outsiders is caused by a passage shared by dissimilar texts. Its members are
   re-bucketed by their rarest shingles, such that every similar pair shares at least one bucket (prefix
   filtering, Bayardo et al., 2007), and the first two steps are repeated.

Texts are first compared by their odd sketches. Only those with a high enough estimated similarity are fetched,
in small groups, and verified on their full shingle sets. A group emits at most one link per member.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.llm import sketches
from nestmill.llm.arrays import TextBatch, lists
from nestmill.llm.frames import (
    apply_session_settings,
    fingerprint,
    hint_large_table,
    apply_text_kernel,
    text_or_empty,
    with_struct_fields,
    join_lookup,
)
from nestmill.operators.components import connected_components
from nestmill.operators.joins import lookup_join
from nestmill.operators.staging import materialize, materialize_result

# Fixed weight added to each member's shingle count, which bounds the number of short texts per block.
_MEMBER_WEIGHT = 256
_LARGE_BUCKET_BLOCKS = 2
_SCREEN_BATCH_ROWS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the Jaccard similarity of their word shingle sets is at least ``percent`` percent.

    ``block_weight`` is the approximate number of shingles on one side of a tile. It does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    block_weight: int = 1 << 19


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document (doc_id, text).

    ``component_id`` is the lowest doc_id in the document's connected component, and ``kept`` is true if it
    equals the row's own id. Words are split on ASCII whitespace, with A-Z lower-cased, and texts are never
    truncated. A pair exactly at the threshold is missed with a probability of about one in a million.

    NULL texts and texts without words are never linked. Every row is treated as a document, so duplicate
    rows and rows that share an id each produce an output row. A NULL id sorts last and is kept only if its
    component has no other id. Empty input gives empty output, and columns with conflicting names are replaced.
    """

    def build_result(match: Column) -> Column:
        component_id = F.when(match["n_shingles"] > 0, match["component_id"]).otherwise(
            F.col("doc_id")
        )
        is_kept = component_id.eqNullSafe(F.col("doc_id"))
        return F.struct(
            match["n_shingles"].alias("n_shingles"),
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )

    return join_lookup(
        docs,
        fingerprint(text_or_empty()),
        _materialize_components(docs, similarity),
        build_result,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component of ``group_near_duplicates``, preserving the input columns.

    The row with the lowest id is kept. Ties are broken by the hash of the text, then by the hash of all columns.
    """

    def flag_representatives(match: Column) -> Column:
        has_shingles = match["n_shingles"] > 0
        is_representative = match["leads"] & match["component_id"].eqNullSafe(
            F.col("doc_id")
        )
        return F.struct(
            (is_representative | ~has_shingles).alias("chosen"),
            (has_shingles & (match["ties"] > 1)).alias("tied"),
        )

    components = _materialize_components(docs, similarity)
    key = fingerprint(text_or_empty())
    selected = join_lookup(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"),
        key,
        components,
        flag_representatives,
    ).filter("chosen")
    deduplicated = selected.filter(~F.col("tied")).select("row")
    if not components.filter("leads AND ties > 1 AND n_shingles > 0").isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated = deduplicated.union(
            selected.filter("tied").groupBy(key).agg(min_hash_row).select("row")
        )
    return deduplicated.select("row.*")


def _materialize_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return hint_large_table(
        materialize_result(
            docs.sparkSession,
            lambda: _assign_components(apply_session_settings(docs), similarity),
        )
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's shingle count, its component, and whether it has the component's lowest id.

    ``ties`` counts the rows that have both the text and the text's lowest id.
    """
    texts = docs.select(
        fingerprint(text_or_empty()).alias("key"),
        "doc_id",
        text_or_empty().alias("text"),
    )
    nodes = materialize(_sketch_distinct_texts(texts, similarity))
    roots = _find_component_roots(texts, nodes, similarity)
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    with_representatives = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min(sort_key).alias("leader")),
        ["root"],
    )
    is_representative = F.col("key") == F.col("leader.key")
    component_id = F.col("leader.doc_id").alias("component_id")
    return with_representatives.select(
        "key", "n_shingles", "ties", component_id, is_representative.alias("leads")
    )


def _sketch_distinct_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketches(batch: TextBatch) -> dict[str, object]:
        return sketches.sketch_texts(
            batch, similarity.shingle_words, similarity.percent
        )

    sketched = texts.select(
        "key",
        "doc_id",
        apply_text_kernel(
            compute_sketches, sketches.SKETCH_SCHEMA, F.col("text")
        ).alias("sketched"),
    )
    with_ties = sketched.groupBy("key", "doc_id").agg(
        F.count("*").alias("ties"), F.first("sketched").alias("sketched")
    )
    min_id_row = F.min_by(
        F.struct("doc_id", "ties", "sketched.*"), F.struct(F.isnull("doc_id"), "doc_id")
    )
    distinct_texts = with_ties.groupBy("key").agg(min_id_row.alias("first"))
    return distinct_texts.select(
        F.monotonically_increasing_id().alias("node"), "key", "first.*"
    )


def _find_component_roots(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, root) for every node that is directly or transitively linked to a lower node."""
    members = materialize(
        _filter_shared_buckets(nodes.select("node", F.explode("bands").alias("bucket")))
    )
    candidate_nodes = hint_large_table(
        nodes.join(members.select("node").distinct(), "node", "semi")
    )
    join_key = F.struct("key", "doc_id").alias("row")
    candidates = texts.select(join_key, "text").join(
        candidate_nodes.select(join_key, "node", "n_shingles", "sketch"), "row"
    )
    candidates = materialize(candidates.drop("row").dropDuplicates(["node"]))

    def update_roots(roots: DataFrame | None, tiles: DataFrame) -> DataFrame:
        links = _verify_candidates(tiles, candidates, similarity)
        return connected_components(
            links if roots is None else links.union(roots), "node", "root"
        )

    roots = update_roots(None, _build_pivot_tiles(members, candidates, similarity))
    unresolved = materialize(
        _filter_unresolved_buckets(members, roots, candidates, similarity)
    )
    is_large_bucket = F.col("outsider_blocks") > _LARGE_BUCKET_BLOCKS
    if not unresolved.filter(is_large_bucket).isEmpty():
        large_bucket_nodes = candidates.join(
            unresolved.filter(is_large_bucket).select("node").distinct(), "node", "semi"
        )
        rebucketed = materialize(
            _filter_shared_buckets(
                _rare_shingle_buckets(large_bucket_nodes, similarity)
            )
        )
        roots = update_roots(
            roots, _build_pivot_tiles(rebucketed, candidates, similarity)
        )
        members = (
            unresolved.filter(~is_large_bucket)
            .select(*rebucketed.columns)
            .union(rebucketed)
        )
        unresolved = materialize(
            _filter_unresolved_buckets(members, roots, candidates, similarity)
        )
    return (
        roots
        if unresolved.isEmpty()
        else update_roots(roots, _build_unresolved_tiles(unresolved, candidates))
    )


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep the (bucket, node) rows of buckets with multiple members, and add the lowest node as ``pivot``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return lookup_join(
        members, bucket_stats.filter("size > 1").drop("size"), ["bucket"], "inner"
    )


def _block_count(weight: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(weight / similarity.block_weight)


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _MEMBER_WEIGHT)


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _group_into_tiles(
    assignments: DataFrame, candidates: DataFrame, *tile_keys: str
) -> DataFrame:
    """Join (node, root, asks, answers) rows to their sketches and group them by tile.

    ``asks`` marks the query side of a tile's comparisons, and ``answers`` marks the target side.
    """
    member = F.struct("node", "root", "asks", "answers", "n_shingles", "sketch")
    with_sketches = assignments.join(
        candidates.select("node", "n_shingles", "sketch"), "node"
    )
    return (
        with_sketches.groupBy(*tile_keys)
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )


def _build_pivot_tiles(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that compare each pivot with the members of all its buckets, one block per tile."""
    pairs = members.filter("node != pivot").select("pivot", "node").distinct()
    by_pivot = pairs.join(candidates.select("node", "n_shingles"), "node").groupBy(
        "pivot"
    )
    pivots = by_pivot.agg(_block_count(_total_weight(), similarity).alias("blocks"))
    targets = lookup_join(pairs, pivots, ["pivot"]).select(
        "pivot", _block_id("blocks").alias("block"), "node"
    )
    queries = pivots.select(
        "pivot", F.explode(_all_block_ids("blocks")), F.col("pivot").alias("node")
    )
    is_pivot = F.col("node") == F.col("pivot")
    assignments = targets.union(queries).withColumns(
        {"root": F.col("node"), "asks": is_pivot, "answers": ~is_pivot}
    )
    return _group_into_tiles(assignments, candidates, "pivot", "block")


def _filter_unresolved_buckets(
    members: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Keep the members of buckets that span multiple components.

    Pivots are excluded because they have already been compared with every member.
    """
    node_sizes = candidates.select("node", "n_shingles").join(roots, "node", "left")
    with_roots = (
        members.filter("node != pivot")
        .join(node_sizes, "node")
        .withColumn("root", F.coalesce("root", "node"))
    )
    component_weights = with_roots.groupBy("bucket", "root").agg(
        _total_weight().alias("weight")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        _block_count(F.sum("weight") - F.max("weight"), similarity).alias(
            "outsider_blocks"
        ),
        _block_count(F.sum("weight"), similarity).alias("member_blocks"),
    )
    return lookup_join(
        with_roots, bucket_stats.filter("outsider_blocks > 0"), ["bucket"], "inner"
    ).drop("n_shingles")


def _build_unresolved_tiles(unresolved: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build tiles that compare each block of a bucket's outsiders with each block of its members."""
    is_outsider = F.col("root") != F.col("largest")
    row_block = _block_id("outsider_blocks")
    column_block = _block_id("member_blocks")
    row_tiles = F.transform(
        _all_block_ids("member_blocks"),
        lambda block: F.shiftleft(row_block, 32) + block,
    )
    column_tiles = F.transform(
        _all_block_ids("outsider_blocks"),
        lambda block: F.shiftleft(block, 32) + column_block,
    )
    assignments = unresolved.withColumn(
        "tile",
        F.explode(
            F.when(is_outsider, F.array_union(row_tiles, column_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    side_flags = {
        "asks": is_outsider & (F.shiftright("tile", 32) == row_block),
        "answers": F.col("tile") % (1 << 32) == column_block,
    }
    return _group_into_tiles(
        assignments.withColumns(side_flags), candidates, "bucket", "tile"
    )


def _rare_shingle_buckets(crowd: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each text to one bucket for each of its rarest shingles (prefix filtering).

    With shingles ordered rarest first, the first shingle that two similar texts share precedes all
    their other shared shingles in both texts. Enough shingles must therefore remain from that position
    to reach the threshold, and the bound is stricter for the smaller text.
    """

    def extract_shingles(texts: TextBatch) -> dict[str, pa.Array]:
        hashes, sizes = sketches.compute_shingle_sets(texts, similarity.shingle_words)
        return {"shingles": lists(hashes.view(np.int64), sizes)}

    with_shingles = with_struct_fields(
        crowd,
        apply_text_kernel(extract_shingles, "shingles array<bigint>", F.col("text")),
    )
    postings = materialize(
        with_shingles.select(
            "node", "n_shingles", F.explode("shingles").alias("bucket")
        )
    )
    shared_postings = lookup_join(
        postings,
        postings.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
        "inner",
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "bucket")), asc=False
    )["bucket"]
    ranked = shared_postings.groupBy("node", "n_shingles").agg(
        by_frequency_desc.alias("buckets")
    )
    ranked = ranked.select(
        "node", "n_shingles", F.posexplode("buckets").alias("later", "bucket")
    )
    remaining = F.col("later") + 1
    scaled_min_overlap = similarity.percent * F.col("n_shingles")
    short_prefix_buckets = (
        ranked.filter((100 + similarity.percent) * remaining >= 2 * scaled_min_overlap)
        .select("bucket")
        .distinct()
    )
    return lookup_join(
        ranked.filter(100 * remaining >= scaled_min_overlap),
        short_prefix_buckets,
        ["bucket"],
        "semi",
    ).select("node", "bucket")


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter tile members by sketch distance, then link the remaining candidates by exact Jaccard similarity."""
    groups = tiles.mapInArrow(
        functools.partial(_screen_tiles, percent=similarity.percent),
        "nodes array<bigint>",
    ).distinct()
    keyed_groups = groups.select(
        fingerprint(F.col("nodes").cast("string")).alias("group"), "nodes"
    )
    with_texts = keyed_groups.select("group", F.explode("nodes").alias("node")).join(
        candidates.select("node", "text"), "node"
    )
    grouped_texts = (
        with_texts.groupBy("group")
        .agg(F.collect_list(F.struct("node", "text")).alias("members"))
        .drop("group")
    )
    return grouped_texts.mapInArrow(
        functools.partial(_compute_exact_links, similarity=similarity),
        "node bigint, root bigint",
    )


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield, for each tile, the nodes that may be similar to a member of another component."""
    distance_mask = sketches.candidate_distance_mask(percent)
    for batch in batches:
        *columns, packed_sketches = batch["members"].flatten().flatten()
        nodes, roots, is_query, is_target, sizes = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        sketch_matrix = sketches.sketches_to_matrix(TextBatch.of(packed_sketches))
        offsets = batch["members"].offsets.to_numpy()
        is_candidate = np.zeros(len(nodes), bool)
        groups = []
        for tile in np.split(np.arange(len(nodes)), offsets[1:-1] - offsets[0]):
            queries = tile[is_query[tile]]
            targets = tile[is_target[tile]]
            for start in range(0, len(queries), _SCREEN_BATCH_ROWS):
                query_batch = queries[start : start + _SCREEN_BATCH_ROWS]
                pair_mask = distance_mask[
                    sketches.hamming_distances(
                        sketch_matrix[query_batch], sketch_matrix[targets]
                    )
                ]
                pair_mask &= roots[query_batch, None] != roots[targets]
                pair_mask &= 100 * sizes[query_batch, None] >= percent * sizes[targets]
                pair_mask &= percent * sizes[query_batch, None] <= 100 * sizes[targets]
                is_candidate[query_batch] |= pair_mask.any(axis=1)
                is_candidate[targets] |= pair_mask.any(axis=0)
            if is_candidate[tile].any():
                groups.append(np.sort(nodes[tile[is_candidate[tile]]]))
        yield pa.record_batch({"nodes": pa.array(groups, pa.list_(pa.int64()))})


def _compute_exact_links(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for group in batch["members"]:
            nodes = group.values.field("node").to_numpy()
            texts = TextBatch.of(group.values.field("text"))
            roots = nodes[
                sketches.find_exact_roots(
                    texts, similarity.shingle_words, similarity.percent
                )
            ]
            links.append(np.stack([nodes, roots])[:, nodes != roots])
        yield pa.record_batch(list(np.hstack(links).copy()), names=["node", "root"])
