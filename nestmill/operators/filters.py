"""Match documents against a table of saved filters.

A filter is a row (filter_id, test_kind, operand) whose operand is JSON text:

- has_key: the document has the key named by the operand
- has_any, has_all: the document has any, or all, of the strings in the operand array
- contains: the document contains the operand
- contained_by: the operand contains the document

Documents and filters are equi-joined on a key or token that any match must share, so each document is
tested only against candidate filters. A filter table known to be small is broadcast, which avoids
shuffling the documents. A larger one is joined to the document ids first.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import is_array, get_string
from nestmill.functions.parsing import canonical, parse
from nestmill.functions.predicates import Pattern, top_level_keys
from nestmill.functions.recursive import contains_pairwise
from nestmill.functions.tokens import root_type_marker, extract_scalars
from nestmill.operators.staging import create_literal_df, with_computed

KEY_KINDS = ("has_key", "has_any", "has_all")
CONTAINMENT_KINDS = ("contains", "contained_by")

BROADCAST_BYTES = 64 << 20


def create_filter_table(
    spark: SparkSession, filter_specs: Mapping[int, tuple[str, Pattern]]
) -> DataFrame:
    """Create a filter table from {filter_id: (test_kind, operand as a Python value)}."""
    rows = (
        (filter_id, kind, json.dumps(operand))
        for filter_id, (kind, operand) in filter_specs.items()
    )
    return create_literal_df(
        spark, rows, "filter_id bigint, test_kind string, operand string"
    )


def validate_filters(filters: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each filter's validation error, or NULL if it is valid."""
    return _parse_and_validate(filters).drop("_operand")


def get_valid_filters(filters: DataFrame, *kinds: str) -> DataFrame:
    """Return the valid filters of the given kinds, with a canonical operand and its ``wanted_keys``."""
    valid_df = _parse_and_validate(
        filters.filter(F.col("test_kind").isin(*kinds))
    ).filter(F.isnull("problem"))
    value = F.col("_operand")
    canonical_df = with_computed(
        valid_df, operand=canonical(value), wanted_keys=top_level_keys(value)
    )
    return canonical_df.select("filter_id", "test_kind", "operand", "wanted_keys")


def passes_key_test(keys: Column) -> Column:
    """Check a document's top-level keys against the valid key filter in the same row."""
    has_any = F.arrays_overlap("wanted_keys", keys)
    return F.when(F.col("test_kind") == "has_any", has_any).otherwise(
        _is_subset("wanted_keys", keys)
    )


def can_broadcast(filters: DataFrame) -> bool:
    """Check that an upper bound on the filters' size, exploded to one row per token, fits the broadcast limit."""
    row_bytes = F.ifnull(F.octet_length("operand"), F.lit(0)).cast("double") + 16
    return (
        filters.agg(F.sum(4 * row_bytes * row_bytes)).first()[0] or 0
    ) <= BROADCAST_BYTES


def match_key_filters(
    documents: DataFrame, id_col: str, value: Column, filters: DataFrame
) -> DataFrame:
    """Return each document row once per matching key filter, with ``filter_id``.

    ``id_col`` is the column that identifies a document, and ``value`` is its parsed JSON.
    """
    is_any = F.col("test_kind") == "has_any"
    # Every document also emits a NULL join key, so a has_all filter with no keys matches all documents.
    filter_join_keys = F.when(is_any, F.col("wanted_keys")).otherwise(
        F.array(F.get("wanted_keys", 0))
    )
    doc_join_keys = F.array_append("_keys", F.lit(None).cast("string"))
    keyed_df = with_computed(documents, _keys=top_level_keys(value))
    pairs_df = _join_candidate_filters(
        keyed_df,
        id_col,
        doc_join_keys,
        get_valid_filters(filters, *KEY_KINDS),
        filter_join_keys,
        can_broadcast(filters),
    )

    # A has_any filter can join to a document on several keys; deduplicate by keeping only the first.
    is_first_match = ~is_any | (
        F.get(F.array_intersect("wanted_keys", "_keys"), 0) == F.col("_offer")
    )
    return pairs_df.filter(is_first_match & passes_key_test(F.col("_keys"))).select(
        "filter_id", *documents.columns
    )


def match_containment(
    documents: DataFrame, id_col: str, value: Column, filters: DataFrame
) -> DataFrame:
    """Like ``match_key_filters``, but for filters that test containment in either direction.

    One token of the contained side is joined against all tokens of the containing side. The exact check
    runs only on pairs where the contained side's tokens are a subset of the containing side's.
    """
    is_contains = F.col("test_kind") == "contains"
    operands_df = with_computed(
        get_valid_filters(filters, *CONTAINMENT_KINDS), _wanted=_tokens("operand")
    )
    filter_join_keys = F.when(
        is_contains, F.array(_lead("_wanted", "operand"))
    ).otherwise(_probe_tokens("_wanted", "operand"))
    serialized_df = with_computed(
        documents.filter(F.isnotnull(value)), _json=canonical(value)
    )
    tokenized_df = with_computed(serialized_df, _held=_tokens("_json"))
    pairs_df = _join_candidate_filters(
        tokenized_df,
        id_col,
        _probe_tokens("_held", "_json"),
        operands_df,
        filter_join_keys,
        can_broadcast(filters),
    )

    may_contain = _is_subset("_wanted", "_held")
    may_be_contained = (F.col("_offer") == _lead("_held", "_json")) & _is_subset(
        "_held", "_wanted"
    )
    candidates_df = pairs_df.filter(
        F.when(is_contains, may_contain).otherwise(may_be_contained)
    )
    outer = F.when(is_contains, F.col("_json")).otherwise(F.col("operand"))
    inner = F.when(is_contains, F.col("operand")).otherwise(F.col("_json"))
    return candidates_df.filter(contains_pairwise(outer, inner)).select(
        "filter_id", *documents.columns
    )


def _join_candidate_filters(
    documents: DataFrame,
    id_col: str,
    doc_join_keys: Column,
    filters: DataFrame,
    filter_join_keys: Column,
    use_broadcast: bool,
) -> DataFrame:
    """Join documents to filters on their exploded join keys, keeping the matched key as ``_offer``."""
    doc_key = F.explode(doc_join_keys).alias("_offer")
    filter_key = F.explode(filter_join_keys).alias("_lead")
    join_condition = F.col("_offer").eqNullSafe(F.col("_lead"))
    if use_broadcast:
        return documents.select("*", doc_key).join(
            F.broadcast(filters.select("*", filter_key)), join_condition
        )
    id_pairs_df = documents.select(id_col, doc_key).join(
        filters.select("filter_id", filter_key), join_condition
    )
    return id_pairs_df.join(filters, "filter_id").join(documents, id_col)


def _is_subset(subset: str, superset: Column | str) -> Column:
    return F.array_size(F.array_except(subset, superset)) == 0


def _parse_and_validate(filters: DataFrame) -> DataFrame:
    kind = F.col("test_kind")
    value = F.col("_operand")
    problem = (
        F.when(
            F.isnull(kind) | ~kind.isin(*KEY_KINDS, *CONTAINMENT_KINDS), "unknown_kind"
        )
        .when(F.isnull("operand"), "missing_operand")
        .when(F.isnull(value), "invalid_operand")
        .when((kind == "has_key") & F.isnull(get_string(value)), "needs_string")
        .when(kind.isin("has_any", "has_all") & ~is_array(value), "needs_array")
    )
    return with_computed(filters, _operand=parse(F.col("operand"))).withColumn(
        "problem", problem
    )


def _tokens(json_col: str) -> Column:
    return F.transform(
        extract_scalars(F.col(json_col)), lambda scalar: F.xxhash64(scalar)
    )


def _root_type_token(json_col: str) -> Column:
    return F.xxhash64(root_type_marker(F.col(json_col)))


def _lead(tokens_col: str, json_col: str) -> Column:
    """Return a value's join key: its last token, which is rarely a common key, or its root type if it has none."""
    return F.coalesce(
        F.try_element_at(tokens_col, F.lit(-1)), _root_type_token(json_col)
    )


def _probe_tokens(tokens_col: str, json_col: str) -> Column:
    return F.array_union(tokens_col, F.array(_root_type_token(json_col)))
