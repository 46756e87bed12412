"""Persistent inverted indexes that evaluate key and containment filters without a full document scan."""

from __future__ import annotations

import functools
import math
import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.functions.predicates import Pattern, contains, top_level_keys
from nestmill.functions.recursive import contains_pairwise
from nestmill.functions.tokens import (
    ROOT_TYPE_MARKERS,
    key_value_token,
    root_type_marker,
    path_hashes,
    extract_scalars,
)
from nestmill.operators.filters import (
    KEY_KINDS,
    can_broadcast,
    create_filter_table,
    passes_key_test,
    get_valid_filters,
)
from nestmill.operators.staging import materialize, with_computed
from nestmill.sources.warehouse import Batch, Table

_PUSHED_TOKENS = 1000
_MAX_PUSHDOWN_RANGES = 64
_SMALL_FILTER_COUNT = 8

# During the sort, index entries take about ten times the space of their source JSON.
_JSON_BYTES_PER_SORT_TASK = 8 << 20


class SearchIndex(ABC):
    """An inverted index from tokens to the documents that contain them.

    Documents are rows identified by ``keys``, the first of which must be numeric, with canonical JSON in
    the ``doc_json`` column. Entries are range-partitioned by token and key, so a search reads only the
    files containing its tokens, and a frequent token is spread over several tasks. Documents should be
    stored sorted by their first key, so that the scan can also skip those between the candidates.
    """

    kinds: tuple[str, ...]
    token_columns: tuple[str, ...]

    def __init__(self, table: Table, keys: Sequence[str]):
        self.table, self.keys = table, list(keys)
        table.sort_by = ["token", self.keys[0]]

    @abstractmethod
    def parts_of(self, json: Column) -> Column:
        """Return an array of the distinct parts of canonical JSON, each of which maps to one token."""

    @abstractmethod
    def token_of(self, part: Column) -> dict[str, Column]:
        """Return the ``token_columns`` expressions for one part."""

    def rebuild(self, documents: DataFrame) -> None:
        """Drop the index if it exists and index all documents."""
        self.table.drop()
        self.table.replace(self._entries(documents), ranges=_num_sort_tasks(documents))

    def add(
        self, documents: DataFrame, batch: Batch, json_bytes: int | None = None
    ) -> None:
        """Append index entries for new documents, leaving existing entries unchanged.

        The documents are shuffled instead of their far more numerous entries. Each new file is sorted by
        token, so a search can skip pages within it; compaction restores range partitioning across files.
        ``json_bytes`` is an upper bound on the total JSON size. Passing it avoids an extra scan.
        """
        range_cols = [*filter(None, [self.table.partition_by]), self.keys[0]]
        json_docs = documents.select(*self.keys, "doc_json")
        repartitioned = json_docs.repartitionByRange(
            *filter(None, [_num_sort_tasks(json_docs, json_bytes)]), *range_cols
        )
        self.table.append(self._entries(repartitioned), batch, shuffle=False)

    def remove(self, condition: Column) -> None:
        """Delete the entries of the documents whose key columns match the condition."""
        self.table.delete(condition)

    def search(self, documents: DataFrame, filters: DataFrame) -> DataFrame:
        """Return one row per document and matching filter in ``filters``, with its ``filter_id``.

        Invalid filters and filter kinds that this index does not support produce no rows.
        """
        containment_args = (
            F.when(_is_containment_filter(), F.col(name))
            for name in ("doc_json", "operand")
        )
        return self._search(documents, filters, contains_pairwise(*containment_args))

    def search_for(
        self, documents: DataFrame, filter_specs: Mapping[int, tuple[str, Pattern]]
    ) -> DataFrame:
        """Like ``search``, but takes {filter_id: (test_kind, operand)} and matches patterns without a Python UDF."""
        patterns = {
            filter_id: operand
            for filter_id, (kind, operand) in filter_specs.items()
            if kind == "contains"
        }
        checks = (
            F.when(F.col("filter_id") == filter_id, contains(F.col("_doc"), pattern))
            for filter_id, pattern in patterns.items()
        )
        return self._search(
            documents,
            create_filter_table(documents.sparkSession, filter_specs),
            F.coalesce(*checks, F.lit(False)),
        )

    def _search(
        self, documents: DataFrame, filters: DataFrame, contains_pattern: Column
    ) -> DataFrame:
        query_json = F.when(_is_containment_filter(), F.col("operand")).otherwise(
            F.to_json("wanted_keys")
        )
        valid_filters = materialize(
            get_valid_filters(filters, *self.kinds).withColumn(
                "_parts", self.parts_of(query_json)
            )
        )
        join_hint = "broadcast" if can_broadcast(filters) else "merge"
        candidates = materialize(self._candidates(valid_filters, join_hint))
        candidate_docs = _with_parsed_doc(
            documents.filter(self._ranges_around(candidates)).join(
                candidates, self.keys
            )
        )
        pairs = candidate_docs.withColumn("filter_id", F.explode("_filter_ids")).join(
            valid_filters.hint(join_hint), "filter_id"
        )

        # An operand with no tokens, such as {}, falls back to scanning all documents with a compatible root type.
        tokenless_filters = valid_filters.filter(
            (F.col("test_kind") != "has_any") & (F.array_size("_parts") == 0)
        )
        if not tokenless_filters.isEmpty():
            root_types = F.when(
                _is_containment_filter(), F.array(root_type_marker(F.col("operand")))
            ).otherwise(F.lit(ROOT_TYPE_MARKERS))
            scan_filters = tokenless_filters.withColumn(
                "_form", F.explode(root_types)
            ).hint(join_hint)
            scan_pairs = _with_parsed_doc(documents).join(
                scan_filters, root_type_marker(F.col("doc_json")) == F.col("_form")
            )
            pairs = pairs.unionByName(scan_pairs, allowMissingColumns=True)

        is_match = F.when(_is_containment_filter(), contains_pattern).otherwise(
            passes_key_test(F.col("_keys"))
        )
        return (
            with_computed(pairs, _passes=is_match)
            .filter("_passes")
            .select("filter_id", *documents.columns)
        )

    def _with_tokens(self, df: DataFrame, parts: Column) -> DataFrame:
        return df.withColumn("_part", F.explode(parts)).withColumns(
            self.token_of(F.col("_part"))
        )

    def _entries(self, documents: DataFrame) -> DataFrame:
        return self._with_tokens(documents, self.parts_of(F.col("doc_json"))).select(
            *self.token_columns, *self.keys
        )

    def _candidates(self, filters: DataFrame, join_hint: str) -> DataFrame:
        """Return, per document, the IDs of the filters whose tokens it all contains (any token for has_any).

        A filter that requires all of its tokens is joined only on its rarest token, so a key shared by
        most documents and filters does not cause a join explosion. Finding the rarest token takes a
        second pass over the entries, which is skipped when no token is shared by more than a few filters.
        """
        token_hash = F.xxhash64(*self.token_columns).alias("_token")
        is_has_any = F.col("test_kind") == "has_any"
        filter_tokens = self._with_tokens(filters, F.col("_parts")).select(
            "filter_id", "test_kind", "token", token_hash
        )
        entries = self.table.read()
        # Push a short token list down to the Parquet scan. A long list is matched by the join alone.
        filter_counts = dict(
            filter_tokens.groupBy("token").count().take(_PUSHED_TOKENS + 1)
        )
        can_push_down = len(filter_counts) <= _PUSHED_TOKENS
        if can_push_down:
            entries = entries.filter(F.col("token").isin(list(filter_counts)))
        entries = entries.select(*self.keys, token_hash).join(
            filter_tokens.select("_token").hint(join_hint), "_token", "semi"
        )

        if (
            can_push_down
            and max(filter_counts.values(), default=0) <= _SMALL_FILTER_COUNT
        ):
            token_frequencies = filter_tokens.withColumn("count", F.lit(0))
        else:
            token_frequencies = filter_tokens.join(
                entries.groupBy("_token").count(), "_token", "left"
            ).fillna(0, "count")
        # Any single token satisfies a has_any filter, so each gets its own group.
        rarest_tokens = token_frequencies.groupBy(
            "filter_id", F.when(is_has_any, F.col("_token")).alias("_choice")
        ).agg(
            F.min_by("_token", F.struct("count", "_token")).alias("_lead"),
            F.collect_set("_token").alias("_needed"),
        )
        doc_tokens = (
            entries.repartition(*self.keys)
            .groupBy(*self.keys)
            .agg(F.collect_list("_token").alias("_held"))
        )
        partial_matches = doc_tokens.withColumn("_lead", F.explode("_held")).join(
            rarest_tokens.hint(join_hint), "_lead"
        )
        full_matches = partial_matches.filter(
            F.array_size(F.array_except("_needed", "_held")) == 0
        )
        return full_matches.groupBy(*self.keys).agg(
            F.collect_set("filter_id").alias("_filter_ids")
        )

    def _ranges_around(self, candidates: DataFrame) -> Column:
        """Build a predicate covering the candidates' first keys with a few tight ranges, for Parquet data skipping."""
        key = F.col(self.keys[0])
        min_key, max_key = candidates.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return F.lit(False)
        bucket = F.floor(
            (key.cast("double") - min_key)
            / float(max_key - min_key + 1)
            * _MAX_PUSHDOWN_RANGES
        )
        ranges = candidates.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        return functools.reduce(
            operator.or_, (key.between(lower, upper) for _, lower, upper in ranges)
        )


class KeyValueIndex(SearchIndex):
    """Indexes every key and scalar at any depth. Supports key and containment filters."""

    kinds = (*KEY_KINDS, "contains")
    token_columns = ("token_kind", "token")

    def parts_of(self, json: Column) -> Column:
        return extract_scalars(json)

    def token_of(self, part: Column) -> dict[str, Column]:
        return key_value_token(part)


class PathIndex(SearchIndex):
    """Indexes one hash per scalar and its key path. Smaller and more selective, but supports only containment."""

    kinds = ("contains",)
    token_columns = ("token",)

    def parts_of(self, json: Column) -> Column:
        return path_hashes(json)

    def token_of(self, part: Column) -> dict[str, Column]:
        return {"token": part}


def total_json_bytes() -> Column:
    """Return an aggregate of the documents' total JSON size, aliased as ``json_bytes``."""
    return F.coalesce(F.sum(F.octet_length("doc_json")), F.lit(0)).alias("json_bytes")


def _num_sort_tasks(documents: DataFrame, json_bytes: int | None = None) -> int | None:
    """Return the number of tasks for sorting the documents' index entries, or None if one task is enough."""
    if json_bytes is None:
        json_bytes = documents.agg(total_json_bytes()).first()[0]
    if json_bytes <= _JSON_BYTES_PER_SORT_TASK:
        return None
    return max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(json_bytes / _JSON_BYTES_PER_SORT_TASK),
    )


def _is_containment_filter() -> Column:
    return F.col("test_kind") == "contains"


def _with_parsed_doc(documents: DataFrame) -> DataFrame:
    parsed = documents.withColumn("_doc", F.parse_json("doc_json"))
    return with_computed(
        parsed, _doc=F.col("_doc"), _keys=top_level_keys(F.col("_doc"))
    )
