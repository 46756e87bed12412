"""Search documents by key and by containment, with and without a persisted index."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.parsing import canonical
from nestmill.functions.predicates import Pattern
from nestmill.operators.filters import (
    match_containment,
    match_key_filters,
    get_valid_filters,
    validate_filters,
)
from nestmill.operators.joins import union_with_label
from nestmill.operators.records import flatten
from nestmill.operators.search import (
    KeyValueIndex,
    PathIndex,
    SearchIndex,
    total_json_bytes,
)
from nestmill.operators.staging import (
    cached,
    materialize,
    scratch_scope,
    run_concurrently,
)
from nestmill.operators.unnest import parse_documents
from nestmill.plans.people import MAPPING_AND_WELDING_PATTERN, QUILLMERE_WOMEN_PATTERN
from nestmill.sources.formats import (
    LANDING_ORDER,
    OBSERVATION_FORMAT,
    PERSON_FORMAT,
    feed_documents,
    read_feed_responses,
    people_lines,
    weather_responses,
)
from nestmill.sources.inputs import read_table
from nestmill.sources.loads import split_into_id_batches, filter_unprocessed
from nestmill.sources.warehouse import Batch, Table, Warehouse

PERSON_PATTERNS = {
    1: QUILLMERE_WOMEN_PATTERN,
    2: MAPPING_AND_WELDING_PATTERN,
    3: {"position": {"bonus": None}},
    4: {"position": {"skills": []}},
    5: {"position": {"title": "Harbor Clerk"}},
    6: {"title": "Harbor Clerk"},
}

OBSERVATION_FILTERS = {
    1: ("contains", {"name": "Varnholt"}),
    2: ("contains", {"weather": [{"main": "Rain"}, {"icon": "25n"}]}),
    3: ("contains", {"weather": [{"main": "Rain", "icon": "25n"}]}),
    4: ("contains", {"main": {"humidity": 100}}),
    5: ("has_key", "rain"),
}


def unusable_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved filters that fail validation, with the reason for each."""
    return validate_filters(_read_saved_filters(spark, folder)).filter(
        F.isnotnull("problem")
    )


def document_key_filters(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join each saved key filter to its matching documents, and write the ``unusable_filters`` table."""
    _write_unusable_filters(spark, folder, warehouse)
    matches = match_key_filters(
        feed_documents(spark, folder),
        "doc_id",
        F.col("doc"),
        _read_saved_filters(spark, folder),
    )
    return matches.select("filter_id", "doc_id")


def document_containment_join(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join each saved pattern to the documents that contain it, and write the ``unusable_filters`` table."""
    _write_unusable_filters(spark, folder, warehouse)
    patterns = _read_saved_filters(spark, folder).filter(
        F.col("test_kind") == "contains"
    )
    matches = match_containment(
        feed_documents(spark, folder), "doc_id", F.col("doc"), patterns
    )
    return matches.select("filter_id", "doc_id")


def document_contained_by(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that are contained in the value of each saved ``contained_by`` filter."""
    filters = _read_saved_filters(spark, folder).filter(
        F.col("test_kind") == "contained_by"
    )
    matches = match_containment(
        feed_documents(spark, folder), "doc_id", F.col("doc"), filters
    )
    return matches.select(
        "filter_id", "doc_id", canonical(F.col("doc")).alias("doc_json")
    )


def key_value_index_build(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild ``document_index``, an inverted index from keys and values to documents."""
    index = _document_index(warehouse or Warehouse.scratch(spark, "search"))
    with cached(_read_canonical_documents(spark, folder)) as documents:
        index.rebuild(documents)
    return index.table.read()


def key_value_index_search(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Index the documents and use the index to count the matches for each saved filter."""
    warehouse = warehouse or Warehouse.scratch(spark, "search")
    documents = warehouse.table("indexed_documents", sort_by=["doc_id"])
    index = _document_index(warehouse)
    _replace_with_index(_read_canonical_documents(spark, folder), documents, index)

    filters = _read_saved_filters(spark, folder)
    counts = (
        index.search(documents.read(), filters)
        .groupBy("filter_id")
        .agg(
            F.count("*").alias("matches"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    valid_filter_ids = get_valid_filters(filters, *index.kinds).select("filter_id")
    return valid_filter_ids.join(counts, "filter_id", "left").fillna(0, "matches")


def path_index_search(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    patterns: Mapping[int, Pattern] = PERSON_PATTERNS,
) -> DataFrame:
    """Index person records by path-value hash and return the records that contain each pattern."""
    warehouse = warehouse or Warehouse.scratch(spark, "search")
    persons = warehouse.table("indexed_persons", sort_by=["line_id", "pos"])
    index = PathIndex(warehouse.table("person_index"), ["line_id", "pos"])
    person = F.col("record")
    columns = (
        *index.keys,
        *flatten(person, PERSON_FORMAT.pick("id")),
        canonical(person).alias("doc_json"),
    )
    _replace_with_index(
        PERSON_FORMAT.records(people_lines(spark, folder)).select(*columns),
        persons,
        index,
    )
    matches = index.search_for(
        persons.read(),
        {filter_id: ("contains", pattern) for filter_id, pattern in patterns.items()},
    )
    return matches.select(
        F.col("filter_id").cast("int").alias("pattern_no"), *index.keys, "id"
    )


def search_index_comparison(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the key-value and path indexes over the documents and compare their size and selectivity."""
    warehouse = warehouse or Warehouse.scratch(spark, "search")
    path_index = PathIndex(warehouse.table("document_path_index"), ["doc_id"])

    def rebuild_and_profile(index: SearchIndex, documents: DataFrame) -> DataFrame:
        index.rebuild(documents)
        return (
            index.table.read()
            .groupBy(*index.token_columns)
            .count()
            .agg(
                F.ifnull(F.sum("count"), F.lit(0)).alias("entries"),
                F.count("*").alias("tokens"),
                F.max("count").alias("most_documents_per_token"),
                F.lit(sum(index.table.file_sizes()))
                .cast("bigint")
                .alias("bytes_on_disk"),
            )
        )

    with cached(_read_canonical_documents(spark, folder)) as canonical_docs:
        indexes = {"key_value": _document_index(warehouse), "path": path_index}
        return union_with_label(
            "index_kind",
            **{
                kind: rebuild_and_profile(index, canonical_docs)
                for kind, index in indexes.items()
            },
        )


class DocumentStore:
    """Stores feed documents as canonical JSON, with a key-value index and a path index."""

    def __init__(self, warehouse: Warehouse):
        self.documents = warehouse.table("documents", sort_by=["doc_id"])
        self.key_value_index = KeyValueIndex(
            warehouse.table("key_value_index"), ["doc_id"]
        )
        self.path_index = PathIndex(warehouse.table("path_index"), ["doc_id"])
        self.tables = [
            self.documents,
            self.key_value_index.table,
            self.path_index.table,
        ]

    def add(self, responses: DataFrame, batch: Batch) -> None:
        """Append and index new valid responses, up to the end of a batch from ``split_into_id_batches``."""
        _append_with_indexes(
            responses,
            "doc_id",
            batch,
            _to_canonical_json,
            self.documents,
            self.key_value_index,
            self.path_index,
        )


def compact_document_store(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    batches: int = 4,
) -> DataFrame:
    """Append new documents and their index entries in batches, compact small files, and return per-table statistics."""
    store = DocumentStore(warehouse or Warehouse.scratch(spark, "search"))
    responses = read_feed_responses(spark, folder)
    for batch in split_into_id_batches(responses, "doc_id", "api_documents", batches):
        store.add(responses, batch)

    def compact_table(table: Table) -> tuple[str, DataFrame]:
        sizes_before = table.file_sizes()
        table.compact()
        file_stats = [
            F.lit(agg_func(sizes)).cast("bigint").alias(f"{metric}_{phase}")
            for phase, sizes in (
                ("before", sizes_before),
                ("after", table.file_sizes()),
            )
            for metric, agg_func in (("files", len), ("bytes", sum))
        ]
        counts = F.count("*").alias("entries"), F.count_distinct("doc_id").alias(
            "doc_count"
        )
        return table.name, table.read().agg(*counts, *file_stats)

    return union_with_label(
        "table_name",
        **dict(
            run_concurrently(
                spark,
                *(functools.partial(compact_table, table) for table in store.tables),
            )
        ),
    )


class ObservationArchive:
    """Stores raw observations with a key-value index.

    Both tables are partitioned by capture date, so expiring old partitions requires no rewrite.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.observations = warehouse.table(
            "raw_observations", partition_by="capture_date", sort_by=LANDING_ORDER
        )
        index_table = warehouse.table("observation_index", partition_by="capture_date")
        self.index = KeyValueIndex(index_table, [*LANDING_ORDER, "capture_date"])

    def add(self, responses: DataFrame, batch: Batch) -> None:
        """Append and index observations from new responses, up to the end of a batch from ``split_into_id_batches``."""
        record = F.col("record")
        columns = (
            *self.index.keys,
            *flatten(record, OBSERVATION_FORMAT.pick("city_name")),
            canonical(record).alias("doc_json"),
        )

        def extract_observations(new_responses: DataFrame) -> DataFrame:
            return OBSERVATION_FORMAT.records(
                new_responses.withColumn("capture_date", F.to_date("captured_at"))
            ).select(*columns)

        _append_with_indexes(
            responses,
            "response_id",
            batch,
            extract_observations,
            self.observations,
            self.index,
        )

    def expire(self, cutoff_date: date) -> None:
        """Delete the observations captured before ``cutoff_date``, along with their index entries."""
        is_expired = F.col("capture_date") < cutoff_date
        run_concurrently(
            self._spark,
            lambda: self.observations.delete(is_expired),
            lambda: self.index.remove(is_expired),
        )

    def search_for(self, filters: Mapping[int, tuple[str, Pattern]]) -> DataFrame:
        """Return one row per stored observation and matching filter."""
        return self.index.search_for(self.observations.read(), filters)


def weather_index_refresh(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    split_date: date = date(2024, 3, 1),
    retention_cutoff: date = date(2024, 2, 19),
) -> DataFrame:
    """Index early observations, append the later ones, expire the oldest and search the rest.

    Subsequent runs index only newly landed responses.
    """
    archive = ObservationArchive(warehouse or Warehouse.scratch(spark, "search"))
    responses = weather_responses(spark, folder)
    is_later = F.col("captured_at") >= split_date
    for period, period_responses in (
        ("early", responses.filter(~is_later)),
        ("later", responses.filter(is_later)),
    ):
        for batch in split_into_id_batches(period_responses, "response_id", period):
            archive.add(period_responses, batch)
    archive.expire(retention_cutoff)
    matches = archive.search_for(OBSERVATION_FILTERS)
    return matches.select(
        F.col("filter_id").cast("int").alias("test_no"), *LANDING_ORDER, "city_name"
    )


def _read_saved_filters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_filters")


def _write_unusable_filters(
    spark: SparkSession, folder: str, warehouse: Warehouse | None
) -> None:
    warehouse = warehouse or Warehouse.scratch(spark, "search")
    warehouse.table("unusable_filters").replace(unusable_filters(spark, folder))


def _document_index(warehouse: Warehouse) -> KeyValueIndex:
    return KeyValueIndex(warehouse.table("document_index"), ["doc_id"])


def _read_canonical_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _to_canonical_json(read_feed_responses(spark, folder))


def _to_canonical_json(responses: DataFrame) -> DataFrame:
    return parse_documents(responses, "response").select(
        "doc_id", canonical(F.col("doc")).alias("doc_json")
    )


def _replace_with_index(documents: DataFrame, table: Table, index: SearchIndex) -> None:
    """Overwrite a document table and rebuild its index, parsing the input only once."""
    with scratch_scope(documents.sparkSession):
        staged = materialize(documents)
        run_concurrently(
            documents.sparkSession,
            lambda: table.replace(staged),
            lambda: index.rebuild(staged),
        )


def _append_with_indexes(
    source: DataFrame,
    id_col: str,
    batch: Batch,
    extract_documents: Callable[[DataFrame], DataFrame],
    table: Table,
    *indexes: SearchIndex,
) -> None:
    """Append a batch of documents to a table and its indexes. The table commits last, so it is never ahead of them."""
    if table.has(batch):
        return
    with scratch_scope(source.sparkSession):
        size_metrics = Observation()
        staged = materialize(
            extract_documents(filter_unprocessed(table, source, id_col, batch)).observe(
                size_metrics, total_json_bytes()
            )
        )

        def update_index(index: SearchIndex) -> None:
            index.add(
                filter_unprocessed(index.table, staged, id_col, batch),
                batch,
                size_metrics.get["json_bytes"],
            )

        run_concurrently(
            source.sparkSession,
            *(functools.partial(update_index, index) for index in indexes),
        )
        table.append(staged, batch)
