"""Profile JSON data before defining a schema for it: keys, shapes, types and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestmill.functions.access import (
    elements,
    is_given,
    is_object,
    member,
    members,
    get_string,
    text_of,
    type_of,
)
from nestmill.functions.inference import compatible_type_mask, narrowest_type
from nestmill.functions.parsing import canonical, parse
from nestmill.functions.recursive import count_paths
from nestmill.operators.explore import discover_keys, preview_members
from nestmill.operators.joins import lookup_join_null_safe, union_with_label
from nestmill.operators.staging import materialize
from nestmill.operators.unnest import parse_documents, to_eav, unnest_members
from nestmill.sources.formats import (
    LANDING_ORDER,
    OBSERVATION_FORMAT,
    PERSON_FORMAT,
    POSTING_FORMAT,
    feed_documents,
    job_responses,
    people_lines,
    read_valid_feed_responses,
    weather_responses,
)
from nestmill.sources.inputs import read_table


def records_to_eav(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot persons and postings into entity-attribute-value rows, with values as JSON."""
    records_df = union_with_label(
        "record_kind",
        person=PERSON_FORMAT.records(
            people_lines(spark, folder).selectExpr("line_id AS row_id", "text_json")
        ),
        posting=POSTING_FORMAT.records(
            job_responses(spark, folder).selectExpr("response_id AS row_id", "response")
        ),
    )
    return (
        to_eav(records_df, F.col("record"))
        .drop("record")
        .withColumn("val", canonical(F.col("val")))
    )


def discover_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many persons, postings, observations and weather envelopes have each key."""
    records_df = union_with_label(
        "record_kind",
        person=PERSON_FORMAT.records(people_lines(spark, folder)).select("record"),
        posting=POSTING_FORMAT.records(job_responses(spark, folder)).select("record"),
    )
    # Prepend each envelope to its observations so that both come from a single parse.
    envelope = F.col("doc")
    weather_records = F.array_prepend(
        F.ifnull(elements(member(envelope, OBSERVATION_FORMAT.list_key)), F.array()),
        envelope,
    )
    weather_df = parse_documents(weather_responses(spark, folder), "response").select(
        F.posexplode(weather_records)
    )
    kind = F.when(F.col("pos") == 0, "envelope").otherwise("observation")
    return discover_keys(
        records_df.union(weather_df.select(kind, "col")), F.col("record"), "record_kind"
    )


def weather_inspect_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the members of the first envelope, the first observation and its ``main`` object.

    Only the earliest responses are parsed, falling back to all responses if those contain no observations.
    """
    responses = read_table(spark, folder, "weather_responses")
    record = F.col("record")
    cutoff_id = (
        responses.orderBy("response_id").limit(100).agg(F.max("response_id")).first()[0]
    )
    earliest_responses = responses.filter(F.col("response_id") <= F.lit(cutoff_id))
    if not OBSERVATION_FORMAT.records(earliest_responses).isEmpty():
        responses = earliest_responses

    envelopes = parse_documents(responses, "response", "record").filter(
        is_object(record)
    )
    observations = OBSERVATION_FORMAT.records(responses)
    return union_with_label(
        "sample_of",
        envelope=preview_members(envelopes, record, ["response_id"]),
        observation=preview_members(observations, record, LANDING_ORDER),
        main=preview_members(observations, member(record, "main"), LANDING_ORDER),
    )


def document_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by feed and top-level shape (keys and their types), with an example ID for each."""
    doc = F.col("doc")
    types_by_key = F.transform_values(members(doc), lambda _, value: type_of(value))
    shape = F.coalesce(
        F.to_json(F.map_from_entries(F.sort_array(F.map_entries(types_by_key)))),
        type_of(doc),
    )
    return (
        feed_documents(spark, folder)
        .groupBy("feed", shape.alias("shape"))
        .agg(F.count("*").alias("doc_count"), F.min("doc_id").alias("example_doc_id"))
    )


def document_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values and documents at every nested path of every feed, by JSON type."""
    paths_df = read_valid_feed_responses(spark, folder).select(
        "feed", F.inline(count_paths(F.col("response")))
    )
    return paths_df.groupBy("feed", "json_path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("doc_count")
    )


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest column type compatible with all values of each key in each feed."""
    objects_df = feed_documents(spark, folder).filter(is_object(F.col("doc")))
    members_df = objects_df.select(
        "feed", F.posexplode_outer(members(F.col("doc"))).alias("place", "attr", "val")
    )
    # Each object has exactly one row at position 0 (NULL if empty), so counting those rows counts the objects.
    key_stats = materialize(
        members_df.select(
            "feed", "attr", "place", compatible_type_mask(F.col("val")).alias("fits")
        )
        .groupBy("feed", "attr")
        .agg(
            narrowest_type(F.bit_and("fits")).alias("column_type"),
            F.count("fits").alias("value_count"),
            F.count_if(F.ifnull(F.col("place"), F.lit(0)) == 0).alias("leading"),
        )
    )
    feed_counts = key_stats.groupBy("feed").agg(F.sum("leading").alias("objects"))
    nullable = (F.col("value_count") < F.col("objects")).alias("nullable")
    inferred_df = lookup_join_null_safe(
        key_stats.filter(F.isnotnull("attr")), feed_counts, ["feed"]
    )
    return inferred_df.select("feed", "attr", "column_type", nullable, "value_count")


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values per key, to identify candidate primary keys and dimensions.

    The HyperLogLog sketches have 2**14 registers, for a standard error below one percent.
    """
    value = F.col("val")
    members_df = unnest_members(feed_documents(spark, folder), F.col("doc"))
    value_hash = F.when(
        is_given(value), F.xxhash64(text_of(value), F.isnull(get_string(value)))
    )
    hashed_df = members_df.select("feed", "attr", value_hash.alias("identity"))
    count = F.count("identity")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("identity", 14))
    return hashed_df.groupBy("feed", "attr").agg(
        count.alias("value_count"), F.least(count, estimate).alias("distinct_estimate")
    )


def sample_documents_per_feed(
    spark: SparkSession, folder: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Take a deterministic uniform sample of each feed by selecting the documents with the lowest ID hashes."""
    valid_df = materialize(
        read_valid_feed_responses(spark, folder).select("feed", "doc_id")
    )
    feed_window = Window.partitionBy("feed")
    # Spark applies the window group limit in each task before the shuffle, so even large feeds shuffle few rows.
    hash_rank = F.row_number().over(
        feed_window.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    )
    sampled_df = valid_df.withColumn("lot", hash_rank).filter(F.col("lot") <= size)
    numbered_df = sampled_df.withColumn(
        "sample_no", F.row_number().over(feed_window.orderBy("doc_id"))
    )
    feed_counts = valid_df.groupBy("feed").agg(F.count("*").alias("feed_documents"))
    sample_ids_df = materialize(
        lookup_join_null_safe(numbered_df, feed_counts, ["feed"])
    )
    responses = read_table(spark, folder, "api_documents").select("doc_id", "response")
    doc_json = canonical(parse(F.col("response"))).alias("doc_json")
    return responses.join(sample_ids_df, "doc_id").select(
        "feed", "sample_no", "doc_id", doc_json, "feed_documents"
    )
