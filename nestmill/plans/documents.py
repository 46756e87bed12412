"""Validate, query, unnest and type documents from feeds without a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import (
    array_length,
    get_path,
    element,
    is_array,
    is_given,
    is_object,
    object_keys,
    member,
    get_path_text,
    text_of,
    type_of,
)
from nestmill.functions.parsing import canonical, raw_object_members, parse
from nestmill.functions.predicates import has_key
from nestmill.functions.readers import as_bigint, as_double, as_int
from nestmill.functions.recursive import extract_leaves, flatten_tree
from nestmill.operators.records import (
    Field,
    fields_from_columns,
    flatten,
    extract_fields,
)
from nestmill.operators.staging import (
    materialize,
    scratch_scope,
    repartition_small_input,
    with_computed,
)
from nestmill.operators.unnest import unnest_elements, unnest_zipped
from nestmill.sources.formats import (
    CAPTURE_COLUMNS,
    feed_documents,
    read_feed_responses,
    read_valid_feed_responses,
)
from nestmill.sources.inputs import read_table
from nestmill.sources.loads import LoadRun, append_new_rows, split_into_id_batches
from nestmill.sources.warehouse import Warehouse

TYPED_DOCUMENTS_SCHEMA = "doc_id bigint, id string, status string, score double, issued date, meta variant, ignored_keys int"

ITEM_FIELDS = (Field("code", text_of), Field("qty", as_int), Field("price", as_double))
NODE_FIELDS = (Field("node_name", text_of, ("name",)), Field("staff", as_int))


def document_validate_normalize(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store valid responses with their parsed value, quarantine the rest, and return each document's outcome."""
    warehouse = warehouse or Warehouse.scratch(spark, "feeds")
    parsed_df = read_feed_responses(spark, folder).withColumn(
        "doc", parse(F.col("response"))
    )
    reason = F.when(F.isnull("response"), "missing").otherwise("invalid")
    with LoadRun(warehouse) as load:
        get_staged = load.stage(lambda: parsed_df)
        load.write(
            documents=lambda: get_staged().filter(F.isnotnull("doc")),
            documents_quarantine=lambda: get_staged()
            .filter(F.isnull("doc"))
            .drop("doc")
            .withColumn("reason", reason),
        )
    valid_df = warehouse.read("documents").select(
        "doc_id", F.lit("valid"), canonical(F.col("doc"))
    )
    quarantined_df = warehouse.read("documents_quarantine").select(
        "doc_id", "reason", F.lit(None)
    )
    return valid_df.union(quarantined_df).toDF("doc_id", "outcome", "doc_json")


def document_typed_records(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Populate the columns of ``typed_documents`` from the object members with the same names.

    The target table's schema defines the fields, so a newly added column is populated on later loads.
    Objects with a type mismatch go to ``typed_documents_quarantine``. Returns the union of both tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "feeds")
    target = warehouse.table("typed_documents")
    quarantine = warehouse.table("typed_documents_quarantine")
    target.create(TYPED_DOCUMENTS_SCHEMA)
    fields = fields_from_columns(
        c for c in target.schema if c.name not in ("doc_id", "ignored_keys")
    )
    field_names = [field.name for field in fields]

    objects_df = feed_documents(spark, folder).filter(is_object(F.col("doc")))
    has_type_mismatch = F.col("misfits") != ""
    typed_df = extract_fields(
        objects_df.select("doc_id", "response", "doc"), "doc", fields
    ).select(
        "doc_id",
        *field_names,
        F.when(has_type_mismatch, F.col("misfits")).alias("bad_fields"),
        F.array_size(
            F.array_except(object_keys(F.col("doc")), F.lit(field_names))
        ).alias("ignored_keys"),
        F.when(has_type_mismatch, F.col("response")).alias("rejected"),
    )
    with scratch_scope(spark):
        staged_df = materialize(typed_df)
        valid_df = staged_df.filter(F.isnull("bad_fields")).drop(
            "bad_fields", "rejected"
        )
        for batch in split_into_id_batches(staged_df, "doc_id", "api_documents"):
            append_new_rows(target, valid_df, "doc_id", batch)
        quarantine.replace(staged_df.filter(F.isnotnull("bad_fields")))
    combined_df = (
        quarantine.read()
        .drop("rejected")
        .unionByName(target.read(), allowMissingColumns=True)
    )
    return combined_df.withColumn("meta", canonical(F.col("meta")))


def document_items_table(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Explode ``items`` arrays into the child table ``document_items``, keyed by parent and position.

    Documents whose ``items`` value is not an array are written to ``misshapen_items``.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "feeds")
    doc = F.col("doc")
    items = F.col("items")
    item = F.col("item")
    parents_df = with_computed(
        feed_documents(spark, folder), items=member(doc, "items")
    ).filter(is_given(items))
    parents_df = parents_df.select(
        "doc_id", get_path_text(doc, "id").alias("parent_id"), "items", *CAPTURE_COLUMNS
    )

    def explode_items(staged_df: DataFrame) -> DataFrame:
        objects_df = unnest_elements(staged_df, items, "item_pos", "item").filter(
            is_object(item)
        )
        return objects_df.select(
            "doc_id",
            "item_pos",
            "parent_id",
            *flatten(item, ITEM_FIELDS),
            *CAPTURE_COLUMNS,
        )

    with LoadRun(warehouse) as load:
        get_staged = load.stage(lambda: parents_df)
        load.write(
            document_items=lambda: explode_items(get_staged()),
            misshapen_items=lambda: get_staged()
            .filter(~is_array(items))
            .withColumn("json_type", type_of(items)),
        )
    return warehouse.read("document_items")


def document_path_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract values at paths that mix keys and array indexes or have dots and quotes in keys."""
    doc = F.col("doc")
    paths = {
        "item_code": ("items", 1, "code"),
        "nested_zone": ("geo", "zone"),
        "dotted_zone": ("geo.zone",),
        "quoted_key": ('size "xl"',),
        "empty_key": ("",),
        "step_one": (1,),
        "last_tag": ("tags", -1),
    }
    return feed_documents(spark, folder).select(
        "doc_id",
        canonical(get_path(doc, "items", 1)).alias("item_json"),
        *(
            get_path_text(doc, *segments).alias(name)
            for name, segments in paths.items()
        ),
        text_of(element(doc, 1)).alias("second_element"),
    )


def document_null_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each response's status is a value, JSON null, absent or cannot be determined."""
    parsed_df = read_feed_responses(spark, folder).withColumn(
        "doc", parse(F.col("response"))
    )
    doc, status = F.col("doc"), F.col("status")
    return parsed_df.withColumn("status", member(doc, "status")).select(
        "doc_id",
        type_of(doc).alias("doc_type"),
        has_key(doc, "status").alias("has_status"),
        type_of(status).alias("status_type"),
        canonical(status).alias("status_json"),
        text_of(status).alias("status_text"),
    )


def document_members_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """List object members in source order, flagging those superseded by a later duplicate key."""
    response = F.col("response")
    objects_df = read_valid_feed_responses(spark, folder).filter(
        response.rlike(r"\A\s*\{")
    )
    members_df = objects_df.select(
        "doc_id", raw_object_members(response).alias("written")
    )
    keys_df = members_df.withColumn("keys", F.col("written.key"))
    num_keys = F.array_size("keys")
    checked_df = keys_df.withColumn(
        "repeats", F.array_size(F.array_distinct("keys")) < num_keys
    )

    def flag_superseded(entry: Column, index: Column) -> Column:
        has_later_duplicate = F.array_contains(
            F.slice("keys", index + 2, num_keys), entry.key
        )
        return entry.withField("superseded", F.col("repeats") & has_later_duplicate)

    flagged_df = checked_df.select(
        "doc_id",
        F.posexplode(F.transform("written", flag_superseded)).alias(
            "member_pos", "entry"
        ),
    )
    return flagged_df.select(
        "doc_id",
        "member_pos",
        F.col("entry.key").alias("attr"),
        canonical(F.col("entry.value")).alias("val"),
        "entry.superseded",
    )


def document_list_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Explode top-level arrays into one row per element, as JSON and as text, with capture metadata."""
    response = F.col("response")
    arrays_df = (
        read_feed_responses(spark, folder)
        .filter(response.rlike(r"\A\s*\["))
        .withColumn("doc", parse(response))
    )
    with_length_df = arrays_df.withColumn("list_length", array_length(F.col("doc")))
    return unnest_elements(with_length_df, F.col("doc"), "pos", "element").select(
        "doc_id",
        "pos",
        "list_length",
        canonical(F.col("element")).alias("element_json"),
        text_of(F.col("element")).alias("element_text"),
        *CAPTURE_COLUMNS,
    )


def document_parallel_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Zip each document's ``times`` and ``values`` arrays by position, padding the shorter one with NULLs."""
    doc = F.col("doc")
    time = F.col("time")
    value = F.col("value")
    zipped_df = unnest_zipped(
        feed_documents(spark, folder),
        "pos",
        time=member(doc, "times"),
        value=member(doc, "values"),
    )
    return zipped_df.select(
        "doc_id",
        "pos",
        as_bigint(time).alias("time_offset"),
        as_double(value).alias("reading"),
        (F.isnull(time) | F.isnull(value)).alias("padded"),
    )


def distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate documents by canonical JSON value. Each distinct raw response is parsed only once."""
    responses = read_table(spark, folder, "api_documents")
    unique_responses = responses.groupBy("response").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    canonical_df = with_computed(
        repartition_small_input(unique_responses, "doc_id"),
        doc_json=canonical(parse(F.col("response"))),
    )
    deduplicated_df = (
        canonical_df.filter(F.isnotnull("doc_json"))
        .groupBy("doc_json")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("spellings"),
        )
    )
    return deduplicated_df.select("first_doc_id", "doc_json", "copies", "spellings")


def document_leaf_values(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten documents of any depth into one row per leaf, from which they can be rebuilt."""
    return read_valid_feed_responses(spark, folder).select(
        "doc_id", F.inline(extract_leaves(F.col("response")))
    )


def document_tree_table(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten nested ``children`` arrays into a parent-child table with subtree totals.

    Each node emits one row for itself and one for each ancestor. A tree is processed within a single task,
    so partial aggregation combines these rows before the shuffle.
    """
    roots_df = feed_documents(spark, folder).filter(
        is_array(member(F.col("doc"), "children"))
    )
    flattened_df = roots_df.select(
        "doc_id", F.inline(flatten_tree(F.col("response"), "children"))
    )
    nodes_df = flattened_df.withColumn("node", parse(F.col("node"))).select(
        "*", *flatten(F.col("node"), NODE_FIELDS)
    )

    node_depth = F.array_size("positions")
    depth = F.col("depth")
    path = F.col("node_path")
    segments = F.slice("positions", 1, depth).cast("array<string>")
    ancestors_df = nodes_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), node_depth))
    )
    totals_df = ancestors_df.groupBy(
        "doc_id", F.concat_ws("/", F.lit(""), segments).alias("node_path"), "depth"
    ).agg(
        *(
            F.max(F.when(depth == node_depth, F.col(field.name))).alias(field.name)
            for field in NODE_FIELDS
        ),
        F.count("*").alias("subtree_nodes"),
        F.sum(F.ifnull(F.col("staff"), F.lit(0))).alias("subtree_staff"),
    )
    parent_path = F.when(depth > 0, F.regexp_replace(path, "/[0-9]+$", "")).alias(
        "parent_path"
    )
    return totals_df.select(
        "doc_id",
        path,
        parent_path,
        depth,
        "node_name",
        "staff",
        "subtree_nodes",
        "subtree_staff",
    )
