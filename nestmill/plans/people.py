"""Staff exports: load JSON arrays of person records into typed tables and query their nested positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import array_length, element, is_given, member, text_of
from nestmill.functions.parsing import canonical, parse
from nestmill.functions.predicates import (
    Pattern,
    contained_by,
    contains,
    has_all_keys,
    has_any_key,
    has_key,
)
from nestmill.functions.readers import as_int
from nestmill.functions.scalars import key_bucket
from nestmill.functions.sql import register_functions
from nestmill.operators.constraints import enforce_constraints, foreign_key_violations
from nestmill.operators.joins import get_latest_records, lookup_join
from nestmill.operators.normalize import dimension
from nestmill.operators.records import (
    Field,
    accepted,
    flatten,
    quarantined,
    extract_fields,
)
from nestmill.operators.staging import cached, materialize, scratch_scope
from nestmill.operators.unnest import parse_documents, element_texts, to_eav
from nestmill.sources.formats import PERSON_FORMAT, PERSON_COLUMNS, people_lines
from nestmill.sources.lines import with_read_order, number_lines, read_lines
from nestmill.sources.loads import LoadRun, split_into_id_batches, filter_unprocessed
from nestmill.sources.warehouse import Warehouse

QUILLMERE_WOMEN_PATTERN = {"gender": "F", "company": "Quillmere"}
MAPPING_AND_WELDING_PATTERN = {"position": {"skills": ["mapping", "welding"]}}

_LINE_ORDER = ("line_id", "pos")

_SKILL_DEMAND_SQL = """
WITH positions AS (
    SELECT doc_member(position, 'skills') AS skills, doc_has_key(position, 'bonus') AS got_bonus FROM {people}
), listings AS (
    SELECT doc_text(value) AS skill, got_bonus FROM positions, LATERAL doc_elements(skills)
)
SELECT skill, count(*) AS listings, count_if(got_bonus) AS with_bonus
FROM listings
GROUP BY skill
"""


def load_people_files(
    spark: SparkSession, path: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load a folder of export files, one JSON array of person records per line, and return the people table.

    Every line is first stored in ``people_raw`` with a sequential id, its source location, its raw text
    and its parsed value. ``load_people`` then builds the downstream tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "people")
    raw_table = warehouse.table("people_raw")
    text = F.col("line")
    with cached(with_read_order(read_lines(spark, path))) as lines, scratch_scope(
        spark
    ):
        numbered = number_lines(lines, serial="line_id")
        raw_table.replace(
            numbered.withColumns({"text_json": text, "doc": parse(text)}).drop("line")
        )
    load_people(raw_table.read(), warehouse)
    return warehouse.read("people").select(*PERSON_COLUMNS)


def load_people(lines: DataFrame, warehouse: Warehouse, run: str | None = None) -> None:
    """Overwrite the people tables from (line_id, text_json) rows, reusing the parsed ``doc`` column if present.

    - ``person_records``: every person record as one JSON value
    - ``people`` and ``people_parsed``: the valid records, with position as text and as VARIANT respectively
    - ``people_quarantine``: malformed lines, non-object elements and rejected records, with the reason
    """
    doc_columns = [name for name in lines.columns if name == "doc"]
    with LoadRun(warehouse, run) as load:
        audit = load.stage(
            lambda: PERSON_FORMAT.audit(
                lines.select("line_id", "text_json", *doc_columns), *doc_columns
            )
        )
        is_person = F.col("outcome").isin("sound", "misfit")
        load.write(
            person_records=lambda: audit()
            .filter(is_person)
            .select(*_LINE_ORDER, "record"),
            people=lambda: select_valid_people(audit(), *_LINE_ORDER),
            people_parsed=lambda: accepted(audit()).select(
                *_LINE_ORDER, *PERSON_COLUMNS
            ),
            people_quarantine=lambda: quarantined(audit(), "line_id"),
        )


def select_valid_people(audit_df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Return the valid person records of an audit as typed rows, with position as JSON text."""
    people = accepted(audit_df).select(*lineage_columns, *PERSON_COLUMNS)
    return people.withColumn("position", canonical(F.col("position")))


def people_positions_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each person's position into typed columns, flagging pay that is not a plain integer."""
    fields = [
        *PERSON_FORMAT.pick("id"),
        Field("title", text_of, ("position", "title")),
        Field("salary", as_int, ("position", "salary")),
        Field("bonus", as_int, ("position", "bonus")),
    ]
    skills = member(F.col("record"), "position", "skills")
    return extract_fields(
        PERSON_FORMAT.records(people_lines(spark, folder)), "record", fields
    ).select(
        *_LINE_ORDER,
        *(field.name for field in fields),
        array_length(skills).alias("skill_count"),
        text_of(element(skills, 0)).alias("first_skill"),
        (F.col("misfits") != "").alias("misfit"),
    )


def people_skills_bridge(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the ``skills`` dimension and the ``person_skills`` bridge table from each person's latest record."""
    warehouse = warehouse or Warehouse.scratch(spark, "people")
    people = PERSON_FORMAT.sound(people_lines(spark, folder)).filter(F.isnotnull("id"))
    skill_names = element_texts(member(F.col("position"), "skills")).alias("skills")
    versions = people.select(F.col("id").alias("person_id"), *_LINE_ORDER, skill_names)
    latest = get_latest_records(versions, ["person_id"], _LINE_ORDER)
    exploded = latest.withColumn(
        "skill", F.explode(F.array_distinct(F.array_compact("skills")))
    )
    first_index = (F.array_position("skills", F.col("skill")) - 1).cast("int")

    skills = warehouse.table("skills")
    bridge = warehouse.table("person_skills")
    with scratch_scope(spark):
        person_skills = materialize(
            exploded.select("person_id", "skill", first_index.alias("skill_pos"))
        )
        skills.replace(dimension(person_skills, ["skill"], "skill_id"))
        bridge.replace(person_skills.join(skills.read(), "skill", "left").drop("skill"))
    enforce_constraints(
        unlinked_skills=bridge.read().filter(F.isnull("skill_id")),
        unknown_skills=foreign_key_violations(
            bridge.read(), skills.read(), ["skill_id"]
        ),
    )
    joined = lookup_join(bridge.read(), skills.read(), ["skill_id"])
    return joined.select("person_id", "skill", "skill_pos", "skill_id")


def people_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count each skill's occurrences, in total and in positions with a bonus, using the registered SQL functions."""
    register_functions(spark)
    return spark.sql(
        _SKILL_DEMAND_SQL, people=PERSON_FORMAT.sound(people_lines(spark, folder))
    )


def people_path_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid line's array length and third element, with its id and email as JSON and as unquoted text."""
    lines = parse_documents(people_lines(spark, folder), "text_json")
    third = F.col("third")
    return lines.withColumn("third", element(F.col("doc"), 2)).select(
        "line_id",
        array_length(F.col("doc")).alias("list_length"),
        canonical(third).alias("third_json"),
        *(
            canonical(member(third, key)).alias(f"{key}_json")
            for key in ("id", "email")
        ),
        *(text_of(member(third, key)).alias(f"{key}_text") for key in ("id", "email")),
    )


def people_key_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each valid record's position has a bonus key, either pay key (bonus or salary), and both."""
    position = F.col("position")
    pay_keys = ["bonus", "salary"]
    return PERSON_FORMAT.sound(people_lines(spark, folder)).select(
        *_LINE_ORDER,
        "id",
        "last_name",
        "first_name",
        has_key(position, "bonus").alias("got_bonus"),
        has_any_key(position, pay_keys).alias("has_any"),
        has_all_keys(position, pay_keys).alias("has_all"),
    )


def people_with_bonus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id and name of each person whose position has a bonus key."""
    return (
        people_key_tests(spark, folder)
        .filter("got_bonus")
        .select("id", "last_name", "first_name")
    )


def people_containment(
    spark: SparkSession,
    folder: str,
    pattern: Pattern = QUILLMERE_WOMEN_PATTERN,
    skills_pattern: Pattern = MAPPING_AND_WELDING_PATTERN,
) -> DataFrame:
    """Check whether each raw person record contains a flat pattern (in both operand orders) and a nested one."""
    person = F.col("record")
    return PERSON_FORMAT.records(people_lines(spark, folder)).select(
        *_LINE_ORDER,
        *flatten(person, PERSON_FORMAT.pick("id")),
        contains(person, pattern).alias("contains_pattern"),
        contained_by(pattern, person).alias("pattern_within"),
        contains(person, skills_pattern).alias("has_skills"),
    )


def people_merge_attributes(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert the latest value of each person's attributes and pivot the result into ``merged_people``.

    Each value comes from the latest record that has its key, so JSON null clears it and an absent key keeps it.
    ``person_attributes`` stores the latest values, and subsequent runs merge only new lines.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "people")
    attributes = warehouse.table("person_attributes", partition_by="bucket")
    people = warehouse.table("merged_people")
    lines = people_lines(spark, folder)
    updates = to_eav(PERSON_FORMAT.records(lines), F.col("record")).filter(
        F.isnotnull("entity")
    )
    initial_count = F.lit(1).cast("bigint").alias("times")
    bucket = key_bucket("entity").alias("bucket")
    updates = updates.select(
        "entity", "attr", "val", *_LINE_ORDER, initial_count, bucket
    )

    def get_latest_values(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, ["entity", "attr"], _LINE_ORDER, times=F.sum("times")
        ).hint("rebalance", "bucket")

    for batch in split_into_id_batches(lines, "line_id", "people_lines", batches):
        attributes.merge(
            filter_unprocessed(attributes, updates, "line_id", batch),
            ["bucket"],
            get_latest_values,
            batch,
        )

    pivot_columns = ["last_name", "first_name", "email", "phone", "company", "position"]
    attr, val = F.col("attr"), F.col("val")
    value_text = F.when((attr == "position") & is_given(val), canonical(val)).otherwise(
        text_of(val)
    )
    attribute_values = (
        attributes.read()
        .filter(attr.isin("id", *pivot_columns))
        .withColumn("shown", value_text)
    )
    people.replace(
        attribute_values.groupBy(F.col("entity").alias("id")).agg(
            *(
                F.max(F.when(attr == name, F.col("shown"))).alias(name)
                for name in pivot_columns
            ),
            F.max(F.when(attr == "id", F.col("times"))).alias("versions"),
        )
    )
    return people.read()
