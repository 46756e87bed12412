"""Load raw job posting responses into a jobs table, a location dimension, a bridge table and a view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.scalars import extract_city, has_state, state_of
from nestmill.operators.constraints import (
    enforce_constraints,
    foreign_key_violations,
    null_violations,
    primary_key_violations,
)
from nestmill.operators.joins import get_latest_records, lookup_join, repeat_rows
from nestmill.operators.normalize import dimension, explode_with_link_ids
from nestmill.operators.ordering import nulls_highest, sort_with_rank
from nestmill.operators.records import accepted, quarantined, reject_records
from nestmill.operators.staging import materialize, scratch_scope
from nestmill.operators.unnest import distinct_element_texts, element_texts
from nestmill.session import scratch_path
from nestmill.sources.exports import Export
from nestmill.sources.formats import (
    CAPTURE_COLUMNS,
    CAPTURE_ORDER,
    LANDING_ORDER,
    POSTING_FORMAT,
    POSTING_COLUMNS,
    job_responses,
)
from nestmill.sources.loads import LoadRun
from nestmill.sources.warehouse import Warehouse

JOB_COLUMNS = (*LANDING_ORDER, *POSTING_COLUMNS, *CAPTURE_COLUMNS)

_JOB_ANALYSIS_COLUMNS = (
    "id",
    "position_title",
    "minimum",
    "maximum",
    "start_date",
    "end_date",
)

# Links are keyed by job id rather than by fetch, so a job fetched n times fans out to n * n rows per
# location. Duplicate links are aggregated into counts before the join, and expanded again only after
# the fetches of each id have been rebalanced across all tasks.
TRACED_ANALYSIS_VIEW = """
WITH link_counts AS (
    SELECT job_id, location_id, CAST(count(*) AS int) AS copies
    FROM {job_location_links}
    GROUP BY job_id, location_id
), folded AS (
    SELECT /*+ REBALANCE(response_id, pos) */ j.*, l.city, l.state, x.copies
    FROM {jobs} j
    LEFT JOIN link_counts x ON x.job_id = j.id
    LEFT JOIN {job_locations} l ON l.location_id = x.location_id
)
SELECT
    response_id, pos, id, position_title, minimum, maximum, start_date, end_date, city, state, url,
    captured_at, captured_by
FROM folded
LATERAL VIEW OUTER explode(array_repeat(true, copies)) AS copy
"""

JOBS_ANALYSIS_VIEW = "SELECT * EXCEPT (response_id, pos, captured_at, captured_by) FROM {jobs_analysis_traced}"

CURRENT_JOBS_VIEW = """
SELECT j.id, j.position_title, j.minimum, j.maximum, j.start_date, j.end_date, l.city, l.state, j.url
FROM {jobs} j
LEFT JOIN {job_location_links} x ON x.job_id = j.id
LEFT JOIN {job_locations} l ON l.location_id = x.location_id
"""


def load_jobs(
    responses: DataFrame, warehouse: Warehouse, run: str | None = None
) -> None:
    """Overwrite the job tables, keeping every fetch of a posting, and save the ``jobs_analysis`` view.

    - ``jobs``: valid postings, with pay truncated to integers and locations kept as JSON
    - ``job_locations``: distinct location strings, split into city and state
    - ``job_location_links``: one row per location element, unmatched if the location has no state
    - ``jobs_quarantine``: malformed responses, unexpected elements and invalid postings, with the reason

    ``jobs_analysis_traced`` is the same view plus each posting's response id, position and capture metadata.
    """
    with LoadRun(warehouse, run) as load:
        audit = load.stage(
            lambda: _with_location_texts(audit_postings(responses).drop("record"))
        )
        load.write(
            jobs=lambda: accepted(audit()).select(*JOB_COLUMNS),
            jobs_quarantine=lambda: quarantined(audit(), "response_id"),
            job_locations=lambda: build_location_dimension(
                _explode_locations(accepted(audit()))
            ),
        )
        load.write(
            job_location_links=lambda: build_location_links(
                accepted(audit()), warehouse.read("job_locations")
            )
        )
    warehouse.catalog.save_view("jobs_analysis_traced", TRACED_ANALYSIS_VIEW)
    warehouse.catalog.save_view("jobs_analysis", JOBS_ANALYSIS_VIEW)


def load_current_jobs(
    responses: DataFrame, warehouse: Warehouse, run: str | None = None
) -> None:
    """Like ``load_jobs``, but keep only the latest version of each id and link every location.

    Postings without an id are quarantined. Key constraints are checked before the view is saved.
    """
    with LoadRun(warehouse, run) as load:
        audit = load.stage(lambda: audit_keyed_postings(responses))
        load.write(
            jobs=lambda: latest_jobs(accepted(audit()).select(*JOB_COLUMNS)),
            jobs_quarantine=lambda: quarantined(audit(), "response_id"),
        )
        jobs = warehouse.read("jobs")
        load.write(
            job_locations=lambda: build_location_dimension(
                explode_distinct_locations(jobs)
            )
        )
        locations = warehouse.read("job_locations")
        load.write(job_location_links=lambda: link_locations_by_text(jobs, locations))
    links = warehouse.read("job_location_links")
    enforce_constraints(
        job_key=primary_key_violations(jobs, ["id"]),
        location_key=primary_key_violations(locations, ["location_id"]),
        link_without_location=null_violations(links, ["job_id", "location_id"]),
        link_to_job=foreign_key_violations(
            links, jobs.withColumnRenamed("id", "job_id"), ["job_id"]
        ),
        link_to_location=foreign_key_violations(links, locations, ["location_id"]),
    )
    warehouse.catalog.save_view("jobs_analysis", CURRENT_JOBS_VIEW)


def audit_postings(responses: DataFrame) -> DataFrame:
    """Validate every response and element, keeping the capture metadata on each row."""
    return POSTING_FORMAT.audit(
        responses.select("response_id", "response", *CAPTURE_COLUMNS)
    )


def audit_keyed_postings(responses: DataFrame) -> DataFrame:
    """Audit responses for a table keyed by id, rejecting postings without an id."""
    return reject_records(audit_postings(responses), F.isnull("id"), "no_id").drop(
        "record"
    )


def latest_jobs(postings: DataFrame) -> DataFrame:
    """Return the most recently captured posting for each id."""
    return get_latest_records(postings.filter(F.isnotnull("id")), ["id"], CAPTURE_ORDER)


def build_location_dimension(df: DataFrame) -> DataFrame:
    """Assign a surrogate key to each distinct ``loc`` value and split it into city and state."""
    return with_city_and_state(dimension(df, ["loc"], "location_id"))


def with_city_and_state(df: DataFrame) -> DataFrame:
    """Split ``loc`` into ``city`` and ``state``. If there is no state, the whole string is the city."""
    return df.withColumns(
        {"city": extract_city(F.col("loc")), "state": state_of(F.col("loc"))}
    )


def build_location_links(jobs: DataFrame, locations: DataFrame) -> DataFrame:
    """Assign a link id to each element of ``places`` and left join it to the dimension on ``City, ST``."""
    job_locs = jobs.select(*LANDING_ORDER, F.col("id").alias("job_id"), "places")
    links = explode_with_link_ids(
        job_locs, LANDING_ORDER, F.col("places"), "loc_pos", "loc"
    )
    join_key = F.concat("city", F.lit(", "), "state").alias("loc")
    joined = links.join(locations.select(join_key, "location_id"), "loc", "left")
    return joined.select("link_id", "job_id", "loc", "location_id")


def explode_distinct_locations(jobs: DataFrame) -> DataFrame:
    """Return one row per job and distinct location string, with the string in ``loc``."""
    return jobs.withColumn("loc", F.explode(distinct_element_texts(F.col("locations"))))


def link_locations_by_text(
    jobs: DataFrame, locations: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join jobs to locations on the original string, so that locations without a state also match."""
    joined = explode_distinct_locations(jobs).join(locations, "loc", "left")
    return joined.select(F.col("id").alias("job_id"), "location_id", *extra_cols)


def jobs_api_to_analysis(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all fetched postings and return the ``jobs_analysis`` view of jobs with their locations and pay."""
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    load_jobs(job_responses(spark, folder), warehouse)
    return warehouse.catalog.read("jobs_analysis")


def jobs_analysis_corrected(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the latest version of each job and return one row per job and distinct location."""
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    load_current_jobs(job_responses(spark, folder), warehouse)
    return warehouse.catalog.read("jobs_analysis")


def job_locations_dimension(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write only the ``job_locations`` table and validate its primary key."""
    table = (warehouse or Warehouse.scratch(spark, "jobs")).table("job_locations")
    postings = _with_location_texts(POSTING_FORMAT.sound(job_responses(spark, folder)))
    with scratch_scope(spark):
        table.replace(build_location_dimension(_explode_locations(postings)))
    enforce_constraints(
        location_key=primary_key_violations(table.read(), ["location_id"])
    )
    return table.read()


def job_locations_bridge(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write ``job_locations`` and ``job_location_links``, and return the links with a ``matched`` flag."""
    warehouse = warehouse or Warehouse.scratch(spark, "jobs")
    postings = POSTING_FORMAT.sound(job_responses(spark, folder))
    with LoadRun(warehouse) as load:
        jobs = load.stage(
            lambda: _with_location_texts(postings).select(
                *LANDING_ORDER, "id", "places"
            )
        )
        load.write(
            job_locations=lambda: build_location_dimension(_explode_locations(jobs()))
        )
        load.write(
            job_location_links=lambda: build_location_links(
                jobs(), warehouse.read("job_locations")
            )
        )
    is_matched = F.isnotnull("location_id").alias("matched")
    return warehouse.read("job_location_links").select(
        "link_id", "job_id", "loc", is_matched, "location_id"
    )


def jobs_analysis_csv_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the rows of ``jobs_analysis`` as ranked, sorted CSV files and read them back.

    Rows are sorted by end date and start date descending, then by id, with NULL as the highest value.
    """
    postings = _with_location_texts(POSTING_FORMAT.sound(job_responses(spark, folder)))
    export = Export(spark, target or scratch_path(spark, "jobs_analysis"))
    loc_with_state = F.when(has_state(F.col("loc")), F.col("loc")).alias("loc")
    sort_keys = [
        *nulls_highest(F.unix_date("end_date"), descending=True),
        *nulls_highest(F.unix_date("start_date"), descending=True),
        *nulls_highest(F.col("id")),
    ]
    with scratch_scope(spark):
        jobs = materialize(
            postings.select(*LANDING_ORDER, *_JOB_ANALYSIS_COLUMNS, "url", "places")
        )
        link_counts = (
            _explode_locations(jobs)
            .groupBy("id", loc_with_state)
            .agg(F.count("*").alias("copies"))
        )
        jobs_with_counts = materialize(
            lookup_join(jobs.drop("places"), link_counts, ["id"]).fillna(1, "copies")
        )
        ranked = with_city_and_state(
            sort_with_rank(jobs_with_counts, sort_keys, "sort_rank", F.col("copies"))
        )
        rows = repeat_rows(ranked, F.col("copies"), "copy").select(
            "sort_rank", *_JOB_ANALYSIS_COLUMNS, "city", "state", "url"
        )
        export.write_csv(rows)
    return export.read_csv(rows.schema)


def _with_location_texts(jobs: DataFrame) -> DataFrame:
    """Add ``places``, a job's locations as strings, so that they are serialized only once."""
    return jobs.withColumn("places", element_texts(F.col("locations")))


def _explode_locations(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("loc", F.explode(F.ifnull("places", F.array())))
