"""Normalize weather responses into observation, city, measure, forecast and bridge tables, plus a wide view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import array_length
from nestmill.operators.constraints import (
    enforce_constraints,
    foreign_key_violations,
    primary_key_violations,
)
from nestmill.operators.joins import all_not_null, union_with_label
from nestmill.operators.normalize import dimension, with_min_id
from nestmill.operators.ordering import with_running_totals
from nestmill.operators.records import accepted, quarantined
from nestmill.operators.staging import materialize
from nestmill.plans import weather_views
from nestmill.plans.forecasts import (
    FORECAST_KEY,
    aggregate_condition_variants,
    explode_conditions,
    build_forecast_dimension,
    forecast_problems,
)
from nestmill.sources.formats import (
    CAPTURE_COLUMNS,
    LANDING_ORDER,
    MEASURES,
    OBSERVATION_FORMAT,
    SITE_KEY,
    weather_responses,
)
from nestmill.sources.loads import LoadRun
from nestmill.sources.warehouse import Warehouse


def load_weather(
    responses: DataFrame, warehouse: Warehouse, run: str | None = None
) -> None:
    """Overwrite the weather tables without deduplicating observations, and save the analysis views.

    - ``observations``: numbered in landing order, with their JSON, city key and timestamp
    - ``cities``: one row per observation; the lowest id per site is that site's key, flagged by ``is_key``
    - ``measures``: one row per observation that has a city
    - ``forecasts``: unique by id and icon, with key violations recorded in ``forecast_problems``
    - ``city_forecast_links``: one row per condition, linking its city to its forecast id
    - ``weather_quarantine``: malformed responses, unexpected elements and invalid observations

    Because the links are keyed by city and ignore icons, ``weather_analysis`` joins each observation
    to every condition ever recorded for its city. ``weather_analysis_folded`` aggregates the resulting
    duplicates into a count, so prefer it for frequently observed cities.
    """
    with LoadRun(warehouse, run) as load:
        audit = load.stage(lambda: audit_observations(responses))
        with_ids = load.stage(
            lambda: assign_observation_and_city_ids(accepted(audit()).drop("record"))
        )
        variants = load.stage(lambda: aggregate_condition_variants(accepted(audit())))
        load.write(
            # Spark underestimates the size of the columns alongside a VARIANT and would broadcast one row per observation.
            observations=lambda: (
                with_ids()
                .hint("shuffle_hash")
                .join(audit().select(*LANDING_ORDER, "record"), list(LANDING_ORDER))
                .select(
                    "observation_id",
                    *LANDING_ORDER,
                    "city_id",
                    "record",
                    *CAPTURE_COLUMNS,
                    "ts",
                )
            ),
            cities=lambda: extract_city_rows(
                with_ids(),
                F.col("city_id").eqNullSafe(F.col("observation_id")).alias("is_key"),
            ),
            measures=lambda: (
                with_ids()
                .filter(F.isnotnull("city_id"))
                .select("observation_id", "city_id", *MEASURES)
            ),
            forecasts=lambda: build_forecast_dimension(variants()),
            forecast_problems=lambda: forecast_problems(variants()),
            city_forecast_links=lambda: _build_city_links(with_ids()).select(
                "link_id", "city_id", "forecast_id"
            ),
            weather_quarantine=lambda: quarantined(audit(), "response_id"),
        )
    child_tables = "observations", "measures", "city_forecast_links"
    referenced_ids = union_with_label(
        "table_name",
        **{name: warehouse.read(name).select("city_id") for name in child_tables},
    ).distinct()
    enforce_constraints(
        city_keys=foreign_key_violations(
            referenced_ids, warehouse.read("cities").filter("is_key"), ["city_id"]
        )
    )
    warehouse.catalog.save_view(
        "weather_analysis_folded", weather_views.AGGREGATED_ANALYSIS_VIEW
    )
    warehouse.catalog.save_view("weather_analysis", weather_views.ANALYSIS_VIEW)


def load_weather_by_observation(
    responses: DataFrame, warehouse: Warehouse, run: str | None = None
) -> None:
    """Like ``load_weather``, but deduplicate cities and link forecasts to observations.

    ``observation_forecast_links`` includes the icon, so the view has exactly one row per condition.
    Primary and foreign keys are validated before the view is saved.
    """
    with LoadRun(warehouse, run) as load:
        audit = load.stage(lambda: audit_observations(responses))
        variants = load.stage(lambda: aggregate_condition_variants(accepted(audit())))
        load.write(
            cities=lambda: dimension(
                accepted(audit()).filter(all_not_null(*SITE_KEY)), SITE_KEY, "city_id"
            ),
            measures=lambda: accepted(audit()).select(*LANDING_ORDER, *MEASURES),
            forecasts=lambda: build_forecast_dimension(variants()),
            forecast_problems=lambda: forecast_problems(variants()),
            observation_forecast_links=lambda: explode_conditions(
                accepted(audit())
            ).select(*LANDING_ORDER, "condition_pos", *FORECAST_KEY),
            weather_quarantine=lambda: quarantined(audit(), "response_id"),
        )
        cities = warehouse.read("cities")
        load.write(
            observations=lambda: (
                accepted(audit())
                .join(cities, list(SITE_KEY), "left")
                .select(
                    *LANDING_ORDER,
                    "city_id",
                    "api_id",
                    *SITE_KEY,
                    "country",
                    "record",
                    *CAPTURE_COLUMNS,
                    "ts",
                )
            )
        )
    observations = warehouse.read("observations")
    forecasts = warehouse.read("forecasts")
    links = warehouse.read("observation_forecast_links")
    measures = warehouse.read("measures")
    enforce_constraints(
        observation_key=primary_key_violations(observations, LANDING_ORDER),
        city_key=primary_key_violations(cities, ["city_id"]),
        forecast_key=primary_key_violations(forecasts, FORECAST_KEY),
        observation_to_city=foreign_key_violations(observations, cities, ["city_id"]),
        measure_to_observation=foreign_key_violations(
            measures, observations, LANDING_ORDER
        ),
        link_to_observation=foreign_key_violations(links, observations, LANDING_ORDER),
        link_to_forecast=foreign_key_violations(links, forecasts, FORECAST_KEY),
    )
    warehouse.catalog.save_view(
        "weather_analysis", weather_views.OBSERVATION_CONDITIONS_VIEW
    )


def audit_observations(responses: DataFrame) -> DataFrame:
    """Validate every response envelope and element, preserving the capture metadata on each row."""
    return OBSERVATION_FORMAT.audit(
        responses.select("response_id", "response", *CAPTURE_COLUMNS)
    )


def assign_observation_and_city_ids(observations: DataFrame) -> DataFrame:
    """Assign sequential observation ids and use the lowest id per site as ``city_id``.

    ``conditions_so_far`` is a running total of conditions, computed in the same pass and used to assign link ids.
    """
    increments = {
        "observation_id": F.lit(1),
        "conditions_so_far": array_length(F.col("weather")),
    }
    numbered = with_running_totals(observations, LANDING_ORDER, **increments)
    return with_min_id(numbered, SITE_KEY, "observation_id", "city_id")


def extract_city_rows(observations: DataFrame, *extra_columns: Column) -> DataFrame:
    """Extract one city row per observation, using the observation id as ``city_id``."""
    city_id = F.col("observation_id").alias("city_id")
    return observations.select(
        city_id,
        "city_name",
        "api_id",
        "lat",
        "lon",
        "country",
        *CAPTURE_COLUMNS,
        *extra_columns,
    )


def look_up_cities(warehouse: Warehouse, city_names: Sequence[str]) -> DataFrame:
    """Return the readings and forecasts for the given cities from the ``weather_analysis_folded`` view."""
    matches = warehouse.catalog.read("weather_analysis_folded").filter(
        F.col("city_name").isin(list(city_names))
    )
    return matches.select(
        *LANDING_ORDER,
        *FORECAST_KEY,
        "city_name",
        "latitude",
        "longitude",
        "forecast_timestamp",
        "temperature",
        "humidity",
        "copies",
    )


def weather_api_to_analysis(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all responses and return the wide view, aggregated to one row per observation and forecast."""
    warehouse = warehouse or Warehouse.scratch(spark, "weather")
    load_weather(weather_responses(spark, folder), warehouse)
    return warehouse.catalog.read("weather_analysis_folded").drop(
        *LANDING_ORDER, "icon_id"
    )


def weather_analysis_corrected(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all responses and return the wide view, with each observation joined only to its own conditions."""
    warehouse = warehouse or Warehouse.scratch(spark, "weather")
    load_weather_by_observation(weather_responses(spark, folder), warehouse)
    return warehouse.catalog.read("weather_analysis")


def weather_city_lookup(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    city_names: Sequence[str] = ("Varnholt", "New Eldmoor"),
) -> DataFrame:
    """Look up the given cities in the saved view, building it first if it does not exist."""
    warehouse = warehouse or Warehouse.scratch(spark, "weather")
    if not warehouse.catalog.has("weather_analysis_folded"):
        load_weather(weather_responses(spark, folder), warehouse)
    return look_up_cities(warehouse, city_names)


def city_forecast_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join cities to forecasts on the forecast ids in their conditions; both day and night icons match."""
    valid_df = OBSERVATION_FORMAT.sound(weather_responses(spark, folder))
    observations = materialize(valid_df.select(*LANDING_ORDER, *SITE_KEY, "weather"))
    links = _build_city_links(assign_observation_and_city_ids(observations)).filter(
        F.isnotnull("city_id")
    )
    # Materialize the variants so the dimension's filter, which requires a parse, is not pushed down to every condition.
    variants = materialize(aggregate_condition_variants(observations))
    forecasts = materialize(build_forecast_dimension(variants))
    pairs = links.select("link_id", "city_id", "city_name", "forecast_id").join(
        forecasts, "forecast_id"
    )
    return pairs.select(
        "link_id", "icon_id", "city_id", "city_name", "forecast_id", "category"
    )


def _build_city_links(observations: DataFrame) -> DataFrame:
    link_offset = F.col("conditions_so_far") - array_length(F.col("weather"))
    conditions = explode_conditions(
        observations.withColumn("links_before", link_offset)
    )
    return conditions.withColumn(
        "link_id", F.col("links_before") + F.col("condition_pos") + 1
    )
