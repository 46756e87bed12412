"""Build the forecast dimension from the weather conditions in each observation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import object_keys, member, get_string
from nestmill.functions.parsing import canonical
from nestmill.operators.constraints import primary_key_violations
from nestmill.operators.joins import all_not_null, lookup_join_null_safe
from nestmill.operators.records import flatten
from nestmill.operators.unnest import unnest_elements
from nestmill.sources.formats import (
    CONDITION_FIELDS,
    LANDING_ORDER,
    OBSERVATION_FORMAT,
    weather_responses,
)
from nestmill.sources.loads import LoadRun
from nestmill.sources.warehouse import Warehouse

FORECAST_KEY = ("forecast_id", "icon_id")

# URL template for the weather API's icon images, formatted with an icon id.
ICON_URL = "http://weather.example/img/w/%s.png"

_TEXT_KEYS = [
    field.keys[0] for field in CONDITION_FIELDS if field.name != "forecast_id"
]


def explode_conditions(observations: DataFrame) -> DataFrame:
    """Return one row per element of ``weather``, with ``condition_pos`` and the condition's fields."""
    exploded = unnest_elements(
        observations, F.col("weather"), "condition_pos", "condition"
    )
    return exploded.select("*", *flatten(F.col("condition"), CONDITION_FIELDS))


def aggregate_condition_variants(observations: DataFrame) -> DataFrame:
    """Return each distinct condition JSON value with its fields, count and first position in ingestion order.

    JSON serialization is slow, so simple conditions are grouped by their fields and serialized once per group.
    """
    exploded = unnest_elements(
        observations, F.col("weather"), "condition_pos", "condition"
    )
    condition = F.col("condition")
    # Extract the id first, since canonicalization would turn the invalid id 500.0 into the integer 500.
    forecast_id, *text_cols = flatten(condition, CONDITION_FIELDS)
    conditions = exploded.select(
        *LANDING_ORDER, "condition_pos", condition, forecast_id
    )
    keyed = conditions.withColumn(
        "texts", _simple_condition_strings(condition, F.col("forecast_id"))
    )
    grouped = keyed.groupBy(
        "forecast_id",
        "texts",
        F.when(F.isnull("texts"), canonical(condition)).alias("json"),
    ).agg(
        F.min(F.struct(*LANDING_ORDER, "condition_pos")).alias("first_landed"),
        F.count("*").alias("occurrences"),
    )
    simple_condition = F.to_variant_object(
        F.col("texts").withField("id", F.col("forecast_id"))
    )
    condition_json = F.coalesce("json", canonical(simple_condition)).alias(
        "condition_json"
    )
    serialized = grouped.select(
        condition_json, "forecast_id", "first_landed", "occurrences"
    )
    parsed = serialized.withColumn("condition", F.parse_json("condition_json"))
    return parsed.select("*", *text_cols).drop("condition")


def build_forecast_dimension(variants: DataFrame) -> DataFrame:
    """Return one forecast per id and icon, with the category and description of the first ingested condition."""
    first_attributes = F.min_by(
        F.struct("category", "description"), "first_landed"
    ).alias("wording")
    keyed = variants.filter(all_not_null(*FORECAST_KEY))
    forecasts = keyed.groupBy(*FORECAST_KEY).agg(
        first_attributes, F.count("*").alias("variants")
    )
    url = F.format_string(ICON_URL, "icon_id").alias("icon_url")
    return forecasts.select(*FORECAST_KEY, url, "wording.*", "variants")


def forecast_problems(variants: DataFrame) -> DataFrame:
    """Return the conditions that have a NULL id or icon ('null_key') or share a key ('duplicate')."""
    violations = primary_key_violations(variants, FORECAST_KEY).drop("row_count")
    flagged = lookup_join_null_safe(variants, violations, FORECAST_KEY).filter(
        F.isnotnull("problem")
    )
    return flagged.select(
        *FORECAST_KEY, "problem", "condition_json", "occurrences", "first_landed.*"
    )


def weather_forecasts_dimension(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write only the ``forecasts`` and ``forecast_problems`` tables, and return the forecasts."""
    warehouse = warehouse or Warehouse.scratch(spark, "weather")
    observations = OBSERVATION_FORMAT.sound(weather_responses(spark, folder))
    with LoadRun(warehouse) as load:
        variants = load.stage(lambda: aggregate_condition_variants(observations))
        load.write(
            forecasts=lambda: build_forecast_dimension(variants()),
            forecast_problems=lambda: forecast_problems(variants()),
        )
    return warehouse.read("forecasts").withColumnRenamed("forecast_id", "id")


def _simple_condition_strings(condition: Column, forecast_id: Column) -> Column:
    """Return the string fields of a condition that has exactly an integer id and the expected strings, else NULL."""
    string_cols = [get_string(member(condition, key)).alias(key) for key in _TEXT_KEYS]
    has_integer_id = F.isnotnull(forecast_id) & F.isnull(
        get_string(member(condition, "id"))
    )
    has_expected_key_count = F.array_size(object_keys(condition)) == len(
        CONDITION_FIELDS
    )
    return F.when(
        has_expected_key_count & has_integer_id & all_not_null(*string_cols),
        F.struct(*string_cols),
    )
