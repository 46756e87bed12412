"""Reports on cities and their weather readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import elements, get_path_text
from nestmill.operators.components import connected_components
from nestmill.operators.joins import all_not_null, get_latest_records, lookup_join
from nestmill.operators.normalize import with_min_id
from nestmill.operators.ordering import sort_with_rank
from nestmill.operators.staging import materialize
from nestmill.sources.formats import (
    CAPTURE_ORDER,
    LANDING_ORDER,
    MAIN_MEASURES,
    OBSERVATION_FORMAT,
    SITE_KEY,
    weather_responses,
)

READING_KEY = ("api_id", "ts")


def readings(observations: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate by API city id and reading time, returning the latest capture with the given columns."""
    keyed = observations.filter(all_not_null(*READING_KEY))
    return get_latest_records(
        keyed.select(*READING_KEY, *CAPTURE_ORDER, *columns), READING_KEY, CAPTURE_ORDER
    )


def city_measures_by_latitude(spark: SparkSession, folder: str) -> DataFrame:
    """Return measures ranked by latitude (rounded half-even to whole degrees) and city name."""
    with_site = _read_valid_observations(spark, folder).filter(all_not_null(*SITE_KEY))
    measures = materialize(with_site.select(*LANDING_ORDER, *SITE_KEY, *MAIN_MEASURES))
    ranked = sort_with_rank(measures, [F.rint("lat"), F.col("city_name")], "sort_rank")
    return ranked.select(*LANDING_ORDER, "sort_rank", *SITE_KEY, *MAIN_MEASURES)


def city_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily temperature statistics and the most frequent forecast per city from deduplicated readings."""
    forecasts = F.transform(
        elements(F.col("weather")), lambda condition: get_path_text(condition, "main")
    )
    deduplicated = readings(
        _read_valid_observations(spark, folder),
        "temperature",
        forecasts.alias("forecasts"),
    )
    exploded = deduplicated.select(
        "*", F.posexplode_outer("forecasts").alias("place", "forecast")
    )

    # Each reading explodes to one row per forecast. Take its metrics from the first row only to avoid double counting.
    is_first = F.ifnull(F.col("place"), F.lit(0)) == 0
    temperature = F.when(is_first, F.col("temperature"))
    per_forecast = exploded.groupBy(
        "api_id", F.to_date("ts").alias("reading_date"), "forecast"
    ).agg(
        F.count("forecast").alias("mentions"),
        F.count_if(is_first).alias("readings"),
        F.min(temperature).alias("lowest"),
        F.max(temperature).alias("highest"),
        F.sum(temperature).alias("total"),
        F.count(temperature).alias("measured"),
    )
    return per_forecast.groupBy("api_id", "reading_date").agg(
        F.sum("readings").alias("readings"),
        F.min("lowest").alias("min_temperature"),
        F.max("highest").alias("max_temperature"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("mean_temperature"),
        F.min_by("forecast", F.struct(-F.col("mentions"), "forecast")).alias(
            "top_forecast"
        ),
    )


def approx_measure_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 1000
) -> DataFrame:
    """Return the min, max and approximate 5th, 50th and 95th percentiles of the main measures per country.

    The rank error of each percentile is at most the number of values divided by ``accuracy``.
    """
    measure_names = ["temperature", "pressure", "humidity", "wind_speed"]
    unpivoted = _read_valid_observations(spark, folder).unpivot(
        "country", measure_names, "measure_name", "value"
    )
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx("value", list(probabilities.values()), accuracy)
    return (
        unpivoted.filter(F.isnotnull("value"))
        .groupBy("country", "measure_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def city_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster API city ids that share a site, directly or transitively, using connected components.

    Each id is linked only to the lowest id of a site, so a site with many ids adds just one edge per id.
    """
    keyed = _read_valid_observations(spark, folder).filter(F.isnotnull("api_id"))
    edges = with_min_id(
        materialize(keyed.select("api_id", *SITE_KEY).distinct()),
        SITE_KEY,
        "api_id",
        "first",
    )
    components = connected_components(edges, "api_id", "first").toDF("api_id", "root")

    # Attribute each site to its lowest id so that it is counted once per cluster.
    site_counts = edges.groupBy("api_id").agg(
        F.count_if(F.col("api_id") == F.col("first")).alias("sites")
    )
    clustered = site_counts.join(components, "api_id", "left").withColumn(
        "cluster_id", F.coalesce("root", "api_id")
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_ids"), F.sum("sites").alias("cluster_sites")
    )
    return lookup_join(clustered, cluster_sizes, ["cluster_id"]).select(
        "api_id", *cluster_sizes.columns
    )


def _read_valid_observations(spark: SparkSession, folder: str) -> DataFrame:
    return OBSERVATION_FORMAT.sound(weather_responses(spark, folder))
