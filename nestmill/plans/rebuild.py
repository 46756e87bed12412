"""Run the people, jobs and weather loads from one entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.operators.joins import union_with_label
from nestmill.plans.jobs import load_jobs
from nestmill.plans.people import load_people
from nestmill.plans.weather import load_weather
from nestmill.sources.formats import job_responses, people_lines, weather_responses
from nestmill.sources.warehouse import Batch, Warehouse

_LOADS = {
    "people": (people_lines, load_people, ["people"]),
    "jobs": (job_responses, load_jobs, ["jobs", "job_locations", "job_location_links"]),
    "weather": (
        weather_responses,
        load_weather,
        ["observations", "cities", "measures", "forecasts", "city_forecast_links"],
    ),
}


def rebuild_all_tables(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    start_over: bool = False,
) -> DataFrame:
    """Run the three loads, each in its own namespace, and return the row counts of the main tables.

    Writing ``row_counts`` marks a rebuild as complete. Until then, calling again resumes it and skips
    completed tables; afterwards it starts a new rebuild. ``start_over`` first drops all views and tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "rebuild")
    namespaces = {name: warehouse.section(name) for name in _LOADS}
    row_counts = warehouse.table("row_counts")
    if start_over:
        for namespace in namespaces.values():
            namespace.drop_all()

    batch = Batch("rebuilds", (row_counts.progress("rebuilds") or 0) + 1)
    counts = {}
    for name, (read_fn, load_fn, main_tables) in _LOADS.items():
        load_fn(read_fn(spark, folder), namespaces[name], run=f"rebuild {batch.number}")
        counts |= {
            table: namespaces[name].read(table).agg(F.count("*").alias("row_count"))
            for table in main_tables
        }
    row_counts.replace(union_with_label("table_name", **counts), batch)
    return row_counts.read()
