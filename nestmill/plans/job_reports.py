"""Reports on job locations, open periods and pay."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestmill.functions.access import get_string, text_of
from nestmill.functions.scalars import has_state, state_of
from nestmill.operators.joins import all_not_null, lookup_join_null_safe
from nestmill.operators.quantiles import exact_median
from nestmill.operators.staging import materialize
from nestmill.operators.unnest import (
    distinct_element_texts,
    unnest_elements,
    unnest_texts,
)
from nestmill.plans.jobs import (
    explode_distinct_locations,
    latest_jobs,
    with_city_and_state,
)
from nestmill.sources.formats import CAPTURE_ORDER, POSTING_FORMAT, job_responses
from nestmill.sources.inputs import read_table

_SKETCH_GROUPS = 256


def job_locations_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total number of location elements and the exact count of distinct JSON values among them."""
    postings = POSTING_FORMAT.sound(job_responses(spark, folder))
    exploded = unnest_elements(postings, F.col("locations"), "loc_pos", "value")
    value = F.col("value")
    # Grouping by text alone would treat 40417 and "40417" as the same value.
    value_counts = exploded.groupBy(
        text_of(value).alias("text"), F.isnull(get_string(value)).alias("bare")
    ).count()
    return value_counts.agg(
        F.ifnull(F.sum("count"), F.lit(0)).alias("elements"),
        F.count("*").alias("distinct_locations"),
    )


def frequent_job_locations(
    spark: SparkSession, folder: str, min_share: float = 0.005
) -> DataFrame:
    """Find the locations that account for at least ``min_share`` of all occurrences and would skew joins.

    Tasks shuffle frequent-item sketches instead of every distinct string. The count error is below a
    fifth of ``min_share`` of the total, so the threshold is lowered by that much to avoid false negatives.
    """
    postings = POSTING_FORMAT.sound(job_responses(spark, folder))
    exploded = unnest_texts(postings, F.col("locations"), "loc_pos", "loc")
    k = F.lit(math.ceil(10 / min_share))
    max_items_tracked = F.lit(math.ceil(50 / min_share))
    top_k = F.call_function("approx_top_k", F.col("loc"), k, max_items_tracked).alias(
        "top"
    )
    # Merge sketches in groups so that no single task has to merge one from every input partition.
    task_group = (F.spark_partition_id() % _SKETCH_GROUPS).alias("task_group")
    groups = materialize(
        exploded.groupBy(task_group).agg(top_k, F.count("loc").alias("texts"))
    )
    counts = (
        groups.select(F.inline("top"))
        .groupBy("item")
        .sum("count")
        .toDF("loc", "count_estimate")
    )
    candidates = counts.filter(F.isnotnull("loc")).withColumn(
        "total", groups.agg(F.sum("texts")).scalar()
    )
    return candidates.filter(
        F.col("count_estimate") >= F.col("total") * (0.8 * min_share)
    )


def job_pay_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count current jobs per state and pay interval, with the range, means and median of pay.

    A job is counted once in each of its states, or under NULL if it has none.
    """
    group_cols = ["state", "rate_interval_code"]
    jobs = _read_current_jobs(spark, folder, "rate_interval_code", "minimum", "maximum")
    per_minimum = materialize(
        jobs.withColumn("state", F.explode_outer(_distinct_states()))
        .groupBy(*group_cols, "minimum")
        .agg(
            F.count("*").alias("jobs"),
            F.max("maximum").alias("highest"),
            F.sum(F.col("maximum").cast("double")).alias("sum_of_maximums"),
            F.count("maximum").alias("maximums"),
        )
    )
    jobs_with_minimum = F.sum(F.when(F.isnotnull("minimum"), F.col("jobs")))
    sum_of_minimums = F.sum(F.col("minimum").cast("double") * F.col("jobs"))
    totals = per_minimum.groupBy(*group_cols).agg(
        F.sum("jobs").alias("jobs"),
        F.min("minimum").alias("lowest_minimum"),
        F.max("highest").alias("highest_maximum"),
        F.try_divide(sum_of_minimums, jobs_with_minimum).alias("mean_minimum"),
        F.try_divide(F.sum("sum_of_maximums"), F.sum("maximums")).alias("mean_maximum"),
    )
    medians = exact_median(per_minimum, group_cols, "minimum", "jobs", "median_minimum")
    return lookup_join_null_safe(totals, medians, group_cols)


def open_jobs_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the current jobs that are open, opening and closing per state and day of the capture period.

    Each job emits +1 on its first day and -1 on the day after its last, so the cost does not depend
    on how long jobs stay open. Each state's running sum covers at most one row per day.
    """
    capture_date = F.to_date("captured_at")
    period = (
        read_table(spark, folder, "job_responses")
        .agg(F.min(capture_date), F.max(capture_date))
        .first()
    )
    first_day, last_day = (F.lit(day).cast("date") for day in period)
    start = F.col("start_date")
    end = F.col("end_date")
    clamped_start = F.greatest(start, first_day)
    clamped_end = F.least(end, last_day)

    def build_event(
        day: Column, delta: int, is_opening: Column, is_closing: Column
    ) -> Column:
        fields = {
            "day": day,
            "change": F.lit(delta),
            "opening": is_opening,
            "closing": is_closing,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    false_lit = F.lit(False)
    events = F.array(
        build_event(clamped_start, 1, start == clamped_start, false_lit),
        build_event(clamped_end, 0, false_lit, end == clamped_end),
        build_event(F.date_add(clamped_end, 1), -1, false_lit, false_lit),
    )
    jobs = _read_current_jobs(spark, folder, "start_date", "end_date").filter(
        F.isnotnull(start) & (clamped_start <= clamped_end)
    )
    per_day = (
        jobs.withColumn("state", F.explode(_distinct_states()))
        .select("state", F.inline(events))
        .groupBy("state", "day")
        .agg(
            F.sum("change").alias("change"),
            *(F.count_if(c).alias(c) for c in ("opening", "closing")),
        )
    )
    window = Window.partitionBy("state").orderBy("day")
    intervals = per_day.withColumns(
        {
            "open_jobs": F.sum("change").over(window),
            "until": F.date_sub(F.lead("day").over(window), 1),
        }
    ).filter(F.col("open_jobs") > 0)
    is_event_day = F.col("open_date") == F.col("day")
    return intervals.withColumn(
        "open_date", F.explode(F.sequence("day", "until"))
    ).select(
        "state",
        "open_date",
        "open_jobs",
        *(
            F.when(is_event_day, F.col(c)).otherwise(0).alias(c)
            for c in ("opening", "closing")
        ),
    )


def top_paying_jobs_per_city(
    spark: SparkSession, folder: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` current jobs per city and pay interval, ranked by maximum pay."""
    group_cols = ("city", "state", "rate_interval_code")
    detail_cols = ("position_title", "minimum", "maximum")
    jobs = _read_current_jobs(spark, folder, "rate_interval_code", *detail_cols)
    exploded = explode_distinct_locations(
        jobs.filter(all_not_null("maximum", "rate_interval_code"))
    )
    # Spark applies the rank limit in each task before the shuffle, so cities with many jobs do not cause skew.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("maximum"), "id")
    )
    ranked = with_city_and_state(exploded.filter(has_state(F.col("loc")))).withColumn(
        "pay_rank", rank
    )
    return ranked.filter(F.col("pay_rank") <= places).select(
        *group_cols, "pay_rank", "id", *detail_cols
    )


def _read_current_jobs(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    postings = POSTING_FORMAT.sound(job_responses(spark, folder))
    return latest_jobs(postings.select("id", *CAPTURE_ORDER, "locations", *columns))


def _distinct_states() -> Column:
    states = F.transform(distinct_element_texts(F.col("locations")), state_of)
    return F.array_distinct(F.array_compact(states))
