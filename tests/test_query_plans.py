"""Tests for physical plan properties that determine how jobs scale."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from nestmill.operators.staging import repartition_small_input
from nestmill.plans import (
    documents,
    exploration,
    job_reports,
    people,
    quality,
    searches,
    weather_reports,
)
from nestmill.plans.jobs import jobs_api_to_analysis
from nestmill.plans.weather import weather_api_to_analysis
from nestmill.sources.formats import OBSERVATION_FORMAT, weather_responses
from tests.inputs import write_tables
from tests.settings import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        documents.document_path_extract,
        documents.distinct_documents,
        exploration.document_shapes,
        job_reports.top_paying_jobs_per_city,
        people.people_containment,
        people.people_key_tests,
        weather_reports.city_daily_weather,
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, inputs, plan_of, job):
    plan = plan_of(job(spark, inputs.folder))
    assert plan.count("parseJson(concat(") == 1
    assert "Python" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [
        searches.document_key_filters,
        searches.document_contained_by,
        quality.job_page_gaps,
    ],
)
def test_uses_only_equi_joins(spark, inputs, plan_of, job):
    plan = plan_of(job(spark, inputs.folder))
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan


def test_record_parsing_allows_predicate_pushdown_and_column_pruning(
    spark, inputs, plan_of
):
    observations = OBSERVATION_FORMAT.sound(weather_responses(spark, inputs.folder))
    plan = plan_of(
        observations.filter(
            F.col("captured_at") < datetime(2024, 3, 1, tzinfo=UTC)
        ).select("temperature")
    )
    assert "LessThan(captured_at," in plan
    assert "request_url" not in plan


def test_only_small_inputs_are_repartitioned_before_parsing(spark, plan_of):
    assert "Exchange" in plan_of(repartition_small_input(spark.range(1000)))
    assert "Exchange" not in plan_of(repartition_small_input(spark.range(10**10)))


def test_top_n_applies_window_group_limit_before_shuffle(spark, inputs, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        job_reports.top_paying_jobs_per_city(spark, inputs.folder)
    )


@pytest.mark.parametrize("job", [jobs_api_to_analysis, weather_api_to_analysis])
def test_analysis_views_use_skew_join_for_hot_key(spark, tmp_path, job):
    def make_response(index):
        city = "Hot" if index % 2 else f"Cold {index}"
        postings = [
            {"id": f"{index} {n}", "locations": [f"{city}, AA"]} for n in range(30)
        ]
        envelope = {
            "list": [
                {"name": city, "coord": {"lat": 1, "lon": 1}, "dt": index * 30 + n}
                for n in range(30)
            ]
        }
        return {
            "response_id": index,
            "response": json.dumps(
                postings if job is jobs_api_to_analysis else envelope
            ),
        }

    rows = [make_response(index) for index in range(100)]
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        view = job(
            spark, write_tables(tmp_path, job_responses=rows, weather_responses=rows)
        )
        assert len(view.collect()) == 3000
    assert "skew=true" in view._jdf.queryExecution().executedPlan().toString()
