"""Tests for the ML models, with predictions evaluated on holdout data."""

import json
import statistics
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from nestmill.plans import models
from nestmill.sources.formats import feed_documents
from tests.inputs import (
    Inputs,
    assert_rows,
    group_by,
    latest_per_key,
    collect_rows,
    sound,
    write_tables,
)
from tests.json_model import canonical

CUTOFF_TIMESTAMP = datetime(2024, 3, 4, tzinfo=UTC)
EARLY_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def larger(request, data_dir):
    """Return input tables large enough for model training."""
    return Inputs(request.config.getoption("--tables", None) or data_dir / "sf0.01")


def test_feed_predictions_are_accurate_and_reproducible_from_saved_model(
    spark, larger, tmp_path
):
    model_path = str(tmp_path / "model")
    actual = collect_rows(
        models.predict_document_feed(spark, larger.folder, model_path)
    )
    holdout = {
        d.doc_id: d
        for d in larger.documents
        if d.feed is None or d.captured_at >= CUTOFF_TIMESTAMP
    }
    assert_rows(
        [row[:2] for row in actual], [d("doc_id feed") for d in holdout.values()]
    )
    assert (
        statistics.mean(feed == pred for _, feed, pred in actual if feed is not None)
        >= 0.75
    )
    assert {row[2] for row in actual} <= {
        d.feed for d in larger.documents if d.doc_id not in holdout
    }
    doc_predictions = {
        (canonical(holdout[doc_id].doc), pred) for doc_id, _, pred in actual
    }
    assert len(doc_predictions) == len(dict(doc_predictions))

    scored_df = models.predict_document_feeds(
        feed_documents(spark, larger.folder), model_path
    )
    assert set(
        collect_rows(scored_df.select("doc_id", "feed", "predicted_feed"))
    ) >= set(actual)


def test_maximum_pay_model_beats_constant_ratio_baseline(spark, larger):
    jobs = [
        job
        for job in latest_per_key(sound(larger.postings), "id")
        if (job.minimum or 0) > 0
    ]
    split = group_by(
        jobs,
        lambda job: job.captured_at < CUTOFF_TIMESTAMP
        and (job.maximum or 0) >= job.minimum,
    )
    actual = collect_rows(models.predict_job_maximum(spark, larger.folder))
    assert_rows(
        [row[:3] for row in actual], [job("id minimum maximum") for job in split[False]]
    )
    assert all(low <= pred < np.inf for _, low, _, pred in actual)

    baseline_ratio = statistics.median(job.maximum / job.minimum for job in split[True])
    eval_rows = [
        (low, high, pred) for _, low, high, pred in actual if (high or 0) >= low
    ]
    error = statistics.median(abs(pred - high) / high for _, high, pred in eval_rows)
    assert error <= 0.6 * statistics.median(
        abs(low * baseline_ratio - high) / high for low, high, _ in eval_rows
    )


def test_predictions_are_null_without_training_rows(spark, inputs):
    for predict in (models.predict_document_feed, models.predict_job_maximum):
        assert {
            row[-1]
            for row in collect_rows(
                predict(spark, inputs.folder, trained_before=EARLY_TIMESTAMP)
            )
        } == {None}


def test_predicts_with_single_training_row(spark, tmp_path):
    def make_rows(id_col, *bodies):
        timestamps = (EARLY_TIMESTAMP, CUTOFF_TIMESTAMP)
        return [
            {id_col: n, "feed": "", "response": b, "captured_at": timestamps[n]}
            for n, b in enumerate(bodies)
        ]

    folder = write_tables(
        tmp_path,
        api_documents=make_rows("doc_id", "{}", "[null]"),
        job_responses=make_rows(
            "response_id",
            '[{"id":1,"minimum":2,"maximum":3}]',
            '[{"id":2,"minimum":10}]',
        ),
    )
    assert_rows(models.predict_document_feed(spark, folder), [(1, "", "")])
    assert_rows(models.predict_job_maximum(spark, folder), [("2", 10, None, 15.0)])
    assert_rows(models.cluster_document_shapes(spark, folder), [(0, 0, 0)])


def test_imputed_temperatures_match_numpy_least_squares(spark, larger):
    def features(o):
        return [1, abs(o.lat), o.pressure, o.humidity]

    usable = [
        o for o in sound(larger.observations) if None not in o("lat pressure humidity")
    ]
    train = [o for o in usable if o.temperature is not None]
    coefs = np.linalg.lstsq(
        np.array([features(o) for o in train]), [o.temperature for o in train]
    )[0]
    expected = [
        (*o("response_id pos"), float(coefs @ features(o)), len(train))
        for o in usable
        if o.temperature is None
    ]
    assert_rows(models.fill_missing_temperature(spark, larger.folder), expected)


@pytest.mark.parametrize("second", ["0.1d", "id * 0.3d + 7"])
def test_constant_or_collinear_predictor_yields_null_predictions(spark, second):
    df = spark.range(50).selectExpr("id AS a", f"{second} AS b", "id % 7 AS y")
    prediction, count = models.fit_least_squares(df, ["a", "b"], "y")
    assert (set(collect_rows(df.select(prediction))), count) == ({(None,)}, 50)


def test_shape_clustering_reduces_within_cluster_variance(spark, larger):
    def sum_of_squares(group):
        return sum(
            n - n * n / len(group)
            for n in Counter(key for d in group for key in d.doc).values()
        )

    actual = collect_rows(models.cluster_document_shapes(spark, larger.folder))
    assert_rows(
        [row[:2] for row in actual], [(d.doc_id, len(d.doc)) for d in larger.objects]
    )
    cluster_by_doc = {doc_id: cluster_id for doc_id, _, cluster_id in actual}
    assert set(cluster_by_doc.values()) <= set(range(8))
    shape_clusters = {
        (frozenset(d.doc), cluster_by_doc[d.doc_id]) for d in larger.objects
    }
    assert len(shape_clusters) == len(dict(shape_clusters))
    groups = group_by(larger.objects, lambda d: cluster_by_doc[d.doc_id]).values()
    assert sum(map(sum_of_squares, groups)) <= 0.6 * sum_of_squares(larger.objects)


def test_wide_disjoint_shapes_get_separate_clusters(spark, tmp_path):
    shapes = [
        json.dumps({f"{shape} {key}": 0 for key in range(1100)}) for shape in range(8)
    ]
    rows = [{"doc_id": doc_id, "response": shapes[doc_id % 8]} for doc_id in range(20)]
    clustered = collect_rows(
        models.cluster_document_shapes(
            spark, write_tables(tmp_path, api_documents=rows)
        )
    )
    assert (
        len({(doc_id % 8, cluster) for doc_id, _, cluster in clustered})
        == len({row[2] for row in clustered})
        == 8
    )


def test_pay_model_handles_high_cardinality_employers(spark, tmp_path):
    def make_page(response_id, captured_at):
        postings = [
            {
                "id": f"{response_id} {n}",
                "organization": f"firm {n}",
                "minimum": 100,
                "maximum": 100 + 100 * (n % 2),
            }
            for n in range(1200)
        ]
        return {
            "response_id": response_id,
            "response": json.dumps(postings),
            "captured_at": captured_at,
        }

    folder = write_tables(
        tmp_path,
        job_responses=[make_page(1, EARLY_TIMESTAMP), make_page(2, CUTOFF_TIMESTAMP)],
    )
    errors = [
        abs(pred / high - 1)
        for *_, high, pred in collect_rows(models.predict_job_maximum(spark, folder))
    ]
    assert np.quantile(errors, 0.9) < 0.15
