"""Models that impute values missing after a load: feed labels, pay and temperatures."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import (
    elements,
    is_object,
    object_keys,
    members,
    get_path_text,
    type_of,
)
from nestmill.operators.clustering import cluster_sets
from nestmill.operators.joins import all_not_null
from nestmill.operators.staging import cached, materialize
from nestmill.plans.jobs import latest_jobs
from nestmill.session import scratch_path
from nestmill.sources.formats import (
    CAPTURE_ORDER,
    LANDING_ORDER,
    OBSERVATION_FORMAT,
    POSTING_FORMAT,
    feed_documents,
    job_responses,
    weather_responses,
)

_TRAINING_CUTOFF = datetime(2024, 3, 4, tzinfo=UTC)


def predict_document_feeds(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_feed`` to rows with a parsed ``doc``, using a saved model."""
    predictions = PipelineModel.load(model_path).transform(
        documents.withColumn("traits", _document_features())
    )
    return predictions.select(*documents.columns, "predicted_feed")


def predict_document_feed(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    trained_before: datetime = _TRAINING_CUTOFF,
) -> DataFrame:
    """Train on labelled documents captured before ``trained_before`` and predict the feed of all others.

    The model is naive Bayes over a document's keys and their types. It is saved at ``model_path``,
    which must not exist yet, for use by ``predict_document_feeds``.
    """
    is_training = F.isnotnull("feed") & (F.col("captured_at") < trained_before)
    columns = (
        "doc_id",
        "feed",
        is_training.alias("is_training"),
        _document_features().alias("traits"),
    )
    documents = materialize(feed_documents(spark, folder).select(*columns))
    scoring_df = documents.filter(~F.col("is_training"))

    # Most documents in a feed share the same features, so train on distinct feature sets weighted by count.
    with cached(
        documents.filter("is_training").groupBy("feed", "traits").count()
    ) as training_df:
        if training_df.isEmpty():
            return scoring_df.select(
                "doc_id", "feed", F.lit(None).cast("string").alias("predicted_feed")
            )
        indexer = StringIndexer(
            inputCol="feed", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(training_df)
        stages = [
            HashingTF(
                inputCol="traits",
                outputCol="features",
                numFeatures=1 << 13,
                binary=True,
            ),
            NaiveBayes(smoothing=0.001, weightCol="count"),
            IndexToString(
                inputCol="prediction", outputCol="predicted_feed", labels=indexer.labels
            ),
        ]
        model = Pipeline(stages=stages).fit(indexer.transform(training_df))
    model.save(model_path or scratch_path(spark, "feed_model"))
    return model.transform(scoring_df).select("doc_id", "feed", "predicted_feed")


def predict_job_maximum(
    spark: SparkSession, folder: str, trained_before: datetime = _TRAINING_CUTOFF
) -> DataFrame:
    """Train on pay ranges captured before ``trained_before`` and predict other jobs' maximum from their minimum.

    The model is a ridge regression of log(maximum / minimum) on title tokens, employer and pay
    interval, all hashed so that no term is out of vocabulary. The target is winsorized to limit the
    effect of mistyped amounts.
    """
    postings = POSTING_FORMAT.sound(job_responses(spark, folder), with_record=True)
    categoricals = {
        "employer": get_path_text(F.col("record"), "organization"),
        "interval": F.col("rate_interval_code"),
    }
    terms = F.concat(
        F.regexp_extract_all(
            F.lower(F.concat_ws("", "position_title")), F.lit(r"(?U)\w+"), 0
        ),
        F.array(
            *(
                F.concat_ws("", F.lit(f"{name}="), value)
                for name, value in categoricals.items()
            )
        ),
    )
    latest = latest_jobs(
        postings.select(
            "id", *CAPTURE_ORDER, "minimum", "maximum", terms.alias("terms")
        )
    )
    jobs = materialize(latest.filter(F.col("minimum") > 0))
    is_training = (F.col("captured_at") < trained_before) & (
        F.col("maximum") >= F.col("minimum")
    )
    training_df = jobs.filter(is_training)
    scoring_df = jobs.filter(~is_training.eqNullSafe(True))

    log_ratio = F.log(F.col("maximum") / F.col("minimum"))
    clip_bounds = training_df.agg(
        F.percentile_approx(log_ratio, [0.005, 0.995])
    ).first()[0]
    predicted = F.lit(None).cast("double")
    if clip_bounds is not None:
        stages = [
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True
            ),
            LinearRegression(regParam=1e-4, standardization=False, tol=1e-4),
        ]
        label = F.greatest(
            F.lit(clip_bounds[0]), F.least(log_ratio, F.lit(clip_bounds[1]))
        )
        scoring_df = (
            Pipeline(stages=stages)
            .fit(training_df.withColumn("label", label))
            .transform(scoring_df)
        )
        predicted = F.col("minimum") * F.exp(F.greatest("prediction", F.lit(0.0)))
    return scoring_df.select(
        "id", "minimum", "maximum", predicted.alias("predicted_maximum")
    )


def fill_missing_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing temperatures by least squares regression on absolute latitude, pressure and humidity."""
    valid_df = OBSERVATION_FORMAT.sound(weather_responses(spark, folder))
    predictors = ["abs_lat", "pressure", "humidity"]
    complete_df = valid_df.withColumn("abs_lat", F.abs("lat")).filter(
        all_not_null(*predictors)
    )
    observations = materialize(
        complete_df.select(*LANDING_ORDER, *predictors, "temperature")
    )
    prediction, row_count = fit_least_squares(
        observations.filter(F.isnotnull("temperature")), predictors, "temperature"
    )
    return observations.filter(F.isnull("temperature")).select(
        *LANDING_ORDER,
        prediction.alias("filled_temperature"),
        F.lit(row_count).cast("bigint").alias("training_rows"),
    )


def fit_least_squares(
    training_df: DataFrame, predictors: list[str], target: str
) -> tuple[Column, int]:
    """Fit a linear model from single-pass covariances and return its prediction expression and the row count.

    The expression is NULL if the solution is not unique, whereas an iterative solver would pick one.
    """
    columns = [*predictors, target]
    row_count, means, covariances = training_df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(x, y) for x in predictors for y in columns)),
    ).first()
    null_result = F.lit(None).cast("double"), row_count
    if row_count <= len(predictors):
        return null_result
    cov_matrix = np.reshape(covariances, (len(predictors), len(columns)))
    stddevs = np.sqrt(np.diag(cov_matrix))
    if not (
        np.isfinite(cov_matrix).all() and (stddevs > 1e-12 * np.abs(means[:-1])).all()
    ):
        return null_result
    correlations = cov_matrix[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.matrix_rank(correlations, tol=1e-12) < len(predictors):
        return null_result
    slopes = np.linalg.solve(correlations, cov_matrix[:, -1] / stddevs) / stddevs
    terms = (
        (F.col(name) - mean) * slope
        for name, mean, slope in zip(predictors, means, slopes.tolist())
    )
    return sum(terms, F.lit(means[-1])), row_count


def cluster_document_shapes(
    spark: SparkSession, folder: str, num_clusters: int = 8
) -> DataFrame:
    """Cluster JSON objects by their top-level keys with k-means, to suggest a few target tables.

    Each distinct key set is one point, weighted by its document count.
    """
    objects = feed_documents(spark, folder).filter(is_object(F.col("doc")))
    documents = materialize(
        objects.select("doc_id", object_keys(F.col("doc")).alias("keys"))
    )
    key_sets = materialize(documents.groupBy("keys").agg(F.count("*").alias("weight")))
    clustered = documents.join(
        cluster_sets(key_sets, "keys", "weight", num_clusters), "keys"
    )
    return clustered.select(
        "doc_id",
        F.array_size("keys").alias("key_count"),
        F.col("cluster").alias("cluster_no"),
    )


def _document_features() -> Column:
    """Build feature tokens for ``doc`` from its JSON type, its keys with their value types and its element types."""
    doc, empty_array = F.col("doc"), F.array()
    key_tokens = F.transform(
        F.map_entries(members(doc)), lambda m: F.concat_ws(":", type_of(m.value), m.key)
    )
    element_tokens = F.transform(
        elements(doc), lambda item: F.concat(F.lit("element "), type_of(item))
    )
    tokens = F.concat(
        F.array(type_of(doc)),
        F.ifnull(key_tokens, empty_array),
        F.ifnull(element_tokens, empty_array),
    )
    return F.sort_array(F.array_distinct(tokens))
