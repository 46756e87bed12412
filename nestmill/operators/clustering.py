"""K-means over weighted sets, each treated as a binary vector.

MLlib's k-means ignores weights during initialization. Key sets consist of a few high-weight points
among many one-off outliers, so it would seed from the outliers. Here the initial centroids are weighted
samples from all sets. Centroids are then kept in a table keyed by item, so dimensionality is unbounded.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.operators.joins import lookup_join
from nestmill.operators.staging import iterate_until

_DRAWS_PER_SEED = 8

# Minimum distance reduction needed to reassign a set, so rounding errors cannot prevent convergence.
_MIN_IMPROVEMENT = 1e-6


def cluster_sets(
    sets_df: DataFrame, items_col: str, weight_col: str, num_clusters: int
) -> DataFrame:
    """Run k-means to convergence on materialized, distinct string sets and return (``items_col``, cluster)."""
    points_df = sets_df.select(items_col, weight_col).toDF("items", "weight")
    initial_cluster = _argmin(_seed_distances(points_df, num_clusters) or [F.lit(0)])
    initial_df = points_df.withColumns(
        {
            "set_id": F.monotonically_increasing_id(),
            "cluster": initial_cluster,
            "moved": F.lit(True),
        }
    )
    converged_df = iterate_until(
        initial_df,
        lambda df: _reassign_clusters(df, num_clusters),
        lambda df: df.filter("moved").isEmpty(),
    )
    return converged_df.select(F.col("items").alias(items_col), "cluster")


def _seed_distances(points_df: DataFrame, num_clusters: int) -> list[Column]:
    """Choose seeds with greedy k-means++ and return a squared-distance expression for each."""
    distances: list[Column] = []
    while len(distances) < num_clusters:
        sampling_weight = F.col("weight") * (
            F.array_min(F.array(*distances)) if distances else 1
        )
        sample_exprs = (
            _weighted_sample(sampling_weight, len(distances), trial)
            for trial in range(_DRAWS_PER_SEED)
        )
        samples = points_df.filter(sampling_weight > 0).agg(*sample_exprs).first()
        if samples[0] is None:
            break
        candidates = [
            _squared_distance(seed) for seed in sorted(set(map(tuple, samples)))
        ]
        min_distances = (
            F.array_min(F.array(*distances, candidate)) for candidate in candidates
        )
        costs = points_df.agg(
            *(F.sum(F.col("weight") * distance) for distance in min_distances)
        ).first()
        distances.append(candidates[costs.index(min(costs))])
    return distances


def _weighted_sample(weight: Column, *salt: int) -> Column:
    """Return an aggregate that samples one set with probability proportional to ``weight``, using exponential keys."""
    uniform = (F.pmod(F.xxhash64("items", *map(F.lit, salt)), F.lit(1 << 52)) + 1) / (
        1 << 52
    )
    return F.min_by("items", -F.log(uniform) / weight)


def _squared_distance(seed: tuple[str, ...]) -> Column:
    intersection = F.array_intersect(
        "items", F.from_json(F.lit(json.dumps(seed)), "array<string>")
    )
    return F.size("items") + len(seed) - 2 * F.size(intersection)


def _argmin(values: list[Column]) -> Column:
    indexed = F.transform(
        F.array(*values), lambda value, index: F.struct(value, index.alias("place"))
    )
    return F.array_min(indexed)["place"]


def _reassign_clusters(assignments_df: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each set to the nearest centroid. Its own squared norm is constant across centroids and is omitted."""
    weight_sums = [
        F.sum(F.when(F.col("cluster") == i, F.col("weight")).otherwise(0))
        for i in range(num_clusters)
    ]
    cluster_sizes = assignments_df.agg(*weight_sums).first()
    items_df = assignments_df.select(
        "set_id", "cluster", "weight", F.explode("items").alias("item")
    )
    means = (
        weight_sum / max(size, 1)
        for weight_sum, size in zip(weight_sums, cluster_sizes)
    )
    centroids_df = items_df.groupBy("item").agg(F.array(*means).alias("shares"))
    coords = [F.col("shares")[i] for i in range(num_clusters)]
    squared_norms = centroids_df.agg(
        *(F.sum(coord * coord) for coord in coords)
    ).first()

    dot_products_df = (
        lookup_join(items_df, centroids_df, ["item"])
        .groupBy("set_id")
        .agg(F.array(*map(F.sum, coords)).alias("products"))
    )
    distances = [
        (squared_norm or 0.0) - 2 * F.ifnull(F.col("products")[i], F.lit(0.0))
        for i, squared_norm in enumerate(squared_norms)
    ]
    should_reassign = (
        F.array_min(F.array(*distances))
        < F.get(F.array(*distances), "cluster") - _MIN_IMPROVEMENT
    )
    updates = {
        "cluster": F.when(should_reassign, _argmin(distances)).otherwise(
            F.col("cluster")
        ),
        "moved": should_reassign,
    }
    return (
        assignments_df.join(dot_products_df, "set_id", "left")
        .withColumns(updates)
        .drop("products")
    )
