"""Tests for the relational operators, including their behavior under data skew."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from nestmill.operators import changes, constraints, joins, normalize, ordering
from nestmill.operators.components import connected_components
from nestmill.operators.quantiles import exact_median
from tests.inputs import assert_rows, assert_sequential_ids, group_by, collect_rows
from tests.settings import session_settings

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows share one hot key and a few have a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 101 > 0 THEN concat('k😀', id % 97) END AS key",
        "timestamp_micros(1700000000000000 + id * 7919 % 1000) AS moment",
        "id * 1000000000000003 AS serial",
    )


def get_max_partition_size(df):
    partition_ids = df.select(
        F.spark_partition_id().alias("part"), F.hash(*df.columns).alias("row")
    )
    return max(
        map(len, group_by(collect_rows(partition_ids), lambda row: row[0]).values())
    )


def test_row_number_matches_global_window_and_stays_distributed(skewed):
    order_cols = ["key", "moment", "serial"]
    numbered = ordering.with_row_number(skewed.repartition(5), order_cols, "number")
    assert_rows(
        numbered,
        collect_rows(
            skewed.withColumn(
                "number", F.row_number().over(Window.orderBy(*order_cols))
            )
        ),
    )
    assert get_max_partition_size(numbered) < ROW_COUNT / 4


def test_rank_matches_global_window_and_splits_ties_across_partitions(skewed):
    ranked = ordering.sort_with_rank(skewed, [F.col("key")], "rank")
    rows = collect_rows(ranked)
    assert_rows(
        rows,
        collect_rows(skewed.withColumn("rank", F.rank().over(Window.orderBy("key")))),
    )
    assert [row[-1] for row in rows] == sorted(row[-1] for row in rows)
    assert get_max_partition_size(ranked) < ROW_COUNT / 4


def test_lag_crosses_partition_boundaries_of_hot_key(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lagged = ordering.with_lag(
            skewed, "key", ["moment", "serial"], "serial", "before"
        )
        assert get_max_partition_size(lagged) < ROW_COUNT / 3
    window = Window.partitionBy("key").orderBy("moment", "serial")
    assert_rows(
        lagged, collect_rows(skewed.withColumn("before", F.lag("serial").over(window)))
    )


def test_surrogate_keys_are_stable_across_repartitioning_and_appends(skewed):
    initial_dim = normalize.dimension(
        skewed.filter("key < 'k😀5' OR key IS NULL"), ["key"], "key_id"
    )
    shuffled = (
        skewed.filter("key < 'k😀5' OR key IS NULL")
        .orderBy(F.desc("serial"))
        .repartition(3)
    )
    assert_rows(
        normalize.dimension(shuffled, ["key"], "key_id"), collect_rows(initial_dim)
    )
    rows = collect_rows(
        initial_dim.union(
            normalize.get_new_dimension_rows(initial_dim, skewed, ["key"], "key_id")
        )
    )
    assert_sequential_ids((key, key_id) for key_id, key in rows)
    assert len(rows) == 99


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        joined = joins.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == ROW_COUNT
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_latest_record_takes_all_values_from_same_row(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
        "key string, at int, value string",
    )
    assert_rows(
        joins.get_latest_records(df, ["key"], ["at"], seen=F.count("*")),
        [("a", 2, None, 2), (None, 1, "x", 1)],
    )


def test_repeat_rows_across_chunks(spark):
    counts = spark.createDataFrame(
        [(n,) for n in (None, -1, 0, 1, 10_000, 20_001)], "times int"
    )
    copies = joins.repeat_rows(counts, F.col("times"), "copy")
    assert_rows(
        copies,
        [(times, copy) for times in (1, 10_000, 20_001) for copy in range(times)],
    )


def test_exact_median_across_value_ranges(spark):
    rng = random.Random(3)
    groups = {
        f"g{size}": [rng.randint(-(2**31), 2**31 - 1) for _ in range(size)]
        for size in (1, 2, 7, 50)
    }
    groups |= {
        None: [5, 5, 5, 9],
        "edge": [65535, 65536],
        "ties": [rng.randint(-3, 3) for _ in range(200)],
    }
    df = spark.createDataFrame(
        [(g, v) for g, values in groups.items() for v in [*values, None]],
        "g string, v int",
    )
    medians = exact_median(df.groupBy("g", "v").count(), ["g"], "v", "count", "median")
    assert_rows(
        medians, [(g, float(statistics.median(values))) for g, values in groups.items()]
    )


@pytest.mark.parametrize("batch_size", [10, 10_000])
def test_connected_components_on_long_chain_and_star_graphs(spark, batch_size):
    chain = random.Random(5).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (500, 500),
        (600, None),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        roots = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
        )
    assert_rows(
        roots,
        [
            *((n, -100) for n in range(-99, 100)),
            *((n, 1000) for n in [*range(1001, 1100), 2000]),
        ],
    )


def test_update_from_applies_matched_nulls_and_preserves_unmatched_rows(spark):
    target = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "id int, value string"
    )
    source = spark.createDataFrame(
        [(1, None), (None, "x"), (9, "y")], "id int, value string"
    )
    updated = changes.update_from(target, source, ["id"], flag="hit")
    assert_rows(updated, [(1, None, True), (2, "b", False), (None, "c", False)])


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n int")
    assert_rows(changes.delete_where(df, F.col("n") < 2), [(2,), (None,)])


def test_conform_to_schema_resolves_by_name_with_defaults_and_strict_casts(spark):
    schema = StructType(
        [
            changes.field_with_default("a", IntegerType(), 7),
            StructField("b", IntegerType()),
        ]
    )
    assert_rows(
        changes.conform_to_schema(spark.sql("SELECT '2' AS b"), schema), [(7, 2)]
    )
    assert_rows(
        changes.conform_to_schema(spark.sql("SELECT 2 AS b, NULL AS a"), schema),
        [(None, 2)],
    )
    with pytest.raises(ValueError, match="no column c"):
        changes.conform_to_schema(spark.sql("SELECT 1 AS c"), schema)
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="98000.0"
    ):
        changes.conform_to_schema(spark.sql("SELECT '98000.0' AS b"), schema).collect()


def test_enforce_constraints_reports_each_violated_constraint(spark):
    df = spark.createDataFrame([(1,), (1,), (5,), (None,)], "id bigint")
    constraints.enforce_constraints(
        clean=constraints.primary_key_violations(spark.range(3), ["id"])
    )
    with pytest.raises(
        constraints.ConstraintError, match="key: 2 violations, parent: 1 violations"
    ):
        constraints.enforce_constraints(
            key=constraints.primary_key_violations(df, ["id"]),
            parent=constraints.foreign_key_violations(df, spark.range(3), ["id"]),
        )


def test_update_columns_reads_original_values_and_preserves_types(spark):
    swapped = changes.update_columns(
        spark.sql("SELECT 1 AS a, '2' AS b"), a=F.col("b"), b=F.col("a")
    )
    assert_rows(swapped, [(2, "1")])
