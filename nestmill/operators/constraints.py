"""Integrity constraints as queries. Each returns its violations, so a valid table returns no rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.functions.access import member
from nestmill.operators.joins import all_not_null, lookup_join, union_with_label


class ConstraintError(ValueError):
    """Raised when stored rows violate a required constraint."""


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a NULL or are duplicated, with ``problem`` and ``row_count``."""
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    problem = F.when(~all_not_null(*keys), "null_key").when(
        F.col("row_count") > 1, "duplicate"
    )
    return key_counts_df.select(*keys, problem.alias("problem"), "row_count").filter(
        F.isnotnull("problem")
    )


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent. Keys containing a NULL are not violations."""
    return lookup_join(
        child.filter(all_not_null(*keys)), parent.select(*keys).distinct(), keys, "anti"
    )


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a NULL in any of the given columns."""
    return df.filter(~all_not_null(*columns))


def length_violations(df: DataFrame, code_col: str, max_length: int) -> DataFrame:
    """Return rows where ``code_col`` is longer than ``max_length``, with ``code_length``.

    Trailing spaces are treated as padding and ignored.
    """
    return df.withColumn("code_length", F.length(F.rtrim(code_col))).filter(
        F.col("code_length") > max_length
    )


def required_path_counts(
    df: DataFrame, record: Column, paths: Sequence[str]
) -> DataFrame:
    """For each dotted path, count the records where it is missing and those where it is JSON null."""
    path_stats = []
    for path in paths:
        value = member(record, *path.split("."))
        path_stats.append(
            F.struct(
                F.lit(path).alias("required_path"),
                F.count("*").alias("records"),
                F.count_if(F.isnull(value)).alias("absent_count"),
                F.count_if(F.is_variant_null(value)).alias("null_count"),
            )
        )
    counts_df = df.agg(F.array(*path_stats).alias("counts")).select(F.inline("counts"))
    return counts_df.withColumn(
        "passed", F.col("absent_count") + F.col("null_count") == 0
    )


def enforce_constraints(**violations: DataFrame) -> None:
    """Run the named checks as one job and raise ``ConstraintError`` if any of them returns rows."""
    violations_df = union_with_label(
        "rule", **{rule: df.select() for rule, df in violations.items()}
    )
    if violation_counts := sorted(violations_df.groupBy("rule").count().collect()):
        raise ConstraintError(
            ", ".join(f"{rule}: {count} violations" for rule, count in violation_counts)
        )
