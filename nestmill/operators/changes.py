"""Inserts, updates and deletes as transformations that return a table's new contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from nestmill.operators.joins import lookup_join
from nestmill.operators.staging import quoted


def field_with_default(
    name: str, data_type: DataType, default: str | int | float | bool
) -> StructField:
    """Declare a column that uses ``default`` when an insert omits it."""
    return StructField(name, data_type, metadata={"default": default})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a DataFrame with the target schema by column name.

    Missing columns are filled with their default or NULL; explicit NULLs are preserved. Columns not
    in the schema raise ``ValueError`` immediately. A failed cast, or a NULL in a non-nullable column,
    fails the job that writes the rows.
    """
    input_types = dict(df.dtypes)
    if unknown_cols := sorted(set(input_types) - set(schema.names)):
        raise ValueError(f"the table has no column {', '.join(unknown_cols)}")
    columns = []
    for field in schema:
        if field.name not in input_types:
            value = F.lit(field.metadata.get("default")).cast(field.dataType)
        elif input_types[field.name] != field.dataType.simpleString():
            value = strict_cast(field.name, field.dataType)
        else:
            value = F.col(quoted(field.name))
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(F.lit(f"{field.name} must not be NULL"))
            )
        columns.append(value.alias(field.name))
    return df.select(*columns)


def strict_cast(name: str, data_type: DataType | str) -> Column:
    """Cast a column and fail on invalid values, regardless of the session's ANSI mode."""
    value = F.col(quoted(name))
    message = F.concat(
        F.lit(f"value does not fit the type of {name}: "), value.cast("string")
    )
    return F.when(
        F.isnotnull(value),
        F.coalesce(value.try_cast(data_type), F.raise_error(message)),
    )


def cast_columns(df: DataFrame, /, **types: DataType | str) -> DataFrame:
    """Strictly cast the named columns to the given types."""
    return df.withColumns(
        {name: strict_cast(name, data_type) for name, data_type in types.items()}
    )


def update_columns(df: DataFrame, /, **values: Column) -> DataFrame:
    """Update columns, preserving their types. Every expression is evaluated against the original row."""
    return cast_columns(
        df.withColumns(values), **{name: df.schema[name].dataType for name in values}
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true. Rows where it is NULL are kept."""
    return df.filter(~condition.eqNullSafe(True))


def update_from(
    target: DataFrame, source: DataFrame, keys: Sequence[str], flag: str | None = None
) -> DataFrame:
    """Overwrite columns of ``target`` with the same-named columns of ``source``, joining on ``keys``.

    The source must have at most one row per key. Matched rows take all source values, including NULLs,
    and unmatched rows are unchanged. ``flag`` names an optional column indicating whether the row matched.
    """
    update_cols = [name for name in source.columns if name not in keys]
    joined_df = lookup_join(
        target, source.select(*keys, F.struct(*update_cols).alias("_new")), keys
    )
    is_matched = F.isnotnull("_new")
    values = {
        name: F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name))
        for name in update_cols
    }
    if flag:
        values[flag] = is_matched
    return joined_df.withColumns(values).select(
        *dict.fromkeys([*target.columns, *values])
    )
