"""Incrementally load a folder of JSON files into one typed table with schema evolution.

A record is a top-level JSON object or an object element of a top-level array. Each top-level key maps to a
column of the narrowest type that fits all values seen so far. The key and type are stored in the
column metadata, so they are updated in the same commit as the rows.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import as_array, is_given, is_object, members
from nestmill.functions.inference import (
    common_type,
    compatible_type_mask,
    narrowest_type,
    make_unique_column_name,
)
from nestmill.functions.parsing import canonical
from nestmill.functions.readers import READERS_BY_TYPE
from nestmill.operators.staging import create_literal_df
from nestmill.operators.unnest import unnest_members
from nestmill.sources.capture import CaptureMetadata
from nestmill.sources.lines import read_lines
from nestmill.sources.warehouse import Batch, Table, Warehouse
from nestmill.streaming.runner import process_available
from nestmill.streaming.uploads import land_lines

_RECORD_KEY = ("file_path", "line_no", "pos")
_CHANGES_SCHEMA = (
    "batch_no bigint, attr string, column_name string, old_type string, new_type string"
)


class KeyColumn(NamedTuple):
    """Name and type of the column that stores a JSON key."""

    name: str
    column_type: str


def load_json_files(
    spark: SparkSession, input_path: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load new JSON Lines files from a folder into the typed ``records`` table and return that table.

    The schema is inferred: columns are added and widened as needed, and logged in ``column_changes``. Raw lines
    are stored in ``landed_lines`` or ``rejected_lines``, and non-record values in ``stray_values``.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "files")
    handler = functools.partial(extend_records, CaptureMetadata())
    process_available(
        read_lines(spark, input_path, streaming=True), handler, warehouse, "records"
    )
    return warehouse.read("records")


def extend_records(
    capture: CaptureMetadata, lines: DataFrame, warehouse: Warehouse, batch: Batch
) -> None:
    """Land lines and append their records. Widening a column rebuilds the table from all landed lines."""
    values_df = _values(land_lines(capture, lines, warehouse, batch))
    table = warehouse.table("records")
    if table.has(batch):
        return
    value = F.col("value")
    reason = (
        F.when(F.isnull("pos"), "empty_list").otherwise("not_an_object").alias("reason")
    )
    invalid_df = values_df.filter(~is_object(value)).select(
        *_RECORD_KEY, reason, canonical(value).alias("value_json")
    )
    warehouse.table("stray_values").append(invalid_df, batch)

    existing = get_key_columns(table.read()) if table.exists() else {}
    columns = _evolve_columns(existing, values_df)
    changes = [
        (
            batch.number,
            attr,
            column.name,
            existing[attr].column_type if attr in existing else None,
            column.column_type,
        )
        for attr, column in columns.items()
        if column != existing.get(attr)
    ]
    warehouse.table("column_changes").append(
        create_literal_df(warehouse.spark, changes, _CHANGES_SCHEMA), batch
    )
    if table.exists() and existing.items() <= columns.items():
        _append(table, _build_typed_records(values_df, columns), batch)
    else:
        table.replace(
            _build_typed_records(_values(warehouse.read("landed_lines")), columns),
            batch,
        )


def get_key_columns(records_df: DataFrame) -> dict[str, KeyColumn]:
    """Return the mapping from JSON key to column, read from the ``records`` column metadata."""
    key_fields = (field for field in records_df.schema if "attr" in field.metadata)
    return {
        field.metadata["attr"]: KeyColumn(field.name, field.metadata["column_type"])
        for field in key_fields
    }


def unpivot_records(records_df: DataFrame) -> DataFrame:
    """Unpivot the ``records`` table to one row per non-NULL cell, with its JSON key and column type."""

    def build_cell(attr: str, column: KeyColumn) -> Column:
        value, null = F.col(column.name), F.lit(None)
        values = (null, value) if column.column_type == "double" else (value, null)
        return F.when(
            F.isnotnull(value),
            F.struct(F.lit(attr), F.lit(column.column_type), *values).cast(cell_type),
        )

    cell_type = "struct<attr: string, column_type: string, text_value: string, double_value: double>"
    cells = F.array(
        F.lit(None).cast(cell_type),
        *(build_cell(*entry) for entry in get_key_columns(records_df).items()),
    )
    return records_df.select(*_RECORD_KEY, F.inline(F.array_compact(cells)))


def _values(landed_df: DataFrame) -> DataFrame:
    return landed_df.select(
        *_RECORD_KEY[:2],
        F.posexplode_outer(as_array(F.col("doc"))).alias("pos", "value"),
    )


def _evolve_columns(
    existing: dict[str, KeyColumn], values_df: DataFrame
) -> dict[str, KeyColumn]:
    masks_df = unnest_members(values_df, F.col("value")).select(
        "attr", compatible_type_mask(F.col("val")).alias("fits")
    )
    columns = dict(existing)
    used_names = {
        *_RECORD_KEY,
        "load_id",
        *(column.name for column in existing.values()),
    }
    for attr, inferred_type in sorted(
        masks_df.groupBy("attr").agg(narrowest_type(F.bit_and("fits"))).collect()
    ):
        name, current_type = existing.get(attr) or (
            make_unique_column_name([attr], used_names),
            inferred_type,
        )
        columns[attr] = KeyColumn(name, common_type(current_type, inferred_type))
    return columns


def _build_typed_records(
    values_df: DataFrame, columns: dict[str, KeyColumn]
) -> DataFrame:
    def cast_column(attr: str, column: KeyColumn) -> Column:
        reader = READERS_BY_TYPE.get(column.column_type, canonical)
        typed = F.when(is_given(F.col(column.name)), reader(F.col(column.name)))
        return typed.alias(
            column.name, metadata={"attr": attr, "column_type": column.column_type}
        )

    df = values_df.select(
        *_RECORD_KEY, members(F.col("value")).alias("_members")
    ).filter(F.isnotnull("_members"))
    raw_cols = (
        F.try_element_at("_members", F.lit(attr)).alias(column.name)
        for attr, column in columns.items()
    )
    return df.select(*_RECORD_KEY, *raw_cols).select(
        *_RECORD_KEY, *(cast_column(*entry) for entry in columns.items())
    )


def _append(table: Table, df: DataFrame, batch: Batch) -> None:
    table.add_columns(df.schema)
    table.append(df, batch)
