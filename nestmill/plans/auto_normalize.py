"""Normalize feeds with unknown schemas into relational tables, without a hand-written schema.

Documents are shredded into rows of cells (see ``operators.shredding``). Each feed is then profiled
independently of the others to infer its tables:

- an *entity* table, with a typed column for each frequent cell and nested objects flattened
- a *child* table for each frequent array at any depth, keyed by (doc_id, row_path), with ``parent_path``
- a *key_value* table, keyed the same way, for each frequent object with dynamic keys
- a *dimension* table and a *bridge* table for each frequent array of low-cardinality strings
- a denormalized view ``<entity table>_flat`` with one row per document and descendant row

Rare cells and values that do not match their column type are stored as JSON in ``leftovers``, so no data is lost.
"""

from __future__ import annotations

import functools
import json
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nestmill.functions.access import is_array, is_given, is_object, get_string
from nestmill.functions.inference import (
    compatible_type_mask,
    aggregate_type_masks,
    narrowest_type,
    make_unique_column_name,
)
from nestmill.functions.parsing import canonical
from nestmill.functions.readers import READERS_BY_TYPE
from nestmill.operators.joins import lookup_join, lookup_join_null_safe
from nestmill.operators.normalize import dimension
from nestmill.operators.shredding import find_maps, shred
from nestmill.operators.staging import (
    create_literal_df,
    materialize,
    quoted,
    with_computed,
)
from nestmill.sources.formats import CAPTURE_COLUMNS, read_valid_feed_responses
from nestmill.sources.loads import LoadRun
from nestmill.sources.warehouse import Warehouse

_TABLE_KEY = ("feed", "table_path")
_ROW_LOCATION_COLUMNS = ("doc_id", "row_path", "parent_path", "pos")
_KEY_COLUMNS = {
    "entity": ("doc_id", *CAPTURE_COLUMNS),
    "child": _ROW_LOCATION_COLUMNS,
    "key_value": (*_ROW_LOCATION_COLUMNS, "key"),
    "dimension": (*_ROW_LOCATION_COLUMNS, "value_id"),
}
_LAYOUT_SCHEMA = (
    "feed string, table_path string, table_name string, table_kind string, parent_table string, flat_view string, "
    "row_count bigint, column_name string, cell_path string, column_type string, value_count bigint"
)


class ColumnLayout(NamedTuple):
    """An inferred column and the number of rows that have a value for it."""

    name: str
    cell_path: str
    column_type: str
    value_count: int


@dataclass(frozen=True)
class TableLayout:
    """An inferred table. A dimension also has a bridge table named ``<name>_links``."""

    feed: str | None
    table_path: str
    name: str
    kind: str
    parent: str | None
    flat_view: str
    row_count: int
    columns: list[ColumnLayout]


def normalize_documents(
    documents: DataFrame,
    warehouse: Warehouse,
    min_frequency: float = 0.05,
    min_match_ratio: float = 0.9,
) -> list[TableLayout]:
    """Write tables and views for rows of (doc_id, feed, captured_at, captured_by) with a valid ``response``.

    An array becomes a table, and a cell a column, if it occurs in at least ``min_frequency`` of the enclosing rows.
    At any depth, a table also needs at least ``min_frequency ** 2`` rows per document in its feed.
    Each column gets the narrowest type that matches at least ``min_match_ratio`` of its values. The ``layouts``
    table describes the inferred schema. Documents with a NULL feed are treated as a single feed.
    """
    with LoadRun(warehouse) as load:
        valid_df = materialize(
            documents.select("doc_id", "feed", *CAPTURE_COLUMNS, "response")
        )
        rows = materialize(shred(valid_df, "response", find_maps(valid_df, "response")))
        layouts = _propose_layouts(
            _profile_tables(rows, min_frequency, min_match_ratio),
            min_frequency,
            min_match_ratio,
        )
        layouts_df = materialize(_layouts_to_df(warehouse.spark, layouts))
        partitioned_df = materialize(
            _with_table_names(rows, layouts_df), partition_by="table_name"
        )

        table_builders = {
            "layouts": lambda: layouts_df,
            "leftovers": lambda: _unmapped_cells(rows, layouts_df),
        }
        for layout in layouts:
            table_df, key_cols = (
                partitioned_df.filter(F.col("table_name") == layout.name),
                _KEY_COLUMNS[layout.kind],
            )
            if layout.kind == "dimension":
                table_builders[f"{layout.name}_links"] = functools.partial(
                    table_df.select, *key_cols
                )
                table_df, key_cols = table_df.filter(
                    F.isnotnull("value_id")
                ).dropDuplicates(["value_id"]), ("value_id",)
            table_builders[layout.name] = functools.partial(
                _select_typed_columns, table_df, key_cols, layout
            )
        load.write(**table_builders)

    layouts_by_view = defaultdict(list)
    for layout in layouts:
        layouts_by_view[layout.flat_view].append(layout)
    for view, (entity, *children) in layouts_by_view.items():
        warehouse.catalog.save_view(view, _build_flat_view_sql(entity, children))
    return layouts


def read_cells(warehouse: Warehouse, layouts: list[TableLayout]) -> DataFrame:
    """Unpivot the stored tables into one row per cell and union them with ``leftovers``.

    ``val`` is the typed value cast to string, NULL if missing, or JSON for a leftover. Bridge rows are joined
    to their dimension values. A row of a table with only key columns appears once, with a NULL column name.
    """
    leftovers = warehouse.read("leftovers").withColumn("table_name", F.lit("leftovers"))
    leftovers = leftovers.withColumns(
        dict.fromkeys(["column_name", "column_type"], F.lit(None).cast("string"))
    )
    if not layouts:
        return leftovers
    rows = functools.reduce(
        DataFrame.union, (_read_stored_rows(warehouse, layout) for layout in layouts)
    )
    cells = rows.select(
        "table_name",
        "doc_id",
        "row_path",
        F.explode_outer("cells").alias("column_name", "val"),
    )
    joined_df = lookup_join_null_safe(
        cells, warehouse.read("layouts"), ["table_name", "column_name"]
    )
    return joined_df.select(leftovers.columns).union(leftovers)


def auto_normalize_documents(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each feed's entity, child, dimension and bridge tables and flat view, and return all their cells."""
    warehouse = warehouse or Warehouse.scratch(spark, "feeds")
    return read_cells(
        warehouse,
        normalize_documents(read_valid_feed_responses(spark, folder), warehouse),
    )


def _read_stored_rows(warehouse: Warehouse, layout: TableLayout) -> DataFrame:
    """Read a table into a common schema, with ``cells`` as a map from column name to string value."""
    rows = warehouse.read(layout.name)
    if layout.kind == "dimension":
        rows = lookup_join(warehouse.read(f"{layout.name}_links"), rows, ["value_id"])
    row_path_expr = "'[]' AS row_path" if layout.kind == "entity" else "row_path"
    map_args = ", ".join(
        f"'{column.name}', string({quoted(column.name)})" for column in layout.columns
    )
    cells_expr = f"CAST(map({map_args}) AS map<string, string>) AS cells"
    return rows.selectExpr(
        f"'{layout.name}' AS table_name", "doc_id", row_path_expr, cells_expr
    )


def _explode_cells(rows: DataFrame) -> DataFrame:
    return rows.select(
        *_TABLE_KEY, "doc_id", "row_path", F.explode("cells").alias("cell_path", "val")
    )


def _is_scalar(value: Column) -> Column:
    return is_given(value) & ~is_object(value) & ~is_array(value)


def _profile_tables(
    rows: DataFrame, min_frequency: float, min_match_ratio: float
) -> list[Row]:
    """Collect the row count, array count and frequent columns of each candidate table."""
    value = F.col("val")
    text = F.when(F.col("cell_path") == "[]", get_string(value))
    cells = (
        _explode_cells(rows)
        .filter(_is_scalar(value))
        .withColumns({"fits": compatible_type_mask(value), "text": text})
    )
    column_stats = cells.groupBy(*_TABLE_KEY, "cell_path").agg(
        F.count("*").alias("value_count"),
        F.count("text").alias("strings"),
        F.approx_count_distinct("text", 0.1).alias("different_strings"),
        narrowest_type(aggregate_type_masks(F.col("fits"), min_match_ratio)).alias(
            "column_type"
        ),
    )
    count_aggs = F.count("*").alias("row_count"), F.count_if(F.col("pos") == 0).alias(
        "lists"
    )
    table_stats = materialize(rows.groupBy(*_TABLE_KEY).agg(*count_aggs))
    feed_counts = table_stats.filter(F.col("table_path") == "[]").select(
        "feed", F.col("row_count").alias("documents")
    )
    # Filter out rare paths before collecting to the driver.
    table_stats = lookup_join_null_safe(table_stats, feed_counts, ["feed"]).filter(
        F.col("row_count") >= min_frequency**2 * F.col("documents")
    )
    column_struct = F.struct(
        "cell_path", "column_type", "value_count", "strings", "different_strings"
    )
    frequent_columns = F.collect_list(
        F.when(
            F.col("value_count") >= min_frequency * F.col("row_count"), column_struct
        )
    )
    grouped = lookup_join_null_safe(table_stats, column_stats, _TABLE_KEY).groupBy(
        *_TABLE_KEY, "row_count", "lists"
    )
    return (
        grouped.agg(F.sort_array(frequent_columns).alias("columns"))
        .orderBy("feed", F.length("table_path"), *_TABLE_KEY)
        .collect()
    )


def _propose_layouts(
    profiles: list[Row], min_frequency: float, min_match_ratio: float
) -> list[TableLayout]:
    """Infer the table layouts for each feed, with parent tables ordered before their children."""
    layouts: dict[tuple, TableLayout] = {}
    table_names = {"layouts", "leftovers"}
    column_names = defaultdict(
        lambda: {"table_name", "load_id"}.union(*_KEY_COLUMNS.values())
    )
    for profile in profiles:
        segments, cells = (
            tuple(map(tuple, json.loads(profile.table_path))),
            profile.columns,
        )
        parent = layouts.get((profile.feed, segments[:-1]))
        if segments and (
            parent is None or profile.lists < min_frequency * parent.row_count
        ):
            continue
        kind = (
            "entity"
            if not segments
            else "child" if segments[-1][-1] == "[]" else "key_value"
        )
        min_string_count = min_match_ratio * profile.row_count
        low_cardinality_cells = [
            cell
            for cell in cells
            if cell.strings >= max(min_string_count, 2 * cell.different_strings)
        ]
        if kind == "child" and low_cardinality_cells:
            kind, cells = "dimension", low_cardinality_cells

        keys = [key for segment in segments for key in segment]
        # The _links and _flat suffixes are reserved for bridge tables and views.
        base_name = re.sub(
            r"_(flat|links)\Z",
            r"\g<0>_rows",
            make_unique_column_name(["feed", profile.feed or "unknown", *keys], set()),
        )
        name, used_names = (
            make_unique_column_name([base_name], table_names),
            column_names[profile.feed],
        )
        columns = [
            ColumnLayout(
                make_unique_column_name(keys + json.loads(cell.cell_path), used_names),
                *cell[:3],
            )
            for cell in cells
        ]
        parent_and_view = (
            (parent.name, parent.flat_view) if parent else (None, f"{name}_flat")
        )
        layout = TableLayout(
            profile.feed,
            profile.table_path,
            name,
            kind,
            *parent_and_view,
            profile.row_count,
            columns,
        )
        layouts[profile.feed, segments] = layout
    return list(layouts.values())


def _layouts_to_df(spark: SparkSession, layouts: list[TableLayout]) -> DataFrame:
    """Return one row per column, or a single row for a table with only key columns."""
    rows = [
        (
            layout.feed,
            layout.table_path,
            layout.name,
            layout.kind,
            layout.parent,
            layout.flat_view,
            layout.row_count,
            *column,
        )
        for layout in layouts
        for column in layout.columns or [(None,) * len(ColumnLayout._fields)]
    ]
    return create_literal_df(spark, rows, _LAYOUT_SCHEMA)


def _with_table_names(rows: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Add each row's target table, drop rows without one, and assign surrogate keys for all dimensions at once."""
    tables = layouts_df.select(*_TABLE_KEY, "table_name", "table_kind").distinct()
    text = F.when(
        F.col("table_kind") == "dimension",
        get_string(F.try_element_at("cells", F.lit("[]"))),
    )
    matched_df = (
        lookup_join_null_safe(rows, tables, _TABLE_KEY)
        .filter(F.isnotnull("table_name"))
        .withColumn("text", text)
    )
    values_df = matched_df.filter(F.isnotnull("text"))
    keyed_df = lookup_join(
        values_df,
        dimension(values_df, ["table_name", "text"], "value_id"),
        ["table_name", "text"],
    )
    return keyed_df.unionByName(
        matched_df.filter(F.isnull("text")), allowMissingColumns=True
    ).hint("rebalance", "table_name")


@functools.cache
def _reading(column_type: str, source: str) -> Column:
    """Build the expression that converts a scalar cell to ``column_type``.

    Cached because building it takes many JVM calls and hundreds of tables can reuse it.
    """
    return F.when(
        _is_scalar(F.col(source)), READERS_BY_TYPE[column_type](F.col(source))
    )


def _select_typed_columns(
    rows: DataFrame, keys: tuple[str, ...], layout: TableLayout
) -> DataFrame:
    columns_by_alias = {
        f"cell_{index}": column for index, column in enumerate(layout.columns)
    }
    raw_cols = (
        F.try_element_at("cells", F.lit(column.cell_path)).alias(name)
        for name, column in columns_by_alias.items()
    )
    typed_cols = (
        _reading(column.column_type, name).alias(column.name)
        for name, column in columns_by_alias.items()
    )
    return rows.select(*keys, *raw_cols).select(*keys, *typed_cols)


def _unmapped_cells(rows: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the cells not stored in any column. A JSON null counts as mapped if its column exists."""
    columns = layouts_df.select(*_TABLE_KEY, "cell_path", "column_type", "table_kind")
    cells = lookup_join_null_safe(
        _explode_cells(rows), columns, [*_TABLE_KEY, "cell_path"]
    )
    value = F.col("val")
    is_mapped = F.when(F.isnull("column_type"), False).when(
        F.is_variant_null(value), True
    )
    is_mapped = is_mapped.when(
        F.col("table_kind") == "dimension", F.isnotnull(get_string(value))
    )
    for column_type in READERS_BY_TYPE:
        is_mapped = is_mapped.when(
            F.col("column_type") == column_type,
            F.isnotnull(_reading(column_type, "val")),
        )
    unmapped_df = with_computed(cells, is_held=is_mapped).filter(~F.col("is_held"))
    return unmapped_df.select(
        "doc_id", "feed", "row_path", "cell_path", canonical(value).alias("val")
    )


def _build_flat_view_sql(entity: TableLayout, children: list[TableLayout]) -> str:
    """Build the flat view SQL. Child tables are unioned before the join to avoid a cross product of arrays."""
    if not children:
        return f"SELECT * FROM {{{entity.name}}}"
    subqueries = []
    for child in children:
        key_expr = "key" if child.kind == "key_value" else "string(NULL) AS key"
        select_exprs = [
            f"'{child.name}' AS table_name",
            *_ROW_LOCATION_COLUMNS,
            key_expr,
        ]
        for other in children:
            select_exprs += [
                quoted(c.name) if other is child else f"NULL AS {quoted(c.name)}"
                for c in other.columns
            ]
        source = f"{{{child.name}}}"
        if child.kind == "dimension":
            source = f"{{{child.name}_links}} LEFT JOIN {source} USING (value_id)"
        subqueries.append(f"SELECT {', '.join(select_exprs)} FROM {source}")
    return f"SELECT * FROM {{{entity.name}}} LEFT JOIN ({' UNION ALL '.join(subqueries)}) USING (doc_id)"
