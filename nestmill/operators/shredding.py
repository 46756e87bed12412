"""Shred arbitrarily nested documents into rows of flat cells, grouped by target table.

Each document becomes a row, as does each array element and each entry of a *map* (an object whose keys
are data). A row's cells are its descendant scalars and empty containers, excluding those inside a nested
array or map. All paths are JSON arrays:

- ``row_path`` and ``parent_path`` are the paths from the document root to a row and to its parent row
- a cell's path is its key path relative to its row
- ``table_path`` has one segment per enclosing array or map: its key path from the parent row, followed by
  ``[]`` or ``{}``. An array nested in an array of the same name shares its table, so a tree is one table.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator, Set

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from nestmill.functions.parsing import parse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A map is identified by its feed, the path of its enclosing table, and its path relative to a row of that table.
MapLocation = tuple[str | None, str, str]

_ROW_SCHEMA = "table_path string, row_path string, parent_path string, pos int, key string, cells string"
_MEMBER_COUNTS_SCHEMA = (
    "feed string, table_path string, object_path string, member string, count bigint"
)
_COMMON_KEY_RATIO = 0.25
_MAX_FIELDS = 500
_CONTAINER_TYPES = (dict, list)
_ROOT_TABLE = ("[]", "")


class _NumberLiteral(str):
    """A JSON number kept as its source text, since 2 and 2.0 imply different column types."""


def shred(documents: DataFrame, json_col: str, maps: Set[MapLocation]) -> DataFrame:
    """Shred valid JSON strings into rows, with ``cells`` as a path-to-value map. Other columns are repeated."""
    cells = parse(F.col("cells"), as_type="map<string,variant>")
    return _shred_rows(documents, json_col, maps).withColumn("cells", cells)


def find_maps(documents: DataFrame, json_col: str) -> set[MapLocation]:
    """Detect maps: locations where objects have hundreds of keys or rarely share keys with each other.

    A map's entries are combined into one table, which can reveal more maps nested inside them, so any
    feed with a newly detected map is scanned again.
    """
    maps: set[MapLocation] = set()
    pending_docs = documents
    while True:
        location_cols = "feed", "table_path", "object_path"
        member_counts = (
            _count_members(pending_docs, json_col, maps)
            .groupBy(*location_cols, "member")
            .agg(F.sum("count").alias("count"))
        )
        key_count = F.when(F.isnotnull("member"), F.col("count").cast("double"))
        num_objects = F.sum(F.when(F.isnull("member"), F.col("count")))
        num_members = F.sum(key_count)
        is_map = (
            F.sum(key_count * key_count) / num_members < _COMMON_KEY_RATIO * num_objects
        ) | (num_members > _MAX_FIELDS * num_objects)
        classified = member_counts.groupBy(*location_cols).agg(is_map.alias("is_map"))
        if not (
            new_maps := classified.where("is_map").select(*location_cols).collect()
        ):
            return maps
        maps.update(map(tuple, new_maps))
        feeds = {row.feed for row in new_maps}
        pending_docs = documents.where(
            F.col("feed").isin(list(feeds - {None}))
            | F.isnull("feed") & F.lit(None in feeds)
        )


def _count_members(
    documents: DataFrame, json_col: str, maps: Set[MapLocation]
) -> DataFrame:
    """Count object keys per Arrow batch, excluding known maps. Rows with a NULL member hold the object count."""
    output_schema = StructType.fromDDL(_MEMBER_COUNTS_SCHEMA)
    known_maps = frozenset(maps)
    arrow_type = to_arrow_type(output_schema)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shape_counts, member_counts = Counter(), Counter()
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                shape_counts.update(_iter_objects(*row, known_maps))
            for (location, keys), count in shape_counts.items():
                for member in (None, *map(_encode_json, keys)):
                    member_counts[*location, member] += count
            yield pa.RecordBatch.from_struct_array(
                pa.array([(*key, n) for key, n in member_counts.items()], arrow_type)
            )

    return documents.select("feed", json_col).mapInArrow(count_batches, output_schema)


def _shred_rows(
    documents: DataFrame, json_col: str, maps: Set[MapLocation]
) -> DataFrame:
    return_type = ArrayType(StructType.fromDDL(_ROW_SCHEMA))
    known_maps = frozenset(maps)
    arrow_type = to_arrow_type(return_type)

    def shred_batch(feeds: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_walk(*row, known_maps))
                for row in zip(feeds.to_pylist(), texts.to_pylist())
            ],
            arrow_type,
        )

    return documents.select(
        "*", F.inline(F.arrow_udf(shred_batch, return_type)("feed", json_col))
    ).drop(json_col)


# Both traversals store a path as a string of comma-prefixed segments, to avoid re-serializing it.
def _iter_objects(
    feed: str | None, text: str, maps: Set[MapLocation]
) -> Iterator[tuple[MapLocation, tuple[str, ...]]]:
    stack = [(_ROOT_TABLE, "", _parse_json(text))]
    while stack:
        table, key_path, value = stack.pop()
        if not (value and isinstance(value, _CONTAINER_TYPES)):
            continue
        is_list = isinstance(value, list)
        if is_list or (location := (feed, table[0], f"[{key_path[1:]}]")) in maps:
            child_table, children = _child_table(table, key_path, is_list), (
                value if is_list else value.values()
            )
            stack += [
                (child_table, "", child)
                for child in children
                if isinstance(child, _CONTAINER_TYPES)
            ]
        else:
            yield location, tuple(value)
            stack += [
                (table, f"{key_path},{_encode_json(k)}", v)
                for k, v in value.items()
                if isinstance(v, _CONTAINER_TYPES)
            ]


def _walk(feed: str | None, text: str, maps: Set[MapLocation]) -> Iterator[tuple]:
    row_stack = [(_ROOT_TABLE, "", None, None, None, _parse_json(text))]
    while row_stack:
        table, path, parent_path, pos, key, root = row_stack.pop()
        row_path = f"[{path[1:]}]"
        cells = []
        value_stack = [("", root)]
        while value_stack:
            key_path, value = value_stack.pop()
            cell_path = f"[{key_path[1:]}]"
            if not (value and isinstance(value, _CONTAINER_TYPES)):
                cells.append(
                    f"{_encode_json(cell_path)}:{value if isinstance(value, _NumberLiteral) else _encode_json(value)}"
                )
            elif isinstance(value, dict) and (feed, table[0], cell_path) not in maps:
                value_stack += [
                    (f"{key_path},{_encode_json(member)}", child)
                    for member, child in value.items()
                ]
            else:
                is_list = isinstance(value, list)
                child_table = _child_table(table, key_path, is_list)
                for child_pos, (member, child) in enumerate(
                    enumerate(value) if is_list else sorted(value.items())
                ):
                    child_key = (
                        None if is_list else member.encode(errors="replace").decode()
                    )
                    segment = member if is_list else _encode_json(member)
                    row_stack.append(
                        (
                            child_table,
                            f"{path}{key_path},{segment}",
                            row_path,
                            child_pos,
                            child_key,
                            child,
                        )
                    )
        yield table[0], row_path, parent_path, pos, key, "{" + ",".join(cells) + "}"


def _child_table(
    table: tuple[str, str], key_path: str, is_list: bool
) -> tuple[str, str]:
    """Return the table for an array or map nested in the rows of ``table``. Both are (path, last segment) pairs."""
    path, last_segment = table
    suffix = ',"[]"' if is_list else ',"{}"'
    segment = f"[{(key_path + suffix)[1:]}]"
    if key_path and segment == last_segment:
        return table
    return f"{path[:-1]},{segment}]" if last_segment else f"[{segment}]", segment


def _parse_json(text: str) -> object:
    return json.loads(text, parse_int=_NumberLiteral, parse_float=_NumberLiteral)


_encode_json = json.JSONEncoder(separators=(",", ":")).encode
