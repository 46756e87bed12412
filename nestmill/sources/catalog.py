"""Expose warehouse tables and views to SQL users through the session catalog."""

from __future__ import annotations

import string
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nestmill.operators.staging import quoted


class _TableDefinition(NamedTuple):
    """An external table's DDL (columns and options), location, and partition paths relative to it."""

    layout: str
    location: str
    partitions: frozenset[str]


class Catalog:
    """Manage the tables and views of one namespace. All operations are metadata-only.

    Each table is exposed as a view over an external table in the namespace ``<namespace>__files``. Changes
    that need multiple statements are applied to a new external table, and the view is then repointed to it.
    Updates are therefore atomic: even if a job is interrupted, SQL users see either the old or the new data.
    """

    def __init__(self, spark: SparkSession, namespace: str, folder: str):
        self._spark = spark
        self.namespace = namespace
        self._hidden = quoted(f"{namespace}__files")
        self._shown: dict[str, tuple[str, _TableDefinition]] = {}
        for name in (quoted(namespace), self._hidden):
            self._run(
                f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_sql_literal(folder)}"
            )

    def name_of(self, name: str) -> str:
        """Return the quoted, namespace-qualified name of a table or view."""
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self._spark.catalog.tableExists(self.name_of(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self._spark.table(self.name_of(name))

    def put_table(
        self,
        name: str,
        schema: StructType,
        root: str,
        folders: list[str],
        partition_by: str | None,
    ) -> None:
        """Atomically create or update a table backed by the given folders under ``root``."""
        columns = ", ".join(
            f"{quoted(column.name)} {column.dataType.simpleString()}"
            for column in schema
        )
        if len(folders) == 1 and not partition_by:
            target = _TableDefinition(
                f"({columns}) USING parquet", f"{root}/{folders[0]}", frozenset()
            )
        else:
            partition_keys = ", ".join(
                quoted(key) for key in ("load_id", partition_by) if key
            )
            ddl = f"({columns}, load_id string) USING parquet PARTITIONED BY ({partition_keys})"
            target = _TableDefinition(ddl, root, frozenset(folders))
        external_table, current = self._shown.pop(name, (None, None))
        if not (
            current
            and self._spark.catalog.tableExists(external_table)
            and self._alter(external_table, current, target)
        ):
            external_table = self._switch(name, schema.names, target)
        self._shown[name] = external_table, target

    def drop_table(self, name: str) -> None:
        """Drop a table from the catalog. Raise if the name belongs to an object this warehouse does not own."""
        stale_tables = self._external_tables(name)
        self._shown.pop(name, None)
        self._run(f"DROP VIEW IF EXISTS {self.name_of(name)}")
        for external_table in stale_tables:
            self._run(f"DROP TABLE {external_table}")

    def save_view(self, name: str, query: str) -> None:
        """Create or update a view. ``{name}`` placeholders resolve to tables or views in this namespace."""
        qualified_names = {
            ref: self.name_of(ref)
            for _, ref, _, _ in string.Formatter().parse(query)
            if ref
        }
        self._put_view(name, query.format_map(qualified_names))

    def drop_views(self) -> None:
        """Drop all views in the namespace, including those that expose its tables."""
        for view in self._run(f"SHOW VIEWS IN {quoted(self.namespace)}").collect():
            if not view.isTemporary:
                self._run(f"DROP VIEW {self.name_of(view.viewName)}")

    def _alter(
        self, external_table: str, current: _TableDefinition, target: _TableDefinition
    ) -> bool:
        """Alter an external table in place if a single statement suffices. Return whether that was possible."""
        added = target.partitions - current.partitions
        dropped = current.partitions - target.partitions
        if current.layout != target.layout or dropped:
            return False
        if current.location != target.location:
            self._run(
                f"ALTER TABLE {external_table} SET LOCATION {_sql_literal(target.location)}"
            )
        elif added:
            self._run(
                f"ALTER TABLE {external_table} ADD {' '.join(map(_partition_clause, sorted(added)))}"
            )
        return True

    def _switch(self, name: str, columns: list[str], target: _TableDefinition) -> str:
        stale_tables = self._external_tables(name) if self.has(name) else []
        external_table = f"{self._hidden}.{quoted(f'{name}__{uuid.uuid4().hex[:12]}')}"
        self._run(
            f"CREATE TABLE {external_table} {target.layout} LOCATION {_sql_literal(target.location)}"
        )
        self._alter(external_table, target._replace(partitions=frozenset()), target)
        self._put_view(
            name, f"SELECT {', '.join(map(quoted, columns))} FROM {external_table}"
        )
        for table in stale_tables:
            self._run(f"DROP TABLE {table}")
        return external_table

    def _external_tables(self, name: str) -> list[str]:
        """List the external tables backing a name. Raise if an unrelated object uses that name."""
        table_names = (
            table.tableName
            for table in self._run(f"SHOW TABLES IN {self._hidden}").collect()
        )
        backing_tables = [
            f"{self._hidden}.{quoted(table)}"
            for table in table_names
            if table.rpartition("__")[0] == name.lower()
        ]
        if not backing_tables and self.has(name):
            raise ValueError(
                f"{self.name_of(name)} exists and is not an external table of this warehouse"
            )
        return backing_tables

    def _put_view(self, name: str, query: str) -> None:
        # Avoid CREATE OR REPLACE, which is not atomic: it drops the view first.
        self._run(
            f"{'ALTER' if self.has(name) else 'CREATE'} VIEW {self.name_of(name)} AS {query}"
        )

    def _run(self, statement: str) -> DataFrame:
        return self._spark.sql(statement)


def _partition_clause(folder: str) -> str:
    pairs = (part.split("=", 1) for part in folder.split("/"))
    return (
        "PARTITION ("
        + ", ".join(
            f"{quoted(column)} = {_sql_literal(value)}" for column, value in pairs
        )
        + ")"
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
