"""Output tables with atomic commits on plain Parquet.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses the table. Instead,
every write goes to a new folder, and a small commit file then records the folders that make up the
table and the batches that it has processed::

    <warehouse>/<table>/load_id=<unique>/part-*.parquet
    <warehouse>/<table>/_commits/0000000007.json

A job that fails before committing leaves the table unchanged. Each table supports one writer at a time.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestmill.operators.changes import conform_to_schema, delete_where
from nestmill.operators.joins import lookup_join
from nestmill.operators.staging import create_literal_df, materialize, scratch_scope
from nestmill.session import configure, scratch_path
from nestmill.sources.catalog import Catalog
from nestmill.sources.filesystem import Files

# Each range partition is sorted uncompressed by one task. Narrow rows compress so well that row count matters too.
_RANGE_BYTES = 32 << 20
_RANGE_ROWS = 2_000_000
_MOST_FOLDERS = 16


class Batch(NamedTuple):
    """A numbered batch from a source. A table skips batches at or below its high-water mark for that source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _TableVersion:
    """The contents of a commit file. The schema is None before a table is created and after it is dropped."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)

    def has(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and batch.source in self.progress
            and self.progress[batch.source] >= batch.number
        )

    def progress_after(self, batch: Batch | None) -> dict[str, int]:
        return self.progress | dict([batch] if batch else [])


class Warehouse:
    """A folder of tables, exposed to SQL users as one namespace in the session catalog."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str):
        self.spark = configure(spark)
        self.files = Files(spark, folder)
        self.folder = self.files.root
        self.catalog = Catalog(spark, namespace, self.folder)
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(
            spark, scratch_path(spark, label), f"{label}_{uuid.uuid4().hex[:12]}"
        )

    def section(self, name: str) -> Warehouse:
        """Open a warehouse in a subfolder, with the namespace ``<this namespace>_<name>``."""
        return Warehouse(
            self.spark, f"{self.folder}/{name}", f"{self.catalog.namespace}_{name}"
        )

    def table(
        self, name: str, partition_by: str | None = None, sort_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named table, whether or not it exists yet.

        ``partition_by`` partitions a new table by a non-null date or integer column. With ``sort_by``,
        each write is range-partitioned and sorted by those columns, which enables data skipping on read.
        """
        table = self._tables.setdefault(name, Table(self, name))
        table.partition_by, table.sort_by = (
            partition_by or table.partition_by,
            sort_by or table.sort_by,
        )
        return table

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """List the names of all existing tables."""
        return [
            name
            for name in self.files.names(f"{self.folder}/*")
            if self.table(name).exists()
        ]

    def register_tables(self) -> None:
        """Register all tables in the session catalog, e.g. in a new session without a metastore."""
        for name in self.table_names():
            self.table(name).register()

    def drop_all(self) -> None:
        """Drop every view and table."""
        self.catalog.drop_views()
        for name in self.table_names():
            self.table(name).drop()


class Table:
    """A warehouse table. Every method that modifies its rows does so in a single atomic commit.

    When a partition has too many folders, a follow-up commit compacts the smaller ones. This bounds
    the folder count, and a large folder is only rewritten together with others of similar size.

    Folders written by this instance are deleted once two later commits no longer reference them.
    Folders from earlier runs are never deleted; ``unused_folders`` lists them.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self.folder = f"{warehouse.folder}/{name}"
        self.partition_by: str | None = None
        self.sort_by: Sequence[str] = ()
        self._spark = warehouse.spark
        self._files = warehouse.files
        self._catalog = warehouse.catalog
        self._last_seen = _TableVersion()
        self._written: set[str] = set()

    @property
    def schema(self) -> StructType:
        """The table's current schema."""
        return self._schema_at(self._current())

    def exists(self) -> bool:
        """Return whether the table has been committed and not dropped since."""
        return self._current().schema is not None

    def progress(self, source: str) -> int | None:
        """Return the number of the last batch committed from a source, or None if there is none."""
        return self._current().progress.get(source)

    def has(self, batch: Batch | None) -> bool:
        """Return whether a batch has already been committed.

        If so, also refresh the catalog, since the run that committed it may have failed before doing that.
        """
        is_committed = self._current().has(batch)
        if is_committed:
            self.register()
        return is_committed

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each of the table's current data files."""
        return [
            size
            for folder in self._current().folders
            for size in self._file_sizes(folder)
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later commits are not visible in the result."""
        current = self._current()
        return self._read(current, current.folders)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the folders that may contain any of the given keys."""
        current = self._current()
        return self._read(current, self._folders_with(current, keys_df))

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if (base := self._current()).schema is None:
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit(base, schema=parsed_schema.jsonValue())
        self.register()

    def add_columns(self, columns: StructType | str) -> None:
        """Add any of the given nullable columns that the schema lacks. No data is rewritten."""
        base = self._current()
        schema = self._schema_at(base)
        requested_fields = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        if new_fields := [
            column for column in requested_fields if column.name not in schema.names
        ]:
            self._commit(base, schema=StructType([*schema, *new_fields]).jsonValue())

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, ranges: int | None = None
    ) -> None:
        """Overwrite the table's data and schema, discarding the progress of earlier batches.

        ``ranges`` is the number of range partitions used to sort a table with ``sort_by``.
        """
        if not self.has(batch):
            base = self._current()
            schema = rows.schema.toNullable().jsonValue()
            progress = _TableVersion().progress_after(batch)
            self._commit(
                base,
                schema=schema,
                folders=self._write(base, rows, ranges),
                progress=progress,
            )

    def append(self, rows: DataFrame, batch: Batch, shuffle: bool = True) -> None:
        """Append rows, matching columns by name, unless the batch has already been committed.

        With ``shuffle=False``, a table with ``sort_by`` gets individually sorted files whose ranges overlap.
        """
        if not self.has(batch):
            self._store(self._current(), rows, batch, replaced=[], shuffle=shuffle)
            self._limit_folders()

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch: Batch,
    ) -> None:
        """Merge new rows into the existing ones, unless the batch has already been committed.

        ``reduce_fn`` reduces the rows of each key, and must give the same result when applied incrementally.
        Partitions that contain none of the incoming keys are not rewritten, so on a table partitioned
        by recency or by key, a merge rewrites only the affected partitions. If the partition column is
        one of the ``keys``, the other partitions are also pruned from the read.
        """
        if self.has(batch):
            return
        base = self._current()
        with scratch_scope(self._spark):
            if len(base.folders) > 1:
                rows = materialize(reduce_fn(rows))
            affected_folders = self._folders_with(base, rows.select(*keys))
            self._store(
                base,
                reduce_fn(
                    self._read(base, affected_folders).unionByName(rows)
                    if affected_folders
                    else rows
                ),
                batch,
                affected_folders,
            )

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame, batch: Batch) -> None:
        """Delete all rows that match ``keys_df`` and insert ``rows``, unless the batch has already been committed."""
        if self.has(batch):
            return
        base = self._current()
        if affected_folders := self._folders_with(base, keys_df):
            rows = lookup_join(
                self._read(base, affected_folders), keys_df, keys_df.columns, "anti"
            ).unionByName(rows)
        self._store(base, rows, batch, affected_folders)
        self._limit_folders()

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table by applying ``transform`` to its rows, preserving the schema."""
        base = self._current()
        self._store(
            base, transform(self._read(base, base.folders)), None, replaced=base.folders
        )

    def delete(self, condition: Column) -> None:
        """Delete the rows that match the condition. Partitions without matches are not rewritten.

        A condition on the partition column alone drops whole folders, without reading or writing any rows.
        """
        base = self._current()
        if self._decides_by_partition(base, condition):
            remaining_folders = _collect_folders(
                delete_where(self._partitions(base), condition)
            )
            if len(remaining_folders) < len(base.folders):
                self._commit(base, folders=sorted(remaining_folders))
            return
        affected_folders = base.folders
        if len(affected_folders) > 1:
            affected_folders = _collect_folders(
                self._read(base, affected_folders, with_folder=True).filter(condition)
            )
        if affected_folders:
            self._store(
                base,
                delete_where(self._read(base, affected_folders), condition),
                None,
                affected_folders,
            )

    def compact(self) -> None:
        """Compact the output of many small appends into one folder of well-sized files."""
        self._compact(self._current().folders)

    def drop(self) -> None:
        """Drop the table if it exists, and delete the data written by this instance."""
        if (base := self._current()).schema is not None:
            self._catalog.drop_table(self.name)
            self._publish(_TableVersion(base.number + 1))
            self._remove_own(kept=[])

    def register(self) -> None:
        """Register the table's current version in the catalog. Every commit does this automatically."""
        current = self._current()
        self._catalog.put_table(
            self.name,
            self._schema_at(current),
            self.folder,
            current.folders,
            current.partition_by,
        )

    def unused_folders(self) -> list[str]:
        """List the data folders that the table no longer references, for manual cleanup."""
        active_loads = {folder.split("/")[0] for folder in self._current().folders}
        return [
            f"{self.folder}/{name}"
            for name in self._files.names(f"{self.folder}/load_id=*")
            if name not in active_loads
        ]

    def _current(self) -> _TableVersion:
        version_number = self._last_seen.number
        if version_number == 0 and (
            latest_commit := self._files.last_name(f"{self.folder}/_commits/*.json")
        ):
            version_number = int(latest_commit.removesuffix(".json"))
        while self._files.exists(self._commit_path(version_number + 1)):
            version_number += 1
        if version_number > self._last_seen.number:
            self._last_seen = _TableVersion(
                **json.loads(self._files.read_text(self._commit_path(version_number)))
            )
        if self._last_seen.schema is None:
            return replace(self._last_seen, partition_by=self.partition_by)
        return self._last_seen

    def _schema_at(self, version: _TableVersion) -> StructType:
        if version.schema is None:
            raise LookupError(f"there is no table at {self.folder}")
        return StructType.fromJson(version.schema)

    def _read(
        self, version: _TableVersion, folders: list[str], with_folder: bool = False
    ) -> DataFrame:
        schema = self._schema_at(version).toNullable()
        reader = self._spark.read.schema(schema)
        paths = [f"{self.folder}/{folder}" for folder in folders]
        if not (paths and (version.partition_by or with_folder)):
            return reader.parquet(*paths)
        path_segments = [
            F.concat_ws("=", F.lit(name), name)
            for name in ("load_id", version.partition_by)
            if name
        ]
        extra_cols = (
            [F.concat_ws("/", *path_segments).alias("_folder")] if with_folder else []
        )
        return (
            reader.option("basePath", self.folder)
            .parquet(*paths)
            .select(*schema.names, *extra_cols)
        )

    def _folders_with(self, version: _TableVersion, keys_df: DataFrame) -> list[str]:
        """Find the folders that may contain any of the keys, reading only the key columns."""
        folders = version.folders
        if len(folders) > 1 and version.partition_by in keys_df.columns:
            partition_values = {
                str(value)
                for (value,) in keys_df.select(version.partition_by)
                .distinct()
                .collect()
            }
            return [
                folder
                for folder in folders
                if _partition_value(folder) in partition_values
            ]
        if len(folders) <= 1:
            return folders
        join_key = F.struct(*keys_df.columns).alias("key")
        existing_keys_df = self._read(version, folders, with_folder=True).select(
            join_key, "_folder"
        )
        return _collect_folders(
            lookup_join(
                existing_keys_df, keys_df.select(join_key).distinct(), ["key"], "semi"
            )
        )

    def _decides_by_partition(self, version: _TableVersion, condition: Column) -> bool:
        """Return whether a condition is deterministic and references only the partition column."""
        if not (version.partition_by and version.folders):
            return False
        plan = (
            self._read(version, version.folders[:1])
            .filter(condition)
            ._jdf.queryExecution()
            .analyzed()
        )
        references = plan.references()
        return (
            plan.deterministic()
            and references.size() == 1
            and references.head().name() == version.partition_by
        )

    def _partitions(self, version: _TableVersion) -> DataFrame:
        """Return one row per ``_folder``, with its partition column value."""
        folder_values = (
            (folder, _partition_value(folder)) for folder in version.folders
        )
        partition_value = F.col("text").try_cast(
            self._schema_at(version)[version.partition_by].dataType
        )
        folders_df = create_literal_df(
            self._spark, folder_values, "_folder string, text string"
        )
        return folders_df.select("_folder", partition_value.alias(version.partition_by))

    def _file_sizes(self, folder: str) -> list[int]:
        return self._files.sizes(f"{self.folder}/{folder}/part-*")

    def _limit_folders(self) -> None:
        folders_by_partition = defaultdict(list)
        for folder in self._current().folders:
            folders_by_partition[_partition_value(folder)].append(folder)
        fragmented_partitions = (
            folders
            for folders in folders_by_partition.values()
            if len(folders) > _MOST_FOLDERS
        )
        self._compact(
            [
                folder
                for folders in fragmented_partitions
                for folder in self._worth_merging(folders)
            ]
        )

    def _worth_merging(self, folders: list[str]) -> list[str]:
        """Select the N smallest folders to compact, with N maximizing their total size relative to the largest one."""
        sizes = {folder: max(1, sum(self._file_sizes(folder))) for folder in folders}
        sorted_folders = sorted(folders, key=sizes.get)
        cumulative_sizes = itertools.accumulate(map(sizes.get, sorted_folders))
        growth_factors = [
            total / sizes[folder]
            for folder, total in zip(sorted_folders, cumulative_sizes)
        ]
        return sorted_folders[: growth_factors.index(max(growth_factors)) + 1]

    def _compact(self, folders: list[str]) -> None:
        if folders:
            base = self._current()
            sizes = [size for folder in folders for size in self._file_sizes(folder)]
            df, num_ranges = self._read(base, folders), None
            if self.sort_by:
                ranges_by_row_count = min(
                    math.ceil(df.count() / _RANGE_ROWS), len(sizes) - 1
                )
                num_ranges = max(
                    ranges_by_row_count, math.ceil(sum(sizes) / _RANGE_BYTES)
                )
            else:
                df = df.hint("rebalance", *filter(None, [base.partition_by]))
            self._store(base, df, None, folders, num_ranges)

    def _write(
        self,
        base: _TableVersion,
        rows: DataFrame,
        ranges: int | None = None,
        shuffle: bool = True,
    ) -> list[str]:
        load_folder = f"load_id=x{uuid.uuid4().hex}"
        if self.sort_by:
            sort_cols = [*filter(None, [base.partition_by]), *self.sort_by]
            if shuffle:
                # Without an explicit partition count, adaptive query execution sizes the range partitions.
                rows = rows.repartitionByRange(*filter(None, [ranges]), *sort_cols)
            rows = rows.sortWithinPartitions(*sort_cols)
        rows.write.parquet(
            f"{self.folder}/{load_folder}", partitionBy=base.partition_by
        )
        folders = [load_folder]
        if base.partition_by:
            folders = [
                f"{load_folder}/{name}"
                for name in self._files.names(
                    f"{self.folder}/{load_folder}/{base.partition_by}=*"
                )
            ]
        self._written.update(folders)
        return folders

    def _store(
        self,
        base: _TableVersion,
        rows: DataFrame,
        batch: Batch | None,
        replaced: list[str],
        ranges: int | None = None,
        shuffle: bool = True,
    ) -> None:
        """Write and commit ``rows`` in place of the ``replaced`` folders. A new table uses the schema of ``rows``."""
        if base.schema is None:
            schema = rows.schema.toNullable().jsonValue()
        else:
            schema = base.schema
            rows = conform_to_schema(rows, self._schema_at(base))
        folders = sorted(set(base.folders) - set(replaced)) + self._write(
            base, rows, ranges, shuffle
        )
        self._commit(
            base, schema=schema, folders=folders, progress=base.progress_after(batch)
        )

    def _commit(self, base: _TableVersion, **changes: object) -> None:
        next_version = replace(base, number=base.number + 1, **changes)
        self._publish(next_version)
        self.register()
        self._remove_own(kept=base.folders + next_version.folders)

    def _publish(self, version: _TableVersion) -> None:
        self._files.publish_text(
            self._commit_path(version.number), json.dumps(asdict(version))
        )
        self._last_seen = version

    def _commit_path(self, version_number: int) -> str:
        return f"{self.folder}/_commits/{version_number:010d}.json"

    def _remove_own(self, kept: list[str]) -> None:
        for folder in self._written - set(kept):
            self._files.remove(f"{self.folder}/{folder}")
        self._written &= set(kept)


def _partition_value(folder: str) -> str:
    """Return the partition value from a folder path, or an empty string if it is unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _collect_folders(df: DataFrame) -> list[str]:
    return [folder for (folder,) in df.select("_folder").distinct().collect()]
