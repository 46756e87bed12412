"""Rebalance corpus shards to new capacities while minimizing data movement.

A shard is an ordered list of Parquet files. A minimum-cost flow over the shard sizes determines how many
bytes to transfer between shards, and blocks of consecutive rows are assigned to those transfers. Only
files whose blocks go to different shards are rewritten. No rows are shuffled and no existing file is
modified or deleted, so the old shards remain readable. Only file and block sizes are collected to the driver.
"""

from __future__ import annotations

import heapq
import json
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestmill.llm.flow import ZoneTopology, plan_min_cost_transfers
from nestmill.llm.frames import unique_column_name, text_or_empty, join_lookup
from nestmill.session import configure
from nestmill.sources.filesystem import Files

_MANIFEST_FILE = "_shards.json"
_ROW_OVERHEAD = 8
_MAX_BROADCAST_BYTES = 128 << 20


class ShardFile(NamedTuple):
    """A file's URI, shard id, row count and total ``row_size``."""

    uri: str
    shard: int
    rows: int
    size: int


class _Block(NamedTuple):
    file: int
    number: int
    size: int


def row_size() -> Column:
    """Return a document's size in bytes: the UTF-8 length of its text (0 for NULL) plus 8 for its id."""
    return F.octet_length(text_or_empty()).cast("bigint") + _ROW_OVERHEAD


@dataclass(frozen=True)
class ShardSet:
    """The ordered list of files that make up a sharded dataset."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str, num_shards: int) -> ShardSet:
        """Assign the existing Parquet files at ``path`` to at most ``num_shards`` shards, round-robin by name."""
        df = configure(spark).read.parquet(path, recursiveFileLookup=True)
        files = [
            ShardFile(uri, index % num_shards, *stats)
            for index, (uri, *stats) in enumerate(_collect_file_stats(df))
        ]
        return cls(spark, df.schema, files)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ShardSet:
        """Load a shard set from the manifest that ``reshard`` published under ``path``."""
        manifest = json.loads(Files(spark, path).read_text(f"{path}/{_MANIFEST_FILE}"))
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            [ShardFile(*file) for file in manifest["files"]],
        )

    @property
    def sizes(self) -> list[int]:
        """The size of each shard in bytes, up to the last non-empty shard."""
        sizes = [0] * (1 + max((file.shard for file in self.files), default=-1))
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def read(self) -> DataFrame:
        """Read all rows, adding or overwriting ``shard`` and ``slot`` (a contiguous 0-based index within the shard)."""
        row_counts, first_slots = Counter(), []
        for file in self.files:
            first_slots.append(row_counts[file.shard])
            row_counts[file.shard] += file.rows

        def build_location(file: Column, row_index: Column) -> Column:
            return F.struct(
                file["shard"].cast("int").alias("shard"),
                (file["first_slot"] + row_index).alias("slot"),
            )

        return self._read_with(
            build_location,
            shard=[file.shard for file in self.files],
            first_slot=first_slots,
        )

    def _read_with(self, build_fields, **file_columns: Sequence[int]) -> DataFrame:
        """Read all rows, adding the columns that ``build_fields`` derives from per-file values and the row index."""
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.uri))
            for file in self.files
        ]
        df = self.spark.read.schema(self.schema).parquet(*escaped_paths)
        metadata_col = unique_column_name(df, "_origin")
        df = df.withColumn(metadata_col, df.metadataColumn("_metadata"))
        lookup_df = _create_lookup_table(
            self.spark,
            key=pa.array([file.uri for file in self.files], pa.string()),
            **file_columns,
        )
        uri = F.col(metadata_col)["file_path"]
        row_index = F.col(metadata_col)["row_index"]
        return join_lookup(
            df, uri, lookup_df, lambda file: build_fields(file, row_index)
        ).drop(metadata_col)


def equal_capacities(shards: ShardSet, num_shards: int) -> list[int]:
    """Return ``num_shards`` equal capacities that are just large enough to hold all rows."""
    return [-(-sum(shards.sizes) // num_shards)] * num_shards


def reshard(
    source: ShardSet,
    capacities: Sequence[int],
    output_dir: str,
    zones: ZoneTopology | None = None,
    blocks_per_shard: int = 512,
) -> ShardSet:
    """Rebalance shards to ``capacities`` and publish them to ``output_dir``, which must not already hold shards.

    By default, a byte costs 0 if it keeps its shard id and 1 otherwise. Pass ``zones`` to prefer, for
    example, rack-local transfers. A shard may exceed its capacity by less than one block, and documents
    are never split, regardless of length. An interrupted run is safe to retry.

    Rows are identified only by position, so NULLs, duplicate rows and extra columns are preserved.
    Empty input produces shards with no files.
    """
    fs = Files(source.spark, output_dir)
    if fs.exists(f"{fs.root}/{_MANIFEST_FILE}"):
        raise FileExistsError(f"{output_dir} holds shards already")
    transfers = plan_min_cost_transfers(source.sizes, capacities, zones)

    assigned_files, files_to_split = [], []
    for file in source.files:
        shard = _claim_transfer(transfers[file.shard], file.size)
        if shard is None:
            files_to_split.append(file)
        else:
            assigned_files.append(file._replace(shard=shard))
    if files_to_split:
        shards_to_split = ShardSet(source.spark, source.schema, files_to_split)
        block_size = sum(source.sizes) / (len(capacities) * blocks_per_shard)
        assigned_files += _split_files(
            shards_to_split, transfers, block_size, f"{fs.root}/{uuid.uuid4().hex}"
        )
    fs.publish_text(
        f"{fs.root}/{_MANIFEST_FILE}",
        json.dumps({"schema": source.schema.jsonValue(), "files": assigned_files}),
    )
    return ShardSet(source.spark, source.schema, assigned_files)


def _claim_transfer(transfers: Counter, size: int) -> int | None:
    """Deduct ``size`` bytes from a shard's cheapest transfer with enough room and return its target, or None."""
    for shard, remaining in transfers.items():
        if remaining >= size:
            transfers[shard] -= size
            return shard
    return None


def _split_files(
    source: ShardSet, transfers: list[Counter], block_size: float, output_dir: str
) -> list[ShardFile]:
    """Assign the blocks of ``source`` to the remaining transfers and rewrite files that span multiple shards."""
    block_col, target_col = (
        unique_column_name(source.spark.createDataFrame([], source.schema), n)
        for n in ("block", "to_shard")
    )

    def build_block_key(file: Column, row_index: Column) -> Column:
        block_index = F.floor(row_index / file["block_rows"])
        return F.struct(
            F.struct(file["file"].alias("file"), block_index.alias("number")).alias(
                block_col
            )
        )

    rows_per_block = [
        max(1, int(block_size * file.rows / file.size)) for file in source.files
    ]
    df = source._read_with(
        build_block_key, file=range(len(rows_per_block)), block_rows=rows_per_block
    )
    blocks = sorted(
        _Block(*key, size)
        for key, size in df.groupBy(block_col).agg(F.sum(row_size())).collect()
    )
    shard_by_block = _assign_blocks(
        blocks, [file.shard for file in source.files], transfers, block_size
    )

    targets_by_file = defaultdict(set)
    for block, shard in shard_by_block.items():
        targets_by_file[block.file].add(shard)
    result = [
        source.files[file]._replace(shard=min(shards))
        for file, shards in targets_by_file.items()
        if len(shards) == 1
    ]
    if rewrite_plan := [
        (block.file, block.number, shard)
        for block, shard in shard_by_block.items()
        if len(targets_by_file[block.file]) > 1
    ]:
        lookup_df = _create_lookup_table(
            source.spark,
            **dict(zip(("file", "number", target_col), zip(*rewrite_plan))),
        )
        assigned_df = join_lookup(
            df,
            F.col(block_col),
            lookup_df.select(F.struct("file", "number").alias("key"), target_col),
            _identity,
        )
        assigned_df.filter(F.isnotnull(target_col)).drop(block_col).write.partitionBy(
            target_col
        ).parquet(output_dir)
        written_files = _collect_file_stats(
            source.spark.read.schema(source.schema).parquet(
                output_dir, recursiveFileLookup=True
            )
        )
        result += [
            ShardFile(uri, int(re.search(r"=(\d+)/[^/]+$", uri)[1]), *stats)
            for uri, *stats in written_files
        ]
    return result


def _assign_blocks(
    blocks: list[_Block],
    source_shards: list[int],
    transfers: list[Counter],
    block_size: float,
) -> dict[_Block, int]:
    """Assign oversized blocks to shards first, then the rest in order so that adjacent blocks stay together.

    The few blocks that fit none of their source shard's transfers go to the most underfilled shards.
    """
    shard_by_block = {}
    for block in sorted(blocks, key=lambda block: -max(block.size, 2 * block_size)):
        shard_by_block[block] = _claim_transfer(
            transfers[source_shards[block.file]], block.size
        )
    unclaimed_bytes = Counter()
    for remaining in transfers:
        unclaimed_bytes.update(remaining)
    deficit_heap = sorted((-size, shard) for shard, size in unclaimed_bytes.items())
    for block in sorted(
        (block for block in blocks if shard_by_block[block] is None),
        key=lambda block: -block.size,
    ):
        balance, shard_by_block[block] = deficit_heap[0]
        heapq.heapreplace(deficit_heap, (balance + block.size, shard_by_block[block]))
    return shard_by_block


def _identity(match: Column) -> Column:
    return match


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    """Return the URI, row count and size of each non-empty file, sorted by URI."""
    by_file = df.groupBy(df.metadataColumn("_metadata")["file_path"])
    return sorted(map(tuple, by_file.agg(F.count("*"), F.sum(row_size())).collect()))


def _create_lookup_table(
    spark: SparkSession, **columns: Sequence[int] | pa.Array
) -> DataFrame:
    arrays = {
        name: v if isinstance(v, pa.Array) else pa.array(v, pa.int64())
        for name, v in columns.items()
    }
    table = pa.table(arrays)
    df = spark.createDataFrame(table)
    return F.broadcast(df) if table.nbytes <= _MAX_BROADCAST_BYTES else df
