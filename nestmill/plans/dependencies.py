"""Discover functional dependencies between record fields, to help choose natural keys and dimensions."""

from __future__ import annotations

import functools
import json
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestmill.functions.access import elements, is_given, member, members, get_string
from nestmill.functions.parsing import canonical
from nestmill.operators.joins import union_with_label
from nestmill.operators.staging import materialize, materialize_result, with_computed
from nestmill.sources.formats import (
    OBSERVATION_FORMAT,
    PERSON_FORMAT,
    POSTING_FORMAT,
    job_responses,
    people_lines,
    weather_responses,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODE_BYTES = 16
_PAIRS_PER_TASK = 1_500_000
_PAIRS_PER_SECTION = 256
_SAMPLES_PER_COMMON_VALUE = 20
_MAX_COMMON_VALUES = 100_000
_PAIR_COLUMNS = ["determinant", "dependent"]
_GROUP_COUNTS_SCHEMA = "determinant string, dependent string, cause bigint, size bigint, agreeing bigint, groups bigint"


def measure_functional_dependencies(
    records: DataFrame, value: Column, *group_cols: str, common_from: int = 1000
) -> DataFrame:
    """Measure how closely each ordered pair of top-level keys satisfies a functional dependency.

    Among the ``records`` where both keys are non-null, ``violations`` is the minimum number to remove for
    the dependency to hold. Identical records are collapsed into a count, and each value gets an ID derived
    from the first record that contains it. Records are shuffled as arrays of IDs, once per distinct ID, so
    values that always co-occur share one copy. A value found in roughly ``common_from`` or more distinct
    records would be a hot key, so it is counted in the partitions of the rare values it co-occurs with.
    This threshold does not affect the result.
    """

    def compute_metrics() -> DataFrame:
        group_counts = _count_groups(
            materialize(_encode_records(records, value, group_cols)),
            group_cols,
            common_from,
        )
        size, agreeing, groups = map(F.col, ("size", "agreeing", "groups"))
        return group_counts.groupBy(*group_cols, *_PAIR_COLUMNS).agg(
            F.sum(groups * size).alias("records"),
            F.sum(groups).alias("determinant_values"),
            F.sum(F.when(agreeing < size, groups).otherwise(0)).alias(
                "conflicting_values"
            ),
            F.sum(groups * (size - agreeing)).alias("violations"),
        )

    return materialize_result(records.sparkSession, compute_metrics)


def discover_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find functional dependencies between the fields of persons, postings, observations and weather conditions."""
    records_df = union_with_label(
        "record_kind",
        person=PERSON_FORMAT.records(people_lines(spark, folder)).select("record"),
        posting=POSTING_FORMAT.records(job_responses(spark, folder)).select("record"),
    )
    # Prepend each observation to its conditions so that both come from a single parse.
    record = F.col("record")
    weather_records = F.array_prepend(
        F.ifnull(elements(member(record, "weather")), F.array()), record
    )
    weather_df = OBSERVATION_FORMAT.records(weather_responses(spark, folder)).select(
        F.posexplode(weather_records)
    )
    kind = F.when(F.col("pos") == 0, "observation").otherwise("condition")
    return measure_functional_dependencies(
        records_df.union(weather_df.select(kind, "col")), record, "record_kind"
    )


def _encode_records(
    records: DataFrame, value: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate and count records, encoding each as a ``record_id``, its ``keys`` and concatenated value ``codes``."""
    non_null_df = with_computed(
        records, cells=F.map_filter(members(value), lambda _, item: is_given(item))
    )
    codes = F.unhex(
        F.array_join(
            F.transform(
                F.transform(F.map_values("cells"), _comparison_text), _hex_code
            ),
            "",
        )
    )
    encoded_df = with_computed(
        non_null_df.filter(F.size("cells") > 1), keys=F.map_keys("cells"), codes=codes
    )
    return (
        encoded_df.groupBy(*group_cols, "keys", "codes")
        .count()
        .withColumn("record_id", F.monotonically_increasing_id())
    )


def _comparison_text(item: Column) -> Column:
    """Serialize a value so that two results match if and only if the values are equal.

    Strings are quoted but not escaped, because escaping is slow and not needed for comparison.
    """
    return F.coalesce(
        F.concat(F.lit('"'), get_string(item), F.lit('"')), canonical(item)
    )


def _hex_code(text: Column) -> Column:
    """Return a fixed-width hex code: the padded value if short, otherwise the first 128 bits of its SHA-256 digest."""
    padded = F.rpad(F.hex(text), 2 * _CODE_BYTES, "0")
    digest = F.substring(F.sha2(text, 256), 1, 2 * _CODE_BYTES)
    return F.when(F.octet_length(text) < _CODE_BYTES, padded).otherwise(digest)


def _code_at(pos: Column) -> Column:
    return F.substring("codes", pos * _CODE_BYTES + 1, _CODE_BYTES)


def _section_index(pos: Column) -> Column:
    """Map a key position to a section, so that the key pairs of a wide record are spread across tasks."""
    return F.least(pos, F.floor(pos / _PAIRS_PER_SECTION * F.size("keys")))


def _explode_cells(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.select("*", F.posexplode("keys").alias("pos", "key")).withColumn(
        "code", _code_at(F.col("pos"))
    )


def _count_groups(
    encoded_df: DataFrame, group_cols: Sequence[str], common_from: int
) -> DataFrame:
    """Count the determinant-value ``groups`` of each key pair by ``size`` and ``agreeing``.

    ``agreeing`` is the number of records in a group that have its most frequent dependent value.
    """
    num_keys = F.size("keys")
    num_pairs, num_sections = encoded_df.agg(
        F.sum(F.pow(num_keys, 2)), F.max(_section_index(num_keys - 1)) + 1
    ).first()
    num_partitions = max(
        encoded_df.sparkSession.sparkContext.defaultParallelism,
        int(num_pairs or 0) // _PAIRS_PER_TASK,
    )
    # Sampling only affects where a value is counted, not the result.
    fraction = min(1.0, _SAMPLES_PER_COMMON_VALUE / common_from)
    sample_counts = (
        _explode_cells(encoded_df.sample(fraction, seed=0)).groupBy("code").count()
    )
    top_values = (
        sample_counts.filter(F.col("count") >= fraction * common_from)
        .orderBy(F.desc("count"))
        .limit(_MAX_COMMON_VALUES)
    )
    common_df = F.broadcast(materialize(top_values.select("code")))
    common_codes = pa.array(
        [bytes(row.code) for row in common_df.collect()], pa.binary()
    )

    @F.arrow_udf("array<int>")
    def lookup_common_ids(codes: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            codes.offsets, pc.index_in(codes.values, common_codes)
        )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            rows = pa.Table.from_batches(buffered_batches).combine_chunks()
            grouped = rows.append_column("place", [np.arange(len(rows))]).group_by(
                ["task", *group_cols], use_threads=False
            )
            for row_indices in grouped.aggregate([("place", "list")])["place_list"]:
                yield from _count_rare_pairs(
                    rows.take(row_indices.values), group_cols
                ).to_batches()

    common_ids = lookup_common_ids(F.transform("keys", lambda _, pos: _code_at(pos)))
    partitioned_df = (
        encoded_df.withColumn("numbers", common_ids)
        .drop("codes")
        .repartition(num_partitions, "record_id")
    )
    indexed_df = _assign_rare_value_ids(
        partitioned_df,
        _explode_cells(encoded_df).join(common_df, "code", "anti"),
        num_sections or 1,
        num_partitions,
    )
    exploded_df = indexed_df.withColumn("shape", F.to_json("keys")).withColumn(
        "own", F.explode(F.array_distinct("numbers"))
    )
    partition_id = (
        F.pmod(F.xxhash64("own"), F.lit(num_partitions)).cast("int").alias("task")
    )
    rare_df = exploded_df.filter(F.col("own") >= _MAX_COMMON_VALUES).select(
        *group_cols, "shape", "numbers", "count", "own", partition_id
    )
    schema = StructType(
        [
            *encoded_df.select(*group_cols).schema,
            *StructType.fromDDL(_GROUP_COUNTS_SCHEMA),
        ]
    )
    rare_pair_counts = rare_df.repartitionById(num_partitions, "task").mapInArrow(
        count_partition_pairs, schema
    )

    partial_counts = materialize(
        rare_pair_counts.unionByName(_count_common_pairs(partitioned_df, group_cols))
    )
    aggs = (
        F.sum("size").alias("size"),
        F.max("agreeing").alias("agreeing"),
        F.lit(1).alias("groups"),
    )
    merged_counts = (
        partial_counts.filter(F.isnotnull("cause"))
        .groupBy(*group_cols, *_PAIR_COLUMNS, "cause")
        .agg(*aggs)
    )
    return partial_counts.filter(F.isnull("cause")).unionByName(merged_counts)


def _assign_rare_value_ids(
    records: DataFrame, rare_cells: DataFrame, num_sections: int, num_partitions: int
) -> DataFrame:
    """Fill the NULLs in ``numbers`` with rare value IDs, derived from the first section that has the same key and value.

    A section has one value per key, so for a given key equal IDs imply equal values. IDs
    below ``_MAX_COMMON_VALUES`` are reserved for common values.
    """

    def section_id_at(pos: Column) -> Column:
        return (
            _MAX_COMMON_VALUES + F.col("record_id") * num_sections + _section_index(pos)
        )

    cells = rare_cells.select(section_id_at(F.col("pos")).alias("here"), "key", "code")
    first_id = F.min("here").over(Window.partitionBy("code", "key"))
    # A record can compute the IDs of first occurrences locally, so only repeated values are joined back to it.
    repeats_df = (
        cells.repartition(num_partitions, "code", "key")
        .withColumn("first", first_id)
        .filter("first < here")
    )
    first_ids_by_key = F.map_from_entries(
        F.collect_list(F.struct("key", "first"))
    ).alias("firsts")
    record_id = F.expr(f"(here - {_MAX_COMMON_VALUES}) DIV {num_sections}").alias(
        "record_id"
    )
    first_ids_df = (
        repeats_df.select("key", record_id, "first")
        .repartition(num_partitions, "record_id")
        .groupBy("record_id")
        .agg(first_ids_by_key)
    )
    value_ids = F.transform(
        "keys",
        lambda key, pos: F.coalesce(
            F.get("numbers", pos), F.try_element_at("firsts", key), section_id_at(pos)
        ),
    )
    return with_computed(
        records.join(first_ids_df.hint("merge"), "record_id", "left"), numbers=value_ids
    )


def _count_common_pairs(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each pair of common values once and emit partial aggregates for both directions."""
    # A non-outer explode would push a filter below the shuffle of the records and prevent exchange reuse.
    cells = F.posexplode_outer("numbers")
    left_df = records.select("*", cells.alias("pos", "number")).filter(
        F.isnotnull("number")
    )
    candidates_df = left_df.select(
        "*", cells.alias("other_pos", "other_number")
    ).filter("pos < other_pos")
    key_cols = {"key": F.get("keys", "pos"), "other_key": F.get("keys", "other_pos")}
    pairs_df = candidates_df.filter(F.isnotnull("other_number")).withColumns(key_cols)
    pair_counts = pairs_df.groupBy(
        *group_cols, "key", "number", "other_key", "other_number"
    ).agg(F.sum("count").alias("count"))
    stack_expr = "stack(2, key, other_key, number, other_key, key, other_number) AS (determinant, dependent, cause)"
    aggs = (
        F.sum("count").alias("size"),
        F.max("count").alias("agreeing"),
        F.lit(1).alias("groups"),
    )
    return (
        pair_counts.select(*group_cols, "count", F.expr(stack_expr))
        .groupBy(*group_cols, *_PAIR_COLUMNS, "cause")
        .agg(*aggs)
    )


def _count_rare_pairs(rows: pa.Table, group_cols: Sequence[str]) -> pa.Table:
    """Count pairs between the rare values whose ID equals a row's ``own`` and the row's other values.

    All records with a given rare value are in this partition, so its groups are complete and ``cause`` is NULL.
    Groups of co-occurring common values span partitions, so their partial aggregates keep the value ID
    in ``cause`` to be merged later.
    """
    shapes = rows["shape"].combine_chunks().dictionary_encode()
    key_lists = pa.array(
        map(json.loads, shapes.dictionary.to_pylist()), pa.list_(pa.string())
    )
    key_names = key_lists.flatten().dictionary_encode()
    keys = pa.ListArray.from_arrays(key_lists.offsets, key_names.indices).take(
        shapes.indices
    )
    row_indices = pc.list_parent_indices(keys)
    value_ids = rows["numbers"].combine_chunks().flatten()
    values = value_ids.dictionary_encode()
    cells = pa.record_batch(
        {"row": row_indices, "key": keys.flatten(), "value": values.indices}
    )
    rare_cells = cells.filter(
        pc.equal(value_ids, rows["own"].combine_chunks().take(row_indices))
    )
    dependent_values = pa.ListArray.from_arrays(keys.offsets, values.indices).take(
        rare_cells["row"]
    )
    determinant_cells = rare_cells.take(pc.list_parent_indices(dependent_values))
    pairs = {
        "determinant": determinant_cells["key"],
        "dependent": keys.take(rare_cells["row"]).flatten(),
    }
    pairs |= {"cause": determinant_cells["value"], "effect": dependent_values.flatten()}
    pairs["common"] = pc.less(values.dictionary, _MAX_COMMON_VALUES).take(
        pairs["effect"]
    )

    group_by = functools.partial(pa.Table.group_by, use_threads=False)
    keys_differ = pc.not_equal(pairs["determinant"], pairs["dependent"])
    weighted_pairs = pa.table(
        pairs | {"n": rows["count"].take(determinant_cells["row"])}
    ).filter(keys_differ)
    pair_counts = group_by(weighted_pairs, list(pairs)).aggregate([("n", "sum")])

    def aggregate_groups(counts: pa.Table, *columns: str) -> pa.Table:
        totals = group_by(counts, list(columns)).aggregate(
            [("n_sum", "sum"), ("n_sum", "max")]
        )
        return totals.rename_columns([*_PAIR_COLUMNS, "cause", "size", "agreeing"])

    complete_groups = group_by(
        aggregate_groups(pair_counts, *_PAIR_COLUMNS, "cause"),
        [*_PAIR_COLUMNS, "size", "agreeing"],
    ).aggregate([([], "count_all")])
    partial_groups = aggregate_groups(
        pair_counts.filter(pair_counts["common"]), "dependent", "determinant", "effect"
    )
    all_groups = pa.concat_tables(
        [complete_groups, partial_groups], promote_options="default"
    )
    return pa.table(
        {name: rows[name].take(np.zeros(len(all_groups), int)) for name in group_cols}
        | {name: key_names.dictionary.take(all_groups[name]) for name in _PAIR_COLUMNS}
        | {"cause": values.dictionary.take(all_groups["cause"])}
        | {
            "size": all_groups["size"],
            "agreeing": all_groups["agreeing"],
            "groups": all_groups["count_all"].fill_null(1),
        }
    )
