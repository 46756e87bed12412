"""DataFrame helpers shared by the corpus operators.

Operators preserve their input columns and append their own. An input column with the same name as an
output column is replaced, and temporary columns get names that do not collide with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nestmill.llm.arrays import TextBatch, iter_row_slices
from nestmill.operators.staging import materialize
from nestmill.session import configure

Kernel = Callable[..., Mapping[str, object]]

SPARK_SETTINGS = {
    # A batch of 10,000 documents can be arbitrarily large, so also limit Arrow batches by bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Each step materializes its output, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_BITMAP_WORDS = 1 << 22


def apply_session_settings(df: DataFrame) -> DataFrame:
    """Apply the library-wide and long-text Spark settings to the DataFrame's session."""
    for name, value in SPARK_SETTINGS.items():
        df.sparkSession.conf.set(name, value)
    configure(df.sparkSession)
    return df


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with NULL replaced by the empty string."""
    return F.ifnull(F.col(column).cast("string"), F.lit(""))


def fingerprint(text: Column) -> Column:
    """Return a 16-byte hash of a text for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lower-case ``name`` until it collides with no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns. A generator expression keeps downstream filters from recomputing it."""
    name = unique_column_name(df, "_fields")
    computed = df.select("*", F.inline(F.array(F.struct(fields.alias(name)))))
    return (
        computed.drop(*computed.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def hint_large_table(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table that scales with the corpus, to avoid broadcasting it or sorting the texts."""
    return table.hint("shuffle_hash")


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join a materialized lookup table and add the ``fields`` derived from each row's match (a struct or NULL).

    The lookup table's ``key`` column must be unique. Spark broadcasts the table if it is small enough and
    not marked with ``hint_large_table``. Otherwise both sides are shuffled, and skewed keys are split.
    """
    key_name = unique_column_name(df, "_key")
    match_name = unique_column_name(df, "_match")
    values = F.struct(*(name for name in lookup_df.columns if name != "key"))
    joined = df.withColumn(key_name, key).join(
        lookup_df.select("key", values).toDF(key_name, match_name), key_name, "left"
    )
    return with_struct_fields(joined, fields(F.col(match_name))).drop(
        key_name, match_name
    )


def join_sparse_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, fields: Callable[[Column], Column]
) -> DataFrame:
    """Run ``join_lookup`` for a table of any size that few rows match, scanning ``df`` twice instead of shuffling it.

    Only rows that pass a bitmap filter on the key hashes are joined. The bitmap has at most 2**28 bits, so it is broadcast.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(value), 6), _BITMAP_WORDS)

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(F.xxhash64(value), 64).cast("int"),
        )

    def probe_bitmap(match: Column) -> Column:
        return F.struct(
            (match["bits"].bitwiseAND(bit_mask(key)) != 0)
            .eqNullSafe(True)
            .alias(flag_name)
        )

    flag_name = unique_column_name(df, "_passes")
    lookup_key = F.col("key")
    bitmap = materialize(
        lookup_df.groupBy(word_index(lookup_key))
        .agg(F.bit_or(bit_mask(lookup_key)))
        .toDF("key", "bits")
    )
    flagged = join_lookup(df, word_index(key), F.broadcast(bitmap), probe_bitmap)
    joined = join_lookup(
        flagged.where(F.col(flag_name)), key, hint_large_table(lookup_df), fields
    )
    return joined.union(
        join_lookup(flagged.where(~F.col(flag_name)), key, lookup_df.limit(0), fields)
    ).drop(flag_name)


def apply_text_kernel(
    kernel: Kernel,
    schema: str,
    text: Column,
    *extra_columns: Column,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Compute a struct for each row with a vectorized function.

    The kernel receives a ``TextBatch`` for a slice of rows and an Arrow array for each extra column. It
    returns an array for each field of ``schema``. A slice holds whole texts totaling about ``slice_bytes``.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_row_slices(batch.field(0), slice_bytes):
                texts, *extra_arrays = batch[row_slice].flatten()
                outputs = kernel(TextBatch.of(texts), *extra_arrays)
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in fields], fields=fields
                )

    inputs = (
        column.alias(f"input_{index}")
        for index, column in enumerate((text.cast("binary"), *extra_columns))
    )
    return F.arrow_udf(apply, return_type)(F.struct(*inputs))


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = 1 << 20
) -> Iterator[tuple[TextBatch, pa.RecordBatch]]:
    """Split batches with a ``text`` column into slices of whole texts, and yield each slice's texts and rows."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], slice_bytes):
            yield TextBatch.of(batch["text"][row_slice]), batch[row_slice]


def choose_bucket_count(df: DataFrame, total_size: int | None, bucket_size: int) -> int:
    """Return a bucket count that keeps buckets within about ``bucket_size``, with at least two buckets per core."""
    return max(
        2 * df.sparkSession.sparkContext.defaultParallelism,
        -(-(total_size or 0) // bucket_size),
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
