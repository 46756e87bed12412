"""Explode JSON arrays into records and extract typed fields from them."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from nestmill.functions.access import elements, is_given, is_object, member
from nestmill.functions.parsing import canonical, is_valid, parse, quote_numbers
from nestmill.functions.readers import READERS_BY_TYPE, Reader
from nestmill.operators.staging import quoted, with_computed


@dataclass(frozen=True)
class Field:
    """A column extracted from a record. ``path`` is its key path and defaults to the field name."""

    name: str
    read: Reader
    path: tuple[str, ...] | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        """The key path from the record to this field's value."""
        return (self.name,) if self.path is None else self.path


def fields_from_columns(columns: Iterable[StructField]) -> list[Field]:
    """Build fields from a table schema, mapping each column to the JSON member of the same name."""
    return [Field(c.name, READERS_BY_TYPE[c.dataType.simpleString()]) for c in columns]


def extract_fields(
    df: DataFrame, record_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Add a typed column per field, extracted from the VARIANT column ``record_col``.

    Missing members, JSON nulls and type mismatches all become NULL. The added ``misfits`` column
    is a comma-separated list of the fields with a type mismatch. A record is valid if that string
    is empty.
    """
    aliases = [f"member_{i}" for i in range(len(fields))]
    member_cols = [
        member(F.col(record_col), *field.keys).alias(alias)
        for field, alias in zip(fields, aliases)
    ]
    return _FieldExpressions(fields, aliases).apply(
        df.withColumn("_members", F.struct(*member_cols))
    )


def flatten(record: Column, fields: Iterable[Field]) -> list[Column]:
    """Return a named, typed column per field, without distinguishing type mismatches from missing members."""
    return [
        field.read(member(record, *field.keys)).alias(field.name) for field in fields
    ]


@dataclass(frozen=True)
class RecordFormat:
    """The location and schema of the records in a JSON string column.

    The records are the objects in one array: either the root value or its ``list_key`` member.
    Results keep the row's other columns and add ``pos``, the index in that array.

    All fields are extracted in a single pass over a record. This requires that no field is nested
    inside another and that sibling keys differ by more than case; ``extract_fields`` has neither
    restriction.
    """

    text: str
    fields: tuple[Field, ...]
    list_key: str | None = None

    def pick(self, *names: str) -> list[Field]:
        """Return the fields with the given names."""
        by_name = {field.name: field for field in self.fields}
        return [by_name[name] for name in names]

    def only(self, *fields: Field) -> RecordFormat:
        """Return a copy of this format with its fields replaced."""
        return replace(self, fields=fields)

    def reading(self, **readers: Reader) -> RecordFormat:
        """Return a copy of this format with the readers of the named fields overridden."""
        fields = (
            replace(field, read=readers.get(field.name, field.read))
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def records(self, df: DataFrame) -> DataFrame:
        """Return one row per record, as the VARIANT column ``record``, without extracting fields."""
        exploded = df.select("*", F.posexplode(self._elements).alias("pos", "record"))
        return exploded.drop(self.text).filter(is_object(F.col("record")))

    def records_with_spelling(self, df: DataFrame, condition: Column) -> DataFrame:
        """Return each ``record`` along with ``spelled``, a copy with its number literals preserved as strings.

        The copy requires a second parse, so it is NULL for rows that do not match ``condition``.
        """
        quoted_elements = F.ifnull(
            F.when(
                condition, self._list_in(quote_numbers(F.col(self.text)), "variant")
            ),
            F.array(),
        )
        pairs = F.arrays_zip(
            self._elements.alias("record"), quoted_elements.alias("spelled")
        )
        exploded = df.select("*", F.posexplode(pairs).alias("pos", "_pair")).select(
            "*", "_pair.*"
        )
        return exploded.drop(self.text, "_pair").filter(is_object(F.col("record")))

    def typed(self, df: DataFrame, with_record: bool = False) -> DataFrame:
        """Return each record's typed fields and ``misfits``, and optionally the ``record`` itself."""
        if with_record:
            return self._with_fields(self.records(df))
        exploded = df.select("*", self._gathered_elements).drop(self.text)
        return self._reading.apply(exploded.filter(F.isnotnull("_members")))

    def sound(self, df: DataFrame, with_record: bool = False) -> DataFrame:
        """Return the typed fields of the records that have no type mismatches."""
        return (
            self.typed(df, with_record).filter(F.col("misfits") == "").drop("misfits")
        )

    def audit(self, df: DataFrame, parsed_col: str | None = None) -> DataFrame:
        """Validate all input, returning one row per array element, or per document with no elements.

        For an element, ``outcome`` is 'sound' (valid), 'misfit' (type mismatch) or 'stray' (not an
        object). For a document, it is 'missing', 'invalid', 'no_list' or 'empty_list'. ``rejected``
        holds the document or element that failed validation. The output also includes the fields,
        ``misfits`` and ``record``. ``parsed_col`` names a column that holds the already parsed
        document, which avoids parsing it again.
        """
        if parsed_col:
            df = df.withColumn(
                "_list",
                elements(member(F.col(parsed_col), *filter(None, [self.list_key]))),
            ).drop(parsed_col)
        else:
            df = df.withColumn("_list", self._elements)
        with_length = df.withColumns(
            {
                "_length": F.array_size("_list"),
                self.text: F.when(F.isnull("_list"), F.col(self.text)),
            }
        )
        exploded = with_length.select(
            "*", F.posexplode_outer("_list").alias("pos", "record")
        )
        outcome, rejected = self._verdict
        validated = with_computed(
            self._with_fields(exploded.drop("_list")), outcome=outcome
        )
        return validated.withColumn("rejected", rejected).drop(self.text, "_length")

    def _with_fields(self, df: DataFrame) -> DataFrame:
        members_struct = F.try_variant_get("record", "$", self._shape)
        return self._reading.apply(df.withColumn("_members", members_struct))

    def _list_in(self, text: Column, element_type: str) -> Column:
        path = "" if self.list_key is None else f'["{self.list_key}"]'
        return parse(text, path, f"array<{element_type}>")

    @property
    def _shape(self) -> str:
        return _variant_struct_ddl(field.keys for field in self.fields)

    # Building these expressions takes hundreds of JVM calls, so they are cached.
    @functools.cached_property
    def _elements(self) -> Column:
        return self._list_in(F.col(self.text), "variant")

    @functools.cached_property
    def _gathered_elements(self) -> Column:
        return F.posexplode(self._list_in(F.col(self.text), self._shape)).alias(
            "pos", "_members"
        )

    @functools.cached_property
    def _reading(self) -> _FieldExpressions:
        return _FieldExpressions(
            self.fields, [".".join(map(quoted, field.keys)) for field in self.fields]
        )

    @functools.cached_property
    def _verdict(self) -> tuple[Column, Column]:
        text, record = F.col(self.text), F.col("record")
        outcome = (
            F.when(F.col("misfits") != "", "misfit")
            .when(is_object(record), "sound")
            .when(F.isnotnull("pos"), "stray")
            .when(F.isnotnull("_length"), "empty_list")
            .when(F.isnull(text), "missing")
            .when(is_valid(text), "no_list")
            .otherwise("invalid")
        )
        return outcome, F.when(
            F.col("outcome") != "sound",
            F.coalesce(F.make_valid_utf8(text), canonical(record)),
        )


def reject_records(audited: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark the valid records of an audit that match ``condition`` as rejected with ``reason``."""
    should_reject = (F.col("outcome") == "sound") & condition
    return audited.withColumns(
        {
            "outcome": F.when(should_reject, reason).otherwise(F.col("outcome")),
            "rejected": F.when(should_reject, canonical(F.col("record"))).otherwise(
                F.col("rejected")
            ),
        }
    )


def accepted(audited: DataFrame) -> DataFrame:
    """Return the valid records of an audit."""
    return audited.filter(F.col("outcome") == "sound").drop(
        "outcome", "misfits", "rejected"
    )


def quarantined(audited: DataFrame, *source_cols: str) -> DataFrame:
    """Return the rejected rows of an audit, with ``source_cols``, the position and the rejection reason."""
    rejected_rows = audited.filter(~F.col("outcome").isin("sound", "empty_list"))
    return rejected_rows.select(
        *source_cols, "pos", F.col("outcome").alias("reason"), "misfits", "rejected"
    )


class _FieldExpressions:
    """Expressions that convert the JSON values in the ``_members`` struct column to typed columns."""

    def __init__(self, fields: Sequence[Field], member_paths: Sequence[str]):
        values, mismatch_flags = [], []
        for field, member_path in zip(fields, member_paths):
            source = F.col(f"_members.{member_path}")
            values.append(field.read(source).alias(field.name))
            is_null = F.isnull(f"_values.{quoted(field.name)}")
            mismatch_flags.append(F.when(is_null & is_given(source), field.name))
        self._values = F.struct(*values)
        # Emit the fields through a generator so they are computed once, even if later steps filter on them.
        mismatched_fields = F.array_join(F.array_compact(F.array(*mismatch_flags)), ",")
        self._row = F.inline(
            F.array(F.col("_values").withField("misfits", mismatched_fields))
        )

    def apply(self, df: DataFrame) -> DataFrame:
        typed = df.withColumn("_values", self._values).select("*", self._row)
        return typed.drop("_members", "_values")


def _variant_struct_ddl(paths: Iterable[Sequence[str]]) -> str:
    """Build the DDL for a nested struct type with a VARIANT leaf at each path."""
    subpaths_by_key = defaultdict(list)
    for key, *subpath in paths:
        subpaths_by_key[key].append(subpath)
    field_ddls = (
        f"{quoted(key)}:{_variant_struct_ddl(subpaths) if all(subpaths) else 'variant'}"
        for key, subpaths in subpaths_by_key.items()
    )
    return f"struct<{','.join(field_ddls)}>"
