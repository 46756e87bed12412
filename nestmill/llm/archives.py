"""Convert legacy ARC crawls to WARC with payload deduplication, and read both formats as DataFrames.

All I/O goes through Spark, so any supported file system works and failed tasks leave no partial output.
Each task loads one raw file into memory (Spark limits this to 2 GB) and decompresses it record by record.
"""

from __future__ import annotations

import functools
import itertools
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nestmill.llm.archive_records import (
    Record,
    arc_records,
    format_warc_digest,
    open_archive,
    serialize_warc_record,
    warc_records,
)
from nestmill.llm.frames import apply_session_settings, join_lookup
from nestmill.operators.staging import materialize
from nestmill.sources.filesystem import Files

_RECORD_SCHEMA = (
    "file string, offset bigint, url string, ip string, captured_at timestamp, content_type string, "
    "fields map<string, string>, http_head binary, payload_bytes bigint, payload_sha1 string, problem string"
)
_BATCH_BYTES = 4 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Values defined by the WARC 1.1 specification.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read plain or gzipped ARC files into a DataFrame with one row per record.

    The columns are ``file``, ``offset`` (in uncompressed bytes), ``url``, ``ip``, ``captured_at``,
    ``content_type``, ``fields`` (additional headers), ``http_head``, ``payload_bytes``, ``payload_sha1``
    and, if ``payloads`` is true, ``payload``. A corrupt record produces a row with ``problem`` set, and
    parsing resumes where possible.
    """
    return _read(spark, path, arc_records, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read WARC files with the ``read_arc`` schema plus ``record_id``, ``record_type`` and ``refers_to``."""
    column_to_header = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "refers_to": "warc-refers-to",
    }
    records = _read(spark, path, warc_records, payloads)
    return records.withColumns(
        {column: F.col("fields")[header] for column, header in column_to_header.items()}
    )


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the ARC records at ``source`` to WARC files in the new directory ``target``.

    HTTP and DNS captures become response records, version blocks become metadata records, and everything
    else becomes a resource record. Record IDs are derived from the file name, offset and content, so they
    are stable across reruns.

    HTTP captures with identical payloads of at least ``min_revisit_bytes`` are deduplicated. The one with
    the highest ``precedence`` (an expression over the ``read_arc`` columns; by default the earliest
    capture) is written as the response, and the others as revisit records. NULL ranks lowest, and ties,
    such as those between duplicate records, are broken by record ID.

    Payloads are never truncated and may be empty. Returns the (file, offset, url, problem) of records
    that were too corrupt to convert. A source with no records produces a directory with no archives.
    """
    precedence = -F.unix_seconds("captured_at") if precedence is None else precedence
    is_dedup_candidate = (
        (F.length("http_head") > 0)
        & (F.col("payload_bytes") >= min_revisit_bytes)
        & F.isnull("problem")
    )
    headers = materialize(_with_record_ids(read_arc(spark, source, payloads=False)))
    original = F.max(
        F.struct(precedence.alias("precedence"), "record_id", "url", "date")
    ).alias("original")
    payload_groups = headers.where(is_dedup_candidate).groupBy(
        F.col("payload_sha1").alias("key")
    )
    originals = materialize(
        payload_groups.agg(original, F.count("*").alias("copies")).where("copies > 1")
    )

    def resolve_original(match: Column) -> Column:
        is_revisit = is_dedup_candidate & (
            match["original"]["record_id"] != F.col("record_id")
        )
        return F.struct(
            F.when(is_revisit, match["original"].dropFields("precedence")).alias(
                "original"
            )
        )

    records = _with_record_ids(read_arc(spark, source)).where(F.isnull("problem"))
    records = join_lookup(
        records, F.col("payload_sha1"), originals, resolve_original
    ).drop("captured_at", "file")
    write_records(records, _render_warc_records, target, ".warc.gz")
    return headers.where(F.isnotnull("problem")).select(
        "file", "offset", "url", "problem"
    )


def write_records(
    rows: DataFrame,
    render: Callable[[Iterator[dict]], Iterable[bytes]],
    output_dir: str,
    suffix: str,
    level: int = 1,
) -> None:
    """Serialize each partition with ``render`` and write it as one file, with one gzip member per record.

    Spark's text writer passes bytes through unchanged but appends a line separator. The gzip member of a
    record under 16 MB ends in a zero byte, so that byte doubles as the separator. Larger members are
    followed by an empty member to supply it.
    """

    def compress_record(record: bytes) -> bytes:
        member = zlib.compress(record, level, _GZIP_WBITS)
        return (
            member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member
        )[:-1]

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = render(
            itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        )
        for lines in _batch_by_size(map(compress_record, records), len):
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = apply_session_settings(rows).mapInArrow(compress_partition, "line binary")
    lines.select(F.col("line").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    files = Files(rows.sparkSession, output_dir)
    for name in files.names(f"{files.root}/part-*.txt"):
        files.rename(
            f"{files.root}/{name}", f"{files.root}/{name.removesuffix('.txt')}{suffix}"
        )


def _read(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[Record]],
    payloads: bool,
) -> DataFrame:
    schema = StructType.fromDDL(_RECORD_SCHEMA + ", payload binary" * payloads)
    parse_partition = functools.partial(
        _parse_files, parse=parse, schema=to_arrow_schema(schema)
    )
    return (
        apply_session_settings(spark.read.format("binaryFile").load(path))
        .select("path", "content")
        .mapInArrow(parse_partition, schema)
    )


def _parse_files(
    batches: Iterator[pa.RecordBatch],
    parse: Callable[[BinaryIO], Iterator[Record]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records = (
                record | {"file": path}
                for record in parse(open_archive(content.as_py()))
            )
            for record_batch in _batch_by_size(
                records, lambda record: 256 + record.get("payload_bytes", 0)
            ):
                yield pa.RecordBatch.from_pylist(record_batch, schema)


def _batch_by_size(items: Iterable, size_of: Callable[[object], int]) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        if (batch_bytes := batch_bytes + size_of(item)) >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _with_record_ids(records: DataFrame) -> DataFrame:
    """Add the WARC ``date`` and a name-based UUID (RFC 9562, version 5) as ``record_id``."""
    with_date = records.withColumn(
        "date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    )
    name = F.concat_ws(
        " ", "url", "date", "payload_sha1", F.substring_index("file", "/", -1), "offset"
    )
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).{8}(.)"
    record_id = F.regexp_replace(
        F.concat(digest, variant), uuid_pattern, "<urn:uuid:$1-$2-5$3-$6$4-$5>"
    )
    return with_date.withColumn("record_id", record_id)


def _render_warc_records(rows: Iterator[dict]) -> Iterator[bytes]:
    for index, row in enumerate(rows):
        if index == 0:
            yield _build_warcinfo_record(row)
        fields = {
            "WARC-Type": _record_type(row),
            "WARC-Record-ID": row["record_id"],
            "WARC-Date": row["date"],
            "WARC-Target-URI": row["url"],
            "WARC-IP-Address": (
                row["ip"]
                if re.fullmatch(r"(?!0\.0\.0\.0)\w*[.:][\w.:]+", row["ip"])
                else None
            ),
            "Content-Type": (
                _HTTP_RESPONSE_CONTENT_TYPE
                if row["http_head"]
                else _media_type(row["content_type"])
            ),
        }
        fields |= {
            f"ARC-{name.replace('_', '-').title()}": value
            for name, value in row["fields"]
            if value != "-"
        }
        if fields["WARC-Type"] != "metadata":
            fields["WARC-Payload-Digest"] = format_warc_digest(
                bytes.fromhex(row["payload_sha1"])
            )
        if original := row["original"]:
            fields |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": original["url"],
                "WARC-Refers-To-Date": original["date"],
                "WARC-Truncated": "length",
            }
        yield serialize_warc_record(
            fields, row["http_head"] if original else row["http_head"] + row["payload"]
        )


def _record_type(row: dict) -> str:
    if row["url"].startswith("filedesc:"):
        return "metadata"
    if row["original"]:
        return "revisit"
    return (
        "response" if row["http_head"] or row["url"].startswith("dns:") else "resource"
    )


def _media_type(content_type: str) -> str:
    return (
        content_type
        if re.fullmatch(r"[\w.+-]+/[ -~]+", content_type)
        else "application/octet-stream"
    )


def _build_warcinfo_record(first_row: dict) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, first_row['record_id']).urn}>",
        "WARC-Date": first_row["date"],
        "Content-Type": "application/warc-fields",
    }
    block = b"software: nestmill\r\nformat: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"
    return serialize_warc_record(fields, block)
