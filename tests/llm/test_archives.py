"""Tests for ARC to WARC conversion. All archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import random
import uuid
import zlib

import pytest

from nestmill.llm.archive_records import (
    arc_records,
    open_archive,
    serialize_warc_record,
    warc_records,
)
from nestmill.llm.archives import convert_arc, read_warc, write_records
from tests.inputs import assert_rows, collect_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\nServer: old\n\n"
LARGE_PAYLOAD = random.Random(1).randbytes(1000)
HEADER_LIKE_PAYLOAD = b"\nhttp://inner.example/ 10.0.0.9 19990101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n"


def entry(url, block, date="19961104142103", kind="text/html", version=1):
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version):
    return entry(
        "filedesc://crawl.arc",
        b"%d 0 Tester\nfield names\n" % version,
        kind="text/plain",
        version=version,
    )


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def read_stored_records(directory):
    """Parse (fields, block) from each gzip member, independently of the reader under test."""
    for path in directory.glob("*.warc.gz"):
        for member in iter_gzip_members(path.read_bytes()):
            header, _, rest = member.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, rest[int(fields["Content-Length"]) :]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            yield fields, rest[:-4]


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl")
    v1_records = [
        description(1),
        entry("http://a.example/late", HTTP_HEADER + LARGE_PAYLOAD, "20000101000000"),
        entry(
            "http://a.example/with blank/é",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD,
            "199611041421",
            "text/html; charset=x",
        ),
        entry("http://a.example/small", HTTP_HEADER + LARGE_PAYLOAD[:999]) * 2,
        b"not a header\nnor this\n",
        entry("http://a.example/never", HTTP_HEADER, "19961399000000"),
        entry("ftp://a.example/empty", b"", kind="no-type"),
        entry("http://a.example/cut", HTTP_HEADER + LARGE_PAYLOAD)[:-50],
    ]
    v2_records = [
        description(2),
        *[entry("http://b.example/early", HTTP_HEADER + LARGE_PAYLOAD, version=2)] * 2,
    ]
    v2_records.append(
        entry("dns:b.example", b"b.example. IN A 192.0.2.7", kind="text/dns", version=2)
    )
    (crawl_dir / "one.arc").write_bytes(b"".join(v1_records))
    (crawl_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    return crawl_dir


def test_converts_arc_v1_and_v2_to_valid_warc(spark, crawl, tmp_path):
    errors_df = convert_arc(spark, str(crawl), str(tmp_path / "warc"))
    assert_rows(
        errors_df.select("problem"),
        [("no record header",), ("impossible date",), ("cut off",)],
    )

    records = list(read_stored_records(tmp_path / "warc"))
    assert records[0][0]["WARC-Type"] == "warcinfo"
    assert all(
        fields["WARC-Block-Digest"] == digest(block) for fields, block in records
    )
    by_id = {fields["WARC-Record-ID"]: (fields, block) for fields, block in records}
    assert len(by_id) == len(records)
    assert {uuid.UUID(record_id.strip("<>")).version for record_id in by_id} == {5}

    captures = [
        (f, block)
        for f, block in records
        if f["WARC-Type"] not in ("warcinfo", "metadata")
    ]
    default_date = "1996-11-04T14:21:03Z"
    assert_rows(
        [
            (f["WARC-Type"], f["WARC-Target-URI"], f["WARC-Date"], block)
            for f, block in captures
        ],
        [
            ("revisit", "http://a.example/late", "2000-01-01T00:00:00Z", HTTP_HEADER),
            (
                "response",
                "http://a.example/with%20blank/%C3%A9",
                "1996-11-04T14:21:00Z",
                HTTP_HEADER + HEADER_LIKE_PAYLOAD,
            ),
            *[
                (
                    "response",
                    "http://a.example/small",
                    default_date,
                    HTTP_HEADER + LARGE_PAYLOAD[:999],
                )
            ]
            * 2,
            ("resource", "ftp://a.example/empty", default_date, b""),
            (
                "response",
                "http://b.example/early",
                default_date,
                HTTP_HEADER + LARGE_PAYLOAD,
            ),
            ("revisit", "http://b.example/early", default_date, HTTP_HEADER),
            ("response", "dns:b.example", default_date, b"b.example. IN A 192.0.2.7"),
        ],
    )
    for fields in (
        fields for fields, _ in captures if fields["WARC-Type"] == "revisit"
    ):
        assert (fields["WARC-Payload-Digest"], by_id[fields["WARC-Refers-To"]][1]) == (
            digest(LARGE_PAYLOAD),
            HTTP_HEADER + LARGE_PAYLOAD,
        )

    convert_arc(spark, str(crawl), str(tmp_path / "again"))
    read_back = collect_rows(
        read_warc(spark, str(tmp_path / "again")).select(
            "record_id", "http_head", "payload"
        )
    )
    assert {key: header + payload for key, header, payload in read_back} == {
        key: r[1] for key, r in by_id.items()
    }


def test_records_over_16_mb_are_not_truncated(spark, tmp_path):
    write_records(
        spark.range(0, 2, 1, 1),
        lambda rows: (b"x" * (17 << 20) for _ in rows),
        str(tmp_path / "big"),
        ".gz",
    )
    [path] = (tmp_path / "big").glob("*.gz")
    assert gzip.decompress(path.read_bytes()) == b"x" * (34 << 20)


@pytest.mark.parametrize(
    ("content", "problems"),
    [
        (b"", []),
        (entry("http://a.example/", HTTP_HEADER), ["no record header"]),
        (description(3), ["unknown version"]),
        (
            description(1) + b"http://a.example/ 0 19960101 text/html 999999999999\n",
            [None, "cut off"],
        ),
        (gzip.compress(description(1)) + b"garbage", [None, "damaged compression"]),
        (
            description(1)
            + description(2)
            + entry("http://a.example/", HTTP_HEADER, version=2),
            [None] * 3,
        ),
    ],
)
def test_reports_arc_parse_errors(content, problems):
    assert [
        record.get("problem") for record in arc_records(open_archive(content))
    ] == problems


def test_detects_block_digest_mismatch():
    [record] = warc_records(
        io.BytesIO(
            serialize_warc_record({"WARC-Type": "resource"}, b"right").replace(
                b"right", b"wrong"
            )
        )
    )
    assert record["problem"] == "wrong block digest"
