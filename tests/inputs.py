"""Helpers to load input tables as Python records and compare Spark results with expected rows."""

from __future__ import annotations

import math
import os
import time
import uuid
from collections import Counter, defaultdict
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import json_model as model

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CAPTURE_COLUMNS = {
    "response": pa.string(),
    "captured_at": _TIMESTAMP_TYPE,
    "captured_by": pa.string(),
}
_TABLE_COLUMNS = {
    "people_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "text_json": pa.string(),
    },
    "job_searches": {
        "search_id": pa.int64(),
        "lat": pa.decimal128(9, 6),
        "lon": pa.decimal128(9, 6),
        "search_text": pa.string(),
        "page_size": pa.int32(),
        "wanted": pa.int32(),
    },
    "job_responses": {
        "response_id": pa.int64(),
        "search_id": pa.int64(),
        "page_offset": pa.int32(),
        "request_url": pa.string(),
        **_CAPTURE_COLUMNS,
    },
    "weather_points": {
        "point_id": pa.int64(),
        "lat": pa.decimal128(5, 2),
        "lon": pa.decimal128(5, 2),
        "cnt": pa.int32(),
    },
    "weather_responses": {
        "response_id": pa.int64(),
        "point_id": pa.int64(),
        "request_url": pa.string(),
        **_CAPTURE_COLUMNS,
    },
    "api_documents": {"doc_id": pa.int64(), "feed": pa.string(), **_CAPTURE_COLUMNS},
    "upload_files": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "file_bytes": pa.binary(),
        "uploaded_at": _TIMESTAMP_TYPE,
    },
    "saved_filters": {
        "filter_id": pa.int64(),
        "test_kind": pa.string(),
        "operand": pa.string(),
    },
}
TABLE_NAMES = tuple(_TABLE_COLUMNS)

MAIN_MEASURES = "temperature pressure humidity temp_min temp_max sea_level ground_level"
MEASURES = f"{MAIN_MEASURES} wind_deg wind_speed cloudiness_pct"

_PERSON_FIELDS = {
    **{
        key: (key, model.text)
        for key in "id last_name first_name email phone company".split()
    },
    "gender": ("gender", model.to_gender),
    "position": ("position", model.to_json),
}
_POSTING_FIELDS = {
    **{
        key: (key, model.text)
        for key in "id url position_title rate_interval_code".split()
    },
    **{key: (key, model.to_pay) for key in ("minimum", "maximum")},
    **{key: (key, model.to_date) for key in ("start_date", "end_date")},
    "locations": ("locations", model.to_list),
    "locations_json": ("locations", model.to_json),
}
_OBSERVATION_FIELDS = {
    "api_id": ("id", model.to_bigint),
    "city_name": ("name", model.text),
    "country": ("sys.country", model.text),
    "lat": ("coord.lat", model.to_double),
    "lon": ("coord.lon", model.to_double),
    "ts": ("dt", model.to_timestamp),
    "weather": ("weather", model.to_list),
    "temperature": ("main.temp", model.to_double),
    **{
        key: (f"main.{key}", model.to_double)
        for key in "pressure temp_min temp_max sea_level".split()
    },
    "ground_level": ("main.grnd_level", model.to_double),
    "wind_deg": ("wind.deg", model.to_double),
    "wind_speed": ("wind.speed", model.to_double),
    "humidity": ("main.humidity", model.to_int),
    "cloudiness_pct": ("clouds.all", model.to_int),
}


class Record(dict):
    """A row with attribute access. Calling it with space-separated column names returns a tuple of values."""

    __getattr__ = dict.__getitem__

    def __call__(self, names: str) -> tuple:
        return tuple(self[name] for name in names.split())


class Inputs:
    """Reference reader for a folder of input tables, favoring simplicity over speed."""

    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name) -> list[Record]:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return sorted(map(Record, rows), key=lambda row: next(iter(row.values())))

    @cached_property
    def persons(self):
        return self._records("people_lines", "text_json", (), _PERSON_FIELDS)

    @cached_property
    def postings(self):
        return self._records("job_responses", "response", (), _POSTING_FIELDS)

    @cached_property
    def observations(self):
        records = self._records(
            "weather_responses", "response", ("list",), _OBSERVATION_FIELDS
        )
        for record in records:
            site = record("city_name lat lon")
            record["site"] = None if None in site else site
            record["conditions"] = [
                Record(
                    id=model.to_int(model.get(raw, "id")),
                    json=model.canonical(raw),
                    **{
                        key: model.text(model.get(raw, key))
                        for key in ("icon", "main", "description")
                    },
                )
                for raw in record.weather or []
            ]
        return records

    @cached_property
    def documents(self):
        rows = [
            Record(row, doc=model.load(row.response))
            for row in self.table("api_documents")
        ]
        return [row for row in rows if row.doc is not model.ABSENT]

    @cached_property
    def objects(self):
        return [row for row in self.documents if isinstance(row.doc, dict)]

    @cached_property
    def filters(self):
        rows = [
            Record(row, value=model.load(row.operand))
            for row in self.table("saved_filters")
        ]
        return [row for row in rows if model.is_valid_filter(row.test_kind, row.value)]

    def matches(self, *kinds):
        """Return matching (filter, document) pairs for valid filters of the given kinds (default: all)."""
        selected = [f for f in self.filters if not kinds or f.test_kind in kinds]
        return [
            (f, d)
            for f in selected
            for d in self.documents
            if model.matches_filter(d.doc, f.test_kind, f.value)
        ]

    def _records(self, table, column, path, fields):
        records = []
        for row in self.table(table):
            for pos, raw in enumerate(
                model.list_or_empty(model.get(model.load(row[column]), *path))
            ):
                if isinstance(raw, dict):
                    record = Record(row, pos=pos, raw=raw, misfits={})
                    for name, (field_path, convert) in fields.items():
                        value = model.get(raw, *field_path.split("."))
                        record[name] = convert(value)
                        if record[name] is None and model.text(value) is not None:
                            record.misfits[name] = value
                    records.append(Record(record, sound=not record.misfits))
        return records


def write_tables(folder: Path, days_old: int = 0, **tables: list[dict]) -> str:
    """Add one Parquet file to each of the named input tables in a folder."""
    for name, rows in tables.items():
        path = folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(_TABLE_COLUMNS[name])), path
        )
        os.utime(path, (time.time() - days_old * 86400,) * 2)
    return str(folder)


def sound(records):
    return [record for record in records if record.sound]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def newest(records):
    return max(records, key=lambda record: record("captured_at response_id pos"))


def latest_per_key(records, names):
    """Return the latest record for each key, skipping keys that contain None."""
    return [
        newest(group)
        for key, group in group_by(records, lambda r: r(names)).items()
        if None not in key
    ]


def min_max_mean(values):
    """Return the minimum, maximum and mean, ignoring None values."""
    non_null = [value for value in values if value is not None]
    return (
        (min(non_null), max(non_null), sum(non_null) / len(non_null))
        if non_null
        else (None, None, None)
    )


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing a floating-point tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = list(expected)
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)

    def sort_rows(rows):
        return sorted(
            rows.elements(),
            key=lambda r: [f"{v:.6g}" if isinstance(v, float) else repr(v) for v in r],
        )

    extra = sort_rows(extra)
    missing = sort_rows(missing)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_doubles = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, abs_tol=1e-9)
                if both_doubles
                else left == right
            )
            assert is_equal, f"unexpected {actual_row}, missing {expected_row}"


def assert_sequential_ids(pairs):
    """Assert that (key, id) pairs assign each distinct key one ID, consecutively from 1."""
    pairs = set(pairs)
    assert len(dict(pairs)) == len(pairs)
    assert sorted(row_id for _, row_id in pairs) == list(range(1, len(pairs) + 1))
