"""Compare Spark job results with equivalent SQL queries run in DuckDB."""

from importlib.resources import files

import duckdb
import pytest

from nestmill import plans
from nestmill.plans import exploration, landing, quality, searches
from tests.inputs import TABLE_NAMES, assert_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (quality.check_foreign_keys, "orphan_responses.sql"),
        (quality.job_page_gaps, "undelivered_pages.sql"),
        (landing.landing_append_by_day, "landed_responses.sql"),
        (exploration.discover_record_keys, "record_key_counts.sql"),
        (searches.document_key_filters, "key_filter_matches.sql"),
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    input_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for name in TABLE_NAMES:
            conn.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(
            files(plans).joinpath(statement).read_text()
        ).to_arrow_table()
    actual = job(spark, str(input_dir))
    assert actual.columns == expected.column_names
    assert_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])
