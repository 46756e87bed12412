"""Tests for site boilerplate removal, checked against line counts computed in plain Python."""

from collections import Counter

from pyspark.sql import functions as F

from nestmill.llm import queries
from nestmill.llm.boilerplate import find_boilerplate, extract_host, remove_boilerplate
from tests.inputs import assert_rows
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows
from tests.settings import session_settings


def expected(rows, max_share=0.02, min_pages=5):
    def trim(line):
        return line.strip(" \t\v\f\r")

    pages = [
        (doc_id, text, text.split("\n") if text else [], host)
        for doc_id, text, _, host, *_ in rows
    ]
    pages_per_host = Counter(host for *_, host in pages)
    line_counts = Counter(
        (host, line)
        for *_, lines, host in pages
        for line in set(map(trim, lines))
        if line
    )
    min_counts = {
        host: min(min_pages, max(2, total / 2))
        for host, total in pages_per_host.items()
    }
    frequent = {
        key
        for key, count in line_counts.items()
        if count >= min_counts[key[0]] and count / pages_per_host[key[0]] > max_share
    }
    for doc_id, text, lines, host in pages:
        clean_lines = [line for line in lines if (host, trim(line)) not in frequent]
        yield doc_id, host, len(lines), len(lines) - len(
            clean_lines
        ), text and "\n".join(clean_lines)


def test_line_frequency_is_computed_per_host(spark):
    rows = [
        (n, f"Menu\r\n\nown {n}\n  Menu" if n < 4 else f"own {n}\nhalf", None, "small")
        for n in range(7)
    ]
    rows += [(n, f"Menu\nown {n}", None, "big") for n in range(10, 15)]
    rows += [(n, "echo\n" * 9 * (n == 15), None, "big") for n in range(15, 20)]
    rows += [(n, "footer", None, None) for n in range(30, 70)] + [
        (*row, None, None) for row in edge_case_rows()
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = find_boilerplate(
            documents(spark, rows), F.col("source"), max_share=0.5, min_pages=3
        )
        actual_df = result_df.select(
            "doc_id", "source", "n_lines", F.size("dropped_lines"), "clean_text"
        )
        expected_rows = list(expected(rows, 0.5, 3))
        assert_rows(actual_df, expected_rows)
    assert [expected_rows[index][-1] for index in (0, 4, 7, 17)] == [
        "\nown 0",
        "own 4\nhalf",
        "Menu\nown 10",
        "",
    ]


def test_removes_footers_from_small_sites(spark):
    removed_cases = [(2, 2), (2, 3), (4, 4), (2, 4), (4, 8), (5, 11)]
    retained_cases = [(1, 1), (1, 2), (2, 5), (4, 9)]
    rows, expected_rows = [], []
    for num_footers, num_pages in removed_cases + retained_cases:
        for page in range(num_pages):
            text = f"own {page}" + "\nfooter" * (page < num_footers)
            expected_rows.append(
                (
                    len(rows),
                    (
                        f"own {page}"
                        if (num_footers, num_pages) in removed_cases
                        else text
                    ),
                )
            )
            rows.append((len(rows), text, None, f"{num_footers} of {num_pages}"))
    assert_rows(
        remove_boilerplate(documents(spark, rows), F.col("source")).select(
            "doc_id", "text"
        ),
        expected_rows,
    )


def test_drops_boilerplate_only_pages(spark):
    docs = documents(
        spark, [(1, "menu\n \nmenu"), (2, "menu\nbody"), (3, ""), (4, None)]
    )
    cleaned_df = remove_boilerplate(docs, F.col("host"), min_pages=2)
    assert cleaned_df.columns == docs.columns
    assert_rows(cleaned_df.select("doc_id", "text"), [(2, "body"), (3, ""), (4, None)])


def test_extracts_host_from_url(spark):
    urls = spark.createDataFrame(
        [("https://WWW.Shop.example:8/a?b",), ("not a url",), (None,)], "url string"
    )
    assert_rows(
        urls.select(extract_host(F.col("url"))), [("shop.example",), (None,), (None,)]
    )


def test_report_matches_reference_on_sample_data(spark, data_dir):
    rows = list(expected(read_sample_rows(data_dir, scale="sf0.01")))
    assert any(row[3] for row in rows)
    assert_rows(queries.site_boilerplate(spark, str(data_dir / "sf0.01")), rows)
