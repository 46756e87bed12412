"""Remove boilerplate lines that a site repeats across many pages, such as menus and footers.

Line frequency is computed per host, as the number of pages containing the line divided by the host's
total page count. Both counts are partially aggregated before the shuffle, so skewed hosts are safe.
Lines are split on line feeds and compared after trimming ASCII whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestmill.llm.arrays import WHITESPACE
from nestmill.llm.frames import (
    apply_session_settings,
    fingerprint,
    hint_large_table,
    text_or_empty,
    join_lookup,
)
from nestmill.operators.joins import lookup_join
from nestmill.operators.staging import materialize


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or NULL if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def find_boilerplate(
    docs: DataFrame,
    host: Column,
    max_share: float = 0.02,
    min_pages: int = 5,
    large_share: float = 0.5,
) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (zero-based line numbers) and ``clean_text`` to each page.

    A line is dropped from all of a host's pages if it appears in more than ``max_share`` of them and in
    at least ``min_pages`` pages. Two pages suffice if they make up at least ``large_share`` of the host,
    so footers are also removed from small sites. Blank lines and lines at exactly ``max_share`` are kept.

    Every row counts as a page, including duplicates, and pages with a NULL host are treated as one site.
    Texts are not truncated. NULL or empty texts have no lines and are left unchanged. Empty input returns
    no rows, and existing columns with the same names are overwritten.
    """
    site = F.struct(host.cast("string").alias("host"))
    page_key = F.struct(site.alias("site"), fingerprint(text_or_empty()).alias("text"))
    pages = apply_session_settings(docs).select(page_key.alias("key"), "text")
    lines = pages.select("key", F.posexplode(_lines()).alias("line_no", "line"))
    trimmed = F.btrim("line", F.lit(WHITESPACE.decode()))
    lines = lines.filter(trimmed != "").select(
        "key", "key.site", "line_no", fingerprint(trimmed).alias("line")
    )

    frequent_lines = materialize(
        _frequent_lines(
            docs.select(site.alias("site"), "text"), max_share, min_pages, large_share
        )
    )
    dropped_lines = lines.join(frequent_lines, ["site", "line"], "semi").groupBy("key")
    dropped_lines = dropped_lines.agg(F.collect_set("line_no").alias("lines"))
    return join_lookup(
        docs, page_key, hint_large_table(materialize(dropped_lines)), _drop_lines
    )


def remove_boilerplate(docs: DataFrame, host: Column, **thresholds: float) -> DataFrame:
    """Remove the lines flagged by ``find_boilerplate`` from ``text`` and drop boilerplate-only pages."""
    wrapped = docs.select(F.struct("*").alias("row"), "text", host.alias("host"))
    cleaned = find_boilerplate(wrapped, F.col("host"), **thresholds)
    cleaned = cleaned.filter(
        (F.size("dropped_lines") == 0) | F.col("clean_text").rlike(r"\S")
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _lines() -> Column:
    return F.when(text_or_empty() == "", F.array()).otherwise(
        F.split(text_or_empty(), "\n")
    )


def _frequent_lines(
    pages: DataFrame, max_share: float, min_pages: int, large_share: float
) -> DataFrame:
    trimmed = F.transform(
        _lines(), lambda line: F.btrim(line, F.lit(WHITESPACE.decode()))
    )
    distinct_page_lines = pages.select(
        "site", F.explode(F.array_remove(F.array_distinct(trimmed), "")).alias("line")
    )
    line_counts = distinct_page_lines.groupBy(
        "site", fingerprint(F.col("line")).alias("line")
    ).count()
    site_totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    candidates = lookup_join(
        line_counts.filter(F.col("count") >= min(2, min_pages)), site_totals, ["site"]
    )
    share = F.col("count") / F.col("total")
    has_enough_pages = (F.col("count") >= min_pages) | (share >= large_share)
    return candidates.filter((share > max_share) & has_enough_pages).select(
        "site", "line"
    )


def _drop_lines(found: Column) -> Column:
    def build_result(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), found["lines"]
        )
        clean_text = F.array_join(
            F.transform(kept_indices, lambda index: lines[index]), "\n"
        )
        return F.struct(
            F.size(lines).cast("bigint").alias("n_lines"),
            F.ifnull(F.sort_array(found["lines"]), F.array()).alias("dropped_lines"),
            F.when(found.isNull(), F.col("text"))
            .otherwise(clean_text)
            .alias("clean_text"),
        )

    return F.transform(F.array(_lines()), build_result)[0]
