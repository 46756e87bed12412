"""End-to-end test that runs the corpus pipeline stages in sequence."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nestmill.llm import queries
from nestmill.llm.chunks import resolve_tokenizer_path
from nestmill.operators.staging import materialize
from tests.inputs import assert_rows, collect_rows
from tests.llm import test_boilerplate, test_decontamination
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    to_documents_table,
    edge_case_rows,
    read_sample_rows,
)
from tests.llm.test_near_duplicates import expected_groups
from tests.llm.test_quality import expected_base_metrics
from tests.llm.test_tokenizers import expected_digests


def write_corpus(corpus_dir, rows, benchmark):
    docs = to_documents_table(rows)
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast(pa.int64()))
    for name in COLLIDING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.repeat("theirs", len(rows)))
    pq.write_table(docs, corpus_dir / "documents.parquet")
    pq.write_table(
        to_documents_table(benchmark)
        .select([0, 1])
        .rename_columns(["item_id", "text"]),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_processes_output_of_previous_stage(spark, data_dir, tmp_path):
    rows = [
        (doc_id, f"Home\n{text}", lang, "one site")
        for doc_id, text, lang, *_ in read_sample_rows(data_dir)
    ]
    benchmark = read_sample_rows(data_dir, "benchmark")
    corpus_dir = write_corpus(tmp_path, rows + rows[:10] + edge_case_rows(), benchmark)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    snapshots = [collect_rows(docs)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        snapshots.append(collect_rows(docs))
        assert docs.dtypes == input_dtypes
    raw, filtered, stripped, deduplicated, decontaminated = snapshots

    assert set(filtered) < {row for row in raw if not expected_base_metrics(*row)[-1]}
    expected_stripped = [
        (row[0], row[-1], len(row[-1]))
        for row in test_boilerplate.expected(filtered)
        if row[-1].strip()
    ]
    assert_rows([(*row[:2], row[4]) for row in stripped], expected_stripped)
    assert not any(row[1].startswith("Home") for row in stripped)
    assert_rows(
        deduplicated,
        {row for row, group in zip(stripped, expected_groups(stripped)) if group[-1]},
    )
    contamination = test_decontamination.expected(deduplicated, benchmark)
    assert_rows(
        decontaminated,
        [row for row, result in zip(deduplicated, contamination) if not result[-1]],
    )
    assert len(stripped) > len(deduplicated) > len(decontaminated) > len(raw) / 2

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_MODEL))
    tokenize_stage = corpus_pipeline.STAGES[-1][1]
    assert_rows(
        tokenize_stage(spark, docs, corpus_dir).drop("ids"),
        [expected_digests(tokenizer, *row[:2]) for row in decontaminated],
    )
