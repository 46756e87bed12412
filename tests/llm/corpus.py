"""Small test corpora. All texts defined here are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

_DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "One two\x0bthree\x0cfour",
    "a b c d e",
    "É é İ ß ǅ ΑΣ é ́x",
    "no break em\u0085next　wide    \n x\x1c\x1f y",
    "nul\x00inside and\x00 \x00",
    "漢字とかな 🙂🙂 \U000e0041",
    "it's THEY'RE we'll 'tis ''s 12345 3.14 #1 <b>&amp;</b> a|b 50% $5 *",
    "line\r\nline\r\n\nline\n \n \nline",
    "x" * 3000,
    "ha " * 400,
]

# Names that operators use for their output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "key row _key _match _fields _origin _metadata n_words N_Hit kept spans score ids decoded shard slot block "
    "to_shard label owner node root count n_tokens clean_text host site line bucket size"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdefgiklmnoprstué", k=rng.randint(2, 10)))
        for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return (doc_id, text) rows with edge-case texts, a very long text, a duplicate row and ID, and NULL IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 200_000)], first_id))
    duplicate = generate_text(902, 30)
    other = generate_text(903, 30)
    return [
        *rows,
        (-5, duplicate),
        (-5, duplicate),
        (-5, other),
        (None, other),
        (None, generate_text(904, 30)),
        (None, None),
    ]


def read_sample_rows(
    data_dir: Path, table: str = "documents", scale: str = "sf0.001"
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(data_dir / scale / f"{table}.parquet").to_pylist()
    ]


def to_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows of doc_id and text, optionally followed by lang and source."""
    return pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_COLUMNS, row)) for row in rows],
        pa.schema(_DOCUMENT_COLUMNS),
    )


def documents(spark, rows: list[tuple], num_partitions: int = 3):
    """Create a documents DataFrame with an extra column for each name in ``COLLIDING_COLUMN_NAMES``."""
    docs = spark.createDataFrame(to_documents_table(rows)).repartition(num_partitions)
    return docs.select(
        "*", *(F.lit("theirs").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
