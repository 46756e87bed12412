"""Tests for byte-pair encoding and unigram token counts, checked against tokenizers and SentencePiece."""

import hashlib
import itertools
import json
import random
import struct
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from nestmill.llm import queries
from nestmill.llm.bpe import decode_ids, encode_texts
from nestmill.llm.chunks import resolve_tokenizer_path
from nestmill.llm.merges import MergeTable
from nestmill.llm.token_counts import Segmenter, count_tokens, extract_vocabulary
from tests.inputs import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    read_sample_rows,
)


def mixed_token_rows():
    """Generate rows that randomly mix special tokens, contractions, whitespace and rare characters."""
    parts = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'ll",
        "the",
        "aaaa",
        " ",
        "  ",
        "\n",
    ]
    parts, rng = parts * 5 + sorted(
        set("".join(filter(None, EDGE_CASE_TEXTS)))
    ), random.Random(1)
    return [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(25))))
        for doc_id in range(1500)
    ]


def expected_digests(tokenizer, doc_id, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    texts = " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
    return (
        doc_id,
        len(ids),
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def test_end_of_word_bpe_encodes_and_decodes_like_reference(spark, data_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_MODEL))
    rows = [*read_sample_rows(data_dir), *mixed_token_rows(), *edge_case_rows()]
    assert_rows(
        queries.tokenize_with_digests(documents(spark, rows)).drop("ids"),
        [expected_digests(tokenizer, *row[:2]) for row in rows],
    )


def test_byte_level_bpe_round_trip(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [*mixed_token_rows(), *enumerate(EDGE_CASE_TEXTS)]
    tokenizer = Tokenizer.from_file(path)
    decoded_df = decode_ids(encode_texts(documents(spark, rows, 1), path), path)
    expected = [
        (doc_id, str(tokenizer.encode(text or "").ids), text or "")
        for doc_id, text in rows
    ]
    assert_rows(decoded_df.selectExpr("doc_id", "string(ids)", "decoded"), expected)


def test_decode_skips_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [([64, -1, None, 10**6, 65],), (None,), ([127],)], "ids array<int>"
    ).coalesce(1)
    assert_rows(
        decode_ids(ids_df, resolve_tokenizer_path("byte_bpe_50k.json")).select(
            "decoded"
        ),
        [("ab",), ("",), ("�",)],
    )


def test_rejects_unsupported_model_config(spark, tmp_path):
    spec = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    spec["model"]["dropout"] = 0.5
    (tmp_path / "model.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        encode_texts(documents(spark, []), str(tmp_path / "model.json"))


@pytest.mark.parametrize("suffix", ["", "</w>"])
def test_trie_encoding_matches_reference_bpe_for_random_merges(suffix):
    words = [
        "".join(word)
        for length in range(1, 9)
        for word in itertools.product("ab", repeat=length)
    ]
    for rng in map(random.Random, range(40)):
        tokens, merges = list(dict.fromkeys(["a", "b", f"a{suffix}", f"b{suffix}"])), []
        while len(merges) < 12:
            left, right = rng.choices(tokens, k=2)
            if "<" not in left and left + right not in tokens:
                merges.append((left, right))
                tokens.append(left + right)
        model = {
            "vocab": {token: n for n, token in enumerate(reversed(tokens))},
            "merges": merges,
        }
        model["end_of_word_suffix"] = suffix
        encoded, reference_model = MergeTable(model).encode(words), models.BPE(**model)
        for word, ids in zip(words, encoded):
            assert np.frombuffer(ids, np.int32).tolist() == [
                token.id for token in reference_model.tokenize(word)
            ]


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encoding_long_words_with_common_prefix_uses_bounded_memory():
    model = {
        "vocab": {"a": 0, "b": 1, "ab": 2, "aab": 3},
        "merges": [("a", "b"), ("a", "ab")],
    }
    prefix = "".join(random.Random(1).choices("ab", k=100_000))
    words = [prefix, prefix + "ab", prefix + "ba"]
    encoded, peak_bytes = measure_peak_memory(
        MergeTable(model | {"end_of_word_suffix": None}).encode, words
    )
    assert peak_bytes < 40 * len(prefix)
    for word, ids in zip(words, encoded):
        assert np.frombuffer(ids, np.int32).tolist() == [
            token.id for token in models.BPE(**model).tokenize(word)
        ]


def build_unigram_model(scores, byte_fallback):
    reserved = ["unknown", *(f"<0x{byte:02X}>" for byte in range(256))]
    return models.Unigram(
        [*((piece, 0.0) for piece in reserved), *scores.items()], 0, byte_fallback
    )


@pytest.mark.parametrize("byte_pieces", [False, True])
def test_token_counts_match_reference_for_ties_and_unknown_characters(byte_pieces):
    for rng in map(random.Random, range(60)):
        pieces = {"".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(14)}
        scores = {
            piece: -float(len(piece) + (rng.random() < 0.2)) for piece in sorted(pieces)
        }
        segmenter = Segmenter(scores, byte_pieces)
        reference_model = build_unigram_model(scores, byte_pieces)
        for word in (
            "".join(rng.choices("aaabbbéz", k=rng.randint(1, 12))) for _ in range(100)
        ):
            assert segmenter.best(word)[1] == len(reference_model.tokenize(word))


def test_segmenting_long_word_with_unknown_characters_uses_bounded_memory():
    scores = {"a" * length: -1.0 for length in range(1, 6)}
    word = ("a" * 999 + "z") * 30
    (_, count), peak_bytes = measure_peak_memory(Segmenter(scores, True).best, word)
    assert count == len(build_unigram_model(scores, True).tokenize(word))
    assert peak_bytes < 120 * len(word)


def test_token_counts_match_full_text_segmentation(spark, data_dir):
    path = resolve_tokenizer_path(queries.PIECE_MODEL)
    rows = [*read_sample_rows(data_dir), *mixed_token_rows(), *edge_case_rows()]
    processor = SentencePieceProcessor(model_file=path)
    reference_model = build_unigram_model(*extract_vocabulary(processor))
    expected = [
        (row[0], len(reference_model.tokenize(processor.normalize(row[1] or ""))))
        for row in rows
    ]
    assert_rows(
        count_tokens(documents(spark, rows), path).select("doc_id", "n_tokens"),
        expected,
    )


def test_token_counts_match_sentencepiece_for_unigram_model_file(spark, tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        """Serialize one piece as a protobuf message. Type 1 is a normal piece and type 2 is the unknown piece."""
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    rng = random.Random(1)
    path = tmp_path / "made_up.model"
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abé", k=rng.randint(1, 3)))
        for _ in range(40)
    } | {"▁"}
    serialized = (
        serialize_piece(piece, -len(piece) - (rng.random() < 0.2))
        for piece in sorted(pieces)
    )
    path.write_bytes(serialize_piece("<unk>", 0, piece_type=2) + b"".join(serialized))
    rows = [
        (doc_id, "".join(rng.choices("aaabbbéz ", k=rng.randrange(40))))
        for doc_id in range(1000)
    ]
    processor = SentencePieceProcessor(model_file=str(path))
    counts_df = count_tokens(documents(spark, rows), str(path))
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(processor.encode(text))) for doc_id, text in rows],
    )
