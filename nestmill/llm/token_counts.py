"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds all vocabulary pieces in a word, ordered by end position. The Viterbi
recurrence then needs only the best score and its token count at each position, with no backtracking.
Each worker segments each distinct word once, and no shuffle is required.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nestmill.llm.arrays import TextBatch
from nestmill.llm.chunks import (
    SLICE_BYTES,
    WordCache,
    BroadcastModel,
    split_into_chunks,
)
from nestmill.llm.frames import (
    apply_session_settings,
    apply_text_kernel,
    text_or_empty,
    with_struct_fields,
)

# SentencePiece's whitespace symbol, and its unknown-character penalty relative to the lowest piece score.
_SPACE_SYMBOL = "▁"
_UNKNOWN_PENALTY = 10.0

_SEGMENTATION_TYPE = pa.struct({"score": pa.float64(), "n_tokens": pa.int64()})


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``score`` for the best segmentation of each row's full ``text``.

    The normalizer, pieces and scores come from a SentencePiece model file, read as a unigram model.
    Ties are broken by the longest last piece, then the one before it and so on, as in SentencePiece and
    the ``tokenizers`` library. Scores are summed in double precision within each word. With byte fallback,
    an unknown character counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one token.

    NULL or empty text has no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are counted independently,
    so duplicates are preserved and empty input returns no rows. Existing columns with these names are replaced.
    """
    model = BroadcastModel(docs.sparkSession, model_path, _TokenCounter)
    text = F.make_valid_utf8(text_or_empty())
    counts = apply_text_kernel(
        lambda texts: model.tool()(texts),
        "n_tokens bigint, score double",
        text,
        slice_bytes=SLICE_BYTES,
    )
    return with_struct_fields(apply_session_settings(docs), counts)


def extract_vocabulary(model: SentencePieceProcessor) -> tuple[dict[str, float], bool]:
    """Return the scores of the pieces that can match text, and whether the model has byte fallback."""
    reserved_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = range(len(model))
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in piece_ids
        if not any(check(i) for check in reserved_checks)
    }
    return scores, any(map(model.is_byte, piece_ids))


class Segmenter:
    """Computes the score and token count of a word's Viterbi segmentation."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_pieces = byte_fallback
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1, False))
        self._pieces.make_automaton()

    def best(self, word: str) -> tuple[float, int]:
        """Return the score and token count of the best segmentation."""
        matches = self._pieces.iter(word)
        if not self._characters.issuperset(word):
            matches = heapq.merge(
                matches, self._unknown(word), key=lambda match: match[0]
            )
        # Entry i covers the prefix ending at character i; the last entry covers the empty prefix.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        in_unknown_run = [False] * (len(word) + 1)
        # Matches with the same end position arrive longest first, so a later one must score strictly higher.
        for end, (length, score, num_tokens, fuse_unknown) in matches:
            prev_end = end - length
            if (score := scores[prev_end] + score) > scores[end]:
                scores[end], in_unknown_run[end] = score, fuse_unknown
                counts[end] = (
                    counts[prev_end]
                    if fuse_unknown and in_unknown_run[prev_end]
                    else counts[prev_end] + num_tokens
                )
        return scores[len(word) - 1], counts[len(word) - 1]

    def _unknown(self, word: str) -> Iterator[tuple[int, tuple[int, float, int, bool]]]:
        return (
            (
                end,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_pieces else 1,
                    not self._byte_pieces,
                ),
            )
            for end, character in enumerate(word)
            if character not in self._characters
        )


class _TokenCounter:
    """Computes token counts and scores for batches of texts."""

    def __init__(self, content: bytes):
        self._library = SentencePieceProcessor(model_proto=content)
        scores, byte_fallback = extract_vocabulary(self._library)
        if _SPACE_SYMBOL not in scores or any(
            map(re.compile(f"[^{_SPACE_SYMBOL}]{_SPACE_SYMBOL}").search, scores)
        ):
            raise ValueError("the model's pieces do not stop at the ends of words")
        segment_word = Segmenter(scores, byte_fallback).best
        self._best = WordCache(
            lambda words: pa.array(
                map(segment_word, words.to_pylist()), _SEGMENTATION_TYPE
            )
        )

    def __call__(self, texts: TextBatch) -> dict[str, np.ndarray]:
        normalized = TextBatch.of(
            pa.array(
                map(self._library.normalize, texts.to_arrow().to_pylist()),
                pa.large_binary(),
            )
        )
        words, offsets = split_into_chunks(
            normalized, _word_start_mask(normalized.data)
        )
        row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        scores, counts = (
            np.bincount(row_ids, values, len(texts))
            for values in self._best(words).flatten()
        )
        return {"n_tokens": counts.astype(np.int64), "score": scores.astype(float)}


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of whitespace symbols."""
    space_bytes = _SPACE_SYMBOL.encode()
    padded = np.append(data, np.zeros(2, np.uint8))
    is_space = np.logical_and.reduce(
        [
            padded[offset:][: len(data)] == byte
            for offset, byte in enumerate(space_bytes)
        ]
    )
    is_space[len(space_bytes) :] &= ~is_space[: -len(space_bytes)]
    return is_space
