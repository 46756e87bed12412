"""Shuffle-free byte-pair encoding (BPE) and decoding of a corpus.

Each task extracts the distinct words that its worker has not cached yet and encodes them in a single
trie traversal; see ``merges``. Models are ``tokenizers`` library files. That library's normalizer and
pre-tokenizer are also used to split words, so Unicode handling is identical. The pre-tokenizer must
end a word before whitespace.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestmill.llm.arrays import WHITESPACE, TextBatch, lists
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
from nestmill.llm.merges import MergeTable

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``ids``, the token IDs of each untruncated ``text``, and optionally ``decoded`` as in ``decode_ids``.

    No special tokens are added, but those that appear literally in a text are recognized. NULL or empty
    texts have no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently, so
    duplicates are preserved and empty input returns no rows. Existing columns with the same names are
    overwritten.
    """
    model = BroadcastModel(docs.sparkSession, tokenizer_path, _BpeCodec)

    def encode(texts: TextBatch) -> dict[str, pa.Array]:
        ids = model.tool().encode(texts)
        return {
            "ids": ids,
            "decoded": model.tool().decode(ids) if with_decoded else None,
        }

    schema = "ids array<int>" + ", decoded binary" * with_decoded
    text = F.make_valid_utf8(text_or_empty())
    encoded = with_struct_fields(
        apply_session_settings(docs),
        apply_text_kernel(encode, schema, text, slice_bytes=SLICE_BYTES),
    )
    return _cast_decoded_to_string(encoded) if with_decoded else encoded


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, keeping special tokens.

    A tokenizer with a byte-level decoder restores the original text. One without a decoder returns the
    token strings joined by spaces. Unknown and NULL IDs are skipped, and a NULL list decodes to an empty
    string. An existing ``decoded`` column is overwritten.
    """
    model = BroadcastModel(df.sparkSession, tokenizer_path, _BpeCodec)

    def decode(ids: pa.Array) -> pa.Array:
        return model.tool().decode(ids)

    decoded = F.arrow_udf(decode, "binary")(F.col("ids").cast("array<int>"))
    return _cast_decoded_to_string(
        with_struct_fields(
            apply_session_settings(df), F.struct(decoded.alias("decoded"))
        )
    )


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


class _BpeCodec:
    """Encodes and decodes row batches. A chunk is a run of non-whitespace with its leading whitespace."""

    def __init__(self, content: bytes):
        self._library = Tokenizer.from_buffer(content)
        spec = json.loads(self._library.to_str())
        if unsupported := _find_unsupported_options(spec):
            raise ValueError(
                f"not a plain byte-level BPE model, because of: {', '.join(unsupported)}"
            )
        if any(
            len(self._library.pre_tokenizer.pre_tokenize_str(f"{last_char}\n")[0][0])
            > 1
            for last_char in "a1."
        ):
            raise ValueError("the pre-tokenizer does not end words before white space")
        self._merges = MergeTable(spec["model"])
        self._has_decoder = spec["decoder"] is not None
        self._special = {
            token["content"]: np.int32(token["id"]).tobytes()
            for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})")
        self._word_ids = WordCache(
            lambda words: pa.array(
                self._merges.encode(words.to_pylist()), pa.large_binary()
            )
        )
        self._chunk_ids = WordCache(self._encode_chunks)

    def encode(self, texts: TextBatch) -> pa.Array:
        chunks, offsets = split_into_chunks(texts, _whitespace_start_mask(texts.data))
        packed = TextBatch.of(self._chunk_ids(chunks))
        return lists(packed.data.view(np.int32), np.diff(packed.offsets[offsets]) // 4)

    def decode(self, ids: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.minimum(
                ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
                unknown_id,
            )
        )
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        if tokens.null_count:
            counts = np.bincount(
                pc.list_parent_indices(ids).filter(tokens.is_valid()),
                minlength=len(ids),
            )
        return pc.binary_join(
            lists(tokens.drop_null(), counts), b"" if self._has_decoder else b" "
        )

    @functools.cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing NULL entry for out-of-vocabulary IDs."""
        # In tokens, printable Latin-1 bytes map to themselves and the rest map to code points from U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        char_to_byte = {
            chr(
                256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte
            ): byte
            for byte in range(256)
        }
        id_to_token = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._has_decoder and char_to_byte.keys() >= set(token)
                else token
            )
            for token, token_id in self._library.get_vocab().items()
        }
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        normalize = (
            str
            if self._library.normalizer is None
            else self._library.normalizer.normalize_str
        )
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        words, special_ids, chunk_offsets = [], [], [0]
        for chunk in chunks.to_pylist():
            for segment in self._around_special.split(chunk):
                if segment in self._special:
                    words.append(None)
                    special_ids.append(self._special[segment])
                else:
                    words.extend([word for word, _ in pre_tokenize(normalize(segment))])
            chunk_offsets.append(len(words))
        words = pa.array(words, pa.large_string())
        ids = pa.concat_arrays(
            [
                self._word_ids(words.drop_null()),
                pa.array(special_ids, pa.large_binary()),
            ]
        )
        packed = TextBatch.of(
            ids.take(
                np.argsort(np.argsort(words.is_null(), kind="stable"), kind="stable")
            )
        )
        return TextBatch(packed.data, packed.offsets[chunk_offsets]).to_arrow()


def _whitespace_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that follow a character known not to be whitespace."""
    mask = np.isin(np.arange(256), list(WHITESPACE))[data]
    mask[1:] &= data[:-1] > ord(" ")
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    mask[2:] &= data[:-2] != 0xC2
    mask[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return mask


def _find_unsupported_options(spec: dict) -> list[str]:
    pre_tokenizer = json.dumps(spec["pre_tokenizer"])
    added_tokens = spec["added_tokens"]
    checks = {
        "its type": spec["model"]["type"] != "BPE",
        "its pre-tokenizer": "ByteLevel" not in pre_tokenizer
        or '"add_prefix_space": true' in pre_tokenizer,
        "its decoder": spec["decoder"] is not None
        and spec["decoder"]["type"] != "ByteLevel",
        "white space in a special token": any(
            re.search(r"\s", token["content"]) for token in added_tokens
        ),
        **{option: spec["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS},
        **{
            option: any(token[option] for token in added_tokens)
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        },
    }
    return [reason for reason, is_unsupported in checks.items() if is_unsupported]
