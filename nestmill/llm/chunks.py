"""Cache tokenizer results on each worker to process each distinct word once instead of once per occurrence."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from nestmill.llm.arrays import TextBatch

Tool = TypeVar("Tool")

# Words are looked up one slice at a time, so larger slices benefit more from deduplication.
SLICE_BYTES = 2 << 20

_MAX_MODEL_BYTES = 64 << 20


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BroadcastModel(Generic[Tool]):
    """Broadcasts a size-limited tokenizer file. Each Python worker builds its tokenizer from it once."""

    def __init__(self, spark: SparkSession, path: str, build: Callable[[bytes], Tool]):
        if os.path.getsize(path) > _MAX_MODEL_BYTES:
            raise ValueError(f"{path} has over {_MAX_MODEL_BYTES} bytes")
        with open(path, "rb") as file:
            content = file.read()
        # Validate on the driver so that an unsupported file fails fast instead of mid-job.
        build(content)
        self._build = build
        self._shared = spark.sparkContext.broadcast({"content": content})

    def tool(self) -> Tool:
        """Return this worker's tokenizer, cached for the lifetime of its copy of the broadcast variable."""
        cache = self._shared.value
        if "tool" not in cache:
            # A previous job's tokenizer has reference cycles and would otherwise stay in memory with this one.
            gc.collect()
            cache["tool"] = self._build(cache["content"])
        return cache["tool"]


class WordCache:
    """Memoizes a vectorized function of distinct words, caching the first ``capacity`` bytes of results.

    There is no eviction: frequent words tend to appear early, so the first entries are the most valuable.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 32 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        # The arrays below grow with each call, so Arrow cannot reuse their earlier allocations.
        pa.default_memory_pool().release_unused()
        encoded = words.dictionary_encode()
        dictionary_indices = pc.index_in(self._words, encoded.dictionary)
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[dictionary_indices.drop_null()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        uncached_words = encoded.dictionary.filter(result_indices < 0)
        results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        result_indices[result_indices < 0] = np.arange(len(self._results), len(results))
        if (
            self._words.nbytes + uncached_words.nbytes + results.nbytes
            <= self._capacity
        ):
            self._words, self._results = (
                pa.concat_arrays([self._words, uncached_words]),
                results,
            )
        return results.take(result_indices[encoded.indices])


def split_into_chunks(
    texts: TextBatch, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each position set in ``split_mask``; return the chunks and each text's chunk offset."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TextBatch(texts.data, boundaries).to_arrow().view(
        pa.large_string()
    ), np.searchsorted(boundaries, texts.offsets)
