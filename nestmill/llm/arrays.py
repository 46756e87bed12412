"""NumPy helpers for a task's in-memory text batches: word splitting, hashing, ranges and row packing."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Sized = TypeVar("Sized", np.ndarray, pa.RecordBatch)

WHITESPACE = b" \t\n\v\f\r"
PACKED_SCHEMA = (
    "bucket int, packed struct<rows: int, compressed: boolean, data: binary>"
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Small enough for a batch of keys to fit in the CPU cache.
KEY_BATCH_SIZE = 1 << 15

_RANGE_BATCH_SIZE = 1 << 13
_MIN_ROWS_TO_COMPRESS = 128
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    """Byte strings stored in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Wrap an Arrow string or binary array, treating NULL as an empty string."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy view of the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Copy byte ranges, which may overlap, into a new batch with one text per range."""
        return TextBatch(
            _copy_ranges(self.data, starts, ends - starts),
            lengths_to_offsets(ends - starts),
        )

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Remove disjoint byte ranges from the texts at ``rows``. Unchanged texts are returned as NULL."""
        removed_bytes = np.bincount(rows, ends - starts, len(self)).astype(np.int64)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        return pc.if_else(
            removed_bytes > 0,
            TextBatch(
                self.data[keep_mask], self.offsets - lengths_to_offsets(removed_bytes)
            ).to_arrow(),
            None,
        )

    def span_lists(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Group sorted byte ranges into a list of (start, end) spans per text, relative to the text's start."""
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[rows], ends - self.offsets[rows]], ["start", "end"]
        )
        return lists(spans, np.bincount(rows, minlength=len(self)))


@dataclass(frozen=True)
class WordBatch:
    """The ASCII-lowercased words of a text batch. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, separators: bytes = WHITESPACE) -> WordBatch:
        """Split texts on ASCII ``separators``, which must include the space character."""
        translation_table = bytes(
            ord(" ") if byte in separators else byte for byte in range(256)
        ).lower()
        data = np.frombuffer(
            texts.data.tobytes().translate(translation_table) + b" ", np.uint8
        )
        is_word_byte = data[:-1] != ord(" ")
        is_continuation = np.zeros(len(data), bool)
        is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        blocks = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = (
            mix64(blocks[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        block_hashes = mix64(
            blocks[self.starts[word_indices] + block_offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(block_hashes + block_offsets.view(np.uint64)),
            lengths_to_offsets(extra_blocks)[:-1],
        )
        return mix64(hashes)

    def joined(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Concatenate each range of words into one string, with a space after every word."""
        range_ends = np.zeros(len(self.starts), np.int64)
        np.maximum.at(range_ends, start_indices, start_indices + counts)
        used_indices = np.flatnonzero(
            np.maximum.accumulate(range_ends) > np.arange(len(range_ends))
        )
        sizes = self.ends[used_indices] - self.starts[used_indices] + 1
        words = TextBatch(
            _copy_ranges(self.data, self.starts[used_indices], sizes),
            lengths_to_offsets(sizes),
        )
        words.data[words.offsets[1:] - 1] = ord(" ")
        positions = np.searchsorted(used_indices, start_indices)
        return words.pieces(
            words.offsets[positions], words.offsets[positions + counts]
        ).to_arrow()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def window_hashes(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length from 1 to ``longest`` with the hashes of the windows starting at each item."""
    padded = np.concatenate([hashes, np.zeros(longest, np.uint64)])
    windows = np.ones(len(hashes), np.uint64)
    for offset in range(longest):
        windows = (windows ^ (windows >> np.uint64(32))) * GOLDEN_RATIO_64 + padded[
            offset : offset + len(hashes)
        ]
        yield offset + 1, windows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _copy_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate byte ranges in batches, since the index array needs eight times the memory of the bytes."""
    batches = (
        slice(start, start + _RANGE_BATCH_SIZE)
        for start in range(0, len(starts) + 1, _RANGE_BATCH_SIZE)
    )
    return np.concatenate(
        [data[concat_ranges(starts[batch], lengths[batch])] for batch in batches]
    )


def lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def factorize_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the index of each input hash among them.

    Sorting values is much faster than an argsort, so each key's index is packed into its low bits.
    A second sort over the nearly sorted keys orders those that differ only in these bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        refined_order = np.argsort(sorted_keys, kind="stable")
        order = order[refined_order]
        sorted_keys = sorted_keys[refined_order]
    is_first = run_start_mask(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def merge_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans, which are encoded as ``start << 32 | end``.

    Returns the row, start and end of each merged span, with positions shifted by the row's offset.
    """
    rows = pc.list_parent_indices(spans).to_numpy()
    packed = spans.flatten().to_numpy()
    packed = packed[np.lexsort((packed, rows))]
    starts = (packed >> 32) + offsets[rows]
    max_ends = np.maximum.accumulate((packed & 0xFFFFFFFF) + offsets[rows])
    is_span_start = run_start_mask(rows)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        rows[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )


def iter_row_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Yield row slices covering about ``size`` bytes of text each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return itertools.starmap(
        slice,
        itertools.pairwise(
            [*np.flatnonzero(run_start_mask(starts // size)), len(texts)]
        ),
    )


def group_by_size(parts: Iterable[Sized], size: int) -> Iterator[list[Sized]]:
    """Group consecutive arrays or batches, yielding each group once it reaches ``size`` bytes."""
    group, group_bytes = [], 0
    for part in parts:
        group.append(part)
        group_bytes += part.nbytes
        if group_bytes >= size:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition uniformly distributed 64-bit keys into buckets, preserving key order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int32
    )


def pack_buckets(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack rows of 64-bit values, sorted by bucket, into one ``PACKED_SCHEMA`` row per bucket.

    This avoids per-row shuffle overhead. Larger corpora have more buckets, so each task has fewer rows
    per bucket. When there are too few, compression is skipped to avoid any per-bucket work.
    """
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    boundaries = np.append(bucket_starts, len(buckets))
    should_compress = len(buckets) >= _MIN_ROWS_TO_COMPRESS * len(bucket_starts)

    def stack_rows(start: int, end: int) -> np.ndarray:
        return np.stack(
            [column[start:end].view(np.uint64) for column in columns], axis=1
        )

    if should_compress:
        data = pa.array(
            [
                _compress(stack_rows(*bounds))
                for bounds in itertools.pairwise(boundaries)
            ],
            pa.binary(),
        )
    else:
        uncompressed = stack_rows(0, len(buckets)).view(np.uint8)
        data = (
            TextBatch(uncompressed.ravel(), boundaries * uncompressed.shape[1])
            .to_arrow()
            .cast(pa.binary())
        )
    fields = {
        "rows": np.diff(boundaries).astype(np.int32),
        "compressed": np.full(len(bucket_starts), should_compress),
        "data": data,
    }
    packed = pa.record_batch(fields).to_struct_array()
    return pa.record_batch(
        {"bucket": pa.array(buckets[bucket_starts], pa.int32()), "packed": packed}
    )


def unpack_buckets(packed: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Unpack the output of ``pack_buckets`` into ``num_columns`` columns, preserving row order."""
    counts, compressed, data = packed.flatten()
    counts = counts.to_numpy()
    compressed = compressed.to_numpy()
    offsets = lengths_to_offsets(counts)
    columns = np.empty((num_columns, offsets[-1]), np.uint64)
    if not compressed.all():
        uncompressed = TextBatch.of(data.filter(~compressed)).data.view(np.uint64)
        columns[:, np.repeat(~compressed, counts)] = uncompressed.reshape(
            -1, num_columns
        ).T
    for index in np.flatnonzero(compressed):
        bucket_view = columns[:, offsets[index] : offsets[index + 1]]
        bucket_view[:] = _decompress(data[index].as_buffer(), *bucket_view.shape).T
    return columns


def _compress(rows: np.ndarray) -> bytes:
    """Delta-encode the first column and byte-shuffle before zstd, which suits sorted keys and counts."""
    rows[1:, 0] = np.diff(rows[:, 0])
    return pa.compress(rows.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _decompress(compressed: pa.Buffer, num_columns: int, num_rows: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * num_columns * num_rows, "zstd"), np.uint8
    )
    rows = byte_planes.reshape(8 * num_columns, num_rows).T.copy().view(np.uint64)
    rows[:, 0] = np.cumsum(rows[:, 0])
    return rows
