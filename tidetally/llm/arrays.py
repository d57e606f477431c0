"""Vectorised helpers for text splitting and ragged arrays, applied to a task's Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """Build a ragged byte array from an Arrow string or binary array without nulls."""
        large_binary = texts.cast(pa.large_binary())
        _, offsets, data = large_binary.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [
            self.values[start:end]
            for start, end in zip(bounds, bounds[1:], strict=False)
        ]

    def part(self, row_slice: slice) -> Ragged:
        bounds = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, indices: np.ndarray) -> Ragged:
        return Ragged.of_lists(self.as_lists().take(indices))

    def expand(self, lookup_table: Ragged) -> Ragged:
        """Replace each value with the row of ``lookup_table`` at that index."""
        gathered = lookup_table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def as_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def drop_consecutive_duplicates(rows: Ragged, keys: np.ndarray) -> Ragged:
    """Keep the first value of each run of equal keys within a row."""
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    is_run_start[rows.offsets] = True
    starts = np.flatnonzero(is_run_start[:-1])
    return Ragged(rows.values[starts], np.searchsorted(starts, rows.offsets))


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows totalling about ``target_size``. Oversized rows are never split."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of the string or binary ``column``."""
    for batch in batches:
        for row_slice in slices_by_size(
            Ragged.of_bytes(batch[column]).lengths + 16, target_bytes
        ):
            yield batch[row_slice]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data - np.uint8(0x09)) <= 0x04)


def dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts into words and return (word indices per text, dictionary of distinct words)."""
    data, offsets = Ragged.of_bytes(texts)
    in_word = ~is_space(data)
    is_boundary = _text_boundary_mask(offsets)
    is_boundary[1:-1] |= in_word[1:] != in_word[:-1]
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    words = Ragged.of_lengths(data[in_word], np.diff(boundaries)[is_word])
    return _dictionary_encode(words, np.searchsorted(boundaries[:-1][is_word], offsets))


def dictionary_encode_chunks(
    texts: Ragged, is_chunk_start: np.ndarray
) -> tuple[Ragged, pa.Array]:
    """Like ``dictionary_encode_words``, for chunks that cover all bytes and begin where ``is_chunk_start`` is set."""
    is_boundary = _text_boundary_mask(texts.offsets)
    is_boundary[:-1] |= is_chunk_start
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        Ragged(texts.values, boundaries), np.searchsorted(boundaries, texts.offsets)
    )


def _text_boundary_mask(offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True
    return is_boundary


def _dictionary_encode(parts: Ragged, offsets: np.ndarray) -> tuple[Ragged, pa.Array]:
    encoded = parts.as_binary().dictionary_encode()
    return Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary


def hash_bytes(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each output bit depends on every input bit."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row."""
    combined = np.zeros(1, np.uint64)
    for column in columns:
        combined = (combined ^ (combined >> np.uint64(29)) ^ column) * _GOLDEN_RATIO
    return mix64(combined)


def window_hashes(hashes: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every sliding window of ``width`` values within a row."""
    row_indices = hashes.owners()
    n = max(len(hashes.values) - width + 1, 0)
    starts = np.flatnonzero(row_indices[:n] == row_indices[width - 1 :])
    return (
        starts,
        combine_hashes(hashes.values[shift : shift + n] for shift in range(width))[
            starts
        ],
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers below 2**32, splitting them into byte planes so that small values compress well."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()
