"""Ragged NumPy array helpers and Arrow conversions for steps that run in Python workers.

A ragged array is a flat array of values plus its *offsets*: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

CHUNK_LENGTH = 2**20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of unsigned 64-bit hashes, several times faster than NumPy's.

    Presorting with each index packed into its hash's low bits gives the stable sort nearly sorted
    input.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    tagged = np.sort((hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64))
    approx_order = (tagged & index_mask).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def positions_in_row(lengths: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``columns`` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def packed(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.BinaryArray:
    """Pack a ragged array into a BINARY column, which Spark transfers much faster than an ARRAY.

    If ``offsets`` is omitted, all values form a single row.
    """
    byte_offsets = (
        np.asarray([0, values.size] if offsets is None else offsets) * values.itemsize
    )
    buffers = [
        None,
        pa.array(byte_offsets, pa.int32()).buffers()[1],
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a BINARY or STRING column, which must not contain nulls."""
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_length: int = CHUNK_LENGTH
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``chunk_length`` bytes or items of ``column``."""
    for batch in batches:
        is_list = pa.types.is_nested(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        row_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(row_offsets // chunk_length)):
            yield batch.slice(start, end - start)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split batches where the integer ``key_cols`` change, yielding (key values, slice) pairs."""
    for batch in batches:
        columns = [batch[name].to_numpy() for name in key_cols]
        for start, end in pairwise(run_offsets(*columns)):
            yield [column[start] for column in columns], batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.Table]:
    """Yield one table per group from a partition sorted by ``key_cols``."""
    for _, group in groupby(split_batches_by_key(batches, *key_cols), itemgetter(0)):
        yield pa.Table.from_batches(map(itemgetter(1), group))
