"""Convert between ID tuples and ``mapInArrow`` batches, holding one batch in memory at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

_BATCH_ROWS = 10_000


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Convert integer tuples to Arrow record batches of BIGINT columns."""
    row_iter = iter(rows)
    while chunk := list(islice(row_iter, _BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], column_names
        )
