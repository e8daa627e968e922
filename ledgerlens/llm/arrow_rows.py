"""Rows in and out of ``mapInArrow`` functions, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_BYTES = 8 << 20
BATCH_ROWS = 10_000


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Every row as Python objects, of which only a few rows' are held at a time."""
    for batch in few_at_a_time(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def few_at_a_time(batches: Iterable[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that only a few are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Groups ``rows`` into record batches, closing one once it holds 8 MB of text and bytes
    or 10,000 rows, so a worker never holds more than that besides its current row."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str | bytes))
        if size >= BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
