"""Convert between Arrow batches and Python values without duplicating a full batch in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

_ROWS_PER_SLICE = 128
_ROWS_PER_BATCH = 4096
_BYTES_PER_BATCH = 4 << 20


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes. Nulls become empty bytes."""
    for text in texts:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def iter_batches(
    rows: Iterable[dict], schema: pa.Schema, get_row_size: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of a few megabytes, as estimated by ``get_row_size``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += get_row_size(row)
        if buffered_bytes >= _BYTES_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
