"""Texts of an Arrow column as one array of bytes, for work on many at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18


def text_chunks(column: pa.Array, before: bytes = b"", after: bytes = b"") -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(row, body, ends)`` for runs of about ``CHUNK_BYTES``: the first row,
    the bytes of its texts end to end, and where each of them ends.  A null
    is an empty text; a longer text is a run of its own.  ``before`` and
    ``after`` are put around every text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if before or after:
        first, last, nothing = (pa.scalar(x, pa.large_binary()) for x in (before, after, b""))
        column = pc.binary_join_element_wise(first, column, last, nothing)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row + 1 : stop + 1] - offsets[row]
        row = stop
