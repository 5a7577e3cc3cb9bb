"""Arrow batches cut to a bounded amount of text, for the operators that run in Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_TEXT_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = MAX_TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose ``column`` holds about ``max_bytes`` at most.

    No text is cut: one that is longer than the bound comes in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        block = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column as strings; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def utf8_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
