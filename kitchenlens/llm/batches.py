"""Cuts Arrow batches so that a task holds few texts as Python objects at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in order, at most ``rows`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
