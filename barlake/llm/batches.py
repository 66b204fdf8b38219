"""Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def in_pieces(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows, so that only a few texts at a time are held in Python as well."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
