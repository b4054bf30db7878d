"""Small helpers shared by the Arrow-based operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows turned into Python objects at a time, so that a batch of very long
#: texts never lies in memory twice as a whole.
SLICE_ROWS = 256


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of at most :data:`SLICE_ROWS` rows."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        yield batch.slice(start, SLICE_ROWS)
