"""Reads array columns into matrices inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a column by width, as (places in the column, one row
    per vector). Null and empty vectors and those with null or non-finite
    components are left out."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    widths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths[widths > 0]):
        places = np.flatnonzero(widths == width)
        rows = values[starts[places, None] + np.arange(width)]
        usable = np.isfinite(rows).all(axis=1)
        if usable.any():
            yield places[usable], rows[usable]
