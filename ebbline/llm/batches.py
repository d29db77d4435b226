"""Helpers for applying vectorized functions to texts in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20


def pieces(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of up to ``max_bytes``. A larger text is yielded alone, unsplit."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + max_bytes, side="right")),
        )
        yield texts[start:stop]
        start = stop


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` in an Arrow UDF to each chunk from `pieces`. Texts must be non-null."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, pieces(batch, max_bytes))

    return F.arrow_udf(convert_batches, return_type)(texts)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def segmented_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths; an empty segment sums to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    starts = np.cumsum(lengths) - lengths
    sums[non_empty] = np.add.reduceat(values, starts[non_empty], dtype=sums.dtype)
    return sums
