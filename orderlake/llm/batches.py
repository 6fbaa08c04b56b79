"""Apply Arrow kernels to a column in size-bounded slices, regardless of Spark's batch size."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 3 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
Kernel = Callable[[pa.Array], pa.Array]


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(batch: Rows, most_bytes: int = SLICE_BYTES) -> Iterator[Rows]:
    """Yield consecutive, non-empty slices of at most `most_bytes`. A single row may exceed it."""
    if len(batch) > 1 and batch.nbytes > most_bytes:
        yield from iter_slices(batch.slice(0, len(batch) // 2), most_bytes)
        yield from iter_slices(batch.slice(len(batch) // 2), most_bytes)
    elif len(batch):
        yield batch


def map_slices(
    values: Column, kernel_factory: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel, created once per task, to each slice of a column (see `iter_slices`)."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, iter_slices(batch))

    return F.arrow_udf(apply, return_type)(values)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their zero-based boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. The inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
