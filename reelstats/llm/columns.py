"""Column expression and Arrow helpers for processing document text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    transform,
)

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5 << 20
_SLICE_BYTES = 2 << 20


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 with U+FFFD, so Python can read it."""
    return make_valid_utf8(null_to_empty(text))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def limit_arrow_batch_size() -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures it.

    By default a batch holds 10,000 documents and is copied several times outside the executor heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def iter_slices(values: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Slice a string or binary array into about ``target_bytes`` each, never splitting a value."""
    slice_ids = np.cumsum(pc.binary_length(values).to_numpy()) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``func`` to non-null ``values`` one slice at a time to bound memory usage."""
    limit_arrow_batch_size()

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield func(batch[row_slice])

    return apply(values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and ``offsets``; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
