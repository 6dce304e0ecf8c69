"""Helpers for processing whole texts in Python UDFs, in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 4 * 2**20


def split_ranges_by_size(sizes: pa.Array, max_size: int) -> list[slice]:
    """Split rows into contiguous slices whose total size exceeds `max_size` by at most one row."""
    range_ids = np.cumsum(sizes.fill_null(0), dtype=np.int64) // max_size
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(range_ids, prepend=-1)), len(sizes)]
        )
    ]


def slice_texts_by_bytes(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Split texts into contiguous slices whose total size exceeds `slice_bytes` by at most one text."""
    return split_ranges_by_size(pc.binary_length(texts), slice_bytes)


def make_text_udf(
    batch_fn: Callable[[pa.Array], Iterable],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF from `batch_fn`, which takes an Arrow array of texts and returns one value per text.

    Nulls are passed as empty strings. Each call receives at most `slice_bytes` plus one text; texts are never split.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = [
            pa.array(batch_fn(texts[rows]), arrow_type)
            for rows in slice_texts_by_bytes(texts, slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(process_texts, data_type).asNondeterministic()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, on which `split` and `lower` only recognize ASCII whitespace and letters."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], max_size: int
) -> Iterator[list]:
    """Yield batches of consecutive items totaling at most `max_size`. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        batch_size += size_fn(item)
        if batch and batch_size > max_size:
            yield batch
            batch, batch_size = [], size_fn(item)
        batch.append(item)
    if batch:
        yield batch


def document_key() -> Column:
    """Return a join key that distinguishes documents even with null or repeated ids. Only exact duplicates share it."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
