"""Helpers for processing array columns with NumPy inside tasks, and two grouped aggregations built on them."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from knotwork.plans.frames import partition_by
from knotwork.plans.ranking import SCORE_DECIMALS

Finalizer = Callable[[np.ndarray], np.ndarray]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null vectors of equal length to a matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last element of each, is below `budget`."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // budget, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` so no key spans two batches. The caller must bound the rows per key."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def sum_vectors(
    rows: DataFrame, finish: Finalizer = np.asarray, has_hot_keys: bool = True
) -> DataFrame:
    """Sum `(id, vector)` rows per id and apply `finish` to the matrix of sums.

    One SQL aggregate per dimension exceeds the JVM's compilation limits, so sorted groups are summed in NumPy,
    one batch at a time. With `has_hot_keys`, each task pre-aggregates its partition before the shuffle.
    """
    rows = rows.toDF("id", "vector")
    schema = f"id {dict(rows.dtypes)['id']}, vector array<double>"
    if has_hot_keys:
        rows = rows.sortWithinPartitions("id").mapInArrow(
            partial(_sum_sorted_groups, np.asarray), schema
        )
    return (
        partition_by(rows, "id")
        .sortWithinPartitions("id")
        .mapInArrow(partial(_sum_sorted_groups, finish), schema)
    )


def _sum_sorted_groups(
    finish: Finalizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum vectors per id over sorted batches, carrying over each batch's last group as it may continue in the next."""
    pending_id = pending_sum = None
    for batch in batches:
        starts = np.flatnonzero(np.append(True, _differs_from_previous(batch["id"])))
        ids = batch["id"].take(starts)
        sums = np.add.reduceat(as_matrix(batch["vector"]), starts, dtype=np.float64)
        if pending_id is not None and pending_id[0] == ids[0]:
            sums[:1] += pending_sum
        elif pending_id is not None:
            ids = pa.concat_arrays([pending_id, ids])
            sums = np.vstack([pending_sum, sums])
        pending_id, pending_sum = ids[-1:], sums[-1:]
        if len(ids) > 1:
            yield pa.record_batch(
                {"id": ids[:-1], "vector": as_vectors(finish(sums[:-1]))}
            )
    if pending_id is not None:
        yield pa.record_batch(
            {"id": pending_id, "vector": as_vectors(finish(pending_sum))}
        )


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return np.logical_or.reduce(
            [_differs_from_previous(field) for field in values.flatten()]
        )
    return pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into parallel arrays of row indices and values."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


class KeyedLists:
    """An index by id over `(id, keys, values)` rows, where `keys` and `values` are parallel arrays."""

    def __init__(self, rows: pa.Table):
        self._ids, row_indices = np.unique(rows["id"].to_numpy(), return_index=True)
        sizes = pc.list_value_length(rows["keys"]).to_numpy()
        self._starts = (np.cumsum(sizes) - sizes)[row_indices]
        self._sizes = sizes[row_indices]
        self._keys, self._values = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("keys", "values")
        )

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up the lists for `ids` and flatten them into parallel arrays of indices into `ids`, keys and values."""
        id_indices = np.searchsorted(self._ids, ids)
        offsets = ranges(self._starts[id_indices], self._sizes[id_indices])
        return (
            np.repeat(np.arange(len(ids)), self._sizes[id_indices]),
            self._keys[offsets],
            self._values[offsets],
        )


class TopKeys(NamedTuple):
    rows: np.ndarray
    keys: np.ndarray
    scores: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray


def top_keys(
    rows: np.ndarray,
    keys: np.ndarray,
    values: Sequence[np.ndarray],
    score_fn: Callable[..., np.ndarray],
    limit: int,
) -> TopKeys:
    """Return the top `limit` keys per row in rank order, from parallel arrays covering a small number of rows.

    `score_fn(total, *values)` returns each key's score, where `total` sums per key. Keys that score NaN are
    excluded. Rows and keys are dense integers, and ties go to the smaller key.
    """
    num_keys = keys.max(initial=0) + 1
    cells, cell_indices, counts = np.unique(
        rows * num_keys + keys, return_inverse=True, return_counts=True
    )
    with np.errstate(invalid="ignore"):
        scores = score_fn(lambda weights: np.bincount(cell_indices, weights), *values)
    rows = cells // num_keys
    order = np.lexsort((-np.rint(scores * 10**SCORE_DECIMALS), rows.astype(np.int16)))
    sizes = np.bincount(rows)
    ranks = ranges(np.ones_like(sizes), sizes)
    mask = (ranks <= limit) & ~np.isnan(scores[order])
    top_k = order[mask]
    return TopKeys(
        rows[top_k],
        cells[top_k] % num_keys,
        scores[top_k],
        counts[top_k],
        ranks[mask].astype(np.int32),
    )
