"""Batched lookups of high-dimensional vectors that avoid joining a copy of a vector to every row.

Requests are shuffled to the task that holds their vector. That task sends each receiving task one *vector batch*: a
single row with the distinct vectors it needs. No Spark sort is required, and the task count scales with shuffle size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.plans.arrays import Finalizer, as_matrix, as_vectors
from knotwork.plans.frames import union_all
from knotwork.plans.skew import Lanes

TASK_BYTES = 2**27
MIN_TASK_BYTES = 2**23
# Estimated size of one request in a task, excluding its vector.
REQUEST_BYTES = 64
LANE_ORDERS = 2**17
ROWS_PER_SLICE = 8192


class VectorBatch(NamedTuple):
    """Vectors and their requests. Request `i` has the payload `notes[i]` and resolves to `vectors[rows[i]]`."""

    vectors: np.ndarray
    rows: np.ndarray
    notes: pa.Array


VectorBatchTransform = Callable[[VectorBatch], Iterable[VectorBatch]]


class Orders:
    """Lookup requests `(id, address, note)` from a materialized table, each for one of `vector_count` vectors.

    Requests with the same integer `address` are routed to the same partition, with `note` as their payload.
    Requests for a hot id are salted across tasks.
    """

    def __init__(self, orders: DataFrame, vector_count: int, vector_bytes: int):
        spark = orders.sparkSession
        self._orders = orders.toDF("id", "address", "note")
        self._lanes = Lanes(self._orders, ["id"], LANE_ORDERS)
        self._senders = _estimate_task_count(
            spark, vector_count * vector_bytes + self._lanes.total_rows * REQUEST_BYTES
        )
        self._receivers = _estimate_task_count(
            spark, self._lanes.total_rows * (vector_bytes + REQUEST_BYTES)
        )

    def deliver(
        self, vectors: DataFrame, pack: VectorBatchTransform = lambda parcel: [parcel]
    ) -> DataFrame:
        """Resolve the requests against `(id, vector)` rows and return encoded vector batches.

        Decode the result one partition at a time. Requests for unmatched ids are dropped.
        """
        join_keys = self._lanes.join_keys
        vectors = vectors.toDF("id", "vector")
        # Spark's Arrow writer takes quadratic time on consecutive null lists, so requests use empty lists instead.
        empty_vector_sql = (
            f"CAST(array() AS {dict(vectors.dtypes)['vector']}) AS vector"
        )
        requests_df = self._lanes.deal(self._orders, "note")
        requests_df = requests_df.selectExpr(
            *join_keys,
            empty_vector_sql,
            f"int(pmod(address, {self._receivers})) AS receiver",
            "note",
        )
        batches_df = (
            union_all([self._lanes.copy(vectors), requests_df])
            .where("id IS NOT NULL")
            .repartition(self._senders, *join_keys)
            .withColumn(
                "id", F.struct(*join_keys) if self._lanes.in_use else F.col("id")
            )
            .select("id", "vector", "receiver", "note")
            .mapInArrow(
                partial(_serve_vector_requests, pack),
                "receiver int, vectors binary, orders binary",
            )
        )
        return batches_df.repartitionById(self._receivers, "receiver")

    def sums(self, vectors: DataFrame, finish: Finalizer = np.asarray) -> DataFrame:
        """Sum the requested vectors by `note`, apply `finish` to the sums, and return `(id, vector)` rows.

        Requests with the same `note` must have the same `address`.
        """
        schema = f"id {dict(self._orders.dtypes)['note']}, vector array<double>"
        return self.deliver(vectors, _with_partial_sums).mapInArrow(
            partial(_sum_vector_batches, finish), schema
        )


def fetch_endpoint_vectors(
    rows: DataFrame, ends: Sequence[str], vectors: DataFrame, vector_bytes: int
) -> DataFrame:
    """Return encoded vector batches for the ids in the `ends` columns of the materialized `rows`.

    Every id must have a vector. The remaining columns must be integers that uniquely identify a row.
    Rows with the same value in the first of those columns go to the same partition.
    """
    key_cols = rows.drop(*ends).columns
    requests_df = rows.selectExpr(
        *key_cols, f"posexplode(array({', '.join(ends)})) AS (_end, _id)"
    )
    requests_df = requests_df.selectExpr(
        "_id", key_cols[0], f"struct({', '.join(key_cols)}, _end)"
    )
    return Orders(requests_df, vectors.count(), vector_bytes).deliver(vectors)


def decode_endpoint_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[VectorBatch]:
    """Decode a partition of `fetch_endpoint_vectors` into one vector batch, or yield nothing if it is empty.

    In the result, `notes` is sorted and `rows` has one column per endpoint.
    """
    if not (vector_batches := _decode_vector_batches(batches)):
        return
    vectors, (vector_indices, payloads) = np.concatenate(
        [batch.vectors for batch in vector_batches]
    ), _concat_requests(vector_batches)
    vector_batches.clear()
    fields = [field.to_numpy() for field in payloads.flatten()]
    order = np.lexsort(fields[::-1])
    # Deduplicate the results: an id with multiple vectors matches a request more than once.
    order = order[
        np.append(
            True, np.logical_or.reduce([np.diff(field[order]) != 0 for field in fields])
        )
    ]
    order = order.reshape(-1, fields[-1].max() + 1)
    yield VectorBatch(vectors, vector_indices[order], payloads.take(order[:, 0]))


def row_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_SLICE)
        for start in range(0, count, ROWS_PER_SLICE)
    )


def _estimate_task_count(spark: SparkSession, size: int) -> int:
    """Estimate the task count for `size` bytes, using at least one task per core if there is enough data."""
    return max(
        ceil(size / TASK_BYTES),
        min(ceil(size / MIN_TASK_BYTES), spark.sparkContext.defaultParallelism),
        1,
    )


def _serve_vector_requests(
    pack: VectorBatchTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lookup, requests = [], []
    for batch in batches:
        lookup.append(
            batch.select(["id", "vector"]).filter(batch["receiver"].is_null())
        )
        requests.append(
            batch.select(["id", "receiver", "note"]).filter(
                batch["receiver"].is_valid()
            )
        )
    if not (any(map(len, lookup)) and any(map(len, requests))):
        return
    lookup = pa.concat_batches(lookup)
    requests = pa.concat_batches(requests)
    vectors, (vector_indices, request_indices) = as_matrix(lookup["vector"]), _matches(
        lookup["id"], requests["id"]
    )
    receivers = requests["receiver"].to_numpy()[request_indices]
    order = np.argsort(receivers, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(receivers[order])) + 1):
        for vector_batch in pack(
            _drop_unused_vectors(
                VectorBatch(
                    vectors,
                    vector_indices[group],
                    requests["note"].take(request_indices[group]),
                )
            )
        ):
            if len(vector_batch.rows):
                yield _encode_vector_batch(receivers[group[:1]], vector_batch)


def _codes(ids: pa.Array) -> np.ndarray:
    """Dictionary-encode `ids` as zero-based integers, with one code per distinct id."""
    if not pa.types.is_struct(ids.type):
        return (
            ids.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )
    codes = np.zeros(len(ids), np.int64)
    for field in ids.flatten():
        codes = _codes(pa.array(codes * len(ids) + _codes(field)))
    return codes


def _matches(held: pa.Array, requested: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two id arrays and return the indices into `held` and `requested` of all matching pairs."""
    codes = _codes(pa.concat_arrays([held, requested]))
    held, requested = np.split(codes, [len(held)])
    counts = np.bincount(held, minlength=codes.max() + 1)
    request_indices = np.repeat(np.arange(len(requested)), counts[requested])
    offsets = np.cumsum(counts)[requested] - np.cumsum(counts[requested])
    return (
        np.argsort(held, kind="stable")[
            np.arange(len(request_indices)) + offsets[request_indices]
        ],
        request_indices,
    )


def _drop_unused_vectors(parcel: VectorBatch) -> VectorBatch:
    used_indices, remapped_indices = np.unique(parcel.rows, return_inverse=True)
    return VectorBatch(parcel.vectors[used_indices], remapped_indices, parcel.notes)


def _with_partial_sums(parcel: VectorBatch) -> Iterator[VectorBatch]:
    """Reduce shuffle size by pre-aggregating requests whose payload occurs more often than their vector."""
    vectors, vector_indices, payloads = parcel
    codes = _codes(payloads)
    preaggregate_mask = (
        np.bincount(codes)[codes] > np.bincount(vector_indices)[vector_indices]
    )
    yield _drop_unused_vectors(
        VectorBatch(
            vectors,
            vector_indices[~preaggregate_mask],
            payloads.filter(~preaggregate_mask),
        )
    )
    if preaggregate_mask.any():
        yield _summed(
            [
                VectorBatch(
                    vectors,
                    vector_indices[preaggregate_mask],
                    payloads.filter(preaggregate_mask),
                )
            ]
        )


def _summed(vector_batches: Sequence[VectorBatch]) -> VectorBatch:
    """Sum vectors by payload and return a batch with one request per distinct payload."""
    vector_indices, payloads = _concat_requests(vector_batches)
    codes = _codes(payloads)
    payload_indices = np.empty(codes.max() + 1, np.int64)
    payload_indices[codes] = np.arange(len(codes))
    sums = np.empty((vector_batches[0].vectors.shape[1], len(payload_indices)))
    for dim in range(len(sums)):
        sums[dim] = np.bincount(
            codes,
            np.concatenate([batch.vectors[:, dim] for batch in vector_batches])[
                vector_indices
            ],
        )
    return VectorBatch(
        sums.T, np.arange(len(payload_indices)), payloads.take(payload_indices)
    )


def _sum_vector_batches(
    finish: Finalizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if vector_batches := _decode_vector_batches(batches):
        sums, _, ids = _summed(vector_batches)
        vector_batches.clear()
        for chunk in row_slices(len(ids)):
            yield pa.record_batch(
                {
                    "id": ids[chunk],
                    "vector": as_vectors(finish(np.ascontiguousarray(sums[chunk]))),
                }
            )


def _concat_requests(
    vector_batches: Sequence[VectorBatch],
) -> tuple[np.ndarray, pa.Array]:
    """Concatenate vector indices and payloads, offsetting the indices to match the batches' concatenated vectors."""
    offsets = np.cumsum([0, *(len(batch.vectors) for batch in vector_batches[:-1])])
    vector_indices = np.concatenate(
        [
            batch.rows + offset
            for batch, offset in zip(vector_batches, offsets, strict=True)
        ]
    )
    return vector_indices, pa.concat_arrays([batch.notes for batch in vector_batches])


def _encode_vector_batch(receiver: np.ndarray, parcel: VectorBatch) -> pa.RecordBatch:
    def serialize(**columns) -> pa.Array:
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return pa.array([sink.getvalue().to_pybytes()])

    vectors = serialize(
        vector=pa.FixedSizeListArray.from_arrays(
            parcel.vectors.ravel(), parcel.vectors.shape[1]
        )
    )
    requests = serialize(row=parcel.rows.astype(np.int32), note=parcel.notes)
    return pa.record_batch(
        {"receiver": receiver, "vectors": vectors, "orders": requests}
    )


def _decode_vector_batches(batches: Iterable[pa.RecordBatch]) -> list[VectorBatch]:
    def deserialize(value: pa.BinaryScalar) -> pa.RecordBatch:
        return pa.ipc.open_stream(
            value.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()

    return [
        VectorBatch(
            as_matrix(vectors["vector"]), requests["row"].to_numpy(), requests["note"]
        )
        for batch in batches
        for vectors, requests in zip(
            map(deserialize, batch["vectors"]),
            map(deserialize, batch["orders"]),
            strict=True,
        )
    ]
