"""Shuffling very many narrow rows in bulk.

A shuffle stores its rows one by one, with eight bytes and more for every field. A *crate* holds the rows that share a
destination column by column, as Parquet bytes, which takes a fraction of that.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from knotwork.plans.arrays import rebatch_by_key
from knotwork.plans.frames import partition_by, union_all
from knotwork.plans.workspace import materialize

# A task holds back this many bytes of rows, so that its crates are well filled.
TARGET_BATCH_BYTES = 32 * 2**20
# A column with more distinct values than fit in this many bytes is packed without a dictionary.
DICTIONARY_BYTES = 4096
MAX_BUFFERED_BATCHES = 1024
BatchProcessor = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def repartition_packed(rows: DataFrame, partitions: int, partition: str) -> DataFrame:
    """Move each row to the partition whose number the SQL in `partition` gives."""
    columns = rows.schema.toNullable()
    schema = to_arrow_schema(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            batch = batch.take(np.argsort(batch["_to"].to_numpy(), stable=True))
            targets, *places = np.unique(
                batch["_to"].to_numpy(), return_index=True, return_counts=True
            )
            parts = map(pa.table(batch).drop_columns("_to").cast(schema).slice, *places)
            yield pa.record_batch(
                {"_to": targets, "crate": list(map(_serialize_rows, parts))}
            )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            part
            for batch in batches
            for crate in batch["crate"]
            for part in _deserialize_rows(crate).to_batches()
        )

    crates = rows.selectExpr("*", f"int({partition}) AS _to").mapInArrow(
        pack, "_to int, crate binary"
    )
    return crates.repartitionById(partitions, "_to").mapInArrow(unpack, columns)


def map_blocks_with_lookup(
    rows: DataFrame,
    wanted: str,
    table: DataFrame,
    shelves: int,
    solve: Callable[..., pa.Table],
    columns: str,
) -> DataFrame:
    """Call `solve` with the rows of each `block`, and the rows of `table` whose `id` their `wanted` arrays name.

    However often a block names a row, it gets it once. Ids are dense integers that `table` has, and every block names
    some. The caller bounds what a block gets, and takes enough `shelves` for that share of `table` to fit a task.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            run
            for batch in rebatch_by_key(batches, "block")
            for _, run in _split_by_key(batch, ["block"])
        ):
            ids = np.unique(block[wanted].flatten().to_numpy())
            ids = ids[np.argsort(ids % shelves, stable=True)]
            asked, starts = np.unique(ids % shelves, return_index=True)
            lists = pa.ListArray.from_arrays(np.append(starts, len(ids)), ids)
            yield pa.record_batch(
                {
                    "_shelf": asked,
                    "block": pa.repeat(block["block"][0], len(asked)),
                    "_ids": lists,
                }
            )

    def solve_one(own: pa.Table, crates: pa.Table) -> pa.Table:
        return solve(own, pa.concat_tables(map(_deserialize_rows, crates["crate"])))

    blocks = partition_by(rows, "block")
    orders = blocks.sortWithinPartitions("block").mapInArrow(
        ask, "_shelf bigint, block bigint, _ids array<bigint>"
    )
    shelved = table.selectExpr("*", f"id % {shelves} AS _shelf")
    crates = meet_groups(
        shelved,
        orders,
        ["_shelf"],
        partial(_make_lookup_processor, table.columns),
        "block bigint, crate binary",
    )
    groups = blocks.groupBy("block").cogroup(
        partition_by(crates, "block").groupBy("block")
    )
    return groups.applyInArrow(solve_one, columns)


def meet_groups(
    held: DataFrame,
    passing: DataFrame,
    keys: Sequence[str],
    prepare: Callable[[pa.RecordBatch], BatchProcessor],
    columns: str,
    groups: int | None = None,
) -> DataFrame:
    """An inner cogroup on integer keys in which only the `held` side of a group has to fit a task.

    `prepare` gets that side, and returns the function that the `passing` rows go through, a batch at a time. If a
    single key numbers a few large `groups` from 0, each gets a task of its own, which hashing would not ensure.
    """
    held_columns = held.columns
    passing_columns = passing.columns

    def meet_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, meet = None, [], None
        for (*key, passes), run in (
            found
            for batch in batches
            for found in _split_by_key(batch, [*keys, "_passes"])
        ):
            if key != group:
                group, parts, meet = key, [], None
            if not passes:
                parts.append(run.select(held_columns))
            elif parts:
                meet = meet or prepare(pa.concat_batches(parts))
                yield from meet(run.select(passing_columns))

    both = union_all(
        side.withColumn("_passes", F.lit(passes))
        for passes, side in enumerate((held, passing))
    )
    placed = (
        both.repartitionById(groups, *keys) if groups else partition_by(both, *keys)
    )
    ordered = placed.sortWithinPartitions(*keys, "_passes")
    return ordered.mapInArrow(
        lambda batches: _coalesce_batches(meet_all(batches)), columns
    )


def cogroup_without_replication(
    held: DataFrame,
    key: str,
    passing: DataFrame,
    wanted: str,
    prepare: Callable[[pa.RecordBatch], BatchProcessor],
    columns: str,
) -> DataFrame:
    """Like `meet_groups`, for `passing` rows that each name many keys in their `wanted` array.

    A shuffle would store a copy of the row for every key. Here both sides are saved once, in crates, and tasks read
    pairs of those. So a group also sees rows that do not want it. Each partition of `held` has one key and fits a task.
    """

    def pack_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(filter(len, batches)):
            yield pa.record_batch(
                {
                    "key": [parts[0][key][0].as_py()],
                    "held": [_serialize_rows(pa.Table.from_batches(parts))],
                }
            )

    def pack_passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            keys = pa.array(
                [batch[wanted].flatten().unique().to_pylist()], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {"keys": keys, "passing": [_serialize_rows(pa.table(batch))]}
            )

    def meet_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, crate in (
            pair for batch in batches for pair in zip(*batch.columns, strict=True)
        ):
            meet = prepare(pa.concat_batches(_deserialize_rows(group).to_batches()))
            yield from (
                found
                for rows in _deserialize_rows(crate).to_batches()
                for found in meet(rows)
            )

    groups = materialize(held.mapInArrow(pack_held, "key bigint, held binary"))
    crates = materialize(
        passing.mapInArrow(pack_passing, "keys array<bigint>, passing binary")
    )
    pairs = crates.join(
        groups.hint("shuffle_replicate_nl"), F.array_contains("keys", F.col("key"))
    )
    return pairs.select("held", "passing").mapInArrow(meet_all, columns)


def _make_lookup_processor(columns: list[str], shelf: pa.RecordBatch) -> BatchProcessor:
    ids, places = np.unique(shelf["id"].to_numpy(), return_index=True)
    stock = pa.table(shelf.select(columns))

    def supply(orders: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, wanted in enumerate(orders["_ids"]):
            crate = _serialize_rows(
                stock.take(places[np.searchsorted(ids, wanted.values.to_numpy())])
            )
            yield pa.record_batch(
                {"block": orders["block"][row : row + 1], "crate": [crate]}
            )

    return supply


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    values = np.column_stack([batch[key].to_numpy() for key in keys])
    starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
    return (
        (values[start].tolist(), batch[start:end])
        for start, end in pairwise([0, *starts.tolist(), len(batch)])
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in filter(len, batches):
        held.append(batch)
        size += batch.nbytes
        if size >= TARGET_BATCH_BYTES or len(held) >= MAX_BUFFERED_BATCHES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _serialize_rows(rows: pa.Table) -> bytes:
    """Long integers are mostly ids, which pack best as differences."""
    leaves = dict(map(_get_parquet_leaf, rows.schema))
    deltas = [path for path, kind in leaves.items() if kind == pa.int64()]
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        column_encoding=dict.fromkeys(deltas, "DELTA_BINARY_PACKED"),
        use_dictionary=[path for path in leaves if path not in deltas],
        dictionary_pagesize_limit=DICTIONARY_BYTES,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _get_parquet_leaf(field: pa.Field) -> tuple[str, pa.DataType]:
    if pa.types.is_list(field.type):
        return f"{field.name}.list.element", field.type.value_type
    return field.name, field.type


def _deserialize_rows(crate: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(crate.as_buffer())).read(use_threads=False)
