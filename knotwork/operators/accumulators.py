"""User-defined Python aggregates that, like Spark's built-ins, run a partial aggregation before the shuffle."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.plans.frames import union_all

OUTPUT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class UserAccumulator:
    """A user-defined aggregate.

    `start()` creates the initial state, `update(state, value)` and `merge(state, other)` return the new state,
    and `finish(state)` produces the result.

    `value` is a SQL expression, or a sequence of expressions whose values are passed as a tuple. Nulls are passed
    as None, and only rows matching the SQL predicate `where` are aggregated. The state can be any picklable object
    and may be mutated in place. Rows and states are combined in arbitrary order and grouping, so the aggregate
    must be commutative and associative.
    """

    value: str | Sequence[str]
    result_type: str
    start: Callable[[], Any]
    update: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any] = lambda state: state
    where: str = "true"

    @property
    def argument(self) -> str:
        """SQL expression that packs a row's input values into a struct, or is null if the row is filtered out."""
        exprs = [self.value] if isinstance(self.value, str) else self.value
        return f"if({self.where}, struct({', '.join(f'{sql} AS _{i}' for i, sql in enumerate(exprs))}), NULL)"

    def updated(self, state: Any, arguments: Sequence[tuple | None]) -> Any:
        values = filter(None, arguments)
        return reduce(
            self.update,
            map(itemgetter(0), values) if isinstance(self.value, str) else values,
            state,
        )


def top_k_accumulator(
    fields: Mapping[str, str],
    size: int,
    rank: Callable[[tuple], Any],
    one_per: str | None = None,
    where: str = "true",
) -> UserAccumulator:
    """Build an accumulator that returns the `size` tuples with the smallest `rank` as a sorted array of structs.

    `fields` defines the tuple as `{column: type}`. With `one_per`, tuples are deduplicated on that field, keeping
    the one with the smallest rank. Distinct tuples must have distinct ranks.
    """
    dedup_key = itemgetter(list(fields).index(one_per)) if one_per else None

    def merge(top_k: list[tuple], candidates: list[tuple]) -> list[tuple]:
        ranked = sorted([*top_k, *candidates], key=rank)
        if dedup_key:
            ranked = sorted(
                {dedup_key(entry): entry for entry in reversed(ranked)}.values(),
                key=rank,
            )
        return ranked[:size]

    def update(top_k: list[tuple], entry: tuple) -> list[tuple]:
        return (
            top_k
            if len(top_k) == size and rank(entry) >= rank(top_k[-1])
            else merge(top_k, [entry])
        )

    if size < 1:
        raise ValueError("A heap holds at least one tuple.")
    fields_ddl = ", ".join(
        f"`{name.rpartition('.')[2]}`: {data_type}"
        for name, data_type in fields.items()
    )
    return UserAccumulator(
        tuple(fields), f"array<struct<{fields_ddl}>>", list, update, merge, where=where
    )


def aggregate_groups(
    df: DataFrame,
    key: str,
    accumulators: Mapping[str, UserAccumulator],
    all_keys: DataFrame | None = None,
) -> DataFrame:
    """Group by `key` and compute one column per accumulator. Keys in `all_keys` appear even without input rows.

    Each task partially aggregates its partition, one key at a time, and only the states are shuffled. However
    skewed a key is, its final aggregation receives at most one state from each upstream task.
    """
    accs = list(accumulators.values())
    key_ddl = df.select(key).schema.toNullable().toDDL()
    state_schema = StructType.fromDDL(f"{key_ddl}, _states binary")
    result_fields = (
        f"`{name}` {acc.result_type}" for name, acc in accumulators.items()
    )
    result_schema = StructType.fromDDL(", ".join([key_ddl, *result_fields]))

    def aggregate_partial(group: Iterator[tuple]) -> list[bytes]:
        states = [acc.start() for acc in accs]
        for chunk in batched(group, OUTPUT_BATCH_SIZE):
            _, *arguments = zip(*chunk, strict=True)
            states = list(map(UserAccumulator.updated, accs, states, arguments))
        return [cloudpickle.dumps(states)]

    def aggregate_final(group: Iterator[tuple]) -> list:
        def merge_states(states: list, other_states: list) -> list:
            return [
                acc.merge(*pair)
                for acc, *pair in zip(accs, states, other_states, strict=True)
            ]

        partials = (pickle.loads(states) for _, states in group if states)
        states = reduce(
            merge_states,
            partials,
            next(partials, None) or [acc.start() for acc in accs],
        )
        return [acc.finish(state) for acc, state in zip(accs, states, strict=True)]

    arguments = df.select(
        key, *(F.expr(acc.argument).alias(f"_{i}") for i, acc in enumerate(accs))
    )
    states = _reduce_by_key_in_partitions(arguments, aggregate_partial, state_schema)
    states = states if all_keys is None else union_all([states, all_keys.toDF(key)])
    return _reduce_by_key_in_partitions(
        states.repartition(key), aggregate_final, result_schema
    )


def _reduce_by_key_in_partitions(
    df: DataFrame, compute: Callable[[Iterator[tuple]], list], schema: StructType
) -> DataFrame:
    """Sort each partition by its first column, the key, and reduce it to one row per key."""
    reduce_partition = partial(_reduce_sorted_groups, compute, to_arrow_schema(schema))
    return df.sortWithinPartitions(df.columns[0]).mapInArrow(reduce_partition, schema)


def _reduce_sorted_groups(
    compute: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*map(_to_python_list, batch.columns), strict=True)
    )
    reduced = (
        (key, *compute(group)) for key, group in groupby(rows, key=itemgetter(0))
    )
    for chunk in batched(reduced, OUTPUT_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def _to_python_list(column: pa.Array) -> list:
    values = column.to_pylist()
    return (
        [value and tuple(value.values()) for value in values]
        if pa.types.is_struct(column.type)
        else values
    )
