"""Row numbers and running totals that never send a whole table or group through one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.plans.skew import join_aggregates
from knotwork.plans.workspace import materialize

# monotonically_increasing_id stores the row number within a partition in this many low bits.
ROW_BITS = 33
RUNNING_BLOCK_BITS = 16


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in the given order, and return the result with its row count.

    Rows are range-partitioned and numbered locally. Only one count per partition is collected.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright({output_col}, {ROW_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return (
        sorted_df.withColumn(
            output_col, F.expr(f"{offset_sql} + ({output_col} & {2**ROW_BITS - 1})")
        ),
        offsets[-1],
    )


def with_ordinal(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    return number_rows(df, order, output_col)[0]


def with_group_ordinal(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each group. A large group can span multiple tasks."""
    numbered_df = with_ordinal(df, [*keys, *order], output_col)
    offsets_df = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    return (
        join_aggregates(numbered_df, offsets_df, keys)
        .withColumn(output_col, F.expr(f"{output_col} - _start"))
        .drop("_start")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], step_col: str, totals: dict[str, str]
) -> DataFrame:
    """Add cumulative sums per group, given `totals` as `{output column: input column}`.

    Rows are ordered by `step_col`, an integer column that must be unique within each group. Sums are computed
    within blocks of consecutive steps, and each block is offset by the total of the preceding blocks.
    """
    blocked_df = df.withColumn("_block", F.shiftright(step_col, RUNNING_BLOCK_BITS))
    block_keys = [*keys, "_block"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(preceding_window)) for name in totals}
        )
    )
    running_window = Window.partitionBy(*block_keys).orderBy(step_col)
    running_totals = {
        name: F.col(name) + F.sum(column).over(running_window)
        for name, column in totals.items()
    }
    return (
        blocked_df.join(offsets_df, block_keys)
        .withColumns(running_totals)
        .drop("_block")
    )
