"""Global and per-group top-k rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.plans.frames import get_shuffle_partitions

SCORE_DECIMALS = 9


def comparable(score: str) -> str:
    """Return SQL that scales and rounds a score for ranking, so floating-point summation order cannot break ties."""
    return f"rint(({score}) * 1e{SCORE_DECIMALS})"


def top_ranked(
    rows: DataFrame, order: Sequence[str | Column], limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `limit` rows with a one-based rank. Each task emits at most `limit` rows."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows of each group with a one-based rank.

    A skewed group is reduced to `limit` rows per task before the final shuffle. Spark does this
    automatically for small limits; larger ones use an explicit salted first stage.
    """

    def take_top_k(df: DataFrame, partition_cols: Sequence[str | Column]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank, row_number).where(f"{rank} <= {limit}")

    if limit >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        hashable_cols = [
            name for name, data_type in rows.dtypes if "map<" not in data_type
        ]
        salt = F.pmod(
            F.xxhash64(*hashable_cols), F.lit(get_shuffle_partitions(rows.sparkSession))
        )
        rows = take_top_k(rows, [*keys, salt]).drop(rank)
    return take_top_k(rows, keys)


def most_frequent_value(rows: DataFrame, column: str):
    """Return the most frequent value in `column`, choosing the smallest on ties, or None if there are no rows."""
    top_row = rows.groupBy(column).count().orderBy(F.desc("count"), column).first()
    return top_row[column] if top_row else None
