"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.plans.frames import partition_by, get_shuffle_partitions
from knotwork.plans.workspace import materialize

SALT = "_lane"
SALTS_PER_PARTITION = 4
# Rows per salt value in many-to-many joins, where the work per key is quadratic in its row count.
FAN_OUT_ROWS_PER_SALT = 512
MIN_ROWS_PER_SALT = 256


def get_max_salt_count(spark: SparkSession) -> int:
    """Return a salt count large enough to spread the hottest key evenly across all partitions."""
    return SALTS_PER_PARTITION * get_shuffle_partitions(spark)


def salt_count_sql(spark: SparkSession, row_count_sql: str, rows_per_salt: int) -> str:
    """Return SQL that computes a key's salt count from its row count."""
    return f"int(least(ceil({row_count_sql} / {rows_per_salt}), {get_max_salt_count(spark)}))"


def join_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back to their rows.

    Adaptive query execution (AQE) cannot split a skewed partition when the other side of the join is an aggregate
    on the same key. Materializing the aggregates first allows a broadcast join if they are small, or a skew join if not.
    """
    return rows.join(materialize(aggregates_df), list(keys), how)


def with_group_total(
    rows: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add a per-key sum. Like `join_aggregates`, but without materializing, for use inside loops.

    Also grouping by the key's hash forces a separate shuffle of the totals before the join, which
    AQE needs in order to split a skewed partition.
    """
    totals_df = rows.groupBy(key, F.xxhash64(key)).agg(
        F.sum(value_col).alias(output_col)
    )
    return rows.join(totals_df.select(key, output_col), key)


class Lanes:
    """Selective salting for hot keys: those exceeding both `rows_per_salt` rows and the fraction `share` of all rows.

    A hot key's rows are distributed across its salt values, and the other side of a join is replicated for each
    value. Without hot keys, neither side changes. `weight` is SQL for the number of rows each row represents.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_salt: int,
        share: float = 0.0,
        weight: str = "1",
    ):
        counts_df = rows.groupBy(*keys).agg(F.expr(f"sum({weight}) AS count"))
        max_count, self.total_rows = counts_df.selectExpr(
            "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
        ).first()
        rows_per_salt = max(rows_per_salt, int(share * self.total_rows))
        num_salts_sql = (
            f"{salt_count_sql(rows.sparkSession, 'count', rows_per_salt)} AS _lanes"
        )
        self._keys, self._hot = list(keys), None
        if max_count > rows_per_salt:
            self._hot = materialize(
                counts_df.where(f"count > {rows_per_salt}").selectExpr(
                    *keys, num_salts_sql
                )
            )

    @classmethod
    def for_lookups(cls, rows: DataFrame, key: str, weight: str = "1") -> "Lanes":
        """Configure a many-to-one lookup join on `rows`, salting keys that would overload a partition."""
        return cls(
            rows,
            [key],
            MIN_ROWS_PER_SALT,
            1 / get_max_salt_count(rows.sparkSession),
            weight,
        )

    @property
    def in_use(self) -> bool:
        return self._hot is not None

    @property
    def join_keys(self) -> list[str]:
        return [*self._keys, SALT] if self.in_use else self._keys

    @property
    def hot_keys(self) -> DataFrame:
        return self._hot.select(*self._keys)

    def deal(self, rows: DataFrame, salt_by: str) -> DataFrame:
        return self._with_lane(
            rows, f"int(pmod(xxhash64({salt_by}), coalesce(_lanes, 1)))"
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        return self._with_lane(rows, "explode(sequence(0, coalesce(_lanes, 1) - 1))")

    def join(
        self, rows: DataFrame, other_df: DataFrame, deal_by: str, how: str = "inner"
    ) -> DataFrame:
        return (
            self.deal(rows, deal_by)
            .join(self.copy(other_df), self.join_keys, how)
            .drop(SALT)
        )

    def _with_lane(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        if not self.in_use:
            return rows
        return (
            rows.join(self._hot, self._keys, "left")
            .withColumn(SALT, F.expr(salt_sql))
            .drop("_lanes")
        )


def join_aggregates_salted(
    rows: DataFrame, aggregates_df: DataFrame, key: str, deal_by: str
) -> DataFrame:
    """Left-join one aggregate row per key to the materialized `rows`, salting hot keys by the hash of `deal_by`."""
    return Lanes.for_lookups(rows, key).join(
        rows, materialize(aggregates_df), deal_by, "left"
    )


def fan_out_join(
    left_df: DataFrame, right_df: DataFrame, key: str, deal_by: str
) -> DataFrame:
    """Perform a salted many-to-many inner join that spreads a hot key's matches across tasks."""
    salting = Lanes(right_df, [key], FAN_OUT_ROWS_PER_SALT)
    replicated_df = partition_by(salting.copy(left_df), *salting.join_keys)
    salted_df = partition_by(salting.deal(right_df, deal_by), *salting.join_keys)
    return replicated_df.hint("merge").join(salted_df, salting.join_keys).drop(SALT)
