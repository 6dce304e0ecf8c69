"""Mergeable quantile sketches of non-negative numbers, stored as `(keys..., bucket, count, weight)` rows.

Buckets grow geometrically (Masson, Rim and Lee, "DDSketch", 2019), so quantiles are accurate to within
`RELATIVE_ERROR` and twelve orders of magnitude take 1,400 rows. Sketches merge by adding counts. Every step is
deterministic, so results are independent of partitioning and task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Lower than the bucket of any positive double.
ZERO_BUCKET = -(2**20)


def build_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1L"
) -> DataFrame:
    """Build one sketch of `value_col` per group, ignoring nulls. Each task pre-aggregates before the shuffle.

    `weight` is a SQL expression for each row's weight in the quantiles.
    """
    bucket = F.coalesce(
        F.ceil(F.log(BUCKET_GROWTH_FACTOR, value_col)), F.lit(ZERO_BUCKET)
    ).alias("bucket")
    bucketed = df.where(F.isnotnull(value_col)).select(
        *keys, bucket, F.expr("1L AS count"), F.expr(f"{weight} AS weight")
    )
    return merge(bucketed, keys)


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys`, whether they come from finer-grained groups or separate runs."""
    return sketches.groupBy(*keys, "bucket").agg(
        F.sum("count").alias("count"), F.sum("weight").alias("weight")
    )


def blend_sketches(
    sketches: DataFrame, keys: Sequence[str], prior: DataFrame, pseudocount: float
) -> DataFrame:
    """Smooth each group's sketch by adding the weight of `pseudocount` rows from its parent sketch in `prior`."""
    join_keys = [key for key in keys if key in prior.columns]

    def normalize_weight(*group_keys: str) -> Column:
        return F.col("weight") / F.sum("weight").over(Window.partitionBy(*group_keys))

    observed = merge(sketches, keys).withColumn(
        "weight",
        normalize_weight(*keys) * F.sum("count").over(Window.partitionBy(*keys)),
    )
    scaled_prior = prior.select(
        *join_keys,
        "bucket",
        F.lit(0).alias("count"),
        (pseudocount * normalize_weight(*join_keys)).alias("weight"),
    )
    return merge(
        observed.unionByName(
            sketches.select(*keys).distinct().join(scaled_prior, join_keys)
        ),
        keys,
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and, per `{column: probability}`, the smallest value whose weighted CDF reaches it."""
    quantile_exprs = (
        F.expr(quantile(f"{probability}D")).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        compute_cdf(sketches, keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_exprs)
    )


def quantile(share: str) -> str:
    """Build a SQL aggregate expression for the `share` quantile over the output of `compute_cdf`."""
    return f"min(if(share >= {share}, value, NULL))"


def compute_cdf(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each bucket's `value`, its cumulative `share` of the group's weight, and the group's share of `zeros`."""
    window = Window.partitionBy(*keys)
    zero_weight = F.expr(f"if(bucket = {ZERO_BUCKET}, weight, 0)")
    return merge(sketches, keys).withColumns(
        {
            "share": F.sum("weight").over(window.orderBy("bucket"))
            / F.sum("weight").over(window),
            "zeros": F.sum(zero_weight).over(window) / F.sum("weight").over(window),
            "value": 2
            * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket")
            / (BUCKET_GROWTH_FACTOR + 1),
        }
    )
