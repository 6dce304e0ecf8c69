"""Compute operational metrics from datapoints `(event_id, ts, category, host, value)` and service calls."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.times import period_start, time_literal
from knotwork.functions.vectors import is_finite
from knotwork.plans.ranking import top_per_group

MAX_PERIOD_SECONDS = 60
MAX_SEGMENTS = 100
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class DatapointFilter:
    """Filters datapoints by the time range `[since, until)`, category and host. Unset fields are ignored."""

    since: datetime | None = None
    until: datetime | None = None
    categories: Sequence[str] | None = None
    hosts: Sequence | None = None

    def apply(self, datapoints: DataFrame) -> DataFrame:
        datapoints = datapoints.where("ts IS NOT NULL")
        for op, bound in ((">=", self.since), ("<", self.until)):
            datapoints = (
                datapoints
                if bound is None
                else datapoints.where(f"ts {op} {time_literal(bound)}")
            )
        for column, allowed in (("category", self.categories), ("host", self.hosts)):
            datapoints = (
                datapoints
                if allowed is None
                else datapoints.where(F.col(column).isin(list(allowed)))
            )
        return datapoints


ALL_DATAPOINTS = DatapointFilter()


def _min_max_avg_exprs(column: str, suffix: str) -> list:
    finite_value = f"if({is_finite(column)}, {column}, NULL)"
    return [
        F.expr(f"{function}({finite_value}) AS {function}_{suffix}")
        for function in ("min", "max", "avg")
    ]


def summarize_windows(
    datapoints: DataFrame,
    seconds: int = 3600,
    filters: DatapointFilter = ALL_DATAPOINTS,
) -> DataFrame:
    """Return the datapoint count and the min, max and mean of finite values per window, category and host."""
    return (
        filters.apply(datapoints)
        .groupBy(
            F.expr(period_start("ts", seconds)).alias("window_start"),
            "category",
            "host",
        )
        .agg(F.count("*").alias("datapoints"), *_min_max_avg_exprs("value", "value"))
    )


def get_latest_datapoints(
    datapoints: DataFrame, limit: int, filters: DatapointFilter = ALL_DATAPOINTS
) -> DataFrame:
    order = [F.desc("ts"), F.desc("event_id"), F.desc_nulls_last("value")]
    return top_per_group(filters.apply(datapoints), ["category", "host"], order, limit)


def summarize_latencies(
    calls: DataFrame, seconds: int = 60, segments: int = 10
) -> DataFrame:
    """Return the distinct call count and latency statistics per endpoint and window.

    The statistics cover finite latencies only and include `segments` evenly spaced percentiles.
    """
    if not 1 <= seconds <= MAX_PERIOD_SECONDS or not 1 <= segments <= MAX_SEGMENTS:
        raise ValueError(
            f"Take 1 to {MAX_PERIOD_SECONDS} seconds and 1 to {MAX_SEGMENTS} segments."
        )
    finite_latency = f"if({is_finite('latency_ms')}, latency_ms, NULL)"
    quantiles = ", ".join(
        f"{segment / segments}D" for segment in range(1, segments + 1)
    )
    return (
        calls.select("call_id", "endpoint", "called_at", "latency_ms")
        .distinct()
        .groupBy(
            "endpoint", F.expr(period_start("called_at", seconds)).alias("window_start")
        )
        .agg(
            F.expr("count(*) AS calls"),
            F.expr(f"count({finite_latency}) AS timed"),
            *_min_max_avg_exprs("latency_ms", "ms"),
            F.expr(
                f"percentile_approx({finite_latency}, array({quantiles}), {PERCENTILE_ACCURACY}) AS percentiles"
            ),
        )
    )
