"""Snapshots of a graph whose vertices and edges have validity intervals.

Validity is represented as a span of tick numbers, `first_tick` to `last_tick`. Spans are intersected
before they are exploded, so join sizes do not grow with the number of ticks.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.times import add_seconds, seconds_since, time_literal

SECOND = timedelta(seconds=1)


@dataclass(frozen=True)
class Ticks:
    """Evenly spaced timestamps from `start` (inclusive) to `end` (exclusive). Only streams may omit `end`."""

    start: datetime
    end: datetime = datetime.max
    step: timedelta = timedelta(days=1)

    def __post_init__(self):
        if self.end <= self.start or self.step < SECOND or self.step % SECOND:
            raise ValueError(
                "Ticks need an end after their start, and a step of whole seconds."
            )

    @property
    def count(self) -> int:
        return -((self.start - self.end) // self.step)

    def time_of(self, tick_number: str) -> str:
        return add_seconds(
            time_literal(self.start), f"{tick_number} * {self.step // SECOND}L"
        )

    def spans(
        self, df: DataFrame, start: str, end: str | None, end_inclusive: bool = False
    ) -> DataFrame:
        """Add `first_tick` and `last_tick` to each row.

        A null start means never valid and a null end means open-ended. Empty spans have `first_tick > last_tick`.
        """
        first_tick, last_tick = self.span_sql(start, end, end_inclusive)
        return df.selectExpr(
            "*", f"{first_tick} AS first_tick", f"{last_tick} AS last_tick"
        )

    def span_sql(
        self, start: str, end: str | None, end_inclusive: bool = False
    ) -> tuple[str, str]:
        def to_ticks(timestamp: str) -> str:
            return f"{seconds_since(time_literal(self.start), timestamp)} / {self.step // SECOND}"

        last_tick = (
            "NULL"
            if end is None
            else (
                f"floor({to_ticks(end)})"
                if end_inclusive
                else f"ceil({to_ticks(end)}) - 1"
            )
        )
        first_tick = f"greatest(coalesce(ceil({to_ticks(start)}), {self.count}), 0)"
        return f"bigint({first_tick})", f"bigint(least({last_tick}, {self.count - 1}))"


def compute_active_edge_spans(
    edge_spans: DataFrame, from_spans: DataFrame, to_spans: DataFrame
) -> DataFrame:
    """Intersect each edge's span with those of both endpoints, and drop edges whose span is then empty."""
    for join_key, vertex_spans in (("from_id", from_spans), ("to_id", to_spans)):
        endpoint_spans = vertex_spans.selectExpr(
            f"v_id AS {join_key}", "first_tick AS arrives", "last_tick AS stays"
        )
        intersection = {
            "first_tick": F.greatest("first_tick", "arrives"),
            "last_tick": F.least("last_tick", "stays"),
        }
        edge_spans = (
            edge_spans.join(endpoint_spans, join_key)
            .withColumns(intersection)
            .drop("arrives", "stays")
        )
    return edge_spans.where("first_tick <= last_tick")


def build_edge_snapshots(active_edges: DataFrame, ticks: Ticks) -> DataFrame:
    """Return `(tick, from_id, to_id)` for every tick in each active edge's span."""
    exploded_df = active_edges.selectExpr(
        "from_id", "to_id", "explode(sequence(first_tick, last_tick)) AS number"
    )
    return exploded_df.selectExpr(
        f"{ticks.time_of('number')} AS tick", "from_id", "to_id"
    )


def build_vertex_snapshots(
    vertex_spans: DataFrame, active_edges: DataFrame, ticks: Ticks
) -> DataFrame:
    """Return `(tick, v_id, vertex_present, degree)` per tick and vertex, from active edges within one vertex type."""
    degree_deltas = (
        active_edges.selectExpr(
            "explode(array(from_id, to_id)) AS v_id", "first_tick", "last_tick"
        )
        .selectExpr(
            "v_id", "stack(2, first_tick, 1, last_tick + 1, -1) AS (since, change)"
        )
        .groupBy("v_id", "since")
        .agg(F.sum("change").alias("change"))
        .groupBy("v_id")
        .agg(F.expr("collect_list(struct(since, change)) AS changes"))
    )
    degree_sql = "aggregate(changes, 0L, (total, step) -> total + if(step.since <= number, step.change, 0))"
    return (
        vertex_spans.join(degree_deltas, "v_id", "left")
        .selectExpr("*", f"explode(sequence(0, {ticks.count - 1})) AS number")
        .selectExpr(
            f"{ticks.time_of('number')} AS tick",
            "v_id",
            "number BETWEEN first_tick AND last_tick AS vertex_present",
            f"coalesce({degree_sql}, 0) AS degree",
        )
    )


def feature_from_nested_children(
    parents: DataFrame, ticks: Ticks, children: str, start: str, end: str, feature: str
) -> DataFrame:
    """Return `(tick, v_id, children_present, value)` from an array of child structs.

    Each child has a validity interval and a feature. `value` is the feature of the last active child,
    or 0 if no child is active or that feature is null.
    """
    first_tick, last_tick = ticks.span_sql(f"child.{start}", f"child.{end}")
    spans_sql = f"transform({children}, child -> struct({first_tick} AS since, {last_tick} AS until, child.{feature} AS value))"
    active_children_sql = "filter(coalesce(spans, array()), span -> span.since <= number AND number <= span.until)"
    return (
        parents.selectExpr("v_id", f"{spans_sql} AS spans")
        .selectExpr("*", f"explode(sequence(0, {ticks.count - 1})) AS number")
        .selectExpr(
            f"{ticks.time_of('number')} AS tick",
            "v_id",
            f"{active_children_sql} AS present",
        )
        .selectExpr(
            "tick",
            "v_id",
            "size(present) AS children_present",
            "coalesce(try_element_at(present, -1).value, 0) AS value",
        )
    )


def feature_from_child_vertices(
    parents: DataFrame, active_edges: DataFrame, ticks: Ticks, feature: str
) -> DataFrame:
    """Return `(tick, v_id, children_present, value)` from active child-to-parent edges that hold the feature.

    Like `feature_from_nested_children`, but children are vertices and the last child is the one with the largest id.
    """
    child_aggregates = (
        active_edges.selectExpr(
            "to_id AS v_id",
            "from_id",
            feature,
            "explode(sequence(first_tick, last_tick)) AS number",
        )
        .groupBy("v_id", "number")
        .agg(
            F.count("*").alias("children_present"),
            F.max_by(feature, "from_id").alias("value"),
        )
    )
    return (
        parents.selectExpr(
            "v_id", f"explode(sequence(0L, {ticks.count - 1})) AS number"
        )
        .join(child_aggregates, ["v_id", "number"], "left")
        .selectExpr(
            f"{ticks.time_of('number')} AS tick",
            "v_id",
            "coalesce(children_present, 0) AS children_present",
            "coalesce(value, 0) AS value",
        )
    )
