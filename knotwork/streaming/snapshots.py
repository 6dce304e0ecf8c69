"""Incrementally maintain snapshot totals from a stream of edge writes with validity intervals."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions.times import as_instant
from knotwork.learning.temporal import Ticks, compute_active_edge_spans
from knotwork.plans.frames import union_all
from knotwork.plans.workspace import materialize, materialize_with_metrics
from knotwork.streaming.event_time import Watermark, buffer_until_watermark
from knotwork.streaming.job import StreamJob
from knotwork.streaming.tables import aggregate_by, keep_latest_by

PAIR = ["from_id", "to_id"]
# An edge's versioned validity span. Later writes take precedence, then later stages of the same write.
VALIDITY_COLUMNS = ("write_id", "stage", "first_tick", "last_tick")
TOTALS = ("present_vertices", "live_edges", "connected_vertices")
MILLISECOND = timedelta(milliseconds=1)


def _steps(
    spans: DataFrame, amount: str, alias: str, *passthrough_columns: str
) -> DataFrame:
    """Convert each span to two deltas: `+amount` at its first tick and `-amount` at the tick after its last."""
    deltas_sql = f"stack(2, first_tick, bigint({amount}), last_tick + 1, -bigint({amount})) AS (number, {alias})"
    return spans.selectExpr(*passthrough_columns, deltas_sql)


class SnapshotStream(StreamJob):
    """Counts present vertices, live edges and connected vertices per tick, for one undirected edge type.

    Writes are `(write_id, from_id, to_id, valid_from, valid_to)`; the highest `write_id` sets an edge's validity span.
    When it changes, the old span is retracted and the new one added, which also corrects past ticks.
    Counts are stored as deltas between ticks, so an edge needs two rows regardless of its duration.
    """

    def __init__(self, folder: str, vertex_spans: DataFrame, ticks: Ticks):
        super().__init__(vertex_spans.sparkSession, folder)
        self._ticks = ticks
        self._present = materialize(
            vertex_spans.where("first_tick <= last_tick").select(
                "v_id", "first_tick", "last_tick"
            )
        )
        id_type = dict(vertex_spans.dtypes)["v_id"]
        edge_schema = ", ".join(
            [
                f"from_id {id_type}, to_id {id_type}",
                *(f"{name} bigint" for name in VALIDITY_COLUMNS),
            ]
        )
        self._merge_degrees = aggregate_by(["v_id", "number"], change="sum(change)")
        self._merge_totals = aggregate_by(
            ["number"], **{name: f"sum({name})" for name in TOTALS}
        )
        self._edges = self.table(
            "edges", edge_schema, keep_latest_by(*PAIR), lookup=PAIR
        )
        degree_schema = f"v_id {id_type}, number bigint, change bigint"
        self._degrees = self.table(
            "degrees", degree_schema, self._merge_degrees, lookup=["v_id"]
        )
        self._totals = self.table(
            "totals",
            ", ".join(f"{name} bigint" for name in ("number", *TOTALS)),
            self._merge_totals,
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        spans = self._ticks.spans(
            stream.where("from_id <> to_id"),
            "valid_from",
            "valid_to",
            end_inclusive=True,
        )
        endpoint_exprs = (
            "least(from_id, to_id) AS from_id",
            "greatest(from_id, to_id) AS to_id",
        )
        return spans.selectExpr(
            *endpoint_exprs,
            "write_id",
            "0L AS stage",
            "first_tick",
            "last_tick",
            "valid_from",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = materialize(
            batch_df.groupBy(*PAIR).agg(F.max(F.struct(*VALIDITY_COLUMNS)).alias("new"))
        )
        stored = self._edges.read(before=batch_id, among=latest.select(*PAIR))
        stored = stored.select(*PAIR, F.struct(*VALIDITY_COLUMNS).alias("old"))
        upserts = latest.join(stored, PAIR, "left").where("old IS NULL OR new > old")
        upserts = materialize(upserts.select(*PAIR, "new.*", "old"))
        signed_spans = upserts.selectExpr(
            *PAIR,
            "stack(2, first_tick, last_tick, 1, old.first_tick, old.last_tick, -1) AS (first_tick, last_tick, sign)",
        )
        active = compute_active_edge_spans(
            signed_spans.where("first_tick <= last_tick"), self._present, self._present
        )
        endpoints = active.selectExpr("*", "explode(array(from_id, to_id)) AS v_id")
        degree_deltas = materialize(
            self._merge_degrees(_steps(endpoints, "sign", "change", "v_id"))
        )
        deltas = [
            degree_deltas.groupBy("number").agg(
                F.expr("sum(change) div 2 AS live_edges")
            ),
            self._connection_changes(degree_deltas, batch_id),
            _steps(self._present.where(F.lit(batch_id == 0)), "1", "present_vertices"),
        ]
        totals = self._merge_totals(union_all(deltas))
        self.add_all(
            batch_id,
            {
                self._edges: upserts.drop("old"),
                self._degrees: degree_deltas,
                self._totals: totals,
            },
        )

    def _connection_changes(self, degree_deltas: DataFrame, batch_id: int) -> DataFrame:
        """Return `connected_vertices` deltas where this micro-batch changes a vertex's degree to or from zero."""
        stored = self._degrees.read(
            before=batch_id, among=degree_deltas.select("v_id").distinct()
        )
        window = Window.partitionBy("v_id").orderBy("number")
        previous_degree, delta = (
            F.zeroifnull(F.sum(name).over(window)) for name in ("old", "new")
        )
        return (
            union_all(
                [
                    stored.withColumnRenamed("change", "old"),
                    degree_deltas.withColumnRenamed("change", "new"),
                ]
            )
            .withColumn(
                "gained", F.signum(previous_degree + delta) - F.signum(previous_degree)
            )
            .select(
                "number",
                (F.col("gained") - F.lag("gained", 1, 0).over(window))
                .cast("bigint")
                .alias("connected_vertices"),
            )
        )

    def result(self) -> DataFrame:
        return self._first_ticks(self._ticks.count)

    def _first_ticks(self, num_ticks: int, before: int | None = None) -> DataFrame:
        """Return totals for the first `num_ticks` ticks. The unpartitioned window holds only one row per tick."""
        running_totals = (
            f"coalesce(sum({name}) OVER (ORDER BY number), 0) AS {name}"
            for name in TOTALS
        )
        tick_deltas = (
            self.spark.range(num_ticks)
            .toDF("number")
            .join(self._totals.read(before), "number", "left")
        )
        return tick_deltas.selectExpr(
            f"{self._ticks.time_of('number')} AS tick", *running_totals
        )


class LiveSnapshots(SnapshotStream):
    """Computes snapshot counts over an open-ended tick range, publishing a tick once event time is `delay` past it.

    A write is applied in stages. It immediately retracts earlier writes to the same edge, and is then buffered in
    keyed state with one timer to activate the edge and another to expire it. The stored edges therefore reflect the
    graph as of the watermark, and the state holds only pending events. A late write runs through all its stages at
    once, and the affected ticks are republished.
    """

    def __init__(
        self, folder: str, vertex_spans: DataFrame, ticks: Ticks, delay: timedelta
    ):
        super().__init__(folder, vertex_spans, ticks)
        self._start_ms = (ticks.start - datetime(1970, 1, 1)) // MILLISECOND
        self._step_ms = ticks.step // MILLISECOND
        self.keep_settings(
            start_ms=self._start_ms, step_ms=self._step_ms, ticks=ticks.count
        )
        self._watermark = Watermark(
            self.spark, f"{folder}/watermark", delay // MILLISECOND
        )
        columns = ", ".join(
            ["tick timestamp_ntz", *(f"{name} bigint" for name in TOTALS)]
        )
        self.published = self.table("published", columns, keep_latest_by("tick"))

    def plan(self, stream: DataFrame) -> DataFrame:
        def stage_sql(stage: int, first_tick: str | int, last_tick: str | int) -> str:
            span = (
                f"bigint({first_tick}) AS first_tick, bigint({last_tick}) AS last_tick"
            )
            return f"struct(from_id, to_id, write_id, {stage}L AS stage, {span})"

        def due_ms_sql(tick: str) -> str:
            should_fire = f"first_tick <= last_tick AND {tick} < {self._ticks.count}"
            return f"if({should_fire}, {self._start_ms}L + ({tick}) * {self._step_ms}L, NULL)"

        writes = super().plan(stream).withColumn("at", F.expr(as_instant("valid_from")))
        active = stage_sql(1, "first_tick", self._ticks.count - 1)
        expired = stage_sql(2, "first_tick", "last_tick")
        stages = f"array(struct({active}, {due_ms_sql('first_tick')}), struct({expired}, {due_ms_sql('last_tick + 1')}))"
        scheduled = writes.selectExpr(f"inline({stages}) AS (`row`, due_ms)", "at")
        retractions = writes.selectExpr(f"inline(array({stage_sql(0, 0, -1)}))", "at")
        return union_all(
            [retractions, buffer_until_watermark(scheduled, self._watermark)]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_with_metrics(
            batch_df, latest_ms="max(unix_millis(at))"
        )
        self._watermark.advance(batch_id, metrics["latest_ms"])
        super().update(batch_df, batch_id)
        totals = self._first_ticks(self._ticks_passed(batch_id), before=batch_id + 1)
        self.published.add(
            batch_id,
            totals.join(
                self.published.read(before=batch_id), totals.columns, "left_anti"
            ),
        )

    def result(self) -> DataFrame:
        return self.published.read()

    def current_edges(self) -> DataFrame:
        """Return `(from_id, to_id)` for edges that have been activated and have not yet expired."""
        return self._edges.read().where("stage = 1").select(*PAIR)

    def _ticks_passed(self, batch_id: int) -> int:
        elapsed_ticks = -(
            (self._start_ms - self._watermark.during(batch_id)) // self._step_ms
        )
        return min(max(elapsed_ticks, 0), self._ticks.count)
