"""Shared utilities for iterative graph algorithms: pre-partitioned edges and loops that checkpoint their state."""

import itertools
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import partition_by, get_shuffle_partitions, union_all
from knotwork.plans.skew import SALT, Lanes, get_max_salt_count
from knotwork.plans.workspace import CheckpointedState

CHECKPOINT_INTERVAL = 5
# A step that sends only changed rows reads its state twice, so the query plan doubles in size with each iteration.
FRONTIER_CHECKPOINT_INTERVAL = 2
MIN_LANE_EDGES = 4096
# Below this many edges per shuffle partition, let adaptive query execution size the tasks.
MIN_PARTITION_EDGES = 5000


class Pinned:
    """A materialized table of `size` rows, shuffled and sorted by its join keys once for repeated joins in a loop.

    Lost partitions are recomputed from the materialized table. Use as a context manager to release the cache on exit.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], size: int):
        self.is_cached = size >= MIN_PARTITION_EDGES * get_shuffle_partitions(
            rows.sparkSession
        )
        self._keys = list(keys)
        self._rows = (
            partition_by(rows, *keys).sortWithinPartitions(*keys).persist()
            if self.is_cached
            else rows
        )

    def __enter__(self) -> "Pinned":
        # The planner only knows a cached DataFrame's partitioning once the cache is materialized.
        if self.is_cached:
            self._rows.count()
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()

    def release(self) -> None:
        self._rows.unpersist()

    def join(self, other: DataFrame) -> DataFrame:
        return (other.hint("merge") if self.is_cached else other).join(
            self._rows, self._keys
        )


class Adjacency:
    """Materialized edges `(src, dst, ...)`, partitioned by source and cached, so each step shuffles only vertex state.

    Edges of hubs (high-degree vertices) are salted across several partitions. Use as a context manager to release
    the cache on exit.

    Each vertex in `loops_on` also gets a self-loop, identified by `id = dst`. A vertex then receives its own
    state along with its neighbours', so a step reads the state once and several steps chain into one plan.
    `by` lists additional join keys between the state and the edges.
    """

    def __init__(
        self,
        edges: DataFrame,
        loops_on: DataFrame | None = None,
        by: Sequence[str] = (),
    ):
        edges = edges.withColumnRenamed("src", "id")
        if loops_on is not None:
            edges = union_all([edges, loops_on.withColumn("dst", F.col("id"))])
        self._lanes = Lanes(
            edges,
            ["id", *by],
            MIN_LANE_EDGES,
            share=1 / get_max_salt_count(edges.sparkSession),
        )
        self._edges = Pinned(
            self._lanes.deal(edges, "dst"),
            self._lanes.join_keys,
            self._lanes.total_rows,
        )

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.release()

    @property
    def has_hubs(self) -> bool:
        return self._lanes.in_use

    @property
    def is_large(self) -> bool:
        return self._edges.is_cached

    def send(self, state: DataFrame) -> DataFrame:
        """Join each `state` row to the outgoing edges of its `id`, keeping the columns of both."""
        return self._edges.join(self._lanes.copy(state)).drop(SALT)

    def send_changes(self, state: DataFrame) -> DataFrame:
        """Like `send`, for `changed` rows only. Every row is also sent to its own vertex, without needing self-loops."""
        state = with_pushdown_barrier(state)
        return union_all(
            [self.send(state.where("changed")), state.withColumn("dst", F.col("id"))]
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Partition the messages of a symmetric graph for two consecutive aggregations, the second by `dst` alone.

        Without hubs, one shuffle by `dst` serves both. With hubs, each does a map-side combine before its own shuffle.
        """
        if self.has_hubs:
            return messages
        return (
            partition_by(messages, "dst")
            if self._edges.is_cached
            else messages.repartition("dst")
        )

    def split_at_hubs(self, messages: DataFrame) -> list[DataFrame]:
        """Split the messages of a symmetric graph by destination: non-hub vertices first, then hubs if there are any."""
        if not self.has_hubs:
            return [messages]
        hubs = F.broadcast(self._lanes.hot_keys.selectExpr("id AS dst"))
        return [
            messages.join(hubs, "dst", join_type)
            for join_type in ("left_anti", "left_semi")
        ]


def with_pushdown_barrier(state: DataFrame) -> DataFrame:
    """Block predicate pushdown with an observation, so that two consumers see the same plan and reuse its shuffles."""
    return state.observe(f"frontier-{uuid.uuid4().hex}", F.count_if("changed"))


def aggregate_messages(
    messages: DataFrame, *aggregates: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate messages per destination vertex, which becomes the `id` of the next state."""
    return (
        messages.groupBy("dst", *by)
        .agg(*map(F.expr, aggregates))
        .withColumnRenamed("dst", "id")
    )


def repeat(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    times: int,
    steps_per_save: int = CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Apply `step` a fixed number of times and return the checkpointed result."""
    checkpoint = CheckpointedState()
    for iteration in range(1, times + 1):
        state = step(state)
        if iteration % steps_per_save == 0 or iteration == times:
            state, _ = checkpoint.save(state)
    return state


def until_stable(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    shortcut: Callable[[DataFrame], DataFrame] | None = None,
    steps_per_save: int = CHECKPOINT_INTERVAL,
    saves_per_shortcut: int = 1,
) -> DataFrame:
    """Apply `step` until convergence, when no row is flagged as `changed`. Any further steps must be no-ops.

    The optional `shortcut` advances the state right after a checkpoint, so it can safely read it more than once.
    """
    checkpoint = CheckpointedState()
    for num_checkpoints in itertools.count(1):
        for _ in range(steps_per_save):
            state = step(state)
        state, metrics = checkpoint.save(state, changed="count_if(changed)")
        if not metrics["changed"]:
            return state.drop("changed")
        if shortcut and num_checkpoints % saves_per_shortcut == 0:
            state = shortcut(state)
