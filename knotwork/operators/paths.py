"""Batched path search over `(call_id, source, target)` rows.

Each call runs a bidirectional search that, at each step, expands the side whose frontier has fewer edges to
traverse. This keeps the cost near the square root of a unidirectional search and avoids high-degree vertices.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import union_all
from knotwork.plans.iteration import Adjacency
from knotwork.plans.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from knotwork.topology import Topology, with_both_directions

FRONTIER_KEY = ["call_id", "forward", "id"]
# Revisiting a vertex never changes where two searches first meet, but it can prolong a search that has no path.
# Visited vertices are therefore pruned from the frontier only once every PRUNE_INTERVAL steps.
PRUNE_INTERVAL = 8
EXTEND_PATH_SQL = "if(forward, trail || array(next), array(next) || trail)"


class PathSubgraph(NamedTuple):
    """The vertices and edges on each call's paths."""

    vertices: DataFrame
    edges: DataFrame


class BidirectionalSearch:
    """Bidirectional search over frontier rows `(call_id, forward, id, fan_out, ...)`.

    `forward` is true on the source side. `arcs` is partitioned once and reused by every step, with the arcs of
    high-degree vertices spread over several partitions. Run the steps inside a `with search.arcs` block.
    """

    def __init__(self, topology: Topology):
        self._vertices = topology.vertices
        arcs = with_both_directions(topology.unweighted().saved().edges)
        self._fan_outs = materialize(
            arcs.groupBy("forward", "src").count().toDF("forward", "id", "fan_out")
        )
        arcs = arcs.join(
            self._fan_outs.withColumnRenamed("id", "dst"), ["forward", "dst"], "left"
        )
        self.arcs = Adjacency(arcs, by=["forward"])

    def frontier_of(self, ends: DataFrame) -> DataFrame:
        """Build the initial frontier from the `(call_id, forward, id)` endpoints that exist in the graph."""
        return ends.join(self._vertices, "id", "left_semi").join(
            self._fan_outs, ["forward", "id"], "left"
        )

    def advance(
        self, frontier: DataFrame, costs: DataFrame, is_last: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Expand the cheaper side of each call by one hop.

        Returns the rows of the unexpanded side, and the expanded rows with each `next` vertex and its `fan_out`.
        `costs` has columns `(call_id, ahead, behind)`; a call terminates when either side has no edges to traverse.
        The last step is the largest, so it keeps only the rows that reach the opposite frontier.
        """
        directions = costs.where("ahead > 0 AND behind > 0").selectExpr(
            "call_id", "ahead <= behind AS turn"
        )
        active = frontier.join(directions, "call_id")
        active = (
            active.drop("parent").distinct() if "parent" in active.columns else active
        )
        unexpanded = active.where("forward <> turn").drop("turn")
        expanded = self.arcs.send(
            active.where("forward = turn").drop("turn", "fan_out")
        ).withColumnRenamed("dst", "next")
        if is_last:
            opposite = frontier.selectExpr(
                "call_id", "NOT forward AS forward", "id AS next"
            )
            expanded = expanded.join(opposite, opposite.columns, "left_semi")
        return unexpanded, expanded


class _DeduplicatedSearch(BidirectionalSearch):
    """Runs one search per distinct `(source, target)` pair, identified by the pair's smallest `call_id`."""

    def __init__(self, topology: Topology, calls: DataFrame):
        super().__init__(topology)
        self._calls = calls.select("call_id", "source", "target").distinct()
        self._searches = materialize(
            calls.groupBy("source", "target").agg(F.min("call_id").alias("call_id"))
        )

    def ends(self) -> DataFrame:
        endpoints_sql = "array(struct(true AS forward, source AS id), struct(false AS forward, target AS id))"
        return self.frontier_of(
            self._searches.selectExpr("call_id", f"inline({endpoints_sql})")
        )

    def for_all_calls(self, subgraph: PathSubgraph) -> PathSubgraph:
        call_mapping = self._calls.join(
            self._searches.withColumnRenamed("call_id", "search"), ["source", "target"]
        )

        def join_to_calls(df: DataFrame) -> DataFrame:
            return (
                df.withColumnRenamed("call_id", "search")
                .join(call_mapping, "search")
                .select(*df.columns)
            )

        return PathSubgraph(
            join_to_calls(subgraph.vertices), join_to_calls(subgraph.edges)
        )


def shortest_paths(
    topology: Topology,
    calls: DataFrame,
    max_length: int = 6,
    all_shortest: bool = False,
) -> PathSubgraph:
    """Find one shortest path of at most `max_length` edges per call, or all of them if `all_shortest` is set.

    Vertices are `(call_id, id, step, path_length)` and edges `(call_id, src, dst, step, path_length)`,
    where `step` is the distance of `id` or `dst` from the source.
    """
    search = _DeduplicatedSearch(topology, calls)
    with search.arcs:
        subgraph = (
            _find_all_shortest_paths if all_shortest else _find_single_shortest_path
        )(search, max_length)
    return search.for_all_calls(subgraph)


def _summarize_frontier(frontier: DataFrame) -> DataFrame:
    """Return each call's forward (`ahead`) and backward (`behind`) fan-out and smallest `meeting` vertex, if any."""
    return (
        frontier.groupBy("call_id", "id")
        .agg(
            F.expr("max(if(forward, coalesce(fan_out, 0), NULL)) AS ahead"),
            F.expr("max(if(forward, NULL, coalesce(fan_out, 0))) AS behind"),
        )
        .withColumn("meeting", F.expr("if(ahead + behind IS NULL, NULL, id)"))
        .groupBy("call_id")
        .agg(
            *map(
                F.expr,
                (
                    "sum(ahead) AS ahead",
                    "sum(behind) AS behind",
                    "min(meeting) AS meeting",
                ),
            )
        )
    )


def _prune_visited(candidates: DataFrame, levels: list[DataFrame]) -> DataFrame:
    return (
        candidates
        if len(levels) % PRUNE_INTERVAL
        else candidates.join(union_all(levels), FRONTIER_KEY, "left_anti")
    )


def _find_single_shortest_path(
    search: _DeduplicatedSearch, max_length: int
) -> PathSubgraph:
    """Find one shortest path per call. Each frontier row stores its partial path, so no backtracking is needed."""
    frontier, frontier_size = materialize_counted(
        search.ends().selectExpr("*", "array(id) AS trail")
    )
    levels = [frontier]
    while frontier_size and len(levels) <= max_length:
        unexpanded, expanded = search.advance(
            frontier,
            _summarize_frontier(frontier).where("meeting IS NULL"),
            len(levels) == max_length,
        )
        candidates = expanded.groupBy(
            "call_id", "forward", F.col("next").alias("id")
        ).agg(
            F.min("fan_out").alias("fan_out"),
            F.expr(f"min({EXTEND_PATH_SQL}) AS trail"),
        )
        frontier, frontier_size = materialize_counted(
            unexpanded.unionByName(_prune_visited(candidates, levels))
        )
        levels.append(frontier)
    paths = _join_half_paths(levels).groupBy("call_id").agg(F.min("path").alias("path"))
    steps = paths.selectExpr(
        "call_id",
        "path",
        "posexplode(path) AS (step, id)",
        "size(path) - 1 AS path_length",
    )
    edges = steps.where("step > 0").selectExpr(
        "call_id", "path[step - 1] AS src", "id AS dst", "step", "path_length"
    )
    return PathSubgraph(steps.select("call_id", "id", "step", "path_length"), edges)


def _find_all_shortest_paths(
    search: _DeduplicatedSearch, max_length: int
) -> PathSubgraph:
    """Find all shortest paths by recording every parent of each visited vertex. A start vertex is its own parent."""
    frontier, frontier_size = materialize_counted(
        search.ends().selectExpr("*", "0 AS depth", "id AS parent")
    )
    levels = [frontier]
    while frontier_size and len(levels) <= max_length:
        current_frontier = frontier.drop("is_new")
        unexpanded, expanded = search.advance(
            current_frontier,
            _summarize_frontier(frontier).where("meeting IS NULL"),
            len(levels) == max_length,
        )
        candidates = expanded.selectExpr(
            "call_id",
            "forward",
            "next AS id",
            "fan_out",
            "depth + 1 AS depth",
            "id AS parent",
        )
        candidates = _prune_visited(candidates, levels).withColumn(
            "is_new", F.lit(True)
        )
        frontier, frontier_size = materialize_counted(
            union_all([unexpanded, candidates])
        )
        levels.append(frontier.where("is_new").drop("is_new"))
    return _backtrack_paths(union_all(levels))


def _backtrack_paths(reached: DataFrame) -> PathSubgraph:
    """Reconstruct paths by following parent pointers from the vertices where a call's two searches met."""
    unpivot_sql = "stack(2, true, ahead, false, behind) AS (forward, depth)"
    to_visit = (
        reached.groupBy("call_id", "id")
        .agg(
            F.expr("min(if(forward, depth, NULL)) AS ahead"),
            F.expr("min(if(forward, NULL, depth)) AS behind"),
        )
        .dropna()
        .selectExpr("call_id", "id", "ahead + behind AS path_length", unpivot_sql)
    )
    levels, max_depth = [], 2
    while max_depth > 1:
        parent_edges = reached.join(to_visit, [*FRONTIER_KEY, "depth"]).drop("fan_out")
        parent_edges, metrics = materialize_with_metrics(
            parent_edges, deepest="coalesce(max(depth), 0)"
        )
        levels.append(parent_edges)
        max_depth = metrics["deepest"]
        reached = reached.where(f"depth < {max_depth}")
        parents = parent_edges.selectExpr(
            "call_id", "forward", "parent AS id", "depth - 1 AS depth", "path_length"
        )
        to_visit = parents.where("depth > 0").distinct()
    parent_edges = union_all(levels).selectExpr(
        "call_id",
        "if(forward, parent, id) AS src",
        "if(forward, id, parent) AS dst",
        "if(forward, depth, least(path_length - depth + 1, path_length)) AS step",
        "path_length",
    )
    endpoints_sql = "inline(array(struct(dst AS id, step), struct(src AS id, step - int(src <> dst) AS step)))"
    return PathSubgraph(
        parent_edges.selectExpr("call_id", endpoints_sql, "path_length").distinct(),
        parent_edges.where("src <> dst"),
    )


def all_paths(topology: Topology, calls: DataFrame, max_length: int) -> PathSubgraph:
    """Return the subgraph of each call's simple paths (no repeated vertices) of 1 to `max_length` edges.

    Vertices are `(call_id, id, min_length)` and edges `(call_id, src, dst, min_length)`, where `min_length`
    is the length of the shortest such path through the vertex or edge.
    """
    search = _DeduplicatedSearch(topology, calls.where("source <> target"))
    return search.for_all_calls(
        _paths_to_subgraph(find_simple_paths(search, search.ends(), max_length))
    )


def find_simple_paths(
    search: BidirectionalSearch, ends: DataFrame, max_length: int
) -> DataFrame:
    """Return `(call_id, length, path)` for the simple paths between the two sides of the initial frontier `ends`.

    A path of n edges is found exactly once, by joining the forward and backward half-paths after n steps.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1.")
    frontier, frontier_size = materialize_counted(
        ends.selectExpr("*", "array(id) AS trail")
    )
    levels = [frontier]
    with search.arcs:
        while frontier_size and len(levels) <= max_length:
            unexpanded, expanded = search.advance(
                frontier,
                compute_expansion_costs(frontier),
                is_last=len(levels) == max_length,
            )
            acyclic = expanded.where("NOT array_contains(trail, next)")
            extended = acyclic.selectExpr(
                "call_id",
                "forward",
                "next AS id",
                "fan_out",
                f"{EXTEND_PATH_SQL} AS trail",
            )
            frontier, frontier_size = materialize_counted(
                unexpanded.unionByName(extended)
            )
            levels.append(frontier)
    return _join_half_paths(levels)


def compute_expansion_costs(frontier: DataFrame) -> DataFrame:
    """Sum the fan-out of each call's forward (`ahead`) and backward (`behind`) frontier rows."""
    return frontier.groupBy("call_id").agg(
        F.expr("sum(if(forward, fan_out, 0)) AS ahead"),
        F.expr("sum(if(forward, 0, fan_out)) AS behind"),
    )


def _join_half_paths(levels: list[DataFrame]) -> DataFrame:
    """Join forward and backward half-paths that meet at the same search step into `(call_id, length, path)` rows."""
    half_paths = union_all(
        level.withColumn("length", F.lit(length)) for length, level in enumerate(levels)
    )
    heads = half_paths.where("forward").selectExpr(
        "call_id", "length", "id", "trail AS head"
    )
    tails = half_paths.where("NOT forward").selectExpr(
        "call_id", "length", "id", "slice(trail, 2, length) AS tail"
    )
    joined = heads.join(tails, ["call_id", "length", "id"]).where(
        "NOT arrays_overlap(head, tail)"
    )
    return joined.selectExpr("call_id", "length", "head || tail AS path")


def _paths_to_subgraph(paths: DataFrame) -> PathSubgraph:
    edges_sql = "inline(arrays_zip(slice(path, 1, length), slice(path, 2, length))) AS (src, dst)"
    edges = materialize(
        paths.selectExpr("call_id", "length", edges_sql)
        .groupBy("call_id", "src", "dst")
        .agg(F.min("length").alias("min_length"))
    )
    endpoints = edges.selectExpr(
        "call_id", "explode(array(src, dst)) AS id", "min_length"
    )
    return PathSubgraph(
        endpoints.groupBy("call_id", "id").agg(F.min("min_length").alias("min_length")),
        edges,
    )
