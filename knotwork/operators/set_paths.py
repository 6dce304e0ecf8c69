"""Path search from each of a request's sources to each of its targets, excluding the source itself.

Sources and targets are `(request, id)` rows; null, unknown and duplicate ids are ignored. Each request runs one
bidirectional search from both sets, so its cost scales with their sizes rather than their product. The result is
the union of the paths: vertices `(request, id, pairs, min_length)` and edges `(request, src, dst, pairs, min_length)`.
`pairs` counts the source-target pairs with a path through the vertex or edge, and `min_length` is the length of the
shortest of those paths.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.operators.paths import (
    PRUNE_INTERVAL,
    PathSubgraph,
    BidirectionalSearch,
    compute_expansion_costs,
    find_simple_paths,
)
from knotwork.plans.frames import union_all
from knotwork.plans.ordinals import with_group_ordinal
from knotwork.plans.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)
from knotwork.topology import Topology

# Each side's endpoints are encoded as a bitset, split into indexed 64-bit words.
BITSET_WORD_KEY = ["call_id", "forward", "word"]
# Key for one endpoint paired with one word of the opposite side's bitset.
END = [*BITSET_WORD_KEY, "bit", "partner_word"]


def shortest_paths_between(
    topology: Topology,
    sources: DataFrame,
    targets: DataFrame,
    max_length: int = 6,
    all_shortest: bool = True,
) -> PathSubgraph:
    """Find all shortest paths, or just one, of at most `max_length` edges for each source-target pair."""
    search = BidirectionalSearch(topology)
    with search.arcs:
        reached = _expand_frontiers(
            search, search.frontier_of(_ends(sources, targets)), max_length
        )
    steps = _backtrack_paths(
        _find_first_meeting_vertices(reached, all_shortest),
        reached.dropna(subset=["parent"]),
        all_shortest,
    )

    edges = steps.where("depth > 0").selectExpr(
        "*", "if(forward, parent, id) AS src", "if(forward, id, parent) AS dst"
    )
    # Assign the meeting vertex to the forward half of the path to avoid double counting.
    vertices_sql = "explode(CASE WHEN forward THEN array(parent, id) WHEN depth > 0 THEN array(parent) END) AS id"
    vertices = _merge_partner_bitsets(
        steps.selectExpr(*END, "partners", "length", vertices_sql), "id"
    )
    pairs = "sum(bit_count(partners))"
    return PathSubgraph(
        _aggregate_by_request(vertices, pairs, "id"),
        _aggregate_by_request(edges, pairs, "src", "dst"),
    )


def all_paths_between(
    topology: Topology, sources: DataFrame, targets: DataFrame, max_length: int
) -> PathSubgraph:
    """Find all simple paths of at most `max_length` edges for each source-target pair."""
    search = BidirectionalSearch(topology)
    paths = find_simple_paths(
        search, search.frontier_of(_ends(sources, targets)), max_length
    ).where("length > 0")
    steps = materialize(paths).selectExpr("*", "posexplode(path) AS (step, id)")
    edges = steps.where("step > 0").selectExpr(
        "*", "path[step - 1] AS src", "id AS dst"
    )
    pairs = "count(DISTINCT path[0], path[length])"
    return PathSubgraph(
        _aggregate_by_request(steps, pairs, "id"),
        _aggregate_by_request(edges, pairs, "src", "dst"),
    )


def _ends(sources: DataFrame, targets: DataFrame) -> DataFrame:
    sides = (sources.select("*", F.lit(True)), targets.select("*", F.lit(False)))
    return (
        union_all(side.toDF("call_id", "id", "forward") for side in sides)
        .dropna()
        .distinct()
    )


def _expand_frontiers(
    search: BidirectionalSearch, ends: DataFrame, max_length: int
) -> DataFrame:
    """Return the forward and backward frontiers for each total path `length`.

    `origins` is the bitset of endpoints that reach a vertex at its `depth`. `parent` is set only on rows
    discovered in that step. An endpoint is its own parent.
    """
    indexed_endpoints = with_group_ordinal(
        materialize(ends), ["call_id", "forward"], ["id"], "slot"
    )
    bitset_exprs = ("slot div 64 AS word", "shiftleft(1L, int(slot % 64)) AS origins")
    frontier, frontier_size = materialize_counted(
        indexed_endpoints.selectExpr(
            "* EXCEPT (slot)", *bitset_exprs, "0 AS depth", "id AS parent"
        )
    )
    levels = [frontier]
    while frontier_size and len(levels) <= max_length:
        merged = _merge_origin_bitsets(frontier, "fan_out")
        unexpanded, expanded = search.advance(
            merged, compute_expansion_costs(merged), is_last=len(levels) == max_length
        )
        candidates = expanded.selectExpr(
            *BITSET_WORD_KEY,
            "next AS id",
            "fan_out",
            "depth + 1 AS depth",
            "id AS parent",
            "origins",
        )
        if len(levels) % PRUNE_INTERVAL == 0:
            visited = (
                union_all(levels)
                .groupBy(*BITSET_WORD_KEY, "id")
                .agg(F.bit_or("origins").alias("seen"))
            )
            candidates = candidates.join(
                visited, [*BITSET_WORD_KEY, "id"], "left"
            ).withColumn("origins", F.expr("origins & ~zeroifnull(seen)"))
            candidates = candidates.where("origins <> 0").drop("seen")
        frontier, frontier_size = materialize_counted(
            union_all([unexpanded, candidates])
        )
        levels.append(frontier)
    return union_all(
        level.withColumn("length", F.lit(length)) for length, level in enumerate(levels)
    )


def _merge_origin_bitsets(reached: DataFrame, *columns: str) -> DataFrame:
    return reached.groupBy(*BITSET_WORD_KEY, "id", "depth", *columns).agg(
        F.bit_or("origins").alias("origins")
    )


def _find_first_meeting_vertices(reached: DataFrame, all_shortest: bool) -> DataFrame:
    """Find the vertices where each endpoint's search first meets those of opposite endpoints (`partners`).

    Unless `all_shortest` is set, only the smallest vertex id is kept for each pair.
    """
    merged = materialize(_merge_origin_bitsets(reached, "length"))
    opposite = merged.selectExpr(
        "call_id",
        "length",
        "id",
        "NOT forward AS forward",
        "word AS partner_word",
        "origins AS partners",
    )
    if all_shortest:
        preceding_window = (
            Window.partitionBy(*END)
            .orderBy("length")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
    else:
        preceding_window = (
            Window.partitionBy(*END)
            .orderBy("length", "id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
    return (
        merged.join(opposite, ["call_id", "length", "id", "forward"])
        .withColumn(
            "bit",
            F.expr("explode(filter(sequence(0, 63), bit -> getbit(origins, bit) = 1))"),
        )
        .withColumn("met", F.bit_or("partners").over(preceding_window))
        .selectExpr(
            *END, "id", "depth", "length", "partners & ~zeroifnull(met) AS partners"
        )
        .where("partners <> 0 AND length > 0")
    )


def _backtrack_paths(
    to_visit: DataFrame, parent_edges: DataFrame, all_shortest: bool
) -> DataFrame:
    """Follow parent pointers from the meeting vertices to each endpoint, merging `partners` where paths converge."""
    levels, max_depth = [], 2
    while max_depth > 1:
        steps = to_visit.join(
            parent_edges.drop("length"), [*BITSET_WORD_KEY, "id", "depth"]
        ).where("getbit(origins, bit) = 1")
        if not all_shortest:
            steps = steps.groupBy(*to_visit.columns).agg(
                F.min("parent").alias("parent")
            )
        steps, metrics = materialize_with_metrics(
            steps.drop("origins", "fan_out"), deepest="coalesce(max(depth), 0)"
        )
        levels.append(steps)
        max_depth = metrics["deepest"]
        parent_edges = parent_edges.where(f"depth < {max_depth}")
        parents = steps.where("depth > 1").selectExpr(
            *END, "parent AS id", "depth - 1 AS depth", "partners", "length"
        )
        to_visit = _merge_partner_bitsets(parents, "id", "depth")
    return union_all(levels)


def _merge_partner_bitsets(rows: DataFrame, *group_columns: str) -> DataFrame:
    return rows.groupBy(*END, *group_columns).agg(
        F.bit_or("partners").alias("partners"), F.min("length").alias("length")
    )


def _aggregate_by_request(
    rows: DataFrame, pairs: str, *group_columns: str
) -> DataFrame:
    aggregations = (F.expr(pairs).alias("pairs"), F.min("length").alias("min_length"))
    return rows.groupBy(F.col("call_id").alias("request"), *group_columns).agg(
        *aggregations
    )
