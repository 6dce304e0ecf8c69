"""Triangle and short cycle counting. Each is found once, from a vertex chosen by degree to limit the cost of hubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import partition_by, union_all
from knotwork.plans.skew import join_aggregates, salt_count_sql
from knotwork.plans.workspace import materialize
from knotwork.topology import Topology, with_both_directions

MAX_COUNTED_CYCLE_LENGTH = 4
LISTS_PER_LANE = 1024


def _with_degree_ranks(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add the degree rank columns `src_standing` and `dst_standing`, which order vertices by degree and then id."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            degrees.selectExpr(
                f"id AS {endpoint}", f"struct(degree, id) AS {endpoint}_standing"
            ),
            endpoint,
        )
    return edges


def triangles(topology: Topology) -> DataFrame:
    """Count the `triangles` of each vertex, ignoring edge directions."""
    return _degrees_and_triangles(topology).drop("degree")


def _degrees_and_triangles(topology: Topology) -> DataFrame:
    """Return the degree and triangle count of each vertex.

    Adjacency lists hold only neighbours of higher degree rank, which bounds their size by sqrt(2 * edges).
    A hub is joined to the lists of nearly all its neighbours, so the join key is salted according to its degree.
    """
    topology = topology.unweighted().undirected().saved()
    degrees = materialize(topology.out_degrees())
    oriented_edges = _with_degree_ranks(topology.edges, degrees).where(
        "src_standing < dst_standing"
    )
    adjacency = materialize(
        oriented_edges.groupBy("src", "src_standing.degree").agg(
            F.expr("collect_list(dst_standing) AS above")
        )
    )
    num_salts_sql = salt_count_sql(adjacency.sparkSession, "degree", LISTS_PER_LANE)
    replicated = adjacency.selectExpr(
        "src AS dst",
        "above.id AS above_dst",
        f"explode(sequence(0, {num_salts_sql} - 1)) AS lane",
    )
    vertex_counts_sql = """concat(
        array(struct(src AS id, size(thirds) AS found), struct(dst AS id, size(thirds) AS found)),
        transform(thirds, third -> struct(third AS id, 1 AS found)))"""
    counts = (
        partition_by(adjacency, "src")
        .selectExpr("src", "above.id AS above_src", "inline(above) AS (degree, dst)")
        .selectExpr(
            "src",
            "above_src",
            "dst",
            f"int(pmod(xxhash64(src), {num_salts_sql})) AS lane",
        )
        .join(replicated, ["dst", "lane"])
        .selectExpr("src", "dst", "array_intersect(above_src, above_dst) AS thirds")
        .selectExpr(f"inline(if(size(thirds) = 0, NULL, {vertex_counts_sql}))")
        .groupBy("id")
        .agg(F.sum("found").alias("triangles"))
    )
    return topology.for_every_vertex(
        degrees.join(counts, "id", "left"), degree="0L", triangles="0L"
    )


def local_clustering(topology: Topology) -> DataFrame:
    """Return the fraction of each vertex's neighbour pairs that are adjacent, or 0 if its degree is below 2."""
    coefficient = (
        "if(degree < 2, 0D, 2D * triangles / (degree * (degree - 1D))) AS coefficient"
    )
    return _degrees_and_triangles(topology).selectExpr("id", "degree", coefficient)


def cycle_counts(topology: Topology, max_length: int = 4) -> DataFrame:
    """Count the directed simple `cycles`, and the distinct `vertices` on them, for each `cycle_length` from 2."""
    if max_length < 2:
        raise ValueError("A cycle has at least 2 edges.")
    edges = topology.unweighted().saved().edges
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS id")
        .groupBy("id")
        .count()
        .toDF("id", "degree")
    )
    ranked_edges = materialize(
        _with_degree_ranks(edges, materialize(degrees)).select(
            "src_standing", "dst_standing"
        )
    )
    arcs = with_both_directions(ranked_edges.toDF("src", "dst")).toDF(
        "forward", "here", "next"
    )
    half_cycles = _half_cycles(arcs, max(2, (max_length + 1) // 2))
    vertex_counts = [_count_short_cycles(half_cycles[1].union(half_cycles[2]))]
    vertex_counts += [
        _count_long_cycles(half_cycles, length)
        for length in range(MAX_COUNTED_CYCLE_LENGTH + 1, max_length + 1)
    ]
    counts_by_length = (
        union_all(vertex_counts)
        .where("cycles > 0")
        .groupBy("cycle_length")
        .agg(
            F.expr("sum(cycles) div cycle_length AS cycles"),
            F.expr("count(DISTINCT id) AS vertices"),
        )
    )
    lengths = edges.sparkSession.range(2, max_length + 1).selectExpr(
        "int(id) AS cycle_length"
    )
    return lengths.join(counts_by_length, "cycle_length", "left").fillna(0)


def _half_cycles(arcs: DataFrame, max_path_length: int) -> dict[int, DataFrame]:
    """Return forward and backward paths from `root` to `tip`, keyed by length.

    The `tip` and the intermediate vertices in `through` all have a lower degree rank than the `root`.
    """
    paths = arcs.where("next < here").selectExpr(
        "forward",
        "here AS top",
        "next.id AS tip",
        "slice(array(next.id), 1, 0) AS through",
    )
    paths_by_length = {1: paths}
    for length in range(2, max_path_length + 1):
        paths_by_length[length] = paths = (
            partition_by(paths, "top", "tip")
            .join(
                arcs.selectExpr("forward", "here.id AS tip", "next"), ["forward", "tip"]
            )
            .where("next < top AND NOT array_contains(through, next.id)")
            .selectExpr(
                "forward",
                "top",
                "next.id AS tip",
                "array_append(through, tip) AS through",
            )
        )
    return {
        length: paths.selectExpr("forward", "top.id AS root", "tip", "through")
        for length, paths in paths_by_length.items()
    }


def _count_short_cycles(half_cycles: DataFrame) -> DataFrame:
    """Return `(cycle_length, id, cycles)` up to length 4, multiplying half-cycle counts to avoid enumerating pairs."""
    path_counts = materialize(
        half_cycles.groupBy(
            "root", "tip", F.expr("get(through, 0)").alias("middle")
        ).agg(
            F.expr("count_if(forward) AS there"),
            F.expr("count_if(NOT forward) AS back"),
        )
    )
    totals = path_counts.groupBy("root", "tip").agg(
        F.expr("sum(if(middle IS NULL, back, 0)) AS direct_back"),
        F.expr("sum(if(middle IS NULL, 0, there)) AS detours_there"),
        F.expr("sum(if(middle IS NULL, 0, back)) AS detours_back"),
        F.expr("sum(there) * sum(back) > 0 AS closes"),
    )
    forward_ids_sql = "array_compact(array(root, middle, tip))"
    cycle_counts_sql = f"""if(middle IS NULL,
        array(struct(2, there * back, {forward_ids_sql})),
        array(struct(3, there * direct_back, {forward_ids_sql}),
            struct(4, there * (detours_back - back), {forward_ids_sql}),
            struct(4, back * (detours_there - there), array(middle))))"""
    return (
        join_aggregates(path_counts, totals.where("closes"), ["root", "tip"])
        .selectExpr(f"inline({cycle_counts_sql}) AS (cycle_length, cycles, ids)")
        .selectExpr("cycle_length", "explode(ids) AS id", "cycles")
    )


def _count_long_cycles(half_cycles: dict[int, DataFrame], length: int) -> DataFrame:
    forward_paths = half_cycles[length - length // 2].where("forward").drop("forward")
    backward_paths = (
        half_cycles[length // 2]
        .where("NOT forward")
        .selectExpr("root", "tip", "through AS back_through")
    )
    return (
        forward_paths.join(backward_paths, ["root", "tip"])
        .where("NOT arrays_overlap(through, back_through)")
        .selectExpr(
            f"{length} AS cycle_length",
            "explode(array(root, tip) || through || back_through) AS id",
            "1L AS cycles",
        )
    )
