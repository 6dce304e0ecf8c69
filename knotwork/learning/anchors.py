"""Vertex encoding based on nearby anchor vertices and incident edge types (Galkin et al., NodePiece)."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.draws import random_positions
from knotwork.graph import PropertyGraph
from knotwork.plans.frames import create_local_dataframe, union_all
from knotwork.plans.iteration import (
    FRONTIER_CHECKPOINT_INTERVAL,
    Adjacency,
    aggregate_messages,
    repeat,
)
from knotwork.plans.ordinals import with_ordinal
from knotwork.plans.ranking import top_per_group
from knotwork.plans.workspace import materialize
from knotwork.topology import Topology, end_types, vertex_key_sql

# Parameters of the linear congruential generator that scores candidates, and the score range.
LCG_MULTIPLIER = 1664525
LCG_INCREMENT = 1013904223
LCG_MODULUS = 2147483647
SCORE_RANGE = 100000
# Reserved tokens at the start of every vocabulary.
SPECIAL_TOKENS = ("PAD", "MASK", "CLS", "SEP")


def select_anchors(
    vertices: DataFrame, fraction: float, seed: int = 42, eligible_sql: str = "true"
) -> DataFrame:
    """Return `(id, score, is_anchor)`. Anchors are the top-scoring eligible vertices, up to `fraction` of all vertices."""
    if not 0 <= fraction <= 1:
        raise ValueError("The share of anchors must lie between 0 and 1.")
    numeric_id = "id" if dict(vertices.dtypes)["id"] == "bigint" else "xxhash64(id)"
    offset = (LCG_INCREMENT + LCG_MULTIPLIER * seed) % LCG_MODULUS
    score_sql = f"(pmod({numeric_id}, {LCG_MODULUS}) * {LCG_MULTIPLIER} + {offset}) % {LCG_MODULUS} % {SCORE_RANGE}"
    scored_df = vertices.selectExpr(
        "id", f"if({eligible_sql}, {score_sql}, NULL) AS score"
    )
    num_anchors = int(vertices.count() * Fraction(str(fraction)))
    ranked_df = with_ordinal(
        scored_df.where("score IS NOT NULL"), [F.desc("score"), "id"], "place"
    )
    candidates = ranked_df.selectExpr(
        "id", "score", f"place < {num_anchors} AS is_anchor"
    )
    return candidates.union(scored_df.where("score IS NULL").selectExpr("*", "false"))


def find_nearest_anchors(
    topology: Topology, anchors: DataFrame, top_k: int = 10, max_distance: int = 5
) -> DataFrame:
    """Return `(id, slot, anchor, distance)` for each vertex's nearest anchors, ignoring edge direction.

    Ties go to the smaller anchor id. An anchor outside a vertex's top k cannot enter any other top k
    through that vertex, so only top-k entries are propagated, each just once.
    """
    initial_state = anchors.selectExpr(
        "id", "id AS anchor", "0 AS distance", "true AS changed", "1 AS rank"
    )
    with Adjacency(topology.unweighted().undirected().saved().edges) as adjacency:

        def propagate(state: DataFrame) -> DataFrame:
            messages = adjacency.deliver(adjacency.send_changes(state))
            aggregates = (
                "min(distance + int(id <> dst)) AS distance",
                "NOT bool_or(id = dst) AS changed",
            )
            return top_per_group(
                aggregate_messages(messages, *aggregates, by=("anchor",)),
                ["id"],
                ["distance", "anchor"],
                top_k,
            )

        nearest_anchors = repeat(
            initial_state, propagate, max_distance, FRONTIER_CHECKPOINT_INTERVAL
        )
    return nearest_anchors.selectExpr("id", "rank - 1 AS slot", "anchor", "distance")


def to_anchor_maps(nearest_anchors: DataFrame, column: str) -> DataFrame:
    """Return `(id, <column>)` with an anchor-to-distance map, the format used to cache nearest anchors on vertices."""
    entries_sql = "transform(sort_array(collect_list(struct(distance, anchor))), e -> struct(e.anchor, e.distance))"
    return nearest_anchors.groupBy("id").agg(
        F.expr(f"map_from_entries({entries_sql})").alias(column)
    )


def from_anchor_maps(anchor_maps: DataFrame) -> DataFrame:
    entries = anchor_maps.toDF("id", "nearest").selectExpr(
        "id", "posexplode(map_entries(nearest)) AS (slot, entry)"
    )
    return entries.selectExpr(
        "id", "slot", "entry.key AS anchor", "entry.value AS distance"
    )


def build_vocabulary(
    anchors: DataFrame, e_types: Sequence[str], max_distance: int
) -> DataFrame:
    """Return `(kind, name, token)`, numbering special tokens, distances, edge types, then anchors by ascending id."""
    fixed_entries = [("special", name) for name in SPECIAL_TOKENS]
    fixed_entries += [
        ("distance", str(distance)) for distance in range(max_distance + 1)
    ]
    fixed_entries += [("edge_type", name) for name in e_types]
    rows = [(*entry, token) for token, entry in enumerate(fixed_entries)]
    numbered_anchors = with_ordinal(anchors.select("id"), ["id"], "place")
    return create_local_dataframe(
        anchors.sparkSession, rows, "kind string, name string, token bigint"
    ).union(
        numbered_anchors.selectExpr(
            "'anchor'", "string(id)", f"place + {len(fixed_entries)}"
        )
    )


def encode_vertices(
    graph: PropertyGraph,
    e_types: Sequence[str],
    vertices: DataFrame,
    nearest_anchors: DataFrame,
    vocabulary: DataFrame,
    length: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Add the token arrays `anchors`, `distances` and `context` to `(id, ...)` rows, each padded to `length`.

    The context has one token per outgoing edge of `e_types`, sampled if there are more than `length`.
    """
    fixed_tokens = {
        (row.kind, row.name): row.token
        for row in vocabulary.where("kind <> 'anchor'").collect()
    }
    if missing := [name for name in e_types if ("edge_type", name) not in fixed_tokens]:
        raise ValueError(f"The vocabulary lacks the edge types {missing}.")
    distance_map_args = ", ".join(
        f"{name}, {token}L"
        for (kind, name), token in fixed_tokens.items()
        if kind == "distance"
    )
    unknown_token_error = "raise_error('The vocabulary lacks an anchor or a distance.')"
    anchor_tokens = (
        nearest_anchors.withColumn("name", F.col("anchor").cast("string"))
        .join(vocabulary.where("kind = 'anchor'"), "name", "left")
        .selectExpr(
            "id",
            "slot",
            f"coalesce(token, {unknown_token_error}) AS anchor",
            f"coalesce(map({distance_map_args})[distance], {unknown_token_error}) AS distance",
        )
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(slot, anchor, distance))) AS near"))
    )
    context_tokens = _sample_context_tokens(
        graph, {name: fixed_tokens["edge_type", name] for name in e_types}, length, seed
    )

    def pad_tokens(tokens: str) -> str:
        return f"slice(coalesce({tokens}, array()) || array_repeat({fixed_tokens['special', 'PAD']}L, {length}), 1, {length})"

    return materialize(
        vertices.join(anchor_tokens, "id", "left")
        .join(context_tokens, "id", "left")
        .selectExpr(
            *vertices.columns,
            f"{pad_tokens('near.anchor')} AS anchors",
            f"{pad_tokens('near.distance')} AS distances",
            f"{pad_tokens('context')} AS context",
        )
    )


def _sample_context_tokens(
    graph: PropertyGraph, tokens: dict[str, int], length: int, seed: int
) -> DataFrame:
    """Sample each vertex's outgoing edge type tokens by looking up random positions in cumulative per-type counts."""
    key_sql = vertex_key_sql(
        graph, end_types(graph, list(tokens)), "from_type", "from_id"
    )
    outgoing_edges = union_all(
        edges.selectExpr(f"{key_sql} AS id", f"{token}L AS token")
        for name, token in tokens.items()
        for _, _, edges in graph.edge_sets(name)
    )
    sorted_tokens = sorted(tokens.values())
    counts = outgoing_edges.groupBy("id").agg(
        *(
            F.expr(f"count_if(token <= {token}) AS up_to_{token}")
            for token in sorted_tokens
        )
    )
    positions = random_positions(f"up_to_{sorted_tokens[-1]}", str(length), seed, "id")
    when_clauses = " ".join(
        f"WHEN place < up_to_{token} THEN {token}L" for token in sorted_tokens
    )
    return counts.selectExpr(
        "id",
        f"sort_array(transform({positions}, place -> CASE {when_clauses} END)) AS context",
    )
