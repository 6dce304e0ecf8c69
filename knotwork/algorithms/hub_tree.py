"""Exact top-k similarity search over hub features, using a bounding-box tree to avoid an all-pairs comparison.

The score of two vertices that share only hub features depends only on their values for those hubs. Vertices with hub
features are therefore sorted along a Z-order curve over these values, and consecutive entries are grouped into nodes,
level by level, as in a packed R-tree. A node's bounding box has one row per hub with the range of its members' values,
which bounds the score of any member. All query vertices traverse the tree together, with one join per level. A beam
search first finds a good initial top-k list, then a branch-and-bound pass visits every node that could improve it.

The cost per vertex is logarithmic in the number of vertices as long as each has few hub features. With dozens of
uncorrelated values per vertex, the boxes prune little, but the result is still exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import partition_by, union_all
from knotwork.plans.ordinals import number_rows
from knotwork.plans.ranking import comparable, top_per_group
from knotwork.plans.skew import Lanes, fan_out_join
from knotwork.plans.workspace import CheckpointedState, materialize

FAN_OUT = 8
CURVE_HUBS = 8
CURVE_BITS = 20
EXTRA_NODES = 2
# Added to every upper bound to allow for floating-point rounding error.
BOUND_TOLERANCE = 1e-12
# A tree traversal costs about as much as scoring this many candidates per hub.
TRIES_PER_DESCENT = 256


@dataclass(frozen=True)
class BoundedSimilarity:
    """SQL expressions for a similarity score and its bounds. Null means no match.

    `score` aggregates `value` and `other_value` over a pair's shared features. `sums` aggregate a vertex's values
    with the rows of a bounding box. They are the inputs to `ceiling`, the upper bound on the members' scores, and to
    `promise`, the priority of the box in the beam search. A `scale_free` score is invariant to scaling the
    candidate's vector.
    """

    score: str
    sums: tuple[str, ...]
    ceiling: str
    promise: str
    scale_free: bool = False


# The point in the box closest to the query vector, after scaling that vector to the largest member norm.
_CLAMPED_VALUE = "least(greatest(value / norm * radius, low), high)"
# The dot product is maximized at a box corner. If no member's norm reaches that corner, the Lagrangian bound is tighter.
POSITIVE_PRODUCT = BoundedSimilarity(
    score="nullif(greatest(sum(value * other_value), 0), 0)",
    sums=(
        "sum(greatest(value * low, value * high)) AS in_corner",
        f"max(norm * radius) / 2 + sum({_CLAMPED_VALUE} * (value - {_CLAMPED_VALUE} * norm / radius / 2)) AS in_ball",
        "sum(value * mean) AS on_average",
    ),
    ceiling="nullif(greatest(least(in_corner, in_ball), 0), 0)",
    promise="least(in_corner, in_ball) + on_average",
)
# Bound the box by a cone from the origin through its centre. This is only valid if all members have the same features.
SHARED_COSINE = BoundedSimilarity(
    score="try_divide(sum(value * other_value), sqrt(sum(value * value)) * sqrt(sum(other_value * other_value)))",
    sums=(
        "bool_or(value <> 0) AND bool_or(low <> 0 OR high <> 0) AS can_score",
        "bool_and(held_by_all) AS is_uniform",
        "try_divide(sum(value * (low + high)), sqrt(sum(value * value)) * sqrt(sum(pow(low + high, 2)))) AS to_centre",
        "sqrt(try_divide(sum(pow(high - low, 2)), sum(pow(low + high, 2)))) AS cone_sine",
        "try_divide(sum(value * mean), sqrt(sum(value * value)) * sqrt(sum(mean * mean))) AS to_mean",
    ),
    ceiling="""CASE
        WHEN NOT can_score THEN NULL
        WHEN is_uniform AND cone_sine < 1 AND to_centre < sqrt(1 - pow(cone_sine, 2))
            THEN to_centre * sqrt(1 - pow(cone_sine, 2)) + cone_sine * sqrt(abs(1 - pow(to_centre, 2)) + 1e-14)
        ELSE 1 END""",
    promise="to_mean",
    scale_free=True,
)


def should_use_tree(unresolved_count: int, depth: int, vertices: int) -> bool:
    """Return whether a tree search for all vertices is cheaper than `depth` candidates per hub for unresolved ones."""
    return unresolved_count * depth > TRIES_PER_DESCENT * vertices


def top_k_by_tree(
    queries: DataFrame,
    candidates: DataFrame,
    hubs: DataFrame,
    likeness: BoundedSimilarity,
    top_k: int,
) -> DataFrame:
    """Return each query vertex's top-k matches as `(id, other, score, rank)`, excluding self-matches.

    `queries` has `(id, feature, value)` rows and `candidates` has `(other, feature, other_value)` rows. `hubs` must be
    materialized; all other features are joined in full. Ties are broken by the smaller id.
    """
    query_hubs, candidate_hubs = (
        materialize(df.join(hubs, "feature")) for df in (queries, candidates)
    )
    pair_cols = ["id", "other"]
    rank_order = [F.expr(comparable("score")).desc(), "other"]

    def score_pairs(matches: DataFrame) -> DataFrame:
        return (
            matches.where("id <> other")
            .groupBy(*pair_cols)
            .agg(F.expr(likeness.score).alias("score"))
            .dropna()
        )

    non_hub_matches = fan_out_join(
        candidates.join(hubs, "feature", "left_anti"), queries, "feature", "id"
    )
    hub_matches = (
        non_hub_matches.select(*pair_cols)
        .distinct()
        .join(query_hubs, "id")
        .join(candidate_hubs, ["other", "feature"])
    )
    direct_scores = materialize(score_pairs(union_all([non_hub_matches, hub_matches])))
    tree = BoundingBoxTree(candidate_hubs, likeness)
    probes = materialize(
        query_hubs.join(_compute_norms(query_hubs, "id", "value"), "id")
    )

    def search(select_nodes: Callable[[DataFrame], DataFrame]) -> DataFrame:
        hub_only_scores = score_pairs(tree.descend(probes, select_nodes)).join(
            direct_scores, pair_cols, "left_anti"
        )
        return materialize(
            top_per_group(
                direct_scores.unionByName(hub_only_scores), ["id"], rank_order, top_k
            )
        )

    beam_width = top_k // FAN_OUT + 1 + EXTRA_NODES
    initial_top_k = search(
        lambda nodes: top_per_group(
            nodes, ["id"], [F.desc("promise"), "first_member"], beam_width
        )
    )
    kth_matches = initial_top_k.where(f"rank = {top_k}")
    bound = comparable(f"ceiling + {BOUND_TOLERANCE}")
    kth_score = comparable("score")
    can_improve = f"score IS NULL OR {bound} > {kth_score} OR ({bound} = {kth_score} AND first_member <= other)"
    return search(
        lambda nodes: nodes.join(kth_matches, "id", "left").where(can_improve)
    )


class BoundingBoxTree:
    """A packed R-tree over materialized `(other, feature, other_value)` rows. Node n has parent n DIV `FAN_OUT`."""

    def __init__(self, hub_entries: DataFrame, likeness: BoundedSimilarity):
        with_norms = hub_entries.join(
            _compute_norms(hub_entries, "other", "other_value"), "other"
        )
        scale = "norm" if likeness.scale_free else "1"
        points = materialize(
            with_norms.selectExpr(
                "*", f"other_value / {scale} AS x", f"norm / {scale} AS radius"
            )
        )
        leaves, leaf_count = number_rows(
            _z_order_positions(points), ["hubs", "position", "other"], "node"
        )
        self._likeness = likeness
        self._members = materialize(
            _with_parent(points.join(leaves.select("other", "node"), "other"))
        )
        self._levels: list[DataFrame] = []
        box_exprs = (
            "x AS low",
            "x AS high",
            "x AS total",
            "1L AS holders",
            "other AS first_member",
        )
        boxes = self._members.selectExpr("parent", "feature", "radius", *box_exprs)
        span = FAN_OUT
        while span < leaf_count:
            boxes = materialize(
                _with_parent(
                    _merged(boxes, f"least({span}, {leaf_count} - node * {span})")
                )
            )
            self._levels.insert(0, boxes)
            span *= FAN_OUT

    def descend(
        self, probes: DataFrame, select_nodes: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Traverse the tree and join `(id, feature, value, norm)` probes to the members of the nodes they reach.

        At each level, `select_nodes` takes `(id, node, first_member, ceiling, promise)` rows and returns those to
        expand.
        """
        state = CheckpointedState()
        bound_exprs = (
            f"{self._likeness.ceiling} AS ceiling",
            f"{self._likeness.promise} AS promise",
        )
        agg_exprs = [
            *map(F.expr, self._likeness.sums),
            F.min("first_member").alias("first_member"),
        ]
        entered = probes.selectExpr("id", "0L AS parent").distinct()
        for boxes in self._levels:
            nodes = (
                _children(entered, probes, boxes).groupBy("id", "node").agg(*agg_exprs)
            )
            bounded = nodes.selectExpr(
                "id", "node", "first_member", *bound_exprs
            ).where("ceiling IS NOT NULL")
            entered, _ = state.save(
                select_nodes(bounded).selectExpr("id", "node AS parent")
            )
        return _children(
            entered,
            probes,
            self._members.select("parent", "feature", "other", "other_value"),
        )


def _compute_norms(entries: DataFrame, id_col: str, value: str) -> DataFrame:
    return (
        entries.groupBy(id_col)
        .agg(F.expr(f"sqrt(sum({value} * {value})) AS norm"))
        .where("norm > 0")
    )


def _z_order_positions(points: DataFrame) -> DataFrame:
    """Return `(other, hubs, position)`: each vertex's first hubs and the Z-order code of its coordinates in [-1, 1]."""
    first_hubs = top_per_group(points, ["other"], ["feature"], CURVE_HUBS)
    cells = F.expr(
        f"sort_array(collect_list(struct(feature, int((x + 1) / 2 * {2**CURVE_BITS - 1}) AS cell)))"
    )
    position = f"""transform(
        sequence({CURVE_BITS - 1}, 0),
        place -> aggregate(cells.cell, 0, (bits, cell) -> 2 * bits + bit_get(cell, place)))"""
    quantized = first_hubs.groupBy("other").agg(cells.alias("cells"))
    return quantized.selectExpr(
        "other", "cells.feature AS hubs", f"{position} AS position"
    )


def _with_parent(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("parent", F.expr(f"node DIV {FAN_OUT}"))


def _merged(boxes: DataFrame, member_count_sql: str) -> DataFrame:
    """Merge child boxes into their parents' boxes. A member that lacks a hub feature counts as 0 for that hub."""
    agg_funcs = {
        "low": F.min,
        "high": F.max,
        "total": F.sum,
        "holders": F.sum,
        "first_member": F.min,
    }
    return (
        boxes.groupBy("parent", "feature")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .join(boxes.groupBy("parent").agg(F.max("radius").alias("radius")), "parent")
        .withColumnRenamed("parent", "node")
        .selectExpr(
            "*",
            f"holders = {member_count_sql} AS held_by_all",
            f"total / {member_count_sql} AS mean",
        )
        .withColumn("low", F.expr("if(held_by_all, low, least(low, 0))"))
        .withColumn("high", F.expr("if(held_by_all, high, greatest(high, 0))"))
    )


def _children(entered: DataFrame, probes: DataFrame, level: DataFrame) -> DataFrame:
    """Join `(id, parent)` rows to the next level on shared hubs, salting frequently visited nodes to avoid skew."""
    salting = Lanes.for_lookups(entered, "parent")
    salted_probes = partition_by(salting.deal(entered, "id"), "id").join(probes, "id")
    return salted_probes.join(salting.copy(level), [*salting.join_keys, "feature"])
