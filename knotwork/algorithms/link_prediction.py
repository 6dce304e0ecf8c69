"""Topological link prediction scores. Edges are treated as undirected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.skew import fan_out_join
from knotwork.plans.workspace import materialize
from knotwork.topology import Topology

PAIR = ["a_id", "b_id"]


def link_scores(
    topology: Topology,
    pairs: DataFrame | None = None,
    communities: DataFrame | None = None,
) -> DataFrame:
    """Score the given `(a_id, b_id)` pairs, or by default all non-adjacent pairs with a common neighbour.

    If `communities` is given as `(id, community)` rows, add a `same_community` column that is 1 when both vertices
    are in the same non-null community.
    """
    topology = topology.unweighted().undirected().saved()
    degrees = materialize(topology.out_degrees())
    a_edges = topology.edges.toDF("id", "a_id").join(degrees, "id")
    b_edges = topology.edges.toDF("id", "b_id")
    if pairs is None:
        common_neighbors = fan_out_join(
            a_edges.where("degree > 1"), b_edges, "id", deal_by="b_id"
        ).where("a_id < b_id")
        scores = _aggregate_common_neighbors(common_neighbors).join(
            topology.edges.toDF(*PAIR), PAIR, "left_anti"
        )
    else:
        pairs = pairs.toDF(*PAIR).distinct()
        scores = pairs.join(
            _aggregate_common_neighbors(
                _find_common_neighbors(pairs, topology, degrees)
            ),
            PAIR,
            "left",
        )
        scores = scores.fillna(0, scores.columns[len(PAIR) :])
    vertex_attrs = (
        degrees
        if communities is None
        else degrees.join(communities.toDF("id", "community"), "id", "full")
    )
    vertex_attrs = materialize(vertex_attrs)
    for side in "ab":
        scores = scores.join(
            vertex_attrs.toDF(*(f"{side}_{name}" for name in vertex_attrs.columns)),
            f"{side}_id",
            "left",
        )
    return scores.fillna(0, ["a_degree", "b_degree"]).selectExpr(
        *PAIR,
        "common_neighbors",
        "a_degree + b_degree - common_neighbors AS total_neighbors",
        "a_degree * b_degree AS preferential_attachment",
        "adamic_adar",
        "resource_allocation",
        *(
            []
            if communities is None
            else ["if(a_community = b_community, 1, 0) AS same_community"]
        ),
    )


def _find_common_neighbors(
    pairs: DataFrame, topology: Topology, degrees: DataFrame
) -> DataFrame:
    """Return each pair's common neighbours as `(id, degree)`, expanding from the endpoint with the lower degree."""
    return (
        pairs.join(degrees.toDF("a_id", "a_degree"), "a_id")
        .join(degrees.toDF("b_id", "b_degree"), "b_id")
        .selectExpr(
            *PAIR,
            "if(a_degree < b_degree, a_id, b_id) AS near",
            "if(a_degree < b_degree, b_id, a_id) AS far",
        )
        .join(topology.edges.toDF("near", "id"), "near")
        .join(topology.edges.toDF("far", "id"), ["far", "id"], "left_semi")
        .join(degrees, "id")
    )


def _aggregate_common_neighbors(common_neighbors: DataFrame) -> DataFrame:
    return common_neighbors.groupBy(*PAIR).agg(
        F.expr("count(*) AS common_neighbors"),
        F.expr("sum(try_divide(1, ln(degree))) AS adamic_adar"),
        F.expr("sum(1 / degree) AS resource_allocation"),
    )
