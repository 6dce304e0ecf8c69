"""Approximate betweenness by sampling the shortest paths of random pairs until an error bound is met.

Each pair uses a bidirectional BFS, which visits about the square root of a large graph, and the sample size does not
grow with the graph (after Borassi and Natale, "KADABRA", 2016, and Riondato and Upfal, "ABRA", 2016).
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.all_sources import assign_global_slots
from knotwork.algorithms.betweenness import betweenness
from knotwork.algorithms.pair_search import PairSearch
from knotwork.functions.draws import random_below, random_fraction
from knotwork.operators.paths import shortest_paths
from knotwork.plans.frames import union_all
from knotwork.plans.skew import join_aggregates_salted
from knotwork.plans.workspace import (
    CheckpointedState,
    materialize,
    materialize_counted,
    materialize_with_metrics,
    scratch_scope,
)
from knotwork.topology import IntegerIdMapping, Topology

# Stage n has INITIAL_SAMPLE_SIZE * SAMPLE_GROWTH_FACTOR ** n pairs. The fixed schedule allows a union bound over the
# failure probabilities of all stages.
INITIAL_SAMPLE_SIZE = 64
SAMPLE_GROWTH_FACTOR = 1.2
# Path shares are summed as fixed-point multiples of this unit, so that results do not depend on summation order.
SHARE_UNIT = 2.0**-32


@dataclass(frozen=True)
class _ErrorTolerance:
    relative: float
    absolute: float
    total: float
    risk: float

    def shortfall(
        self, hits: DataFrame, stage: int, inner_sum: float, inner_sum_squares: float
    ) -> float:
        """Estimate the factor by which the sample must grow. A value of 1 or less means it is large enough.

        A vertex's hits are a sum of independent path shares, so Poisson tail bounds apply. Its estimate has converged
        once the nearest means outside the tolerance, above and below, can be rejected. The failure probability is
        allocated to vertices in proportion to their betweenness, so the bound is independent of the vertex count.
        """
        allowed_error = self.absolute * _sample_size(stage)
        stage_risk = self.risk / (3 * (stage + 1) * (stage + 2))
        means_sql = f"array((hits + {allowed_error}D) / {1 - self.relative}D, (hits - {allowed_error}D) / {1 + self.relative}D)"
        divergence_sql = "mean - hits + coalesce(hits * ln(hits / mean), 0)"
        observed = hits.selectExpr(f"units * {SHARE_UNIT}D AS hits").union(
            hits.sparkSession.sql("SELECT 0D")
        )
        hypotheses = observed.selectExpr("hits", f"explode({means_sql}) AS mean").where(
            "mean > 0"
        )
        vertex_factor = hypotheses.selectExpr(
            f"max(ln(greatest({inner_sum}D / mean, 1) / {stage_risk}D) / ({divergence_sql}))"
        ).first()[0]
        total_factor = (
            2
            * inner_sum_squares
            * math.log(2 / stage_risk)
            / (self.total * inner_sum) ** 2
            if inner_sum
            else INITIAL_SAMPLE_SIZE
        )
        return max(vertex_factor, total_factor)


def betweenness_estimate(
    topology: Topology,
    relative_error: float = 0.1,
    absolute_error: float = 0.005,
    total_error: float = 0.05,
    risk: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Estimate `betweenness`, deterministically for a given seed. A vertex inside no shortest path gets exactly 0.

    With probability at least 1 - `risk`, each estimate is within `relative_error` times the true value plus
    `absolute_error` times the number of vertex pairs, and their sum is within `total_error`, based on the sample
    variance. Exact values are returned if the graph has fewer connected pairs than the required sample size.
    """
    if not (
        0 <= relative_error < 1
        and min(absolute_error, total_error) > 0
        and 0 < risk < 1
    ):
        raise ValueError(
            "Errors and the risk must be positive, and the relative error and the risk below 1."
        )
    id_mapping = IntegerIdMapping(topology.unweighted().undirected())
    slots = assign_global_slots(id_mapping.topology)
    members, metrics = materialize_with_metrics(
        join_aggregates_salted(
            slots,
            slots.groupBy("label").agg(F.expr("count(*) - 1 AS partners")),
            "label",
            "id",
        ),
        vertices="count(*)",
        pairs="double(zeroifnull(sum(CAST(partners AS decimal(28))))) / 2",
    )
    num_vertices = metrics["vertices"]
    num_pairs = metrics["pairs"]
    connected_fraction = num_pairs / math.comb(num_vertices, 2) if num_pairs else 1
    tolerance = _ErrorTolerance(
        relative_error, absolute_error / connected_fraction, total_error, risk
    )
    search = None
    hits = None
    checkpoint = CheckpointedState()
    num_sampled = 0
    inner_sum = 0
    inner_sum_squares = 0
    num_required = math.log(1 / risk) * max(2 / tolerance.absolute, 2 / total_error**2)
    while num_required > num_sampled:
        stage = max(
            math.ceil(
                math.log(num_required / INITIAL_SAMPLE_SIZE, SAMPLE_GROWTH_FACTOR)
            )
            + 1,
            0,
        )
        if _sample_size(stage) >= num_pairs:
            return betweenness(topology)
        search = search or PairSearch(id_mapping.topology)
        with scratch_scope():
            pairs = _sample_pairs(
                members,
                (_sample_size(stage) - num_sampled) / (2 * num_pairs),
                seed,
                stage,
            )
            shares, lengths = _search_pairs(
                search, id_mapping.topology, pairs, num_vertices
            )
            units = shares.selectExpr("id", f"ceil(share / {SHARE_UNIT}D) AS units")
            total_units = (
                union_all([units, *([hits] if hits else [])])
                .groupBy("id")
                .agg(F.sum("units"))
            )
            hits, _ = checkpoint.save(total_units.toDF("id", "units"))
            lengths = lengths.selectExpr("path_length - 1L AS inner")
            sums = lengths.selectExpr(
                "zeroifnull(sum(`inner`))", "zeroifnull(sum(`inner` * `inner`))"
            ).first()
        num_sampled = _sample_size(stage)
        inner_sum = inner_sum + sums[0]
        inner_sum_squares = inner_sum_squares + sums[1]
        num_required = num_sampled * tolerance.shortfall(
            hits, stage, inner_sum, inner_sum_squares
        )
    scores = hits.selectExpr(
        "id", f"units * {SHARE_UNIT * num_pairs / num_sampled}D AS betweenness"
    )
    return topology.for_every_vertex(id_mapping.restore(scores), betweenness="0D")


def _sample_size(stage: int) -> float:
    return INITIAL_SAMPLE_SIZE * SAMPLE_GROWTH_FACTOR**stage


def _sample_pairs(members: DataFrame, rate: float, seed: int, stage: int) -> DataFrame:
    """Sample each ordered pair within a component `rate` times on average. Each vertex samples independently."""
    num_draws_sql = (
        f"int(floor(partners * {rate}D + {random_fraction(seed, str(stage), 'id')}))"
    )
    sources = members.selectExpr(
        "*", f"posexplode(array_repeat(0, {num_draws_sql})) AS (draw, unused)"
    )
    target_slot_sql = f"(slot + 1 + {random_below('partners', seed, str(stage), 'id', 'draw')}) % (partners + 1) AS slot"
    targets = members.selectExpr("id AS target", "label", "slot")
    pairs = sources.selectExpr("id AS source", "label", target_slot_sql).join(
        targets, ["label", "slot"]
    )
    return materialize(
        pairs.select(
            F.monotonically_increasing_id().alias("call_id"), "source", "target"
        )
    )


def _search_pairs(
    search: PairSearch, topology: Topology, pairs: DataFrame, num_vertices: int
) -> tuple[DataFrame, DataFrame]:
    """Return `(id, share)` for the inner vertices of each pair's shortest paths, and each pair's `path_length`.

    Searches too large for one task fall back to a distributed search with one row per edge.
    """
    solved, oversized_pairs = search.shares(pairs)
    shares = solved.selectExpr("inline(arrays_zip(ids, shares)) AS (id, share)")
    lengths = solved.select("path_length")
    if oversized_pairs is None:
        return shares, lengths
    edges = materialize(
        shortest_paths(
            topology, materialize(oversized_pairs), num_vertices, all_shortest=True
        ).edges
    )
    fallback_lengths = edges.select("call_id", "path_length").distinct().drop("call_id")
    return shares.union(_compute_path_shares(edges)), lengths.union(fallback_lengths)


def _compute_path_shares(edges: DataFrame) -> DataFrame:
    """Return `(id, share)`: the fraction of a pair's shortest paths that pass through each inner vertex.

    Paths are counted from both endpoints at once. Every path has exactly one vertex at each step, so the products of
    the two counts at any step sum to the total number of paths.
    """
    arcs = edges.selectExpr(
        "call_id",
        "path_length",
        "1D AS paths",
        """stack(2, true, src, dst, step, step, false, dst, src, path_length - step + 1, step - 1)
            AS (forward, id, next, depth, step)""",
    ).where("depth < path_length")
    levels, level_size = [], 1
    while level_size:
        incoming = arcs.where(f"depth = {len(levels) + 1}")
        if levels:
            incoming = incoming.drop("paths").join(
                levels[-1].drop("step"), ["call_id", "forward", "id"]
            )
        by_vertex = incoming.groupBy(
            "call_id", "forward", F.col("next").alias("id"), "step"
        )
        level, level_size = materialize_counted(
            by_vertex.agg(F.sum("paths").alias("paths"))
        )
        levels.append(level)
    path_counts = (
        union_all(levels)
        .groupBy("call_id", "id", "step")
        .agg(F.expr("min(paths) * max(paths) AS through"))
    )
    totals = (
        path_counts.where("step = 1")
        .groupBy("call_id")
        .agg(F.sum("through").alias("paths"))
    )
    return path_counts.join(totals, "call_id").selectExpr(
        "id", "through / paths AS share"
    )
