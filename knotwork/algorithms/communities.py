"""Community detection, ignoring edge directions."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import label_by_min_id, relabel_members
from knotwork.functions.draws import random_fraction
from knotwork.plans.arrays import rebatch_by_key
from knotwork.plans.crates import repartition_packed
from knotwork.plans.frames import get_shuffle_partitions, union_all
from knotwork.plans.iteration import Adjacency, aggregate_messages, repeat
from knotwork.plans.skew import join_aggregates, with_group_total
from knotwork.plans.workspace import (
    CheckpointedState,
    materialize,
    materialize_with_metrics,
)
from knotwork.topology import Topology, contract_edges

# Fraction of the improving moves applied per sweep. Applying all of them would let neighbours oscillate forever.
MOVE_FRACTION = 0.6
# Modularity gains below this threshold may be floating-point error.
ROUNDING_TOLERANCE = 1e-9
MOVE_COLUMNS = """id bigint, strength double, inside double, community bigint, staying double,
    best struct<value: double, community: bigint>"""


def label_propagation(topology: Topology, iterations: int = 10) -> DataFrame:
    """Synchronously assign each vertex its neighbours' most frequent label, breaking ties by smallest label."""
    topology = topology.unweighted().undirected().saved()
    with Adjacency(topology.edges) as adjacency:

        def update_labels(state: DataFrame) -> DataFrame:
            messages = adjacency.deliver(
                adjacency.send(state).select("dst", "community")
            )
            label_counts = messages.groupBy("dst", "community").count()
            return aggregate_messages(
                label_counts, "min(struct(-count, community)).community AS community"
            )

        labels = repeat(
            topology.vertices.selectExpr("id", "id AS community"),
            update_labels,
            iterations,
        )
    sizes = labels.groupBy("community").agg(F.count("*").alias("community_size"))
    return topology.for_every_vertex(
        join_aggregates(labels, sizes, ["community"]),
        community="id",
        community_size="1L",
    )


def louvain(topology: Topology, tolerance: float = 0.02, seed: int = 42) -> DataFrame:
    """Find high-modularity communities by alternating parallel local-move sweeps with graph contraction.

    A level ends when a sweep gains less than `tolerance` times the current modularity. The algorithm stops when the
    total potential gain of all moves is below that threshold. On a weighted topology, only positive weights are used.
    """
    topology = topology.undirected()
    weight_expr = "double(weight)" if "weight" in topology.edges.columns else "1D"
    edges = topology.edges.selectExpr("src", "dst", f"{weight_expr} AS weight").where(
        "weight > 0"
    )
    edges, metrics = materialize_with_metrics(edges, total="sum(weight)")
    members = topology.vertices.selectExpr("id", "id AS label")
    modularity = 0.0
    for level in itertools.count() if metrics["total"] else ():
        modularity, communities = _move_vertices(
            edges, metrics["total"], tolerance, seed + level
        )
        if communities is None:
            break
        edges, members = map(
            materialize,
            (contract_edges(edges, communities), relabel_members(members, communities)),
        )
    return label_by_min_id(members, "community").withColumn(
        "modularity", F.lit(modularity)
    )


def _move_vertices(
    edges: DataFrame, total: float, tolerance: float, seed: int
) -> tuple[float, DataFrame | None]:
    """Run local-move sweeps and return the modularity and `(id, community)` rows (None if no sweep is worthwhile).

    Simultaneous moves can conflict. A sweep with no gain is rolled back and resampled, with a smaller move
    fraction if it reduced modularity.
    """
    state = materialize(
        edges.groupBy(F.col("src").alias("id"))
        .agg(
            F.expr("sum(weight) AS strength"),
            F.expr("sum(if(src = dst, weight, 0)) AS inside"),
        )
        .withColumn("community", F.col("id"))
    )
    non_loop_edges = edges.where("src <> dst").join(
        state.selectExpr("id AS dst", "strength AS dst_strength"), "dst"
    )
    metric_exprs = {
        "modularity": f"round(sum(staying + inside - strength * strength / {total}D) / {total}D, 12)",
        "promise": f"2 * sum(greatest(best.value - staying, 0)) / {total}D",
    }
    accepted_checkpoint = CheckpointedState()
    trial_checkpoint = CheckpointedState()
    communities, move_fraction = None, MOVE_FRACTION
    with Adjacency(non_loop_edges, loops_on=state.select("id")) as adjacency:
        best_moves, metrics = accepted_checkpoint.save(
            _find_best_moves(adjacency, state, total), **metric_exprs
        )
        for sweep in itertools.count():
            min_gain = max(tolerance * abs(metrics["modularity"]), ROUNDING_TOLERANCE)
            if metrics["promise"] <= min_gain:
                break
            should_move = f"best.value > staying AND {random_fraction(seed, 'id', str(sweep))} < {move_fraction}"
            state = best_moves.withColumn(
                "community", F.expr(f"if({should_move}, best.community, community)")
            )
            trial_moves, trial_metrics = trial_checkpoint.save(
                _find_best_moves(adjacency, state, total), **metric_exprs
            )
            gain = trial_metrics["modularity"] - metrics["modularity"]
            if gain <= 0:
                move_fraction = move_fraction / 2 if gain else MOVE_FRACTION
                continue
            best_moves, metrics, communities = (
                trial_moves,
                trial_metrics,
                trial_moves.select("id", "community"),
            )
            accepted_checkpoint, trial_checkpoint = (
                trial_checkpoint,
                accepted_checkpoint,
            )
            if gain <= min_gain:
                break
    return metrics["modularity"], communities


def _find_best_moves(adjacency: Adjacency, state: DataFrame, total: float) -> DataFrame:
    """For each vertex, score its current community (`staying`) and find the `best` neighbouring one and its score."""
    candidates = adjacency.send(
        with_group_total(state, "community", "strength", "volume")
    ).selectExpr(
        "dst",
        "community",
        "volume",
        "weight",
        "coalesce(dst_strength, strength) AS strength",
        "if(id = dst, inside, NULL) AS inside",
    )
    if not adjacency.is_large or dict(candidates.dtypes)["dst"] != "bigint":
        return _score_candidates(adjacency.deliver(candidates), total)
    (non_hub_df, *hub_dfs), num_partitions = adjacency.split_at_hubs(
        candidates
    ), get_shuffle_partitions(state.sparkSession)
    sorted_df = repartition_packed(
        non_hub_df, num_partitions, f"pmod(hash(dst), {num_partitions})"
    ).sortWithinPartitions("dst")
    best_moves = sorted_df.mapInArrow(
        partial(_score_sorted_candidates, total), MOVE_COLUMNS
    )
    return union_all(
        [best_moves, *(_score_candidates(hub_df, total) for hub_df in hub_dfs)]
    )


def _score_sorted_candidates(
    total: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Arrow version of `_score_candidates` for input sorted by `dst`. A vertex's own community sorts last, after the best."""
    aggregations = [
        ("weight", "sum"),
        ("volume", "max"),
        ("strength", "max"),
        ("inside", "max"),
    ]
    for candidates in rebatch_by_key(batches, "dst"):
        aggregated = (
            pa.table(candidates)
            .group_by(["dst", "community"], use_threads=False)
            .aggregate(aggregations)
        )
        weight, volume, strength, self_loop_weight = (
            aggregated["_".join(agg)].to_numpy() for agg in aggregations
        )
        ids = aggregated["dst"].to_numpy()
        community = aggregated["community"].to_numpy()
        is_own = ~np.isnan(self_loop_weight)
        score = np.nan_to_num(weight) - strength * (volume - is_own * strength) / total
        order = np.lexsort((community, score, is_own, ids))
        group_ends = np.flatnonzero(is_own[order])
        own_idx, best_idx = order[group_ends], order[group_ends - 1]
        has_no_alternative = pa.array(is_own[best_idx])
        best_move = pa.StructArray.from_arrays(
            [score[best_idx], community[best_idx]],
            ["value", "community"],
            mask=has_no_alternative,
        )
        columns = {
            "id": ids,
            "strength": strength,
            "inside": self_loop_weight,
            "community": community,
            "staying": score,
        }
        yield pa.record_batch(
            {name: column[own_idx] for name, column in columns.items()}
            | {"best": best_move}
        )


def _score_candidates(candidates: DataFrame, total: float) -> DataFrame:
    volume_excluding_self = "max(volume) - if(count(inside) > 0, max(strength), 0)"
    scores = candidates.groupBy("dst", "community").agg(
        F.expr(
            f"coalesce(sum(weight), 0) - max(strength) * ({volume_excluding_self}) / {total}D AS value"
        ),
        F.expr("max(strength) AS strength"),
        F.expr("max(inside) AS inside"),
    )
    return aggregate_messages(
        scores,
        "max(strength) AS strength",
        "max(inside) AS inside",
        "max(if(inside IS NULL, NULL, community)) AS community",
        "max(if(inside IS NULL, NULL, value)) AS staying",
        "max(if(inside IS NULL, struct(value, community), NULL)) AS best",
    )
