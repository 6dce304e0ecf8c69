"""Centrality measures based on degrees and on iterative score propagation along edges."""

from collections.abc import Container, Iterator
from decimal import Decimal
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.islands import ComponentSplit, ComponentBatch
from knotwork.functions.vectors import is_finite
from knotwork.plans.frames import union_all
from knotwork.plans.iteration import CHECKPOINT_INTERVAL, Adjacency, aggregate_messages
from knotwork.plans.workspace import CheckpointedState, materialize, materialize_counted
from knotwork.topology import IntegerIdMapping, Topology


def degree(topology: Topology) -> DataFrame:
    """Compute in-, out- and total degree, plus the weight sums on a weighted topology. Null weights count as 0.

    In a symmetric topology all three degrees equal the number of neighbours.
    """
    value_exprs = {("in_degree", "out_degree", "degree"): "1L"}
    if "weight" in topology.edges.columns:
        value_exprs["in_weight", "out_weight", "weighted_degree"] = "weight"
    agg_exprs = {}
    for names, value_expr in value_exprs.items():
        conditions = (
            "NOT leaves",
            "leaves",
            "leaves" if topology.symmetric else "true",
        )
        agg_exprs |= {
            name: f"sum(if({condition}, {value_expr}, NULL))"
            for name, condition in zip(names, conditions, strict=True)
        }
    endpoints_sql = "inline(array(struct(src AS id, true AS leaves), struct(dst AS id, false AS leaves)))"
    totals = (
        topology.edges.selectExpr("*", endpoints_sql)
        .groupBy("id")
        .agg(*(F.expr(sql).alias(n) for n, sql in agg_exprs.items()))
    )
    return topology.for_every_vertex(totals, **dict.fromkeys(agg_exprs, "0"))


def pagerank(
    topology: Topology,
    damping: float = 0.85,
    max_change: float = 0.001,
    maximum_iteration: int = 25,
) -> DataFrame:
    """Compute unnormalised PageRank. On a weighted topology, scores propagate in proportion to the positive weights."""
    if (
        topology.symmetric
        and "weight" not in topology.edges.columns
        and maximum_iteration > 2 * CHECKPOINT_INTERVAL
    ):
        return _pagerank_by_component(topology, damping, max_change, maximum_iteration)
    weight = "double(weight)" if "weight" in topology.edges.columns else "1D"
    edges = topology.edges.selectExpr("src", "dst", f"{weight} AS weight")
    edges = materialize(edges.where(f"weight > 0 AND {is_finite('weight')}"))
    return _damped_scores(
        topology.vertices, edges, 0, damping, max_change, maximum_iteration
    )[0]


def _pagerank_by_component(
    topology: Topology, damping: float, max_change: float, iterations: int
) -> DataFrame:
    """Compute PageRank, iterating small connected components locally within tasks.

    Small components run twice: first to find the iterations at which they meet the convergence threshold, then up to
    the iteration at which the whole graph stops. Finding the components costs about two checkpoint intervals.
    """
    id_mapping = IntegerIdMapping(topology)
    base_score = float(1 - Decimal(str(damping)))
    split = ComponentSplit(id_mapping.topology)

    def iterate_scores(batch: ComponentBatch) -> Iterator[np.ndarray]:
        scores = np.ones(len(batch.ids))
        while True:
            yield scores
            scores = base_score + damping * np.bincount(
                batch.dst, (1 / batch.degrees * scores)[batch.src]
            )

    def compute_deltas(batch: ComponentBatch) -> dict[str, np.ndarray]:
        max_deltas = [
            np.abs(new - old).max()
            for old, new in islice(pairwise(iterate_scores(batch)), iterations)
        ]
        return {
            "iteration": np.arange(1, iterations + 1),
            "change": np.array(max_deltas),
        }

    large_deltas = split.on_islands(
        compute_deltas, "iteration bigint, change double"
    ).where(f"change >= {max_change}D")
    unconverged_iterations = set(
        large_deltas.agg(F.collect_set("iteration")).first()[0]
    )
    isolated = id_mapping.topology.vertices.join(
        id_mapping.topology.edges.selectExpr("src AS id"), "id", "left_anti"
    )
    if (
        1 not in unconverged_iterations
        and abs(base_score - 1) >= max_change
        and not isolated.isEmpty()
    ):
        unconverged_iterations.add(1)
    results, last_iteration = [], min(
        set(range(1, iterations)) - unconverged_iterations, default=iterations
    )
    if split.mainland:
        vertices = materialize(split.mainland.vertices)
        edges = split.mainland.edges.withColumn("weight", F.lit(1.0))
        large_component_scores, last_iteration = _damped_scores(
            vertices, edges, 0, damping, max_change, iterations, unconverged_iterations
        )
        results.append(large_component_scores)

    def compute_final_scores(batch: ComponentBatch) -> dict[str, np.ndarray]:
        return {
            "id": batch.ids,
            "score": next(islice(iterate_scores(batch), last_iteration, None)),
        }

    scores = union_all(
        [*results, split.on_islands(compute_final_scores, "id bigint, score double")]
    )
    return topology.for_every_vertex(
        id_mapping.restore(materialize(scores)), score=f"{base_score}D"
    )


def article_rank(
    topology: Topology,
    damping: float = 0.85,
    max_change: float = 0.001,
    maximum_iteration: int = 25,
) -> DataFrame:
    """Compute ArticleRank: PageRank with the mean out-degree added to each out-degree to down-weight low degrees."""
    edges, num_edges = materialize_counted(
        topology.edges.selectExpr("src", "dst", "1D AS weight")
    )
    mean_degree = num_edges / max(topology.vertices.count(), 1)
    return _damped_scores(
        topology.vertices, edges, mean_degree, damping, max_change, maximum_iteration
    )[0]


def _damped_scores(
    vertices: DataFrame,
    edges: DataFrame,
    degree_offset: float,
    damping: float,
    max_change: float,
    iterations: int,
    unconverged_iterations: Container[int] = (),
) -> tuple[DataFrame, int]:
    """Iterate until every score changes by less than `max_change`, and return the scores and the iteration number.

    Each score is divided by its vertex's out-weight plus `degree_offset`. Several iterations run as one query plan.
    Each keeps its scores in a separate column, so the result comes from exactly the first iteration that meets the
    threshold and is not in `unconverged_iterations`.
    """
    divisors = edges.groupBy(F.col("src").alias("id")).agg(
        (F.sum("weight") + degree_offset).alias("divisor")
    )
    scores = vertices.join(divisors, "id", "left").withColumn("score", F.lit(1.0))
    checkpoint = CheckpointedState()
    with Adjacency(edges, loops_on=vertices) as adjacency:
        for completed in range(0, iterations, CHECKPOINT_INTERVAL):
            steps = range(1, min(CHECKPOINT_INTERVAL, iterations - completed) + 1)
            history = scores.withColumnRenamed("score", "score_0")
            for step in steps:
                passthrough_exprs = (
                    f"max(if(id = dst, {name}, NULL)) AS {name}"
                    for name in history.columns[1:]
                )
                incoming_sql = f"coalesce(sum(weight / divisor * score_{step - 1}), 0)"
                score_sql = f"double(1 - {damping}BD) + {damping}D * {incoming_sql} AS score_{step}"
                history = aggregate_messages(
                    adjacency.send(history), *passthrough_exprs, score_sql
                )
            delta_exprs = {
                f"score_{step}": f"coalesce(max(abs(score_{step} - score_{step - 1})), 0)"
                for step in steps
            }
            history, metrics = checkpoint.save(history, **delta_exprs)
            for iteration, column in enumerate(delta_exprs, completed + 1):
                scores = history.selectExpr("id", "divisor", f"{column} AS score")
                if (
                    metrics[column] < max_change
                    and iteration not in unconverged_iterations
                ):
                    return scores.drop("divisor"), iteration
    return scores.drop("divisor"), iterations


def eigenvector(topology: Topology, iterations: int = 20) -> DataFrame:
    """Compute eigenvector centrality by power iteration over incoming edges, normalised to unit L2 norm.

    The update is linear, so normalising once per checkpoint is equivalent to normalising after every iteration.
    """
    scores = topology.vertices.selectExpr("id", "1D AS score")
    checkpoint = CheckpointedState()
    with Adjacency(topology.unweighted().saved().edges) as adjacency:
        for iteration in range(1, iterations + 1):
            scores = aggregate_messages(adjacency.send(scores), "sum(score) AS score")
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores, metrics = checkpoint.save(
                    scores, norm="sqrt(sum(score * score))"
                )
                scores = scores.withColumn(
                    "score", F.col("score") / (metrics["norm"] or 1.0)
                )
    return topology.for_every_vertex(scores, score="0D")
