"""Vertex embeddings based on neighbourhood averaging. Edges are treated as undirected."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from knotwork.functions.draws import random_below
from knotwork.functions.vectors import zeros
from knotwork.plans.arrays import sum_vectors
from knotwork.plans.frames import partition_by
from knotwork.plans.parcels import Orders
from knotwork.plans.workspace import materialize
from knotwork.topology import Topology

# Integers up to this value are exact in float32, so their sums do not depend on summation order.
FIXED_POINT_SCALE = 2**24


def neighbor_means(
    topology: Topology, features: DataFrame, length: int, hops: int = 2
) -> DataFrame:
    """Average `(id, vector)` features over each vertex's neighbours, once per hop.

    Returns `degree` and one column per hop: `hop1` is the mean of the neighbours' vectors, `hop2` is the mean of
    their `hop1`, and so on.
    """
    layer = features.toDF("id", "vector")
    result = topology.vertices
    requests = _build_neighbor_requests(
        topology.unweighted().undirected().saved(), 8 * (length + 1)
    )
    for hop in range(1, hops + 1):
        means = requests.sums(
            layer.selectExpr("id", "vector || array(1D) AS vector"), _divide_by_count
        )
        layer = materialize(
            means.selectExpr(
                "id",
                f"slice(vector, 1, {length}) AS vector",
                f"bigint(vector[{length}]) AS degree",
            )
        )
        result = result.drop("degree").join(
            layer.withColumnRenamed("vector", f"hop{hop}"), "id", "left"
        )
    hop_exprs = (
        f"coalesce(hop{hop}, {zeros(length)}) AS hop{hop}" for hop in range(1, hops + 1)
    )
    return result.selectExpr("id", "coalesce(degree, 0) AS degree", *hop_exprs)


def _build_neighbor_requests(topology: Topology, vector_bytes: int) -> Orders:
    """Build the lookup requests that fetch the vectors of each vertex's in-neighbours."""
    return Orders(
        topology.edges.selectExpr("src", "xxhash64(dst)", "dst"),
        topology.vertices.count(),
        vector_bytes,
    )


def _divide_by_count(sums: np.ndarray) -> np.ndarray:
    counts = sums[:, -1:]
    return np.hstack([sums[:, :-1] / counts, counts])


def random_projection(
    topology: Topology,
    dimensions: int = 128,
    iteration_weights: Sequence[float] = (1, 2, 4),
    beta: float = -0.1,
    sparsity: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute FastRP embeddings (Chen et al.) by averaging sparse random vectors over neighbours.

    Each element is initialized to +/- degree ** beta with probability 1 / `sparsity`, and to zero otherwise. One
    iteration runs per iteration weight, and `embedding` is the weighted sum of the L2-normalized averages.
    """
    topology = topology.unweighted().undirected().saved()
    sign = f"coalesce(get(array(1, -1), int({random_below(2 * sparsity, seed, 'id', 'position')})), 0)"
    layer = (
        partition_by(topology.out_degrees(), "id")
        .selectExpr(
            "id", f"float(rint(power(degree, {beta}D) * {FIXED_POINT_SCALE})) AS amount"
        )
        .selectExpr(
            "id",
            f"transform(sequence(1, {dimensions}), position -> float(amount * {sign})) AS vector",
        )
    )
    result = topology.vertices.selectExpr("id", f"{zeros(dimensions)} AS embedding")
    requests = _build_neighbor_requests(topology, 4 * dimensions)
    for weight in iteration_weights:
        sums = requests.sums(layer, _normalize_fixed_point)
        layer = materialize(
            sums.selectExpr("id", "CAST(vector AS array<float>) AS vector")
        )
        weighted_sum = f"zip_with(embedding, vector, (sofar, value) -> sofar + value * {weight / FIXED_POINT_SCALE}D)"
        result = result.join(layer.hint("merge"), "id", "left")
        result = result.selectExpr(
            "id", f"coalesce({weighted_sum}, embedding) AS embedding"
        )
    return result


def _normalize_fixed_point(sums: np.ndarray) -> np.ndarray:
    return np.trunc(
        sums
        * (
            FIXED_POINT_SCALE
            / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        )
    )
