"""Random training, validation and test splits of vertices or edges."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import functions as F

from knotwork.functions.draws import random_fraction
from knotwork.graph import PropertyGraph

MAX_PARTS = 3


def random_split(
    graph: PropertyGraph,
    type_names: Sequence[str],
    ratios: Mapping[str, float],
    seed: int = 42,
) -> PropertyGraph:
    """Set mutually exclusive boolean attributes, one per ratio. Rows not covered by the ratios are in no split.

    Each stored row derives one random value from its key, so no shuffle is needed and an undirected edge
    is assigned only once.
    """
    if not 1 <= len(ratios) <= MAX_PARTS:
        raise ValueError(f"A split has 1 to {MAX_PARTS} parts.")
    if (
        not all(0 <= ratio <= 1 for ratio in ratios.values())
        or math.fsum(ratios.values()) > 1
    ):
        raise ValueError(
            "Each ratio must lie between 0 and 1, and together they must not exceed 1."
        )
    bounds = dict(zip(ratios, pairwise([0, *accumulate(ratios.values())]), strict=True))
    for element in map(graph.schema.type, type_names):
        if not bounds.keys().isdisjoint(element.key):
            raise ValueError(f"A split cannot overwrite the key of {element.name}.")
        random_sql = random_fraction(seed, f"'{element.name}'", *element.key)
        flags = {
            name: F.expr(f"{random_sql} >= {low}D AND {random_sql} < {high}D")
            for name, (low, high) in bounds.items()
        }
        graph = graph.with_columns(
            element.name, graph.table(element.name).withColumns(flags)
        )
    return graph
