"""Run algorithms by name and store their results in the graph."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import DataFrame

from knotwork.algorithms import (
    communities,
    components,
    distances,
    greedy,
    motifs,
    ranking,
    similarity,
)
from knotwork.algorithms.betweenness import betweenness
from knotwork.algorithms.cores import core_numbers
from knotwork.algorithms.embeddings import neighbor_means, random_projection
from knotwork.algorithms.link_prediction import link_scores
from knotwork.algorithms.minhash import most_similar_estimate
from knotwork.algorithms.recommendation import recommend, recommend_all
from knotwork.algorithms.sampled_betweenness import betweenness_estimate
from knotwork.graph import PropertyGraph, conform_to_schema
from knotwork.plans.workspace import run_concurrently
from knotwork.schema import Attribute, EdgeType
from knotwork.topology import Topology, end_types

REQUIRED = inspect.Parameter.empty
# Graph metadata key listing the edge types that store results. Only these may be overwritten by new results.
RESULT_EDGE_TYPES = "result_edge_types"

TOPOLOGY_ALGORITHMS = {
    "centrality": (
        ranking.degree,
        ranking.pagerank,
        ranking.article_rank,
        ranking.eigenvector,
        distances.closeness,
        distances.closeness_estimate,
        betweenness,
        betweenness_estimate,
    ),
    "community": (
        components.connected_components,
        components.strongly_connected_components,
        core_numbers,
        communities.label_propagation,
        communities.louvain,
        motifs.triangles,
        motifs.local_clustering,
    ),
    "classification": (greedy.coloring, greedy.independent_set),
    "embedding": (random_projection, neighbor_means),
    "path": (distances.shortest_distances, motifs.cycle_counts),
    "link prediction": (link_scores,),
}
NEIGHBOR_ENTRY_ALGORITHMS = {
    "classification": (similarity.knn_labels, similarity.knn_accuracy),
    "similarity": (
        similarity.similar_to,
        similarity.most_similar,
        most_similar_estimate,
        recommend,
        recommend_all,
    ),
}


class Shape(Enum):
    """The granularity of an algorithm's result rows. The leading columns identify the vertex or pair."""

    VERTEX = "a vertex"
    PAIR = "two vertices of the same kind"
    LINK = "a vertex and a possible neighbour"
    GLOBAL = "the whole graph"


# Built-in algorithms whose results are not per vertex.
RESULT_SHAPES = {
    link_scores: Shape.PAIR,
    similarity.similar_to: Shape.PAIR,
    similarity.most_similar: Shape.PAIR,
    most_similar_estimate: Shape.PAIR,
    recommend: Shape.LINK,
    recommend_all: Shape.LINK,
    motifs.cycle_counts: Shape.GLOBAL,
    similarity.knn_accuracy: Shape.GLOBAL,
}
# Informational result columns that are never stored in the graph.
AUXILIARY_COLUMNS = {motifs.local_clustering: ("degree",), neighbor_means: ("degree",)}


def _get_parameter_defaults(function: Callable) -> dict[str, Any]:
    """Map each of a function's parameters, except the first, to its default value."""
    return {
        name: param.default
        for name, param in list(inspect.signature(function).parameters.items())[1:]
    }


def _whole_graph(graph: PropertyGraph) -> PropertyGraph:
    return graph


@dataclass(frozen=True)
class Algorithm:
    """A catalog entry. `prepare` builds `function`'s first argument from a graph; callers pass both their other arguments."""

    category: str
    function: Callable[..., DataFrame]
    prepare: Callable
    shape: Shape = Shape.VERTEX
    incidental: tuple[str, ...] = ()

    @property
    def parameters(self) -> dict[str, Any]:
        """Mapping of each parameter to its default value, or `REQUIRED` if it has none."""
        return _get_parameter_defaults(self.prepare) | _get_parameter_defaults(
            self.function
        )

    def vertex_types(self, graph: PropertyGraph, e_type: str) -> list[str]:
        """Return the vertex types that a run on `e_type` produces results for."""
        uses_neighbor_entries = self.prepare is similarity.neighbor_entries
        return (
            [graph.edge_sets(e_type)[0][0]]
            if uses_neighbor_entries
            else end_types(graph, e_type)
        )

    def stored_in(
        self, graph: PropertyGraph, e_type: str, results: DataFrame, edge_name: str
    ) -> PropertyGraph:
        """Return the graph with per-vertex results as attributes, or pairwise results as the edge type `edge_name`."""
        v_types = self.vertex_types(graph, e_type)
        results = results.drop(*self.incidental)
        if self.shape is Shape.VERTEX:
            return _with_attributes(graph, v_types, results)
        if self.shape is Shape.GLOBAL:
            return graph
        endpoint_types = (
            [graph.edge_sets(e_type)[0][:2]]
            if self.shape is Shape.LINK
            else product(v_types, repeat=2)
        )
        return with_result_edges(graph, edge_name, tuple(endpoint_types), results)


class AlgorithmCatalog:
    """Registry of built-in and user-defined algorithms."""

    def __init__(self):
        self._algorithms: dict[str, Algorithm] = {}
        for prepare, by_category in (
            (Topology.of, TOPOLOGY_ALGORITHMS),
            (similarity.neighbor_entries, NEIGHBOR_ENTRY_ALGORITHMS),
        ):
            for category, functions in by_category.items():
                for function in functions:
                    result_spec = RESULT_SHAPES.get(
                        function, Shape.VERTEX
                    ), AUXILIARY_COLUMNS.get(function, ())
                    self._algorithms[function.__name__] = Algorithm(
                        category, function, prepare, *result_spec
                    )

    def register(
        self,
        name: str,
        function: Callable[..., DataFrame],
        category: str = "custom",
        prepare: Callable = _whole_graph,
        shape: Shape = Shape.VERTEX,
    ) -> None:
        """Register an algorithm. By default it receives the whole graph. Per-vertex results need an `id` column."""
        if name in self._algorithms:
            raise ValueError(f"There is already an algorithm named {name}.")
        self._algorithms[name] = Algorithm(category, function, prepare, shape)

    def names(self, category: str | None = None) -> list[str]:
        return [
            name
            for name, entry in self._algorithms.items()
            if category in (None, entry.category)
        ]

    def __getitem__(self, name: str) -> Algorithm:
        if name not in self._algorithms:
            raise ValueError(f"Unknown algorithm {name!r}; there are {self.names()}.")
        return self._algorithms[name]

    def run(
        self, graph: PropertyGraph, name: str, parameters: Mapping[str, Any]
    ) -> DataFrame:
        algorithm = self[name]
        defaults = algorithm.parameters
        if unknown := sorted(parameters.keys() - defaults.keys()):
            raise ValueError(
                f"Unknown parameters {unknown}; {name} takes {list(defaults)}."
            )
        if missing := [
            key
            for key, default in defaults.items()
            if default is REQUIRED and key not in parameters
        ]:
            raise ValueError(f"Missing mandatory parameters {missing} for {name}.")

        def select_kwargs(function: Callable) -> dict:
            return {
                key: value
                for key, value in parameters.items()
                if key in _get_parameter_defaults(function)
            }

        prepared_input = algorithm.prepare(graph, **select_kwargs(algorithm.prepare))
        return algorithm.function(prepared_input, **select_kwargs(algorithm.function))

    def with_features(
        self, graph: PropertyGraph, e_type: str, features: Mapping[str, Sequence[str]]
    ) -> PropertyGraph:
        """Run algorithms concurrently and store each `{attribute: (algorithm, result column)}` on the vertices."""
        jobs = [
            partial(self.run, graph, name, {"e_type": e_type})
            for name, _ in features.values()
        ]
        for (attribute, (_, column)), results in zip(
            features.items(), run_concurrently(graph.spark, jobs), strict=True
        ):
            graph = with_vertex_results(
                graph, e_type, results.select("id", column).toDF("id", attribute)
            )
        return graph


def with_vertex_results(
    graph: PropertyGraph, e_types: str | list[str], results: DataFrame
) -> PropertyGraph:
    """Store the `(id, ...)` results of an algorithm run on `e_types` as attributes of their endpoint vertex types."""
    return _with_attributes(graph, end_types(graph, e_types), results)


def _with_attributes(
    graph: PropertyGraph, v_types: list[str], results: DataFrame
) -> PropertyGraph:
    for v_type in v_types:
        values = results.withColumnRenamed("id", "v_id")
        if len(v_types) > 1:
            v_id_expr = f"CAST(id.v_id AS {graph.schema.id_type([v_type])}) AS v_id"
            values = results.where(f"id.v_type = '{v_type}'").selectExpr(
                v_id_expr, "* EXCEPT (id)"
            )
        graph = graph.with_attributes(v_type, values)
    return graph


def with_result_edges(
    graph: PropertyGraph,
    e_type: str,
    endpoint_types: tuple[tuple[str, str], ...],
    pairs: DataFrame,
) -> PropertyGraph:
    """Store `pairs` as a directed edge type, with the first two columns as endpoints and the rest as attributes."""
    result_types = graph.notes.get(RESULT_EDGE_TYPES, [])
    if e_type in graph.schema.type_names and e_type not in result_types:
        raise ValueError(
            f"{e_type} holds data of its own, which results must not replace."
        )
    edges = pairs.toDF("from_id", "to_id", *pairs.columns[2:])
    edge_type = EdgeType(
        e_type,
        tuple(Attribute(*column) for column in edges.dtypes[2:]),
        ends=endpoint_types,
    )
    if edge_type.has_mixed_ends:
        endpoint_fields = product(("from", "to"), ("type", "id"))
        edges = edges.withColumns(
            {
                f"{end}_{field}": edges[f"{end}_id"][f"v_{field}"]
                for end, field in endpoint_fields
            }
        )
    edges = conform_to_schema(edges, graph.schema.with_type(edge_type), e_type)
    return graph.with_type(edge_type, edges).with_note(
        RESULT_EDGE_TYPES, sorted({*result_types, e_type})
    )
