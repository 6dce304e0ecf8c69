"""Graph topology: the minimal vertex and edge structure needed by traversals and algorithms."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.conditions import Condition, parse_filter
from knotwork.graph import PropertyGraph
from knotwork.plans.frames import union_all
from knotwork.plans.ordinals import with_ordinal
from knotwork.plans.workspace import materialize


@dataclass(frozen=True)
class Topology:
    """Vertices `(id)` and distinct edges `(src, dst[, weight])` between them, without self-loops.

    In a symmetric topology every edge is listed in both directions.
    """

    vertices: DataFrame
    edges: DataFrame
    symmetric: bool = False
    is_saved: bool = False

    @classmethod
    def of(
        cls,
        graph: PropertyGraph,
        e_type: str | Sequence[str],
        weight: str | None = None,
        conditions: Mapping[str, Condition] | None = None,
        direction: str = "out",
    ) -> "Topology":
        """Build a topology from one or more edge types and their endpoint vertex types.

        `conditions` maps type names to filters. Ids are primary ids, or `(v_type, v_id)` structs if there are
        multiple vertex types. `weight` names an edge attribute; parallel edges are merged and their weights summed.
        """
        e_types, conditions = as_name_list(e_type), conditions or {}
        filters = {
            name: parse_filter(condition, graph.schema.type(name))
            for name, condition in conditions.items()
        }
        graph = graph.with_tables(
            {
                name: graph.table(name).where(predicate)
                for name, predicate in filters.items()
            }
        )
        edge_schemas = [graph.schema.edge_type(name) for name in e_types]
        v_types = end_types(graph, e_types)

        def build_key_sql(prefix: str) -> str:
            return vertex_key_sql(graph, v_types, f"{prefix}_type", f"{prefix}_id")

        def build_directed_edges(name: str) -> DataFrame:
            edge_schema = graph.schema.edge_type(name)
            weight_exprs = (
                [f"`{edge_schema.attribute(weight).name}` AS weight"] if weight else []
            )
            df = graph.edges(name).selectExpr(
                f"{build_key_sql('from')} AS src",
                f"{build_key_sql('to')} AS dst",
                *weight_exprs,
            )
            df = df.where("src <> dst")
            return df if edge_schema.directed else symmetrize_edges(df)

        vertices = graph.vertex_ids(v_types).selectExpr(f"{build_key_sql('v')} AS id")
        edges = union_all(map(build_directed_edges, e_types))
        if (
            len(edge_schemas) > 1
            or edge_schemas[0].discriminators
            or edge_schemas[0].has_mixed_ends
        ):
            edges = _merge_parallel_edges(edges)
        if not filters.keys().isdisjoint(v_types):
            for endpoint in ("src", "dst"):
                edges = edges.join(
                    vertices.toDF(endpoint), endpoint, "left_semi"
                ).select(*edges.columns)
        return cls(
            vertices,
            edges,
            symmetric=not any(edge_schema.directed for edge_schema in edge_schemas),
        ).along(direction)

    def reversed(self) -> "Topology":
        return (
            self
            if self.symmetric
            else replace(self, edges=_replace_endpoints(self.edges, "dst", "src"))
        )

    def undirected(self) -> "Topology":
        """Return the undirected topology, in which an edge in either direction makes two vertices adjacent."""
        if self.symmetric:
            return self
        canonical_edges = _merge_parallel_edges(
            _replace_endpoints(self.edges, "least(src, dst)", "greatest(src, dst)")
        )
        return Topology(
            self.vertices, symmetrize_edges(canonical_edges), symmetric=True
        )

    def along(self, direction: str) -> "Topology":
        """Return a view that follows edges forwards ("out"), backwards ("in") or in either direction ("both")."""
        views = {"out": lambda: self, "in": self.reversed, "both": self.undirected}
        if direction not in views:
            raise ValueError(
                f"direction must be one of {list(views)}, not {direction!r}."
            )
        return views[direction]()

    def unweighted(self) -> "Topology":
        return replace(self, edges=self.edges.select("src", "dst"))

    def saved(self) -> "Topology":
        """Return this topology with its edges materialized to avoid recomputation."""
        return (
            self
            if self.is_saved
            else replace(self, edges=materialize(self.edges), is_saved=True)
        )

    def out_degrees(self) -> DataFrame:
        """Return `(id, degree)` for each vertex with outgoing edges."""
        return self.edges.groupBy("src").count().toDF("id", "degree")

    def for_every_vertex(self, values: DataFrame, **defaults: str) -> DataFrame:
        """Left-join all vertices to `(id, ...)` rows, filling nulls with per-column SQL defaults."""
        filled_columns = {
            name: F.expr(f"coalesce({name}, {default})")
            for name, default in defaults.items()
        }
        return self.vertices.join(values, "id", "left").withColumns(filled_columns)


class IntegerIdMapping:
    """A materialized topology relabeled with unique, randomly ordered integer ids, and the mapping to the originals.

    Integers are cheap to compare in each iteration, and the random order avoids worst-case id orderings.
    """

    def __init__(self, topology: Topology):
        edges = topology.edges
        if dict(topology.vertices.dtypes)["id"] == "bigint":
            # This hash is one-to-one on 64-bit integers, so no join is needed.
            self._numbers = topology.vertices.withColumn("number", F.xxhash64("id"))
            edges = edges.withColumns(
                {endpoint: F.xxhash64(endpoint) for endpoint in ("src", "dst")}
            )
        else:
            indexed_vertices = with_ordinal(topology.vertices, ["id"], "serial")
            self._numbers = indexed_vertices.select(
                "id", F.xxhash64("serial").alias("number")
            )
            for endpoint in ("src", "dst"):
                edges = edges.join(
                    self._numbers.toDF(endpoint, "number"), endpoint
                ).withColumn(endpoint, F.col("number"))
                edges = edges.select(*topology.edges.columns)
        self.topology = Topology(
            self._numbers.selectExpr("number AS id"), edges, topology.symmetric
        ).saved()

    def restore(self, df: DataFrame) -> DataFrame:
        """Map the `id` column back to the original vertex ids."""
        return (
            df.withColumnRenamed("id", "number")
            .join(self._numbers, "number")
            .select(*df.columns)
        )


def as_name_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def end_types(graph: PropertyGraph, e_types: str | Sequence[str]) -> list[str]:
    """Return the distinct endpoint vertex types of the given edge types."""
    endpoint_pairs = (
        pair
        for name in as_name_list(e_types)
        for pair in graph.schema.edge_type(name).ends
    )
    return list(dict.fromkeys(v_type for pair in endpoint_pairs for v_type in pair))


def vertex_key_sql(
    graph: PropertyGraph, v_types: Sequence[str], type_sql: str, id_sql: str
) -> str:
    """Build the SQL for a vertex's id in a topology over `v_types` from its type and primary id expressions."""
    struct_sql = f"struct({type_sql} AS v_type, CAST({id_sql} AS {graph.schema.id_type(v_types)}) AS v_id)"
    return struct_sql if len(v_types) > 1 else id_sql


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge followed by its reverse in a single pass over the input."""
    both_directions_sql = (
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return edges.selectExpr(both_directions_sql, *_get_edge_attribute_columns(edges))


def with_both_directions(edges: DataFrame) -> DataFrame:
    """Return `(forward, src, dst)` for each edge (`forward` true) and its reverse (`forward` false)."""
    structs_sql = "struct(true AS forward, src, dst), struct(false AS forward, dst AS src, src AS dst)"
    return edges.selectExpr(f"inline(array({structs_sql}))")


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each endpoint with its group from the `(id, group)` mapping. Edges within a group become a self-loop."""
    edges_with_groups = edges.join(groups.toDF("src", "src_group"), "src").join(
        groups.toDF("dst", "dst_group"), "dst"
    )
    return _merge_parallel_edges(
        edges_with_groups.selectExpr(
            "src_group AS src", "dst_group AS dst", *_get_edge_attribute_columns(edges)
        )
    )


def _get_edge_attribute_columns(edges: DataFrame) -> list[str]:
    return [name for name in edges.columns if name not in ("src", "dst")]


def _replace_endpoints(edges: DataFrame, src_sql: str, dst_sql: str) -> DataFrame:
    return edges.selectExpr(
        f"{src_sql} AS src", f"{dst_sql} AS dst", *_get_edge_attribute_columns(edges)
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    if "weight" in edges.columns:
        return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    return edges.select("src", "dst").distinct()
