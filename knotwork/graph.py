"""A property graph: a schema and one DataFrame per vertex and edge type."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.plans.frames import union_all
from knotwork.plans.patches import StoredTable, merge_patches, apply_patches
from knotwork.schema import Attribute, EdgeType, ElementType, GraphSchema

SWAPPED_ENDPOINT_COLUMNS = {
    "from_type": "to_type",
    "from_id": "to_id",
    "to_type": "from_type",
    "to_id": "from_id",
}


class Vertex(NamedTuple):
    v_type: str
    v_id: Any


@dataclass(frozen=True)
class PropertyGraph:
    """An immutable, lazily evaluated graph. Updates return a new graph, which a `GraphStore` can commit.

    `ledgers` are metadata tables versioned with the data, such as the log of applied requests, and `notes`
    are small JSON metadata values versioned the same way. `dropped_types` records the removed types.

    `origin` is the store and version the graph was loaded from. `stored` holds its unchanged tables and
    ledgers, and `patches` holds the changed rows of the others, so that commits can write incrementally.
    """

    spark: SparkSession
    schema: GraphSchema
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    ledgers: Mapping[str, DataFrame] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    dropped_types: frozenset[str] = frozenset()
    origin: tuple[str, int] | None = None
    stored: Mapping[str, StoredTable] = field(default_factory=dict)
    patches: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def locations(self) -> dict[str, str]:
        """The latest storage location of each unchanged table."""
        return {name: table.location for name, table in self.stored.items()}

    def key_of(self, name: str) -> list[str]:
        """Return the key columns of a type or ledger. A ledger's key is its first column and need not be unique."""
        return (
            self.ledgers[name].columns[:1]
            if name in self.ledgers
            else list(self.schema.type(name).key)
        )

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows of a type or ledger that match the materialized `keys`, pruning reads of stored tables."""
        df = self.ledgers[name] if name in self.ledgers else self.table(name)
        key_columns = self.key_of(name)
        matched_df = (
            self.stored[name].lookup(keys)
            if name in self.stored
            else df.join(keys.select(*key_columns), key_columns, "semi")
        )
        return matched_df.select(*df.columns)

    def audited_table(self, name: str) -> DataFrame:
        """Return a type's table, including any audit columns added by the last merge."""
        if name in self.tables:
            return self.tables[name]
        columns = self.schema.column_types(name).items()
        return (
            self.spark.range(1)
            .selectExpr(*(f"CAST(NULL AS {t}) AS `{c}`" for c, t in columns))
            .limit(0)
        )

    def table(self, name: str) -> DataFrame:
        """Return the key and attribute columns of a vertex or edge type. The result is empty if it has no data."""
        return self.audited_table(name).select(*self.schema.type(name).columns)

    def vertex_ids(self, v_types: Iterable[str]) -> DataFrame:
        """Return `(v_type, v_id)` for all vertices of the given types."""
        v_types = list(v_types)
        id_expr = f"CAST(v_id AS {self.schema.id_type(v_types)}) AS v_id"
        return union_all(
            self.table(name).selectExpr(f"'{name}' AS v_type", id_expr)
            for name in v_types
        )

    def edges(self, e_type: str) -> DataFrame:
        """Return `(e_type, from_type, from_id, to_type, to_id, attributes...)` for an edge type or a reverse type."""
        edge = self.schema.edge_type(e_type)
        edges_df = self.table(edge.name).selectExpr(
            f"'{e_type}' AS e_type",
            f"{edge.end_type_sql('from')} AS from_type",
            "from_id",
            f"{edge.end_type_sql('to')} AS to_type",
            "to_id",
            *(f"`{name}`" for name in edge.attribute_names),
        )
        return edges_df if e_type == edge.name else swap_endpoints(edges_df)

    def edge_sets(self, e_type: str) -> list[tuple[str, str, DataFrame]]:
        """Return `(from_type, to_type, edges)` for each endpoint type pair and traversal direction of an edge type.

        Undirected edges are listed in both directions, except self-loops, which are listed once.
        """
        edge = self.schema.edge_type(e_type)
        edge_sets = []
        for source, target in (
            edge.ends if e_type == edge.name else [pair[::-1] for pair in edge.ends]
        ):
            edges_df = self.edges(e_type)
            if edge.has_mixed_ends:
                id_types = {
                    "from_id": self.schema.id_type([source]),
                    "to_id": self.schema.id_type([target]),
                }
                edges_df = edges_df.where(
                    f"from_type = '{source}' AND to_type = '{target}'"
                )
                edges_df = edges_df.withColumns(
                    {
                        column: F.col(column).try_cast(id_type)
                        for column, id_type in id_types.items()
                    }
                )
            edge_sets.append((source, target, edges_df))
            if not edge.directed:
                reversible_df = (
                    edges_df.where("from_id <> to_id") if source == target else edges_df
                )
                edge_sets.append((target, source, swap_endpoints(reversible_df)))
        return edge_sets

    def with_tables(
        self,
        tables: Mapping[str, DataFrame],
        patches: Mapping[str, DataFrame] | None = None,
    ) -> "PropertyGraph":
        """Replace tables. `patches` optionally provides the changed rows of those tables, keyed by the same names."""
        pending_patches = {
            name: (
                merge_patches([self.patches[name], patch_df], self.key_of(name))
                if name in self.patches
                else patch_df
            )
            for name, patch_df in (patches or {}).items()
        }
        return replace(
            self._changed(tables, pending_patches), tables={**self.tables, **tables}
        )

    def _changed(
        self, names: Collection[str], pending_patches: Mapping[str, DataFrame]
    ) -> "PropertyGraph":
        """Mark tables as modified, tracking their `pending_patches` unless they were fully replaced."""
        patches = {
            name: patch_df
            for name, patch_df in self.patches.items()
            if name not in names
        }
        patches |= {
            name: patch_df
            for name, patch_df in pending_patches.items()
            if name in self.stored or name in self.patches
        }
        stored = {
            name: table for name, table in self.stored.items() if name not in names
        }
        return replace(self, stored=stored, patches=patches)

    def with_patches(self, patches: Mapping[str, DataFrame]) -> "PropertyGraph":
        """Upsert the patch rows by key, or delete the matching rows where `_removed` is true."""
        tables = {
            name: apply_patches(
                self.table(name), [patch_df], self.schema.type(name).key
            )
            for name, patch_df in patches.items()
        }
        return self.with_tables(tables, patches)

    def with_note(self, name: str, value: Any) -> "PropertyGraph":
        return replace(self, notes={**self.notes, name: value})

    def with_type(self, element: ElementType, table: DataFrame) -> "PropertyGraph":
        """Add a type with its rows, or redefine an existing one."""
        return replace(self, schema=self.schema.with_type(element)).with_tables(
            {element.name: table}
        )

    def with_attributes(self, type_name: str, values: DataFrame) -> "PropertyGraph":
        """Set the non-key columns of `values` as attributes, adding any new ones to the schema."""
        key_columns = self.schema.type(type_name).key
        attribute_names = [name for name in values.columns if name not in key_columns]
        return self.with_columns(
            type_name,
            self.table(type_name)
            .drop(*attribute_names)
            .join(values, key_columns, "left"),
        )

    def with_columns(self, type_name: str, table: DataFrame) -> "PropertyGraph":
        """Replace a type's table, declaring any new or retyped column as an attribute."""
        element = self.schema.type(type_name)
        declared_types = self.schema.column_types(type_name)
        for name, data_type in table.dtypes:
            if (
                name not in element.key
                and declared_types.get(name, "").replace(" ", "") != data_type
            ):
                element = element.with_attribute(Attribute(name, data_type))
        return self.with_type(element, table)

    def with_ledger_entries(self, name: str, entries: DataFrame) -> "PropertyGraph":
        ledger, patch_df = (
            existing[name].unionByName(entries) if name in existing else entries
            for existing in (self.ledgers, self.patches)
        )
        return replace(
            self._changed([name], {name: patch_df}),
            ledgers={**self.ledgers, name: ledger},
        )

    def with_ledger(self, name: str, ledger: DataFrame) -> "PropertyGraph":
        return replace(
            self._changed([name], {}), ledgers={**self.ledgers, name: ledger}
        )

    def subgraph(self, type_names: Iterable[str]) -> "PropertyGraph":
        """Return the subgraph of the named types. Edges are dropped if either endpoint's vertex type is excluded."""
        selected_names = {self.schema.type(name).name for name in type_names}
        retained_types = [
            vertex
            for vertex in self.schema.vertex_types
            if vertex.name in selected_names
        ]
        narrowed_edge_types = []
        for edge in self.schema.edge_types:
            endpoint_pairs = tuple(
                pair for pair in edge.ends if selected_names.issuperset(pair)
            )
            if edge.name in selected_names and endpoint_pairs:
                retained_types.append(replace(edge, ends=endpoint_pairs))
                narrowed_edge_types += (
                    [retained_types[-1]] if endpoint_pairs != edge.ends else []
                )
        schema = GraphSchema.of(retained_types)
        excluded_names = set(self.schema.type_names) - set(schema.type_names)
        return replace(
            self,
            schema=schema,
            tables={
                name: table
                for name, table in self.tables.items()
                if name not in excluded_names
            },
            stored={
                name: table
                for name, table in self.stored.items()
                if name not in excluded_names
            },
        ).with_tables(
            {
                edge.name: self._edges_within(edge, schema)
                for edge in narrowed_edge_types
            }
        )

    def _edges_within(self, edge: EdgeType, schema: GraphSchema) -> DataFrame:
        filtered_df = self.table(edge.name).where(edge.has_declared_ends_sql)
        return conform_to_schema(filtered_df, schema, edge.name).select(*edge.columns)


def swap_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        *(
            f"`{SWAPPED_ENDPOINT_COLUMNS.get(name, name)}` AS `{name}`"
            for name in edges.columns
        )
    )


def conform_to_schema(df: DataFrame, schema: GraphSchema, type_name: str) -> DataFrame:
    """Cast columns to their declared types, and put the smaller ID first in undirected edges within a vertex type."""
    declared_types = schema.column_types(type_name)
    element = schema.type(type_name)
    columns_to_cast = [
        name
        for name, actual_type in df.dtypes
        if declared_types.get(name, actual_type) != actual_type
    ]
    df = df.withColumns(
        {name: F.col(name).cast(declared_types[name]) for name in columns_to_cast}
    )
    if (
        not isinstance(element, EdgeType)
        or element.directed
        or all(a != b for a, b in element.ends)
    ):
        return df
    swap_condition = f"{element.end_type_sql('from')} = {element.end_type_sql('to')} AND from_id > to_id"
    return df.withColumns(
        {
            column: F.expr(
                f"if({swap_condition}, {SWAPPED_ENDPOINT_COLUMNS[column]}, {column})"
            )
            for column in ("from_id", "to_id")
        }
    )
