"""Schema changes. They only build query plans, so an invalid change is rejected before anything is written."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph
from knotwork.operators.deletes import drop_types
from knotwork.schema import Attribute, ElementType


@dataclass(frozen=True)
class AddAttribute:
    """Add an attribute to the given types, backfilled with `default`. Types that already have it are unchanged."""

    type_names: Sequence[str]
    attribute: Attribute
    default: Any = None

    def apply(self, graph: PropertyGraph) -> PropertyGraph:
        default_value = F.lit(self.default).cast(self.attribute.data_type)
        for element in map(graph.schema.type, self.type_names):
            if self.attribute.name not in element.columns:
                table = graph.table(element.name).withColumn(
                    self.attribute.name, default_value
                )
                graph = graph.with_type(element.with_attribute(self.attribute), table)
        return graph


@dataclass(frozen=True)
class DropAttribute:
    type_name: str
    name: str

    def apply(self, graph: PropertyGraph) -> PropertyGraph:
        element = graph.schema.type(self.type_name)
        if self.name in element.key:
            raise ValueError(
                f"{self.name} identifies the rows of {element.name} and cannot be dropped."
            )
        dropped_attribute = element.attribute(self.name)
        updated_element = replace(
            element,
            attributes=tuple(a for a in element.attributes if a != dropped_attribute),
        )
        return graph.with_type(
            updated_element, graph.table(element.name).drop(self.name)
        )


@dataclass(frozen=True)
class AddType:
    element: ElementType

    def apply(self, graph: PropertyGraph) -> PropertyGraph:
        if self.element.name in graph.schema.type_names:
            raise ValueError(f"The graph already has a type {self.element.name}.")
        return replace(graph, schema=graph.schema.with_type(self.element))


@dataclass(frozen=True)
class DropType:
    """Drop a type. Dropping a vertex type cascades to its edges."""

    name: str

    def apply(self, graph: PropertyGraph) -> PropertyGraph:
        return drop_types(graph, [self.name]).graph


SchemaChange = AddAttribute | DropAttribute | AddType | DropType


def apply_schema_changes(
    graph: PropertyGraph, changes: Sequence[SchemaChange]
) -> tuple[PropertyGraph, set[tuple[str, str]]]:
    """Apply changes in order and return the updated graph with its newly created `(type, attribute)` pairs."""
    retained_attributes = _attributes(graph)
    for change in changes:
        graph = change.apply(graph)
        retained_attributes &= _attributes(graph)
    return graph, _attributes(graph) - retained_attributes


def _attributes(graph: PropertyGraph) -> set[tuple[str, str]]:
    return {
        (element.name, name)
        for element in graph.schema.types
        for name in element.attribute_names
    }
