"""Schema definitions for vertex and edge types."""

import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
KEY_COLUMNS = ("v_type", "v_id", "e_type", "from_type", "from_id", "to_type", "to_id")

# Maps each Spark SQL type to its attribute kind.
KIND_BY_DATA_TYPE = {
    "tinyint": "INT",
    "smallint": "INT",
    "int": "INT",
    "bigint": "INT",
    "float": "DOUBLE",
    "double": "DOUBLE",
    "string": "STRING",
    "boolean": "BOOL",
    "timestamp_ntz": "DATETIME",
    "binary": "BINARY",
    "array": "LIST",
    "map": "MAP",
    "struct": "TUPLE",
}


def _validate_name(name: str) -> None:
    if not IDENTIFIER.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use a letter, then letters, digits or underscores."
        )


@dataclass(frozen=True)
class Attribute:
    """A typed attribute. `data_type` is a Spark SQL type; the optional fields hold metadata it cannot express."""

    name: str
    data_type: str
    unsigned: bool = False
    is_set: bool = False
    is_listed_map: bool = False
    length: int | None = None

    def __post_init__(self):
        _validate_name(self.name)
        if self.name in KEY_COLUMNS:
            raise ValueError(
                f"{self.name} identifies vertices or edges and cannot be an attribute."
            )
        if self.data_type.partition("<")[0] not in KIND_BY_DATA_TYPE:
            raise ValueError(
                f"Attribute {self.name} has the unsupported type {self.data_type}."
            )

    @property
    def kind(self) -> str:
        return KIND_BY_DATA_TYPE[self.data_type.partition("<")[0]]

    @property
    def is_numeric(self) -> bool:
        return self.kind in ("INT", "DOUBLE")


@dataclass(frozen=True)
class ElementType:
    """Base class for vertex and edge types."""

    name: str
    attributes: tuple[Attribute, ...] = ()

    def __post_init__(self):
        _validate_name(self.name)
        if len({name.lower() for name in self.attribute_names}) < len(self.attributes):
            raise ValueError(f"{self.name} declares an attribute twice.")

    @property
    def key(self) -> list[str]:
        """The primary key columns of this type's table."""
        raise NotImplementedError

    @property
    def attribute_names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys(self.key + self.attribute_names))

    def attribute(self, name: str) -> Attribute:
        for attribute in self.attributes:
            if attribute.name == name:
                return attribute
        raise ValueError(f"{self.name} has no attribute {name!r}.")

    def with_attribute(self, attribute: Attribute):
        """Return a copy with `attribute` added, replacing any existing attribute of the same name."""
        attributes_by_name = {attr.name: attr for attr in (*self.attributes, attribute)}
        return replace(self, attributes=tuple(attributes_by_name.values()))


@dataclass(frozen=True, kw_only=True)
class VertexType(ElementType):
    """A vertex type, whose table holds `v_id` and the attributes. A composite primary id is a struct.

    `id_name` is the external name of the primary id; no attribute may use that name.
    """

    id_type: str = "string"
    id_name: str = "v_id"

    def __post_init__(self):
        super().__post_init__()
        if self.id_name in self.attribute_names:
            raise ValueError(
                f"{self.id_name} is the primary id of {self.name} and cannot be an attribute."
            )

    @property
    def key(self) -> list[str]:
        return ["v_id"]


@dataclass(frozen=True, kw_only=True)
class EdgeType(ElementType):
    """An edge type, whose table holds `from_id`, `to_id` and the attributes. An undirected edge is stored once.

    `ends` lists the allowed (source, target) vertex type pairs. With multiple pairs, the table also holds
    `from_type` and `to_type`. `discriminators` are attributes that distinguish parallel edges.
    """

    ends: tuple[tuple[str, str], ...]
    directed: bool = True
    reverse_name: str | None = None
    discriminators: tuple[str, ...] = ()

    def __post_init__(self):
        super().__post_init__()
        if self.reverse_name and not self.directed:
            raise ValueError(
                f"The undirected type {self.name} cannot have a reverse type."
            )
        if self.reverse_name:
            _validate_name(self.reverse_name)
        for name in self.discriminators:
            self.attribute(name)

    @property
    def has_mixed_ends(self) -> bool:
        return len(self.ends) > 1

    @property
    def key(self) -> list[str]:
        endpoint_type_cols = ["from_type", "to_type"] if self.has_mixed_ends else []
        return [*endpoint_type_cols, "from_id", "to_id", *self.discriminators]

    @property
    def has_declared_ends_sql(self) -> str:
        """A SQL predicate that checks whether a row's `from_type` and `to_type` match a declared endpoint pair."""
        conditions = (
            f"(from_type = '{source}' AND to_type = '{target}')"
            for source, target in self.ends
        )
        return f"({' OR '.join(conditions)})"

    def end_types(self, endpoint: str) -> list[str]:
        """Return the vertex types allowed at the "from" or "to" endpoint."""
        return list(dict.fromkeys(pair[endpoint == "to"] for pair in self.ends))

    def end_type_sql(self, endpoint: str) -> str:
        """Return SQL for the vertex type at the given endpoint of a row in this type's table."""
        return (
            f"{endpoint}_type"
            if self.has_mixed_ends
            else f"'{self.end_types(endpoint)[0]}'"
        )


@dataclass(frozen=True)
class GraphSchema:
    vertex_types: tuple[VertexType, ...] = ()
    edge_types: tuple[EdgeType, ...] = ()

    def __post_init__(self):
        names = self.type_names + self.reverse_names
        if len(set(names)) < len(names):
            raise ValueError(
                "Vertex, edge and reverse edge types must all have different names."
            )
        for edge in self.edge_types:
            for v_type in edge.end_types("from") + edge.end_types("to"):
                self.vertex_type(v_type)

    @classmethod
    def of(cls, types: Iterable[ElementType]) -> "GraphSchema":
        types = list(types)
        return cls(
            tuple(element for element in types if isinstance(element, VertexType)),
            tuple(element for element in types if isinstance(element, EdgeType)),
        )

    @property
    def types(self) -> tuple[ElementType, ...]:
        return self.vertex_types + self.edge_types

    @property
    def type_names(self) -> list[str]:
        return [element.name for element in self.types]

    @property
    def reverse_names(self) -> list[str]:
        return [edge.reverse_name for edge in self.edge_types if edge.reverse_name]

    def type(self, name: str) -> ElementType:
        return _find_type(self.types, name, "type")

    def vertex_type(self, name: str) -> VertexType:
        return _find_type(self.vertex_types, name, "vertex type")

    def edge_type(self, name: str) -> EdgeType:
        """Look up an edge type by its name or reverse name."""
        forward_names = {
            edge.reverse_name: edge.name
            for edge in self.edge_types
            if edge.reverse_name
        }
        return _find_type(self.edge_types, forward_names.get(name, name), "edge type")

    def id_type(self, v_types: Iterable[str]) -> str:
        """Return the id type shared by the given vertex types, falling back to string."""
        id_types = {self.vertex_type(name).id_type for name in v_types}
        return id_types.pop() if len(id_types) == 1 else "string"

    def column_types(self, name: str) -> dict[str, str]:
        """Map each column of a type's table to its Spark SQL type."""
        element = self.type(name)
        types = {
            attribute.name: attribute.data_type for attribute in element.attributes
        }
        if isinstance(element, VertexType):
            types["v_id"] = element.id_type
        else:
            for endpoint in ("from", "to"):
                types |= {
                    f"{endpoint}_type": "string",
                    f"{endpoint}_id": self.id_type(element.end_types(endpoint)),
                }
        return {column: types[column] for column in element.columns}

    def with_type(self, element: ElementType) -> "GraphSchema":
        """Return a copy with `element` added, replacing any existing type of the same name."""
        return GraphSchema.of(
            {
                element_type.name: element_type
                for element_type in (*self.types, element)
            }.values()
        )

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> "GraphSchema":
        def parse_attributes(fields: dict) -> dict:
            return fields | {
                "attributes": tuple(
                    Attribute(**entry) for entry in fields["attributes"]
                )
            }

        def parse_edge_type(fields: dict) -> EdgeType:
            endpoints = tuple(map(tuple, fields["ends"]))
            discriminators = tuple(fields["discriminators"])
            return EdgeType(
                **parse_attributes(fields)
                | {"ends": endpoints, "discriminators": discriminators}
            )

        return cls(
            tuple(
                VertexType(**parse_attributes(fields))
                for fields in data["vertex_types"]
            ),
            tuple(map(parse_edge_type, data["edge_types"])),
        )


def _find_type(types: tuple, name: str, label: str):
    for element in types:
        if element.name == name:
            return element
    raise ValueError(
        f"Unknown {label} {name!r}; the graph has {[element.name for element in types]}."
    )
