"""Derive vertex and edge types from Python dataclasses.

@dataclass
class Account:
    name: str
    balances: dict[str, float]

@dataclass
class Transfer:
    from_vertex: Account
    to_vertex: Account
    at: datetime

schema = GraphSchema.of([vertex_type(Account, "name"), edge_type(Transfer, discriminators=("at",))])
"""

from dataclasses import is_dataclass
from datetime import datetime
from itertools import product
from typing import get_args, get_origin, get_type_hints

from knotwork.schema import Attribute, EdgeType, VertexType

SCALAR_TYPES = {
    str: "string",
    int: "bigint",
    float: "double",
    bool: "boolean",
    bytes: "binary",
    datetime: "timestamp_ntz",
}
COLLECTION_TYPES = {list: "array", set: "array", dict: "map"}


def vertex_type(cls: type, primary_id: str) -> VertexType:
    """Build a vertex type from a dataclass. Every field except `primary_id` becomes an attribute."""
    (id_hint,), attributes = _split_fields(cls, primary_id)
    return VertexType(
        cls.__name__, attributes, id_type=_data_type(id_hint), id_name=primary_id
    )


def edge_type(cls: type, **options) -> EdgeType:
    """Build an edge type from a dataclass, passing `options` to `EdgeType`.

    The `from_vertex` and `to_vertex` fields must be annotated with vertex classes or unions of them.
    """
    endpoint_hints, attributes = _split_fields(cls, "from_vertex", "to_vertex")
    sources, targets = (
        [vertex.__name__ for vertex in get_args(hint) or [hint]]
        for hint in endpoint_hints
    )
    return EdgeType(
        cls.__name__, attributes, ends=tuple(product(sources, targets)), **options
    )


def _split_fields(cls: type, *key_fields: str) -> tuple[list, tuple[Attribute, ...]]:
    hints = get_type_hints(cls)
    if missing := [name for name in key_fields if name not in hints]:
        raise ValueError(f"{cls.__name__} lacks the fields {missing}.")
    key_hints = [hints.pop(name) for name in key_fields]
    return key_hints, tuple(
        Attribute(n, _data_type(hint), is_set=get_origin(hint) is set)
        for n, hint in hints.items()
    )


def _data_type(hint) -> str:
    if hint in SCALAR_TYPES:
        return SCALAR_TYPES[hint]
    if get_origin(hint) in COLLECTION_TYPES:
        return f"{COLLECTION_TYPES[get_origin(hint)]}<{','.join(map(_data_type, get_args(hint)))}>"
    if is_dataclass(hint):
        return f"struct<{','.join(f'{name}:{_data_type(field)}' for name, field in get_type_hints(hint).items())}>"
    raise ValueError(f"{hint} cannot be the type of an attribute.")
