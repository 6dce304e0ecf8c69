from dataclasses import dataclass
from datetime import datetime

import pytest

from knotwork import Attribute, EdgeType, GraphSchema
from knotwork.declarations import edge_type, vertex_type


@dataclass
class Address:
    street: str
    since: datetime


@dataclass
class Holder:
    name: str
    homes: list[Address]
    tags: set[str]


@dataclass
class Account:
    number: int
    balances: dict[str, float]


@dataclass
class Pays:
    from_vertex: Holder | Account
    to_vertex: Account
    at: datetime


def test_builds_schema_from_dataclasses():
    vertex_types = [vertex_type(Holder, "name"), vertex_type(Account, "number")]
    schema = GraphSchema.of(
        [*vertex_types, edge_type(Pays, reverse_name="PaidBy", discriminators=("at",))]
    )
    homes_type = "array<struct<street:string,since:timestamp_ntz>>"
    assert schema.column_types("Holder") == {
        "v_id": "string",
        "homes": homes_type,
        "tags": "array<string>",
    }
    assert schema.column_types("Account") == {
        "v_id": "bigint",
        "balances": "map<string,double>",
    }
    assert schema.type("Holder").attribute("tags").is_set
    assert schema.edge_type("PaidBy").ends == (
        ("Holder", "Account"),
        ("Account", "Account"),
    )
    assert GraphSchema.from_json(schema.to_json()) == schema


@pytest.mark.parametrize(
    "declare",
    [
        lambda: vertex_type(Holder, "number"),
        lambda: vertex_type(Pays, "at"),
        lambda: edge_type(Holder),
        lambda: GraphSchema.of([edge_type(Pays)]),
        lambda: EdgeType(
            "Knows",
            ends=(("Holder", "Holder"),),
            directed=False,
            reverse_name="KnownBy",
        ),
        lambda: Attribute("two words", "string"),
    ],
)
def test_rejects_invalid_declarations(declare):
    with pytest.raises(ValueError):
        declare()
