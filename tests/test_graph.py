"""Tests for reads, counts, deletes, schema changes and storage on a small graph with every kind of edge type."""

import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from knotwork import (
    Attribute,
    EdgeType,
    GraphSchema,
    GraphStore,
    PropertyGraph,
    Vertex,
    VertexType,
)
from knotwork.operators import deletes, reads, statistics
from knotwork.operators.reads import EdgeLookup
from knotwork.operators.schema_changes import (
    AddAttribute,
    AddType,
    DropAttribute,
    DropType,
    apply_schema_changes,
)
from knotwork.operators.upserts import upsert_frame
from knotwork.operators.user_queries import run_query
from knotwork.operators.validation import find_vertex_violations
from knotwork.plans.frames import create_local_dataframe
from tests.support import assert_same_rows, collect_rows

AMOUNT_ATTRIBUTES = (Attribute("amount", "bigint"),)
SCHEMA = GraphSchema(
    (
        VertexType("Shop", AMOUNT_ATTRIBUTES, id_type="bigint", id_name="shop_no"),
        VertexType("Depot", id_type="bigint"),
        VertexType("Town"),
        VertexType("Unused"),
    ),
    (
        EdgeType("Road", AMOUNT_ATTRIBUTES, ends=(("Shop", "Depot"),), directed=False),
        EdgeType(
            "Orders",
            AMOUNT_ATTRIBUTES,
            ends=(("Shop", "Depot"),),
            reverse_name="Supplies",
        ),
        EdgeType("Rival", ends=(("Shop", "Shop"),), directed=False),
        EdgeType("Near", ends=(("Shop", "Depot"), ("Shop", "Town"), ("Depot", "Town"))),
    ),
)
ROWS = {
    "Shop": [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)],
    "Depot": [(0,), (1,), (2,)],
    "Town": [("0",), ("Ulm",)],
    "Road": [(0, 0, 1), (0, 1, 2), (0, 2, 2), (1, 1, 2)],
    "Orders": [(2, 0, 3), (0, 0, 9)],
    "Rival": [(0, 0), (0, 1), (1, 2)],
    "Near": [
        ("Shop", "Depot", 0, "0"),
        ("Shop", "Town", 0, "0"),
        ("Depot", "Town", 0, "Ulm"),
    ],
}


@pytest.fixture(scope="module")
def graph(spark):
    table_schemas = {
        name: ", ".join(map(" ".join, SCHEMA.column_types(name).items()))
        for name in ROWS
    }
    return PropertyGraph(
        spark,
        SCHEMA,
        {
            name: create_local_dataframe(spark, rows, table_schemas[name])
            for name, rows in ROWS.items()
        },
    )


def ids(spark, *values):
    return create_local_dataframe(spark, [(value,) for value in values], "v_id bigint")


def totals(counts_df) -> dict:
    return dict(counts_df.groupBy("type_name").sum("matching").collect())


def test_select_sort_and_limit(graph):
    selected_df = reads.select_vertices(
        graph, "Shop", "amount", "amount>1,amount<5", "-amount", 2
    )
    assert collect_rows(selected_df) == [(1, 3, 4), (2, 2, 3)]
    assert reads.select_vertices(graph, "Shop", limit=0).isEmpty()
    for invalid_kwargs in (
        {"v_type": "Mall"},
        {"v_type": "Shop", "select": "size"},
        {"v_type": "Shop", "sort": "-v_id"},
    ):
        with pytest.raises(ValueError):
            reads.select_vertices(graph, **invalid_kwargs)


def test_lookup_by_short_and_long_id_lists(graph):
    assert_same_rows(
        reads.get_vertices_by_id(graph, "Shop", [0, 0, 4, 99]), [(0, 1), (4, 5)]
    )
    assert reads.get_vertices_by_id(graph, "Shop", range(3, 5000)).count() == 2
    with pytest.raises(ValueError):
        reads.get_vertices_by_id(graph, "Shop", [])


def test_edge_lookup_from_either_endpoint(graph):
    edges_df = reads.select_edges(graph, EdgeLookup("Depot", [0])).select(
        "e_type", "to_type", "to_id"
    )
    assert_same_rows(
        edges_df,
        [
            ("Road", "Shop", "0"),
            ("Supplies", "Shop", "2"),
            ("Supplies", "Shop", "0"),
            ("Near", "Town", "Ulm"),
        ],
    )
    assert_same_rows(
        reads.select_edges(graph, EdgeLookup("Shop", [0], "Rival")).select("to_id"),
        [(0,), (1,)],
    )


def test_edge_serializes_to_json(graph):
    edges_df = reads.select_edges(graph, EdgeLookup("Shop", [0], "Road", "Depot", 0))
    expected = {
        "e_type": "Road",
        "from_type": "Shop",
        "from_id": "0",
        "to_type": "Depot",
        "to_id": "0",
        "attributes": {"amount": 1},
    }
    assert json.loads(edges_df.select(reads.as_json(edges_df)).first()[0]) == expected


@pytest.mark.parametrize(
    "narrowing", [{"target_type": "Depot"}, {"e_type": "Road", "target_id": 0}]
)
def test_edge_lookup_rejects_missing_prerequisite_filters(narrowing):
    with pytest.raises(ValueError):
        EdgeLookup("Shop", [0], **narrowing)


def test_type_counts_include_empty_types_and_filter_by_source_vertex(graph):
    assert totals(statistics.type_counts(graph)) == {
        name: len(ROWS.get(name, ())) for name in SCHEMA.type_names
    }
    shop_counts_df = statistics.type_counts(
        graph,
        ["Road", "Orders", "Rival", "Near"],
        {"Road": "amount=2"},
        Vertex("Shop", 0),
    )
    assert totals(shop_counts_df) == {"Road": 2, "Orders": 1, "Rival": 2, "Near": 2}
    with pytest.raises(ValueError, match="Unknown type"):
        statistics.type_counts(graph, ["Mall"])


def test_statistics_skip_types_without_numeric_attributes(graph):
    assert collect_rows(statistics.attribute_statistics(graph, ["Shop", "Depot"])) == [
        ("Shop", "amount", 5, 1.0, 5.0, 3.0, None)
    ]


def test_vertex_delete_ignores_same_id_in_other_types(spark, graph):
    remaining, reports = deletes.delete_vertices(graph, {"Depot": ids(spark, 0, 0, 77)})
    assert collect_rows(reports["deleted"]) == [("Depot", 1)]
    assert collect_rows(remaining.table("Near")) == [("Shop", "Town", 0, "0")]
    assert remaining.table("Orders").isEmpty() and remaining.table("Rival").count() == 3
    with pytest.raises(ValueError, match="together"):
        deletes.select_vertices_to_delete(graph, "Shop", limit=1)


def test_upsert_does_not_recreate_permanently_deleted_vertices(spark, graph, folder):
    store = GraphStore(spark, folder)
    store.commit(
        *deletes.delete_vertices(
            graph.subgraph(["Shop", "Rival"]),
            {"Shop": ids(spark, 1, 9)},
            permanent=True,
        )
    )
    edges_df = create_local_dataframe(
        spark, [(1, 3), (9, 3), (8, 3)], "from_id bigint, to_id bigint"
    )
    updated_graph = upsert_frame(
        upsert_frame(store.load(), "Shop", ids(spark, 1, 7)).graph, "Rival", edges_df
    ).graph
    assert sorted(row.v_id for row in updated_graph.table("Shop").collect()) == [
        0,
        2,
        3,
        4,
        7,
        8,
    ]
    assert_same_rows(updated_graph.table("Rival"), [(0, 0), (3, 8)])


def test_delete_edges_by_target_endpoint(graph):
    remaining, reports = deletes.delete_edges(graph, EdgeLookup("Depot", [0]))
    assert dict(reports["deleted"].collect()) == {
        "Road": 1,
        "Orders": 2,
        "Rival": 0,
        "Near": 1,
    }
    assert_same_rows(remaining.table("Road"), ROWS["Road"][1:])
    remaining, reports = deletes.delete_edges(
        graph, EdgeLookup("Shop", [1, 2], "Rival")
    )
    assert (
        collect_rows(remaining.table("Rival")) == [(0, 0)]
        and dict(reports["deleted"].collect())["Rival"] == 2
    )


def test_dropping_vertex_type_narrows_heterogeneous_edge_types(graph):
    remaining, reports = deletes.drop_types(graph, ["Town"])
    assert collect_rows(remaining.table("Near")) == [(0, 0)]
    assert dict(reports["deleted"].where("deleted > 0").collect()) == {
        "Town": 2,
        "Near": 2,
    }


def test_edge_upsert_can_require_existing_endpoints(spark, graph):
    edges_df = create_local_dataframe(
        spark,
        [(4, 2, 1), (4, 9, 1), (None, 2, 1)],
        "from_id bigint, to_id bigint, amount bigint",
    )
    updated_graph, reports = upsert_frame(
        graph, "Orders", edges_df, vertex_must_exist=True
    )
    assert_same_rows(updated_graph.table("Orders"), [*ROWS["Orders"], (4, 2, 1)])
    assert collect_rows(reports["accepted"]) == [("Orders", 1)]
    assert_same_rows(
        reports["rejected_rows"].select("reason"), [("missing end",), ("null from_id",)]
    )


def test_schema_changes_apply_in_order(graph):
    changes = [
        AddAttribute(["Shop", "Rival"], Attribute("amount", "bigint"), 7),
        DropAttribute("Road", "amount"),
        AddType(EdgeType("Twin", ends=(("Town", "Town"),))),
        DropType("Unused"),
    ]
    updated_graph, added_attributes = apply_schema_changes(graph, changes)
    assert added_attributes == {("Rival", "amount")}
    assert (
        collect_rows(updated_graph.table("Shop")) == ROWS["Shop"]
        and updated_graph.table("Rival").first().amount == 7
    )
    assert (
        updated_graph.table("Road").columns == ["from_id", "to_id"]
        and updated_graph.table("Twin").isEmpty()
    )


@pytest.mark.parametrize(
    "edit",
    [
        DropAttribute("Mall", "amount"),
        DropAttribute("Shop", "v_id"),
        DropAttribute("Shop", "shop_no"),
        AddAttribute(["Shop"], Attribute("shop_no", "bigint")),
        AddType(VertexType("Shop")),
    ],
)
def test_invalid_schema_changes_are_rejected(graph, edit):
    with pytest.raises(ValueError):
        apply_schema_changes(graph, [edit])


def test_commit_is_atomic_and_rewrites_only_changed_tables(spark, graph, folder):
    store = GraphStore(spark, folder)
    first_version = store.commit(graph.subgraph(["Shop", "Depot", "Town"]))
    updated_graph = upsert_frame(first_version, "Shop", ids(spark, 50)).graph
    with pytest.raises(PySparkException):
        store.commit(
            updated_graph.with_tables(
                {
                    "Depot": first_version.table("Depot").where(
                        "assert_true(v_id < 0) IS NULL"
                    )
                }
            )
        )
    assert store.versions() == [1] and store.load().table("Shop").count() == 5
    second_version = store.commit(updated_graph)
    assert (
        second_version.locations["Town"] == first_version.locations["Town"]
        and second_version.table("Shop").count() == 6
    )
    assert (
        store.load(version=1).table("Shop").count() == 5
        and store.load().schema == first_version.schema
    )


def test_null_and_duplicate_ids_are_violations(spark, graph):
    invalid_graph = graph.with_tables({"Depot": ids(spark, 1, 1, None, 2)})
    assert_same_rows(
        find_vertex_violations(invalid_graph, "Depot"),
        [(None, "null_id"), ("1", "repeated_id")],
    )


def test_query_parameters_are_bound_not_interpolated(spark, graph):
    query = """SELECT twice(sum(amount)), :note, :at, :shop.v_id, :shops.v_id, :prices['a'], :flag
        FROM {Shop} JOIN {chosen} USING (v_id) WHERE amount >= :least"""
    parameters = {
        "note": "'; {Shop} :least",
        "at": datetime(2024, 3, 10, 2, 30),
        "shop": Vertex("Shop", 0),
        "shops": {Vertex("Shop", 2), Vertex("Shop", 1)},
        "prices": {"a": 1.5},
        "flag": True,
        "least": 2,
        "chosen": ids(spark, 0, 1, 4),
    }
    result_df = run_query(
        graph, query, parameters, {"twice": F.udf(lambda n: 2 * n, "bigint")}
    )
    assert tuple(result_df.first()) == (
        14,
        parameters["note"],
        parameters["at"],
        0,
        [1, 2],
        1.5,
        True,
    )


@pytest.mark.parametrize(
    "vertex", [("Shop",), ("Shop", 1, 2), ("Mall", 1), ("Shop", "1"), ("Town", None)]
)
def test_malformed_vertex_parameters_are_rejected(graph, vertex):
    with pytest.raises(ValueError):
        run_query(graph, "SELECT :v", {"v": vertex})
