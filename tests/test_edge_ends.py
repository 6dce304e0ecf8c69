"""Edge upserts derive missing endpoint vertices from the incoming rows, without re-aggregating all edges."""

import re

from knotwork import EdgeType, GraphSchema, PropertyGraph, VertexType
from knotwork.operators.integrity import add_tombstones
from knotwork.operators.upserts import ColumnMapping, upsert_frames
from knotwork.plans.frames import create_local_dataframe
from tests.support import assert_same_rows

SCHEMA = GraphSchema(
    tuple(VertexType(name, id_type="bigint") for name in ("Customer", "Order", "Part")),
    (
        EdgeType("Placed", ends=(("Customer", "Order"),)),
        EdgeType("Contains", ends=(("Order", "Part"),)),
    ),
)


def test_upsert_creates_endpoints_without_aggregating_all_edges(spark, capsys):
    graph = add_tombstones(
        PropertyGraph(spark, SCHEMA),
        "Part",
        create_local_dataframe(spark, [(13,)], "v_id bigint"),
    )
    edge_rows = [(0, 10), (0, 10), (1, 10), (2, None), (None, 12), (3, 13)]
    rows_by_type = {"Contains": edge_rows, "Placed": [(7, 0), (7, 4)]}
    endpoint_columns = {"from_id": "a", "to_id": "b"}
    sources = [
        (
            create_local_dataframe(spark, rows_by_type[name], "a bigint, b bigint"),
            ColumnMapping(name, endpoint_columns),
        )
        for name in rows_by_type
    ]
    graph, _ = upsert_frames(graph, sources)
    assert_same_rows(graph.table("Contains"), [(0, 10), (1, 10)])
    assert_same_rows(
        graph.vertex_ids(["Order", "Part"]),
        [("Order", 0), ("Order", 1), ("Order", 4), ("Part", 10)],
    )
    graph.table("Order").explain()
    grouping_keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", capsys.readouterr().out)
    assert grouping_keys and not any("to_id" in keys for keys in grouping_keys)
