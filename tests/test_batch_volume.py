"""Test that batches are assembled with few shuffles."""

import pytest

from knotwork import EdgeType, GraphSchema, PropertyGraph, VertexType
from knotwork.learning import typed_batches
from knotwork.learning.batches import BatchConfig, with_batch_lists
from knotwork.plans.frames import create_local_dataframe
from tests.support import assert_same_rows, settings


@pytest.fixture
def pages(spark) -> PropertyGraph:
    schema = GraphSchema(
        (VertexType("Page", id_type="bigint"),),
        (EdgeType("Link", ends=(("Page", "Page"),)),),
    )
    links = create_local_dataframe(
        spark, [(1, 2), (2, 1), (2, 4)], "from_id bigint, to_id bigint"
    )
    return PropertyGraph(
        spark, schema, {"Page": spark.range(5).toDF("v_id"), "Link": links}
    )


def test_with_batch_lists_attaches_all_items_or_empty_list(spark):
    batches = create_local_dataframe(
        spark, [(0, "a"), (0, "b"), (1, None), (9, "c")], "batch_id bigint, note string"
    )
    items = spark.range(30).selectExpr("id % 3 AS batch_id", "struct(id) AS item")
    with settings(spark, execution_arrow_maxRecordsPerBatch="4"):
        rows = (
            with_batch_lists(batches, items, "items")
            .selectExpr("note", "sort_array(items.id)")
            .collect()
        )
    assert len(rows) == 4
    assert dict(rows) == {
        "a": [*range(0, 30, 3)],
        "b": [*range(0, 30, 3)],
        None: [*range(1, 30, 3)],
        "c": [],
    }


@pytest.mark.parametrize("most", [3, 2], ids=["fits a task", "spans tasks"])
def test_indexing_uses_joins_only_when_batch_spans_tasks(
    pages, monkeypatch, capsys, most
):
    monkeypatch.setattr(typed_batches, "MAX_BATCH_ROWS", most)
    tables = typed_batches.typed_subgraph_batches(
        pages, {"Link": typed_batches.TypeSelection()}, {}, BatchConfig(count=1)
    )
    assert_same_rows(tables["Page"], [(1, 0, 0), (2, 0, 1), (4, 0, 2)])
    assert_same_rows(
        tables["Link"], [(0, 1, 2, 0, 1), (0, 2, 1, 1, 0), (0, 2, 4, 1, 2)]
    )
    tables["Link"].explain()
    assert ("Join" in capsys.readouterr().out) == (most == 2)
