"""Test that jobs sharing a stored graph do not lose, duplicate or revert each other's writes."""

import json
from datetime import datetime

import pytest

from knotwork import GraphStore
from knotwork.algorithms.catalog import AlgorithmCatalog, Shape
from knotwork.jobs import algorithms, loading, maintenance, profiles, reads, upserts
from knotwork.operators.upserts import upsert_frame
from knotwork.plans.frames import create_local_dataframe
from knotwork.sources.store import VersionConflict
from tests.support import assert_same_rows, collect_rows, write_tables


def request(
    request_id: int, verb: str, payload: dict, mode: str | None = None
) -> tuple:
    return (
        request_id,
        datetime(2024, 5, 1),
        verb,
        mode,
        False,
        True,
        json.dumps(payload),
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write a synthetic graph with upsert requests that each affect a person, a movie and an edge."""

    def build_upsert_payload(person_id: str) -> dict:
        return {
            "vertices": {
                "Person": {
                    person_id: {
                        "points": {"value": 5, "op": "+"},
                        "home_state": {"value": "x", "op": ignore_op},
                    }
                },
                "Movie": {"m": {"title": {"value": person_id}}},
            },
            "edges": {
                "Person": {
                    person_id: {
                        "Likes": {"Movie": {"m": {"weight": {"value": 1, "op": "+"}}}}
                    }
                }
            },
        }

    ignore_op = "ignore_if_exists"
    return write_tables(
        spark,
        tmp_path_factory.mktemp("chained"),
        persons=[(v_id, None, 30, None, None, 10) for v_id in ("al", "bo", "cy", "di")],
        movies=[("m",), ("n",)],
        likes=[(1, "al", "m", 2.0), (2, "bo", "m", 3.0), (3, "bo", "n", 4.0)],
        friendships=[
            (1, "al", "bo"),
            (2, "bo", "cy"),
            (3, "cy", "al"),
            (4, "cy", "di"),
        ],
        write_requests=[
            request(1, "upsert", build_upsert_payload("al")),
            request(2, "upsert", build_upsert_payload("ed"), "new_vertex_only"),
            request(3, "delete", {"v_type": "Person", "ids": ["al"]}),
        ],
    )


@pytest.mark.parametrize("step", [1, -1], ids=["vertices first", "modes first"])
def test_upsert_jobs_apply_each_write_once_in_any_order(spark, tables, folder, step):
    for job in [
        upserts.upsert_vertex_operators,
        upserts.upsert_edges_guarded,
        upserts.upsert_modes_report,
    ][::step]:
        job(spark, tables, folder)
    graph = GraphStore(spark, folder).load()
    upserted = (
        graph.table("Person")
        .where("points <> 10")
        .select("v_id", "points", "home_state")
    )
    assert_same_rows(upserted, [("al", 15, "x"), ("ed", 5, "x")])
    likes = graph.table("Likes").where("to_id = 'm'").select("from_id", "weight")
    assert_same_rows(likes, [("al", 3.0), ("bo", 3.0), ("ed", 1.0)])
    assert_same_rows(
        graph.table("Movie").select("v_id", "title"), [("m", "al"), ("n", None)]
    )


def test_permanent_deletes_and_type_drops_persist_across_jobs(spark, tables, folder):
    maintenance.delete_vertices_by_id(spark, tables, folder)
    for graph_creation_job in (
        maintenance.drop_vertex_type,
        loading.load_frames_as_graph,
        upserts.upsert_multi_edges,
    ):
        with pytest.raises(VersionConflict):
            graph_creation_job(spark, tables, folder)

    subgraph_dir = f"{folder}-smaller"
    maintenance.drop_vertex_type(spark, tables, subgraph_dir, graph_dir=folder)
    with pytest.raises(ValueError, match="Unknown edge type"):
        maintenance.delete_edges_where(spark, tables, subgraph_dir)
    upserts.upsert_modes_report(spark, tables, subgraph_dir)
    counts = profiles.graph_counts(
        spark, tables, conditions={}, graph_dir=subgraph_dir
    ).select("type_name", "total")
    assert_same_rows(counts, [("Person", 4), ("Friendship", 2)])
    persons = reads.select_vertices(spark, tables, where=None, graph_dir=subgraph_dir)
    assert sorted(row.person_id for row in persons.collect()) == [
        "bo",
        "cy",
        "di",
        "ed",
    ]


def test_commit_writes_only_upserted_rows_and_rejects_stale_version(
    spark, tables, folder
):
    maintenance.schema_change_job(spark, tables, folder, edits=(), types=["Person"])
    store = GraphStore(spark, folder)
    written_counts = []
    for v_id, points in [("al", 1), ("zoe", 2), ("al", 3), ("bo", 4)]:
        updates = create_local_dataframe(
            spark, [(v_id, points)], "v_id string, points bigint"
        )
        graph = store.commit(upsert_frame(store.load(), "Person", updates).graph)
        written_counts.append(spark.read.parquet(graph.locations["Person"]).count())
    assert written_counts == [1, 1, 1, 1]
    assert_same_rows(
        graph.audited_table("Person").select("v_id", "points", "_writes"),
        [("al", 3, 0), ("bo", 4, 1), ("cy", 10, 0), ("di", 10, 0), ("zoe", 2, 0)],
    )
    assert collect_rows(store.load(3).table("Person").selectExpr("sum(points)")) == [
        (33,)
    ]
    with pytest.raises(VersionConflict):
        store.commit(store.load(3))


def test_catalog_algorithms_store_results_and_preserve_existing_data(
    spark, tables, folder
):
    catalog = AlgorithmCatalog()
    store = GraphStore(spark, folder)
    labels = create_local_dataframe(
        spark,
        [("al", "a"), ("bo", "a"), ("cy", "b"), ("di", None)],
        "id string, label string",
    )
    inputs = {
        "source": "al",
        "labels": labels,
        "features": labels.selectExpr("id", "array(1D)"),
        "length": 1,
    }
    limits = {
        "iterations": 1,
        "maximum_iteration": 1,
        "iteration_weights": [1],
        "hops": 1,
    }
    algorithms.run_algorithm(spark, tables, folder, "degree", "Likes")
    maintenance.schema_change_job(spark, tables, folder, edits=(), types=["Friendship"])
    original_persons = store.load().table("Person")
    for name in catalog.names()[1:]:
        parameters = {
            key: value
            for key, value in (inputs | limits).items()
            if key in catalog[name].parameters
        }
        versions = store.versions()
        results = algorithms.run_algorithm(
            spark, tables, folder, name, "Friendship", parameters
        )
        assert (store.versions() == versions) == (catalog[name].shape is Shape.GLOBAL)
        assert (name in store.load().schema.type_names) == (
            catalog[name].shape in (Shape.PAIR, Shape.LINK)
        )
        assert not results.isEmpty()
    assert_same_rows(
        store.load().table("Person").select(original_persons.columns),
        collect_rows(original_persons),
    )
    with pytest.raises(ValueError, match="data of its own"):
        algorithms.run_algorithm(
            spark, tables, folder, "link_scores", "Friendship", edge_name="Friendship"
        )


def test_bipartite_results_have_correct_edge_endpoints(spark, tables, folder):
    algorithms.run_algorithm(
        spark, tables, folder, "recommend", "Likes", {"source": "al"}
    )
    algorithms.run_algorithm(spark, tables, folder, "link_scores", "Likes")
    graph = GraphStore(spark, folder).load()
    endpoint_cols = ("from_type", "from_id", "to_type", "to_id")
    assert collect_rows(graph.edges("recommend").select(*endpoint_cols)) == [
        ("Person", "al", "Movie", "n")
    ]
    expected = [("Person", "al", "Person", "bo"), ("Movie", "m", "Movie", "n")]
    assert_same_rows(graph.edges("link_scores").select(*endpoint_cols), expected)
