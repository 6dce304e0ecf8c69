"""The cost of updating a stored graph must scale with the change, not with graph size or version history."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from knotwork import (
    Attribute,
    EdgeType,
    GraphSchema,
    GraphStore,
    PropertyGraph,
    VertexType,
)
from knotwork.operators.deletes import delete_edges, delete_vertices
from knotwork.operators.reads import EdgeLookup
from knotwork.operators.requests import apply_upserts
from knotwork.operators.upserts import upsert_frame
from knotwork.plans.frames import create_local_dataframe
from knotwork.plans.patches import BUCKET, REMOVED, StoredTable
from knotwork.plans.workspace import scratch_scope
from knotwork.sources.requests import REQUEST_COLUMNS
from knotwork.streaming.edges import EdgeStream
from tests.support import assert_same_rows, collect_rows, settings

NUM_PERSONS = 500
SCHEMA = GraphSchema(
    (VertexType("Person"), VertexType("Movie")),
    (EdgeType("Likes", (Attribute("weight", "double"),), ends=(("Person", "Movie"),)),),
)
LIKE_COLUMNS = "from_id string, to_id string, weight double"
LIKES = {
    (f"p{person}", f"m{movie}"): 1.0
    for person in range(NUM_PERSONS)
    for movie in (person, (person + 1) % NUM_PERSONS)
}


@pytest.fixture
def graph(spark) -> PropertyGraph:
    persons_df, movies_df = (
        spark.range(NUM_PERSONS).selectExpr(f"'{prefix}' || id AS v_id")
        for prefix in "pm"
    )
    likes_df = create_local_dataframe(
        spark, [(*pair, weight) for pair, weight in LIKES.items()], LIKE_COLUMNS
    )
    return PropertyGraph(
        spark, SCHEMA, {"Person": persons_df, "Movie": movies_df, "Likes": likes_df}
    )


def count_rows_written_after_first_version(store: GraphStore) -> int:
    version_dirs = (
        folder
        for folder in Path(store.path, "data").iterdir()
        if not folder.name.startswith("00000001")
    )
    return sum(
        pq.read_metadata(file).num_rows
        for folder in version_dirs
        for file in folder.rglob("*.parquet")
    )


def test_patches_are_compacted_and_merged_on_read(spark, folder):
    rng, expected_state = random.Random(1), dict.fromkeys(range(60), 0)
    table = StoredTable(spark, folder, ["id"]).replaced(
        "base", spark.range(60).selectExpr("id", "0 AS value")
    )
    for step in range(1, 25):
        changes = [
            (key, step, rng.random() < 0.4)
            for key in rng.sample(range(70), 2 if step <= 20 else 50)
        ]
        table = table.extended(
            str(step),
            create_local_dataframe(
                spark, changes, f"id bigint, value int, {REMOVED} boolean"
            ),
        )
        expected_state |= {
            key: None if is_removed else step for key, _, is_removed in changes
        }
        assert len(table.parts) <= 7
        if step in (20, 24):
            assert (table.parts[0].path == "base") == (step == 20)
            expected_rows = [
                row for row in expected_state.items() if row[1] is not None
            ]
            assert_same_rows(table.read().select("id", "value"), expected_rows)
            result_df = table.lookup(spark.range(0, 70, 9).selectExpr("int(id) AS id"))
            assert_same_rows(
                result_df.select("id", "value"),
                [row for row in expected_rows if row[0] % 9 == 0],
            )


def test_lookup_pushes_down_bucket_filter(spark, folder, capsys):
    with settings(spark, adaptive_coalescePartitions_enabled="false"):
        table = StoredTable(spark, folder, ["id"]).replaced("base", spark.range(1000))
    buckets = [
        set(pq.read_table(file)[BUCKET].to_pylist())
        for file in sorted(Path(table.location).glob("*.parquet"))
    ]
    assert buckets == [{0}, {1}, {2}]
    result_df = table.lookup(spark.range(7, 8))
    result_df.explain("formatted")
    assert f"EqualTo({BUCKET}," in capsys.readouterr().out and collect_rows(
        result_df
    ) == [(7,)]


def test_upserts_deletes_and_ledgers_write_only_changed_rows(spark, graph, folder):
    store, likes = GraphStore(spark, folder), dict(LIKES)
    graph = store.commit(
        graph.with_ledger(
            "barred_ids-Person", spark.range(900).selectExpr("'x' || id AS v_id")
        )
    )
    for step in range(5):
        upsert_rows = [
            (f"p{step}", "new", 2.0),
            (f"p{step + 10}", f"m{step + 10}", -1.0),
            (f"x{step}", "m0", 2.0),
        ]
        graph, _ = upsert_frame(
            graph, "Likes", create_local_dataframe(spark, upsert_rows, LIKE_COLUMNS)
        )
        graph = graph if step % 2 else store.commit(graph)
        delete_ids_df = create_local_dataframe(
            spark, [(f"p{step}",), ("x0",)], "v_id string"
        )
        graph = store.commit(
            *delete_vertices(graph, {"Person": delete_ids_df}, permanent=True)
        )
        likes = {
            pair: weight
            for pair, weight in likes.items()
            if pair[0] != f"p{step}" and pair != upsert_rows[1][:2]
        }
    graph = store.commit(
        *delete_edges(graph, EdgeLookup("Person", e_type="Likes", where="weight<0"))
    )
    assert_same_rows(
        graph.table("Likes"), [(*pair, weight) for pair, weight in likes.items()]
    )
    assert [graph.table(name).count() for name in ("Person", "Movie")] == [
        NUM_PERSONS - 5,
        NUM_PERSONS + 1,
    ]
    assert graph.ledgers["barred_ids-Person"].count() == 905
    assert count_rows_written_after_first_version(store) < 120


def test_upsert_modes_look_up_only_referenced_vertices(spark, graph, folder):
    store = GraphStore(spark, folder)
    graph = store.commit(
        graph.with_ledger(
            "barred_ids-Person", spark.range(900).selectExpr("'x' || id AS v_id")
        )
    )
    payloads = {
        "new_vertex_only": {"vertices": {"Person": {"p1": {}, "x1": {}, "new": {}}}},
        "vertex_must_exist": {
            "edges": {
                "Person": {"new": {"Likes": {"Movie": {"m1": {}, "unknown": {}}}}}
            }
        },
    }
    requests = [
        (
            request_id,
            datetime(2024, 5, 1),
            "upsert",
            mode,
            False,
            False,
            json.dumps(payload),
        )
        for request_id, (mode, payload) in enumerate(payloads.items())
    ]
    with scratch_scope() as scratch_tables:
        _, reports = apply_upserts(
            graph, create_local_dataframe(spark, requests, REQUEST_COLUMNS)
        )
        outcomes_df = reports["requests"].select("request_id", "applied", "offenders")
        assert_same_rows(
            outcomes_df, [(0, 1, ["Person:p1", "Person:x1"]), (1, 1, ["Movie:unknown"])]
        )
        assert (
            sum(spark.read.parquet(table.path).count() for table in scratch_tables) < 50
        )


def test_late_permanent_delete_reverts_streamed_upserts_incrementally(
    spark, graph, folder
):
    def make_request(request_id: int, verb: str, payload: dict) -> tuple:
        return (
            request_id,
            datetime(2024, 5, 1),
            verb,
            None,
            False,
            True,
            json.dumps(payload),
        )

    def make_like(request_id: int, person: str, movie: str) -> tuple:
        entry = {"Likes": {"Movie": {movie: {"weight": {"value": 2, "op": "+"}}}}}
        return make_request(
            request_id, "upsert", {"edges": {"Person": {person: entry}}}
        )

    job = EdgeStream(folder, graph, "Likes", {"weight": ("+",)})
    micro_batches = [
        [
            make_like(1, "p1", "early"),
            make_like(5, "p1", "voided"),
            make_like(6, "p1", "shared"),
            make_like(7, "p2", "shared"),
        ],
        [
            make_request(3, "delete", {"v_type": "Person", "ids": ["p1"]}),
            make_like(8, "p2", "m2"),
        ],
    ]
    for batch_id, requests in enumerate(micro_batches):
        job.process(create_local_dataframe(spark, requests, REQUEST_COLUMNS), batch_id)
    stored_graph = job.store.load()
    assert_same_rows(
        stored_graph.table("Movie").where("v_id NOT RLIKE '^m[0-9]'"),
        [("early",), ("shared",)],
    )
    upserted_df = job.result().where("writes > 0 OR from_id = 'p1'")
    assert_same_rows(upserted_df, [("p2", "shared", 2.0, 1), ("p2", "m2", 3.0, 1)])
    assert [stored_graph.table(name).count() for name in ("Person", "Movie")] == [
        NUM_PERSONS - 1,
        NUM_PERSONS + 2,
    ]
    assert count_rows_written_after_first_version(job.store) < 30
