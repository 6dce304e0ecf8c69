"""Stored graph maintenance parses requests once and minimizes data movement for unchanged rows."""

import json
from datetime import datetime

from knotwork import GraphStore
from knotwork.jobs import upkeep
from knotwork.plans import patches
from knotwork.plans.frames import create_local_dataframe
from knotwork.sources.requests import ENTRY_KEY, REQUEST_COLUMNS, WriteRequests
from knotwork.streaming.tables import IncrementalTable
from tests.support import assert_same_rows, write_tables


def request(request_id: int, payload: str, verb: str = "upsert") -> tuple:
    return request_id, datetime(2024, 5, 1), verb, None, False, True, payload


def test_well_formed_and_malformed_sections_parse_to_same_entries(spark):
    # These synthetic payloads deliberately contain duplicate keys and values of the wrong type.
    entry_json = '{"a": {"value": 1}, "b": {"value": ["x", 2.5], "op": "+"}, "a": {"value": "2"}, "c": null}'
    id_entries = (
        f'"1": {{"z": {{}}}}, "": {{}}, "1": {entry_json}, "gone": {{}}, "gone": null'
    )
    malformed_prefixes = ["", '"x": 5, ', '"x": [{}], ', '"x": "", ', '"1": true, ']
    payloads = [
        '{"edges": {"Q": {}}, "vertices": {"P": IDS}, "edges": {"P": {"7": {"E": {"M": IDS}}}}}'.replace(
            "IDS", f"{{{prefix}{id_entries}}}"
        )
        for prefix in malformed_prefixes
    ]
    requests = [
        *(request(*pair) for pair in enumerate(payloads)),
        request(8, '{"vertices": [], "edges": 1}'),
    ]
    requests.append(
        request(
            9,
            '{"vertices": {"P": {"1": {"a": 5, "b": [{"value": 1}], "c": {"value": 3}}}}}',
        )
    )
    writes_by_id = {
        "1": [("a", None, '"2'), ("b", '"+', '["\\"x",2.5]'), ("c", None, None)],
        "": [],
    }
    expected = [
        (request_id, *key, writes)
        for request_id in range(len(payloads))
        for v_id, writes in writes_by_id.items()
        for key in (("P", v_id, None, None, None), ("P", "7", "E", "M", v_id))
    ]
    expected.append(
        (
            9,
            "P",
            "1",
            None,
            None,
            None,
            [("a", None, None), ("b", None, None), ("c", None, "3")],
        )
    )
    entries_df = WriteRequests(
        create_local_dataframe(spark, requests, REQUEST_COLUMNS)
    ).entries()
    writes_expr = (
        "transform(writes, write -> array(write.attribute, write.op, write.value))"
    )
    assert_same_rows(
        entries_df.selectExpr("request_id", *ENTRY_KEY, writes_expr), expected
    )


def test_lookup_bloom_filters_large_part_without_false_negatives(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr(patches, "MIN_SIFTED_ROWS", 1000)
    base_df = spark.range(5000)
    keys_df = spark.range(0, 6000, 20)
    assert 250 <= patches.bloom_filter_rows(base_df, keys_df, 300).count() < 500
    table = patches.StoredTable(spark, folder, ["id"]).replaced("base", base_df)
    matched_df = table.lookup(keys_df.selectExpr("int(id) AS id"))
    matched_df.explain()
    exact_join, bloom_filter_join = (
        line for line in capsys.readouterr().out.splitlines() if "Join " in line
    )
    assert "_word" in bloom_filter_join and "_word" not in exact_join
    assert_same_rows(matched_df, [(key,) for key in range(0, 5000, 20)])


def test_maintenance_parses_upserts_and_counts_edges_once_with_correct_totals(
    spark, tmp_path, folder, monkeypatch
):
    likes_payload = {"Likes": {"Movie": {"m": {}, "new": {}}}}
    data_dir = write_tables(
        spark,
        tmp_path,
        persons=[("a",), ("b",)],
        movies=[("m",), ("n",)],
        likes=[(1, "a", "m"), (2, "a", "n"), (3, "b", "m"), (4, "b", "m")],
        write_requests=[
            request(
                1,
                json.dumps({"v_type": "Person", "ids": ["a", "a", "unknown"]}),
                "delete",
            ),
            request(
                2,
                json.dumps({"edges": {"Person": dict.fromkeys("abc", likes_payload)}}),
            ),
        ],
    )
    parsed_verbs = []
    counted_types = []
    original_init = WriteRequests.__init__
    original_counts = upkeep.type_counts

    def init_spy(self, requests_df):
        parsed_verbs.extend(row.verb for row in requests_df.collect())
        original_init(self, requests_df)

    def type_counts_spy(graph, names=None):
        counted_types.extend(names or graph.schema.type_names)
        return original_counts(graph, names)

    monkeypatch.setattr(WriteRequests, "__init__", init_spy)
    monkeypatch.setattr(upkeep, "type_counts", type_counts_spy)
    persons_df = upkeep.maintain_stored_graph(spark, data_dir, folder)
    assert_same_rows(persons_df.select("person_id", "edge_count"), [("b", 2), ("c", 2)])
    assert parsed_verbs == ["delete", "upsert"] and counted_types.count("Likes") == 1
    totals_df = (
        IncrementalTable(spark, f"{folder}/counts", upkeep.COUNT_COLUMNS)
        .read()
        .where("type_name = 'Likes'")
    )
    assert_same_rows(
        totals_df.select("version", "total"), enumerate([3, 3, 1, 1, 4], start=1)
    )
    assert GraphStore(spark, folder).load().table("Likes").count() == 4
