"""Test upsert and delete requests against reference implementations that apply them sequentially."""

import json
import operator
import random
import re
import shutil
from collections import Counter
from datetime import datetime

import pyarrow as pa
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
from knotwork.jobs import reads, streams, upkeep, upserts
from knotwork.operators.requests import apply_upserts
from knotwork.plans.frames import create_local_dataframe
from knotwork.sources.requests import REQUEST_COLUMNS
from knotwork.streaming.tables import IncrementalTable
from tests.support import SourceTables, assert_same_rows, group_by_key

OPERATORS = {
    None: lambda _, new: new,
    "+": operator.add,
    "-": operator.sub,
    "max": max,
    "min": min,
    "and": operator.and_,
    "or": operator.or_,
    "ignore_if_exists": lambda old, _: old,
}
ATTRIBUTE_RULES = {
    "points": ({int}, (None, "+", "-", "max", "min", "ignore_if_exists")),
    "verified": ({bool}, (None, "and", "or")),
    "home_state": ({str}, (None,)),
    "weight": ({int, float}, (None, "+", "max")),
}
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


@pytest.fixture(scope="module")
def contested(odd, tmp_path_factory) -> SourceTables:
    """Copy the `odd` tables and add synthetic requests with sparse request IDs that conflict on a few vertex IDs."""
    folder = tmp_path_factory.mktemp("contested")
    rng = random.Random(3)
    shutil.copytree(odd.folder, folder, dirs_exist_ok=True)
    persons = list(odd.by_id("persons"))[:25] + [f"new{n}" for n in range(25)]
    movies = [
        *list(odd.by_id("movies"))[:2],
        "new0",
    ]
    values = {
        "points": [3, -8, 40, 0, 2.5, "7", None],
        "verified": [True, False, 1],
        "home_state": ["", "é", 3],
        "weight": [1, 2.5, "9"],
    }

    def make_entry(*names):
        writes = {
            name: {
                "value": rng.choice(values[name]),
                "op": rng.choice([*OPERATORS, "MAX"]),
            }
            for name in names
        }
        return {
            name: {k: v for k, v in write.items() if v is not None}
            for name, write in writes.items()
            if rng.random() < 0.8
        }

    def make_request(request_id):
        verb = "delete" if rng.random() < 0.03 else "upsert"
        person = rng.choice(persons)
        payload = {
            "vertices": {
                rng.choice(["Person"] * 9 + ["Alien"]): {
                    person: make_entry("points", "verified", "home_state")
                }
            },
            "edges": {
                "Person": {
                    rng.choice(persons): {
                        rng.choice(["Likes"] * 9 + ["Hates"]): {
                            "Movie": {rng.choice(movies): make_entry("weight")}
                        }
                    }
                }
            },
        }
        v_type, delete_id = (
            ("Movie", movies[request_id % 3])
            if request_id % 8 == 0
            else ("Person", person)
        )
        return {
            "request_id": request_id,
            "sent_at": datetime(2024, 5, 1),
            "verb": verb,
            "upsert_mode": rng.choice(
                [None, "new_vertex_only", "update_vertex_only", "vertex_must_exist"]
            ),
            "is_atomic": rng.random() < 0.5,
            "is_permanent": rng.random() < 0.2,
            "payload": json.dumps(
                payload
                if verb == "upsert"
                else {"v_type": v_type, "ids": [delete_id, delete_id]}
            ),
        }

    table = pq.read_table(folder / "write_requests.parquet")
    new_requests = [
        make_request(n)
        for n in {
            10_000 + rng.getrandbits(rng.choice([12, 18, 40])) for _ in range(1200)
        }
    ]
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(new_requests, table.schema)]),
        folder / "write_requests.parquet",
    )
    return SourceTables(str(folder))


def parsed(text, expected_type=dict):
    try:
        document = json.loads(text or "")
    except ValueError:
        return None
    return document if isinstance(document, expected_type) else None


def entries(request):
    """Flatten an upsert payload into `((v_type, v_id, e_type, to_type, to_id), attributes)` entries."""

    def flatten(node, depth):
        if not depth:
            return [((), node)]
        return [
            ((key, *path), leaf)
            for key, child in node.items()
            for path, leaf in flatten(child, depth - 1)
        ]

    document = (request["verb"] == "upsert" and parsed(request["payload"])) or {}
    vertices = [
        ((*path, None, None, None), entry)
        for path, entry in flatten(document.get("vertices", {}), 2)
    ]
    return vertices + flatten(document.get("edges", {}), 5)


def written(old_value, entry, name):
    value = entry.get(name, {}).get("value")
    op = entry.get(name, {}).get("op")
    if (
        type(value) not in ATTRIBUTE_RULES[name][0]
        or op not in ATTRIBUTE_RULES[name][1]
    ):
        return old_value
    if old_value is None:
        return -value if op == "-" else value
    return OPERATORS[op](old_value, value)


def get_stored_vertices(tables):
    return {("Person", v_id) for v_id in tables.by_id("persons")} | {
        ("Movie", v_id) for v_id in tables.by_id("movies")
    }


def test_flattens_upsert_payloads_into_rows(spark, contested, folder):
    expected = []
    for request in contested.rows("write_requests"):
        for key, entry in entries(request):
            expected += [] if entry else [(request["request_id"], *key, *[None] * 5)]
            for name, write in entry.items():
                value = write.get("value")
                json_type = JSON_TYPE_NAMES[type(write.get("value"))]
                text = {"string": value, "boolean": json.dumps(value)}.get(json_type)
                expected.append(
                    (
                        request["request_id"],
                        *key,
                        name,
                        write.get("op"),
                        json_type,
                        text,
                        float(value) if json_type == "number" else None,
                    )
                )
    assert_same_rows(
        upserts.upsert_documents_flatten(spark, contested.folder, folder), expected
    )
    unparsable = [
        r
        for r in contested.rows("write_requests")
        if r["verb"] == "upsert" and parsed(r["payload"]) is None
    ]
    assert spark.read.parquet(f"{folder}/unparsable").count() == len(unparsable)


def test_vertex_operators_apply_in_order_exactly_once(spark, contested, folder):
    names = ("points", "verified", "home_state")
    persons = contested.by_id("persons")
    write_counts = Counter()
    for request in contested.rows("write_requests"):
        for (v_type, v_id, e_type, *_), entry in entries(request):
            if v_type == "Person" and not e_type:
                persons[v_id] = {
                    name: written(persons.get(v_id, {}).get(name), entry, name)
                    for name in names
                }
                write_counts[v_id] += 1
    expected = [
        (v_id, *(person[name] for name in names), write_counts[v_id])
        for v_id, person in persons.items()
    ]
    assert_same_rows(
        upserts.upsert_vertex_operators(spark, contested.folder, folder), expected
    )
    reasons = {
        row.reason
        for row in GraphStore(spark, folder).report("skipped_attributes").collect()
    }
    assert reasons == {
        "bad value",
        "unknown operator",
        "operator not allowed",
        "not writable",
    }
    assert_same_rows(
        upserts.upsert_vertex_operators(spark, contested.folder, folder),
        [(*row[:-1], 0) for row in expected],
    )


def test_edge_upserts_enforce_vertex_must_exist(spark, contested):
    existing = get_stored_vertices(contested)
    write_counts = Counter()
    weights = {pair: row["weight"] for pair, row in contested.likes.items()}
    for request in contested.rows("write_requests"):
        created = set()
        for (v_type, person, e_type, to_type, movie), entry in entries(request):
            endpoints = {("Person", person), ("Movie", movie)}
            is_accepted = (
                request["upsert_mode"] != "vertex_must_exist" or endpoints <= existing
            )
            if (v_type, e_type, to_type) == (
                "Person",
                "Likes",
                "Movie",
            ) and is_accepted:
                weights[person, movie] = written(
                    weights.get((person, movie)), entry, "weight"
                )
                write_counts[person, movie] += 1
                created |= endpoints
        existing |= created
    expected = [
        (*pair, None if weight is None else float(weight), write_counts[pair])
        for pair, weight in weights.items()
    ]
    assert_same_rows(upserts.upsert_edges_guarded(spark, contested.folder), expected)


def test_upsert_modes_report_applied_and_skipped_entries(spark, contested, folder):
    existing = get_stored_vertices(contested)
    expected = []
    for request in contested.rows("write_requests"):
        mode, counts, request_violations, created = (
            request["upsert_mode"],
            Counter(),
            set(),
            set(),
        )
        for (v_type, v_id, e_type, to_type, to_id), _ in entries(request):
            vertices = {(v_type, v_id), (to_type, to_id)} - {(None, None)}
            if all(vertex_type in ("Person", "Movie") for vertex_type, _ in vertices):
                entry_violations = (
                    vertices & existing
                    if mode == "new_vertex_only" and not e_type
                    else set()
                )
                if mode == "update_vertex_only" or (
                    mode == "vertex_must_exist" and e_type
                ):
                    entry_violations = vertices - existing
                counts[bool(e_type), bool(entry_violations)] += 1
                request_violations |= entry_violations
                created |= set() if entry_violations else vertices
        existing |= created
        if request["verb"] == "upsert" and parsed(request["payload"]) is not None:
            totals = [
                counts[is_edge, skipped]
                for is_edge in (False, True)
                for skipped in (False, True)
            ]
            expected.append(
                (
                    request["request_id"],
                    *totals,
                    sorted(map(":".join, request_violations)),
                )
            )
    assert_same_rows(
        upserts.upsert_modes_report(spark, contested.folder, folder), expected
    )
    assert_same_rows(
        GraphStore(spark, folder).load().vertex_ids(["Person", "Movie"]), existing
    )


def test_atomic_requests_roll_back_on_invalid_entries(spark, contested):
    attribute_types = {
        ("Person", None, None): {
            "points": {int},
            "verified": {bool},
            "home_state": {str},
            "visits": {dict},
        },
        ("Movie", None, None): {"title": {str}},
        ("Person", "Likes", "Movie"): {"weight": {int, float}},
        ("Person", "Friendship", "Person"): {"connect_day": {str}},
    }

    def is_valid(key, entry):
        attributes = attribute_types.get((key[0], key[2], key[3]))
        return attributes and all(
            type(write.get("value")) in attributes.get(name, ())
            and write.get("op") in OPERATORS
            for name, write in entry.items()
        )

    expected = []
    for request in (
        r for r in contested.rows("write_requests") if r["verb"] == "upsert"
    ):
        total = len(entries(request))
        invalid = sum(not is_valid(*entry) for entry in entries(request))
        outcome = (
            "applied"
            if not invalid
            else "rolled_back" if request["is_atomic"] else "partial"
        )
        applied = 0 if outcome == "rolled_back" else total - invalid
        expected.append(
            (
                request["request_id"],
                total,
                invalid,
                applied,
                "unparsable" if parsed(request["payload"]) is None else outcome,
            )
        )
    assert_same_rows(upserts.upsert_atomic_requests(spark, contested.folder), expected)


def test_vertex_stream_handles_out_of_order_upserts_and_deletes(
    spark, contested, tmp_path
):
    persons = {
        v_id: (row["points"], True) for v_id, row in contested.by_id("persons").items()
    }
    blocked_ids = set()
    for request in contested.rows("write_requests"):
        for (v_type, v_id, e_type, *_), entry in entries(request):
            if v_type == "Person" and not e_type and v_id not in blocked_ids:
                points, is_original = persons.get(v_id, (None, False))
                persons[v_id] = (written(points, entry, "points"), is_original)
        document = parsed(request["payload"]) or {}
        for v_id in (
            document["ids"]
            if request["verb"] == "delete" and document.get("v_type") == "Person"
            else ()
        ):
            persons.pop(v_id, None)
            blocked_ids |= {v_id} if request["is_permanent"] else set()
    shutil.copy(f"{contested.folder}/persons.parquet", tmp_path)
    spark.read.parquet(f"{contested.folder}/write_requests.parquet").repartition(
        3
    ).write.parquet(f"{tmp_path}/write_requests.parquet")
    assert_same_rows(
        streams.stream_upserts_and_deletes(spark, str(tmp_path)),
        [(v_id, *state) for v_id, state in persons.items()],
    )


def deleted_vertices(request) -> set:
    document = (request["verb"] == "delete" and parsed(request["payload"])) or {}
    return {(document["v_type"], v_id) for v_id in document.get("ids", ())}


def iter_like_entries(request):
    for (v_type, person, e_type, to_type, movie), entry in entries(request):
        if (v_type, e_type, to_type) == ("Person", "Likes", "Movie"):
            yield (person, movie), entry


def get_edge_endpoints(pair: tuple) -> set:
    return {("Person", pair[0]), ("Movie", pair[1])}


def test_edge_stream_handles_out_of_order_upserts_and_deletes(
    spark, contested, tmp_path, folder
):
    vertices, blocked = get_stored_vertices(contested), set()
    likes = {pair: (row["weight"], 0) for pair, row in contested.likes.items()}
    for request in contested.rows("write_requests"):
        for pair, entry in iter_like_entries(request):
            if not get_edge_endpoints(pair) & blocked:
                weight, writes = likes.get(pair, (None, 0))
                likes[pair] = (written(weight, entry, "weight"), writes + 1)
                vertices |= get_edge_endpoints(pair)
        if deleted := deleted_vertices(request):
            likes = {
                pair: state
                for pair, state in likes.items()
                if not get_edge_endpoints(pair) & deleted
            }
            vertices, blocked = vertices - deleted, blocked | (
                deleted if request["is_permanent"] else set()
            )

    for name in ("persons", "movies", "likes"):
        shutil.copy(f"{contested.folder}/{name}.parquet", tmp_path)
    (tmp_path / "write_requests.parquet").mkdir()
    requests = pq.read_table(f"{contested.folder}/write_requests.parquet")
    for file_index in (0, 1):
        pq.write_table(
            requests[file_index::2],
            tmp_path / f"write_requests.parquet/{file_index}.parquet",
        )
        result_df = streams.stream_edge_upserts(spark, str(tmp_path), folder)
    assert_same_rows(
        result_df,
        [
            (*pair, w if w is None else float(w), writes)
            for pair, (w, writes) in likes.items()
        ],
    )
    graph = GraphStore(spark, f"{folder}/graph").load()
    assert_same_rows(graph.vertex_ids(["Person", "Movie"]), vertices)
    assert_same_rows(
        graph.ledgers["barred_ids-Person"],
        [(v_id,) for v_type, v_id in blocked if v_type == "Person"],
    )


def test_graph_maintenance_resumes_after_failure(spark, contested, folder, monkeypatch):
    persons = {
        v_id: (row["age"], row["home_state"])
        for v_id, row in contested.by_id("persons").items()
    }
    for line in (
        line for line in contested.rows("load_lines") if line["file_tag"] == "person"
    ):
        if fields := re.fullmatch(
            "([^,]+),[^,]*,([0-9]{0,3}),([^,]*)", line["line_text"] or ""
        ):
            persons[fields[1]] = (
                int(fields[2]) if fields[2] else None,
                fields[3] or None,
            )
    requests = contested.rows("write_requests")
    deleted = set().union(*map(deleted_vertices, requests))
    blocked = set().union(
        *(deleted_vertices(request) for request in requests if request["is_permanent"])
    )
    persons = {
        v_id: state
        for v_id, state in persons.items()
        if ("Person", v_id) not in deleted
    }
    likes = {pair for pair in contested.likes if not get_edge_endpoints(pair) & deleted}
    for (v_type, v_id, e_type, *_), entry in (
        entry for request in requests for entry in entries(request)
    ):
        if v_type == "Person" and not e_type and (v_type, v_id) not in blocked:
            age, home_state = persons.get(v_id, (None, None))
            persons[v_id] = (age, written(home_state, entry, "home_state"))
    likes |= {
        pair
        for request in requests
        for pair, _ in iter_like_entries(request)
        if not get_edge_endpoints(pair) & blocked
    }
    degrees = Counter(person for person, _ in likes)
    expected = [
        (v_id, *persons.get(v_id, (None, None)), degrees[v_id])
        for v_id in {*persons, *degrees}
    ]

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setitem(upkeep.STEPS, "upsert_edges", None)
        upkeep.maintain_stored_graph(spark, contested.folder, folder)
    assert_same_rows(
        upkeep.maintain_stored_graph(spark, contested.folder, folder), expected
    )
    store = GraphStore(spark, folder)
    assert store.versions() == [1, 2, 3, 4, 5]
    assert {row.reason for row in store.report("skipped_entries").collect()} == {
        "deleted for good"
    }
    counts_df = IncrementalTable(spark, f"{folder}/counts", upkeep.COUNT_COLUMNS).read()
    totals_df = counts_df.where("type_name = 'Likes' AND version IN (1, 5)").select(
        "step", "total"
    )
    assert_same_rows(
        totals_df, [("store", len(contested.likes)), ("upsert_edges", len(likes))]
    )


def test_parallel_edge_upserts_apply_in_order_exactly_once(spark, odd, folder):
    vertices = get_stored_vertices(odd)
    edges = {}
    rejected = []
    for write in odd.rows("referrals"):
        key = tuple(
            write[name]
            for name in ("from_type", "from_id", "to_type", "to_id", "channel")
        )
        if (
            key[-1] is None
            or not {key[:2], key[2:4]} <= vertices
            or (key[0], key[2]) == ("Movie", "Person")
        ):
            rejected.append((write["referral_id"],))
            continue
        *values, writes = edges.get(key, (None, None, 0))
        updates = (
            {"points": {"value": write[name], "op": write[f"{name}_op"]}}
            for name in ("clicks", "stay")
        )
        edges[key] = (
            *(
                written(old, entry, "points")
                for old, entry in zip(values, updates, strict=True)
            ),
            writes + 1,
        )
    expected = [(*key, *state) for key, state in edges.items()]
    assert_same_rows(
        upserts.upsert_typed_parallel_edges(spark, odd.folder, folder), expected
    )
    store = GraphStore(spark, folder)
    accepted = group_by_key(((row[0], row[2]), row[-1]) for row in expected)
    assert_same_rows(
        store.report("rejected_rows").where("reason IS NOT NULL").select("referral_id"),
        rejected,
    )
    assert_same_rows(
        store.report("accepted"),
        [(*types, sum(counts)) for types, counts in accepted.items()],
    )
    rerun_df = upserts.upsert_typed_parallel_edges(spark, odd.folder, folder)
    assert_same_rows(rerun_df, [(*row[:-1], 0) for row in expected])


def test_upserts_load_nested_values_and_discard_rolled_back_requests(spark):
    attributes = (
        Attribute("tags", "array<string>", is_set=True),
        Attribute("seen", "timestamp_ntz"),
        Attribute("stock", "map<bigint,string>"),
    )
    calls_type = EdgeType(
        "Calls",
        (Attribute("line", "bigint"), Attribute("secs", "bigint")),
        ends=(("Site", "Site"),),
        discriminators=("line",),
    )
    graph = PropertyGraph(
        spark,
        GraphSchema((VertexType("Site", attributes, id_type="bigint"),), (calls_type,)),
    )

    def make_site(v_id, op=None, **values):
        return {
            "vertices": {
                "Site": {
                    v_id: {
                        name: {"value": value, "op": op}
                        for name, value in values.items()
                    }
                }
            }
        }

    def make_call(line, secs):
        return {
            "edges": {
                "Site": {
                    "0": {
                        "Calls": {
                            "Site": {
                                "0": {
                                    "line": {"value": line},
                                    "secs": {"value": secs, "op": "+"},
                                }
                            }
                        }
                    }
                }
            }
        }

    payloads = [
        make_site(
            "0",
            tags=["a", "b", "a"],
            seen="2024-05-02 00:00:00",
            stock={"keylist": [1], "valuelist": ["x"]},
        )
        | make_call(1, 100),
        make_site("0", "max", seen="2024-05-01 00:00:00") | make_call(1, 11),
        make_site("1", stock={"2": "y"}) | make_call(2, 5),
        make_site("5") | make_call(3, "long"),
        make_site("no number") | make_call(4, 1),
    ]
    rows = [
        (n, datetime(2024, 5, 1), "upsert", None, True, False, json.dumps(payload))
        for n, payload in enumerate(payloads)
    ]
    updated_graph = apply_upserts(
        graph, create_local_dataframe(spark, rows, REQUEST_COLUMNS)
    ).graph
    assert_same_rows(
        updated_graph.table("Site"),
        [
            (0, ["a", "b"], datetime(2024, 5, 2), [(1, "x")]),
            (1, None, None, [(2, "y")]),
        ],
    )
    assert_same_rows(updated_graph.table("Calls"), [(0, 0, 1, 111), (0, 0, 2, 5)])


def test_query_output_merges_duplicate_elements(spark, odd, folder):
    occurrences = []
    for call in (
        c for c in odd.rows("query_calls") if c["endpoint"].startswith("query/")
    ):
        fields = (
            field
            for part in parsed(call["response"], list) or ()
            for field in part.items()
        )
        for label, item in (
            (label, item)
            for label, value in fields
            if isinstance(value, list)
            for item in value
        ):
            if isinstance(item, dict) and ("v_type" in item or "e_type" in item):
                element_id = item.get(
                    "v_id"
                ) or "{from_type}({from_id})->{to_type}({to_id})".format(**item)
                occurrences.append(
                    (
                        (
                            call["call_id"],
                            item.get("v_type") or item["e_type"],
                            element_id,
                        ),
                        (label, item["attributes"]),
                    )
                )
    expected = []
    for key, group in group_by_key(occurrences).items():
        merged = {
            name: value for _, attributes in group for name, value in attributes.items()
        }
        expected.append(
            (
                *key,
                len(group),
                [label for label, _ in group],
                sorted(merged),
                merged.get("age"),
                merged.get("weight"),
            )
        )
    assert_same_rows(reads.parse_query_output(spark, odd.folder, folder), expected)
    assert (
        not spark.read.parquet(f"{folder}/other_values")
        .where("label = '@@total'")
        .isEmpty()
    )
