import math
from datetime import datetime
from pathlib import Path

import pytest

from knotwork import Attribute, GraphSchema, GraphStore, PropertyGraph, VertexType
from knotwork.jobs import loading
from knotwork.jobs.loading import RATINGS_JOB
from knotwork.jobs.tables import LIKES, MOVIE, PERSON
from knotwork.plans.frames import create_local_dataframe
from knotwork.sources.datasets import write_dataset_manifest, ingest
from knotwork.sources.export import export_graph, import_graph
from knotwork.sources.lines import SourceFile, text_to_lines, read_lines
from knotwork.sources.loading import ErrorLimits
from tests.support import assert_same_rows, collect_rows

SCHEMA = GraphSchema((PERSON, MOVIE), (LIKES,))


def source(
    folder: Path, filename: str, content: str, tag: str, **options
) -> SourceFile:
    (folder / filename).write_text(content, encoding="utf-8")
    return SourceFile(str(folder / filename), tag, **options)


def test_ingest_loads_text_files_in_order_and_is_idempotent(spark, tmp_path, folder):
    # The person records and malformed lines are synthetic test data.
    sources = [
        source(
            tmp_path,
            "z.csv",
            "id,full_name,age,home_state\na,Ann,30,X\nb,Bo,1,Y\nb,Bob,,\nc,Cy,1000,Z\n",
            "person",
        ),
        source(
            tmp_path,
            "a.csv",
            "a::Ann, Jr.::31::X;d::Di::5",
            "person",
            separator="::",
            line_end=";",
        ),
        source(
            tmp_path,
            "likes",
            "n|m|7.5|2024-02-29 00:00:00\nn|k|7|2023-02-29 00:00:00\n",
            "likes",
        ),
    ]
    write_dataset_manifest(spark, str(tmp_path), SCHEMA, RATINGS_JOB, sources)
    store = ingest(spark, str(tmp_path), folder)
    persons_df = store.load().table("Person").select("v_id", "full_name", "age")
    assert_same_rows(
        persons_df, [("a", "Ann, Jr.", 31), ("b", "Bob", None), ("n", None, None)]
    )
    reasons = sorted(row.reason for row in store.report("rejected_lines").collect())
    assert reasons == ["bad age", "bad age", "bad liked_at", "wrong field count"]
    assert ingest(spark, str(tmp_path), folder).versions() == [1]


def test_json_lines_overwrite_only_with_string_values(spark):
    # The malformed lines are synthetic test data.
    lines = [
        '{"id": "m", "title": "One", "genre": "drama"}',
        '{"id": "x", "id": "m", "title": "", "genre": 5, "more": {"id": "y"}}',
        '{"id": 7, "title": "Seven"}',
        '[{"id": "list"}]',
        '{"id": "cut", "title": "Tw',
    ]
    graph, reports = RATINGS_JOB.run(
        PropertyGraph(spark, SCHEMA), text_to_lines(spark, "\n".join(lines), "movie")
    )
    assert collect_rows(graph.table("Movie").select("v_id", "title", "genre")) == [
        ("m", "", "drama")
    ]
    assert reports["rejected_lines"].count() == 3


def test_aborted_file_loads_no_rows(spark, tmp_path):
    sources = [
        source(tmp_path, "fair", "a,,,\nb,,,\nc,,,\nbad\n", "person"),
        source(tmp_path, "poor", "d,,,\nbad\n", "person"),
    ]
    graph, reports = RATINGS_JOB.run(
        PropertyGraph(spark, SCHEMA),
        read_lines(spark, sources),
        ErrorLimits(percent=25),
    )
    assert sorted(row.v_id for row in graph.table("Person").collect()) == [
        "a",
        "b",
        "c",
    ]
    assert_same_rows(
        reports["files"].select("bad_percent", "aborted"), [(25.0, False), (50.0, True)]
    )


def test_dry_run_does_not_commit(spark, medium, folder):
    assert (
        not loading.load_error_limits(spark, medium.folder, folder)
        .where("aborted")
        .isEmpty()
    )
    assert not GraphStore(spark, folder).exists()


def test_vertex_load_is_idempotent(spark, medium, folder):
    first_df, second_df = (
        loading.load_vertex_files(spark, medium.folder, folder, line_end=line_end)
        for line_end in ("\n", "\r\n")
    )
    assert_same_rows(second_df.drop("outcome"), collect_rows(first_df.drop("outcome")))
    assert second_df.where("outcome = 'inserted'").isEmpty()


@pytest.fixture
def awkward(spark) -> PropertyGraph:
    """Return a graph covering every attribute type, with edge-case values for delimited text formats."""
    column_types = {
        "s": "string",
        "d": "double",
        "t": "timestamp_ntz",
        "raw": "binary",
        "l": "array<string>",
        "f": "array<float>",
        "m": "map<bigint,timestamp_ntz>",
        "r": "struct<a:boolean,b:string>",
    }
    vertex_type = VertexType(
        "Odd",
        tuple(Attribute(*column) for column in column_types.items()),
        id_type="struct<k:bigint,j:string>",
    )
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    edge_case_strings = [
        "",
        " ",
        "%NULL",
        "%2C%",
        'a,"b"|\\',
        "one\r\ntwo\n",
        "﻿😀§",
        "\0",
    ]
    rows = [
        (
            {"k": i, "j": text},
            text,
            1 / 3,
            timestamp,
            text.encode(),
            [text, None, ""],
            [0.1, math.inf],
            [(-i, timestamp)],
            {"a": None, "b": text},
        )
        for i, text in enumerate(edge_case_strings)
    ]
    rows += [
        ({"k": 90, "j": ""}, *[None] * 8),
        ({"k": 91, "j": ""}, "x", math.nan, None, b"", [], [math.nan], [], {}),
    ]
    schema = GraphSchema((vertex_type,))
    return PropertyGraph(
        spark,
        schema,
        {
            "Odd": create_local_dataframe(
                spark,
                rows,
                ", ".join(map(" ".join, schema.column_types("Odd").items())),
            )
        },
    )


@pytest.mark.parametrize(
    ("separator", "line_end"), [(",", "\n"), ("|§", "\r\n"), (" ", ";")]
)
def test_export_import_round_trip_is_lossless(
    spark, awkward, folder, separator, line_end
):
    export_graph(awkward, folder, separator, line_end)
    imported = import_graph(spark, folder)
    assert imported.schema == awkward.schema
    assert_same_rows(imported.table("Odd"), collect_rows(awkward.table("Odd")))


def test_schema_only_export_imports_as_empty_graph(spark, awkward, folder):
    export_graph(awkward, folder, schema_only=True)
    imported_df = import_graph(spark, folder).table("Odd")
    assert imported_df.isEmpty() and imported_df.dtypes == awkward.table("Odd").dtypes


def test_import_rejects_export_with_unexpected_file(spark, awkward, folder):
    export_graph(awkward, folder)
    Path(folder, "tables", "Odd", "stray.txt").write_text("one line too many\n")
    with pytest.raises(ValueError, match="exported with 10 rows"):
        import_graph(spark, folder)
