"""Test job side outputs (reports and tables) using synthetic rows and hand-computed expected results."""

import json
from datetime import datetime

from knotwork import GraphStore
from knotwork.jobs import messages, profiles, streams, temporal, upserts
from knotwork.jobs.loading import RATINGS_JOB
from knotwork.jobs.tables import SCHEMA
from knotwork.learning.temporal import Ticks
from knotwork.search.entities import EntityRules
from knotwork.streaming.counters import RunningEvaluation
from knotwork.streaming.loading import LoadingStream
from tests.support import assert_same_rows, collect_rows, write_tables

DAYS = [datetime(2024, 3, day) for day in range(1, 6)]


def test_skipped_entries_report_missing_endpoints(spark, tmp_path, folder):
    def make_like(request_id: int, mode: str | None, person: str, movie: str) -> tuple:
        payload = {"edges": {"Person": {person: {"Likes": {"Movie": {movie: {}}}}}}}
        return request_id, DAYS[0], "upsert", mode, False, False, json.dumps(payload)

    strict = "vertex_must_exist"
    requests = [
        make_like(1, strict, "bo", "new"),
        make_like(2, strict, "al", "new"),
        make_like(3, None, "al", "new"),
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        persons=[("al",)],
        write_requests=[*requests, make_like(4, strict, "al", "new")],
    )
    assert collect_rows(upserts.upsert_edges_guarded(spark, input_dir, folder)) == [
        ("al", "new", None, 2)
    ]
    skipped_df = (
        GraphStore(spark, folder)
        .report("skipped_entries")
        .select("request_id", "reason", "offenders")
    )
    assert_same_rows(
        skipped_df,
        [(1, strict, ["Person:bo", "Movie:new"]), (2, strict, ["Movie:new"])],
    )


def test_loading_stream_records_rejected_lines_and_micro_batch_status(
    spark, tmp_path, folder
):
    lines = [
        "al|m|1|2024-03-01 00:00:00",
        "al|m|x|2024-03-01 00:00:00",
        None,
        "al|m",
        "al|m|2|2024-03-02 00:00:00",
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        load_lines=[(n, "f", "likes", line) for n, line in enumerate(lines)],
    )
    assert collect_rows(streams.stream_loading_job(spark, input_dir, folder)) == [
        ("al", "m", 2.0, DAYS[1], 4, 2)
    ]
    job = LoadingStream(spark, folder, SCHEMA, RATINGS_JOB, "likes")
    reasons = {1: "bad weight", 2: "null line", 3: "wrong field count"}
    assert_same_rows(
        job.rejected.read(),
        [(n, "f", reason, lines[n]) for n, reason in reasons.items()],
    )
    assert_same_rows(job.status.read().drop("increment"), [(1, 1), (0, 2), (1, 0)])


def test_violations_are_counted_per_table_and_rule(spark, tmp_path, folder):
    persons = [("al", None, -1), ("bo", None, -2), ("cy", None, 3)]
    likes = [(1, "al", "m"), (2, "al", "m"), (3, "al", None), (4, "al", "gone")]
    profiles.validate_graph(
        spark,
        write_tables(spark, tmp_path, persons=persons, movies=[("m",)], likes=likes),
        folder,
    )
    like_violations = [
        ("likes", rule, 1) for rule in ("superseded", "null_end", "dangling_end")
    ]
    assert_same_rows(
        spark.read.parquet(f"{folder}/counts"),
        [("persons", "negative_uint", 2), *like_violations],
    )


def test_typed_batches_reorient_edges_and_count_dropped_lines(spark, tmp_path, folder):
    payloads = {
        "vertex_batch_0": "Person|7|1 |1\nCompany|7|1 |0\nAlien|1|1 |0\nPerson|3|1 |0\nCompany|9|1 |0\n",
        "edge_batch_0": "Work|9|3\nWork|7|7\nColleague|3|7\nColleague|3|9\nWork|3\n",
    }
    rows = [
        (n, "t", "typed", *message, DAYS[0])
        for n, message in enumerate(payloads.items())
    ]
    edges_df = messages.reindex_typed_batches(
        spark, write_tables(spark, tmp_path, batch_messages=rows), folder
    )
    assert_same_rows(
        edges_df,
        [("t", 0, "Work", 1, 1), ("t", 0, "Work", 0, 0), ("t", 0, "Colleague", 1, 0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/dropped_lines"),
        [("t", 0, "vertex", 1), ("t", 0, "edge", 2)],
    )


def test_snapshots_list_active_edges_per_tick(spark, tmp_path, folder):
    persons = [
        (v_id, *[None] * 6, DAYS[0], left_at)
        for v_id, left_at in [("al", None), ("bo", None), ("cy", DAYS[2])]
    ]
    friendships = [
        (1, "al", "bo", DAYS[0], None),
        (2, "bo", "al", DAYS[2], DAYS[3]),
        (3, "cy", "al", DAYS[1], None),
    ]
    input_dir = write_tables(spark, tmp_path, persons=persons, friendships=friendships)
    temporal.temporal_snapshots(
        spark, input_dir, folder, Ticks(DAYS[0], datetime(2024, 3, 9))
    )
    active_edges = [(DAYS[1], "al", "cy"), (DAYS[2], "al", "bo"), (DAYS[3], "al", "bo")]
    assert_same_rows(spark.read.parquet(f"{folder}/edges"), active_edges)


def test_evaluation_stream_records_precision_and_recall_per_class(
    spark, tmp_path, folder
):
    negative, positive = [1.0, 0.0], [0.0, 1.0]
    samples = enumerate(
        [
            (positive, 1.0),
            (positive, 0.0),
            (negative, 0.0),
            (negative, 0.0),
            (negative, 7.0),
        ]
    )
    rows = [
        (n, 1, "classification", n // 2, True, *sample, DAYS[0])
        for n, sample in samples
    ]
    streams.stream_evaluation_metrics(
        spark, write_tables(spark, tmp_path, predictions=2 * rows), folder
    )
    metrics_df = (
        RunningEvaluation(spark, folder)
        .classes.read()
        .select("class", "class_precision", "class_recall")
    )
    assert_same_rows(metrics_df, [(0, 1.0, 2 / 3), (1, 0.5, 1.0)])
