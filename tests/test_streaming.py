"""Streams must not care about arrival order, pauses or increments that are delivered twice."""

import re
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from knotwork.jobs import messages, streams
from knotwork.jobs.tables import TABLE_SCHEMAS
from knotwork.plans.frames import create_local_dataframe
from knotwork.sources.messages import (
    MessageLayout,
    ParsedMessages,
    as_messages,
    from_kafka_records,
    to_kafka_records,
)
from knotwork.streaming import tables
from knotwork.streaming.batches import BatchPairing
from knotwork.streaming.job import StreamJob, replay_as_stream
from tests.support import assert_same_rows, collect_rows

STREAMING_CASES = [
    (streams.stream_loading_job, "load_lines", streams.STREAMED_LIKES_SQL),
    (streams.stream_pair_batches, "batch_messages", streams.PAIRED_BATCHES_SQL),
    (streams.stream_running_metrics, "predictions", streams.RUNNING_ACCURACY_SQL),
    (streams.stream_evaluation_metrics, "predictions", streams.RUNNING_EVALUATION_SQL),
    (streams.stream_degree_counts, "likes", streams.PARTNER_COUNTS_SQL),
    (streams.stream_temporal_snapshots, "friendships", streams.DAILY_TOTALS_SQL),
    (streams.stream_system_metrics, "events", streams.HOURLY_DATAPOINTS_SQL),
    (
        streams.stream_query_performance,
        "query_calls",
        streams.SLIDING_CALL_STATISTICS_SQL,
    ),
    (streams.stream_live_snapshots, "friendships", streams.COMPLETED_DAY_TOTALS_SQL),
]


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    STREAMING_CASES,
    ids=[job.__name__ for job, _, _ in STREAMING_CASES],
)
def test_a_growing_source_and_a_crash_after_writing(
    spark, odd, tmp_path, folder, monkeypatch, job, source, statement
):
    shutil.copy(f"{odd.folder}/persons.parquet", tmp_path)
    shuffled = pq.read_table(f"{odd.folder}/{source}.parquet")
    process = StreamJob.process
    (tmp_path / f"{source}.parquet").mkdir()

    def arrive(*numbers):
        for n in numbers:
            pq.write_table(shuffled[n::4], tmp_path / f"{source}.parquet/{n}.parquet")

    def crash_after_writing(self, rows, increment):
        process(self, rows, increment)
        raise OSError("This failure is made up for the test.")

    monkeypatch.setattr("knotwork.streaming.job.REPLAY_STEPS", 1)
    arrive(0)
    job(spark, str(tmp_path), folder)
    arrive(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "process", crash_after_writing)
        job(spark, str(tmp_path), folder)
    arrive(2, 3)
    assert_same_rows(
        job(spark, str(tmp_path), folder), odd.database.sql(statement).fetchall()
    )


def test_increments_are_bounded_by_bytes(spark, tmp_path, folder):
    source, sizes = str(tmp_path / "numbers"), []
    spark.range(0, 8000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id"
    ).write.parquet(source)
    writer = replay_as_stream(
        spark, source, "id bigint", folder, increment_bytes=12_000
    ).writeStream.trigger(availableNow=True)
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer.foreachBatch(
        lambda rows, _: sizes.append(rows.count())
    ).start().awaitTermination()
    assert sizes == [1000] * 8


def test_a_lookup_reads_one_bucket_and_compaction_spares_large_parts(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = tables.IncrementalTable(spark, folder, "id bigint", lookup=["id"])
    table.add(0, spark.range(5, 100_000))
    large = set(table.read().inputFiles())
    for increment in range(1, 5):
        table.add(increment, spark.range(increment, increment + 1))
    assert large < set(table.read().inputFiles()) and table.read().count() == 99_999
    found = table.read(among=spark.range(3, 4))
    found.explain("formatted")
    assert collect_rows(found) == [(3,)] and re.search(
        r"PartitionFilters: .*bucket_no#\d+ = \d", capsys.readouterr().out
    )


def test_compaction_keeps_every_increment_once(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = tables.IncrementalTable(
        spark, folder, "k bigint, v bigint", tables.keep_latest_by("k")
    )
    for increment in (0, 1, 2, 3, 3, 1):
        table.add(
            increment,
            spark.range(increment, 4).selectExpr("id AS k", f"{increment}L AS v"),
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3)])
    assert_same_rows(table.read(before=2), [(0, 0), (1, 1), (2, 1), (3, 1)])


def test_messages_wait_for_their_companions(spark, tmp_path, folder):
    job = BatchPairing(spark, folder)
    topic = str(tmp_path / "topic")

    def deliver(*keys):
        rows = [
            (number, "t", "plain", key, f"payload {number}", datetime(2024, 1, 1))
            for number, key in keys
        ]
        create_local_dataframe(spark, rows, TABLE_SCHEMAS["batch_messages"]).write.mode(
            "append"
        ).parquet(topic)
        return job.catch_up(
            spark.readStream.schema(TABLE_SCHEMAS["batch_messages"]).parquet(topic)
        )

    assert deliver(
        (5, "edge_batch_1"), (6, "vertex_batch_01"), (7, None), (8, "vertex_batch_2")
    ).isEmpty()
    paired = deliver((9, "vertex_batch_1"), (3, "edge_batch_1"), (7, None))
    assert collect_rows(
        paired.select("batch_no", "vertex.payload", "edge.message_id")
    ) == [(1, "payload 9", 3)]
    assert collect_rows(job.unpaired()) == [("t", 2, 8, None)]
    assert_same_rows(job.rejected.read(), [(6, "t", "vertex_batch_01"), (7, "t", None)])

    def written() -> int:
        return spark.read.parquet(f"{folder}/paired/parts/*").count()

    deliver((9, "vertex_batch_1"), (4, "edge_batch_1"))
    assert written() == 1
    corrected = deliver((2, "edge_batch_1")).selectExpr(
        "vertex.payload", "edge.payload AS edge_payload"
    )
    assert written() == 2 and collect_rows(corrected) == [("payload 9", "payload 2")]


def test_workers_divide_the_batches(spark, odd):
    first, second = (
        streams.stream_pair_batches(spark, odd.folder, worker=worker, workers=2)
        for worker in (0, 1)
    )
    assert not first.isEmpty() and not second.isEmpty()
    assert_same_rows(
        first.union(second), odd.database.sql(streams.PAIRED_BATCHES_SQL).fetchall()
    )


def test_published_messages_parse_back(spark):
    attributes = {
        "x": "array<double>",
        "at": "timestamp_ntz",
        "counts": "map<string,bigint>",
        "flag": "boolean",
    }
    columns = ", ".join(
        [
            "batch_id bigint, position int, vid bigint",
            *map(" ".join, attributes.items()),
        ]
    )
    rows = [
        (0, 0, 99, [1.5, -2.0], datetime(1960, 1, 1), [("tv", 2), ("a b", -1)], True),
        (0, 1, 8, None, None, [], None),
    ]
    sent = as_messages(
        create_local_dataframe(spark, rows, columns),
        "vertex",
        ["vid", *attributes],
        delimiter="|$",
    )
    stamped = ("'t' AS topic", "0L AS offset", "timestamp_millis(1500) AS timestamp")
    received = from_kafka_records(to_kafka_records(sent).selectExpr("*", *stamped))
    assert received.first().sent_at == datetime(1970, 1, 1, 0, 0, 1, 500_000)
    parsed = ParsedMessages(
        received, MessageLayout(attributes, {}, delimiter="|$")
    ).vertices()
    assert_same_rows(
        parsed.selectExpr(
            "batch_no",
            "local_index",
            "vid",
            "x",
            "at",
            "map_from_entries(counts)",
            "flag",
        ),
        rows,
    )


def test_publishing_again_leaves_one_message_per_key(spark, medium, folder):
    messages.publish_batch_messages(spark, medium.folder, folder)
    rows = messages.publish_batch_messages(
        spark, medium.folder, folder, delimiter=";"
    ).collect()
    assert len(rows) == 3 and all(";" in row.payload for row in rows)
    assert {path.name for path in Path(folder).glob("parts/*/partition_no=*")} == {
        f"partition_no={n}" for n in range(3)
    }
