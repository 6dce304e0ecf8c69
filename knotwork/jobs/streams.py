"""Streaming jobs. Each replays its source table in micro-batches, and resumes if `output_dir` contains a checkpoint.

A resumed job also processes source files added since the last run. `increment_bytes` limits the micro-batch size.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.text import split_lines
from knotwork.jobs.evaluation import CLASSIFICATION_TARGET_FILTER, WITH_CLASSIFIED_SQL
from knotwork.jobs.loading import RATINGS_JOB, WITH_VALID_LINES_SQL
from knotwork.jobs.messages import WITH_MESSAGES_SQL
from knotwork.jobs.monitoring import as_datapoints
from knotwork.jobs.tables import TABLE_SCHEMAS, SCHEMA, as_feed, open_graph, table_path
from knotwork.jobs.temporal import with_snapshots_sql
from knotwork.jobs.upserts import POINTS_OPERATORS, WEIGHT_OPERATORS
from knotwork.learning.temporal import Ticks
from knotwork.operators.monitoring import (
    ALL_DATAPOINTS,
    MAX_PERIOD_SECONDS,
    DatapointFilter,
)
from knotwork.plans.workspace import resolve_output_folder, tidy
from knotwork.streaming.batches import BatchPairing
from knotwork.streaming.counters import DegreeCounts, RunningAccuracy, RunningEvaluation
from knotwork.streaming.edges import EdgeStream
from knotwork.streaming.job import INCREMENT_BYTES, StreamJob, replay_as_stream
from knotwork.streaming.loading import LoadingStream
from knotwork.streaming.snapshots import LiveSnapshots, SnapshotStream
from knotwork.streaming.vertices import VertexStream
from knotwork.streaming.windows import WindowedStatisticsStream, WindowConfig

JANUARY_TO_APRIL_TICKS = Ticks(datetime(2024, 1, 1), datetime(2024, 5, 1))
OPEN_ENDED_TICKS = Ticks(datetime(2024, 1, 1))
HOURLY_WINDOW = WindowConfig(period=3600, step=3600, delay=3600)
TEN_SECOND_SLIDING_WINDOW = WindowConfig(period=10, step=5, delay=60)


def _replay_table(
    job: StreamJob, data_dir: str, table_name: str, increment_bytes: int
) -> DataFrame:
    return replay_as_stream(
        job.spark,
        table_path(data_dir, table_name),
        TABLE_SCHEMAS[table_name],
        job.folder,
        increment_bytes,
    )


@tidy
def stream_loading_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Stream raw likes lines into a Likes table, recording rejected lines and the job status."""
    job = LoadingStream(
        spark,
        resolve_output_folder(spark, output_dir, "stream"),
        SCHEMA,
        RATINGS_JOB,
        "likes",
    )
    likes = job.catch_up(_replay_table(job, data_dir, "load_lines", increment_bytes))
    return likes.withColumnsRenamed({"from_id": "person_id", "to_id": "movie_id"})


STREAMED_LIKES_SQL = f"""{WITH_VALID_LINES_SQL}
SELECT person_id, movie_id, arg_max(weight, line_id) AS weight, arg_max(liked_at, line_id) AS liked_at,
    max(line_id) AS line_id, count(*) AS writes
FROM like_lines GROUP BY person_id, movie_id
"""


@tidy
def stream_upserts_and_deletes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    graph_dir: str | None = None,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Apply streaming upserts and deletes to persons and their points. Permanently deleted ids are never reinserted."""
    graph = open_graph(spark, data_dir, graph_dir, "Person")
    job = VertexStream(
        resolve_output_folder(spark, output_dir, "stream"),
        graph,
        "Person",
        {"points": POINTS_OPERATORS},
    )
    persons = job.catch_up(
        _replay_table(job, data_dir, "write_requests", increment_bytes)
    )
    return persons.withColumnRenamed("v_id", "person_id")


@tidy
def stream_edge_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    graph_dir: str | None = None,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Apply streaming edge upserts and vertex deletes to Likes, stored as a graph in the `graph` subfolder."""
    graph = open_graph(spark, data_dir, graph_dir, "Likes")
    job = EdgeStream(
        resolve_output_folder(spark, output_dir, "stream"),
        graph,
        "Likes",
        {"weight": WEIGHT_OPERATORS},
    )
    likes = job.catch_up(
        _replay_table(job, data_dir, "write_requests", increment_bytes)
    )
    return likes.selectExpr(
        "from_id AS person_id", "to_id AS movie_id", "weight", "writes"
    )


@tidy
def stream_pair_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    worker: int = 0,
    workers: int = 1,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Emit each training batch once its vertex and edge messages have both arrived."""
    job = BatchPairing(
        spark, resolve_output_folder(spark, output_dir, "stream"), worker, workers
    )
    return job.catch_up(
        _replay_table(job, data_dir, "batch_messages", increment_bytes)
    ).selectExpr(
        "topic",
        "batch_no",
        "vertex.message_id AS vertex_message",
        "edge.message_id AS edge_message",
        f"bigint(size({split_lines('vertex.payload')})) AS vertex_lines",
        f"bigint(size({split_lines('edge.payload')})) AS edge_lines",
        "greatest(vertex.sent_at, edge.sent_at) AS completed_at",
    )


PAIRED_BATCHES_SQL = f"""{WITH_MESSAGES_SQL}
SELECT topic, batch_no, v.message_id AS vertex_message, e.message_id AS edge_message,
    len(v.lines) AS vertex_lines, len(e.lines) AS edge_lines, greatest(v.sent_at, e.sent_at) AS completed_at
FROM messages v JOIN messages e USING (topic, batch_no) WHERE v.half = 'vertex' AND e.half = 'edge'
"""


@tidy
def stream_running_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Maintain the running accuracy of each classification run, per batch."""
    job = RunningAccuracy(spark, resolve_output_folder(spark, output_dir, "stream"))
    return job.catch_up(
        _replay_table(job, data_dir, "predictions", increment_bytes).where(
            CLASSIFICATION_TARGET_FILTER
        )
    )


RUNNING_ACCURACY_SQL = f"""{WITH_CLASSIFIED_SQL}
SELECT run_id, batch_no, count(*) AS examples, count(*) FILTER (actual = predicted) AS correct,
    (sum(examples) OVER so_far)::BIGINT AS running_examples,
    sum(correct) OVER so_far / running_examples AS running_accuracy
FROM classified GROUP BY run_id, batch_no WINDOW so_far AS (PARTITION BY run_id ORDER BY batch_no)
"""


@tidy
def stream_evaluation_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Incrementally update each run's loss, confusion matrix, regression errors, and per-class precision and recall."""
    job = RunningEvaluation(spark, resolve_output_folder(spark, output_dir, "stream"))
    return job.catch_up(
        _replay_table(job, data_dir, "predictions", increment_bytes).where("is_target")
    )


RUNNING_EVALUATION_SQL = f"""{WITH_CLASSIFIED_SQL},
outcomes AS (
    SELECT run_id, 'classification' AS task, batch_no, loss, NULL AS error FROM classified
    UNION ALL SELECT run_id, task, batch_no, (scores[1] - y) ** 2, scores[1] - y
    FROM (SELECT DISTINCT * FROM predictions)
    WHERE task = 'regression' AND is_target AND len(scores) = 1 AND isfinite(scores[1]) AND isfinite(y)),
steps AS (
    SELECT run_id, task, batch_no, (sum(count(*)) OVER so_far)::BIGINT AS examples, avg(avg(loss)) OVER so_far AS loss,
        sum(sum(error * error)) OVER so_far / examples AS mse, sum(sum(abs(error))) OVER so_far / examples AS mae
    FROM outcomes GROUP BY run_id, task, batch_no WINDOW so_far AS (PARTITION BY run_id, task ORDER BY batch_no)),
cells AS (
    SELECT run_id, task, s.batch_no, actual, predicted, count(*) AS n
    FROM steps s JOIN classified c USING (run_id) WHERE task = 'classification' AND c.batch_no <= s.batch_no
    GROUP BY ALL),
matrices AS (
    SELECT run_id, task, batch_no,
        list(struct_pack(actual, predicted, examples := n) ORDER BY actual, predicted) AS confusion
    FROM cells GROUP BY ALL)
SELECT run_id, task, batch_no, examples, loss, confusion, mse, sqrt(mse) AS rmse, mae
FROM steps LEFT JOIN matrices USING (run_id, task, batch_no)
"""


@tidy
def stream_degree_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Incrementally update the degree (distinct neighbor count) of each person and movie from the likes feed."""
    job = DegreeCounts(
        spark, resolve_output_folder(spark, output_dir, "stream"), "Person", "Movie"
    )
    writes = as_feed(
        _replay_table(job, data_dir, "likes", increment_bytes), "Likes"
    ).withColumnRenamed("liked_at", "at")
    return job.catch_up(writes).withColumnRenamed("last_at", "last_liked_at")


PARTNER_COUNTS_SQL = """
WITH ends(v_type, v_id, partner, liked_at) AS (
    SELECT 'Person', person_id, movie_id, liked_at FROM likes
    UNION ALL SELECT 'Movie', movie_id, person_id, liked_at FROM likes)
SELECT v_type, v_id, count(DISTINCT partner) AS degree, max(liked_at) AS last_liked_at
FROM ends WHERE v_id IS NOT NULL AND partner IS NOT NULL GROUP BY ALL
"""


@tidy
def stream_temporal_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ticks: Ticks = JANUARY_TO_APRIL_TICKS,
    graph_dir: str | None = None,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Maintain daily totals of the friendship graph, correcting past days when late writes arrive."""
    person_spans = ticks.spans(
        open_graph(spark, data_dir, graph_dir, "Person").table("Person"),
        "joined_at",
        "left_at",
    )
    job = SnapshotStream(
        resolve_output_folder(spark, output_dir, "stream"), person_spans, ticks
    )
    return _daily_totals(job, data_dir, increment_bytes)


@tidy
def stream_live_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ticks: Ticks = OPEN_ENDED_TICKS,
    delay_days: float = 2,
    graph_dir: str | None = None,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Publish each day's friendship graph totals once the event-time watermark of the feed passes that day."""
    person_spans = ticks.spans(
        open_graph(spark, data_dir, graph_dir, "Person").table("Person"),
        "joined_at",
        "left_at",
    )
    job = LiveSnapshots(
        resolve_output_folder(spark, output_dir, "stream"),
        person_spans,
        ticks,
        timedelta(days=delay_days),
    )
    return _daily_totals(job, data_dir, increment_bytes)


def _daily_totals(
    job: SnapshotStream, data_dir: str, increment_bytes: int
) -> DataFrame:
    feed = _replay_table(job, data_dir, "friendships", increment_bytes)
    writes = feed.toDF("write_id", "from_id", "to_id", "valid_from", "valid_to")
    return job.catch_up(writes).toDF(
        "tick", "present_persons", "live_edges", "connected_persons"
    )


_TOTALS_PER_DAY_SQL = """
SELECT tick, (SELECT count(*) FROM presence p WHERE p.tick = d.tick AND present) AS present_persons,
    count(ends) // 2 AS live_edges, count(DISTINCT person_id) AS connected_persons
FROM (SELECT unnest((FROM days)) AS tick) d LEFT JOIN live USING (tick) GROUP BY tick
"""

DAILY_TOTALS_SQL = with_snapshots_sql("2024-01-01", "2024-04-30") + _TOTALS_PER_DAY_SQL

COMPLETED_DAY_TOTALS_SQL = f"""{with_snapshots_sql("2024-01-01", "2024-12-31")} {_TOTALS_PER_DAY_SQL}
HAVING tick < (SELECT max(connect_day) FROM friendships WHERE from_id <> to_id) - INTERVAL 2 DAY
"""


@tidy
def stream_system_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only: DatapointFilter = ALL_DATAPOINTS,
    windowing: WindowConfig = HOURLY_WINDOW,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Aggregate streaming monitoring datapoints by time window (hourly by default), category and host."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    job = WindowedStatisticsStream(
        spark, folder, "category string, host bigint", windowing, unique=False
    )
    datapoints = only.apply(
        as_datapoints(_replay_table(job, data_dir, "events", increment_bytes))
    )
    return job.catch_up(
        datapoints.withColumnsRenamed({"event_id": "id", "ts": "at"})
    ).selectExpr(
        f"window_end - INTERVAL {windowing.period} SECONDS AS window_start",
        "category",
        "host",
        "readings AS datapoints",
        "min_value",
        "max_value",
        "avg_value",
    )


HOURLY_DATAPOINTS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, event_type AS category, user_id AS host, count(*) AS datapoints,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS avg_value
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""


@tidy
def stream_query_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windowing: WindowConfig = TEN_SECOND_SLIDING_WINDOW,
    idle_seconds: float = 1,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Publish sliding-window call statistics per endpoint, and stop once no call has arrived for `idle_seconds`.

    Windows are written to the `closed` table once the watermark passes them. Late calls go to the `corrections` table.
    """
    if windowing.period > MAX_PERIOD_SECONDS:
        raise ValueError(f"Take a period of 1 to {MAX_PERIOD_SECONDS} seconds.")
    job = WindowedStatisticsStream(
        spark,
        resolve_output_folder(spark, output_dir, "stream"),
        "endpoint string",
        windowing,
        unique=True,
    )
    calls = _replay_table(job, data_dir, "query_calls", increment_bytes)
    latencies = calls.selectExpr(
        "call_id AS id", "called_at AS at", "latency_ms AS value", "endpoint"
    )
    return job.follow(latencies, idle_seconds).selectExpr(
        "endpoint",
        "window_end",
        "readings AS calls",
        "valued AS timed",
        *(
            f"{statistic}_value AS {statistic}_ms"
            for statistic in ("min", "max", "avg")
        ),
    )


SLIDING_CALL_STATISTICS_SQL = """
SELECT endpoint, time_bucket(INTERVAL 5 SECOND, called_at) + to_seconds(ahead) AS window_end, count(*) AS calls,
    count(ms) AS timed, min(ms) AS min_ms, max(ms) AS max_ms, avg(ms) AS avg_ms
FROM (
    SELECT DISTINCT call_id, endpoint, called_at, if(isfinite(latency_ms), latency_ms, NULL) AS ms, ahead
    FROM query_calls, (SELECT unnest([5, 10]) AS ahead))
GROUP BY ALL
"""
