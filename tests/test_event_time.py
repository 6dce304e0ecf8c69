"""Tests for event-time window finalization, timers and automatic stream termination."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from knotwork.learning.temporal import Ticks
from knotwork.plans.frames import create_local_dataframe
from knotwork.streaming.job import StreamJob, file_stream, replay_as_stream
from knotwork.streaming.snapshots import LiveSnapshots
from knotwork.streaming.windows import WindowedStatisticsStream, WindowConfig
from tests.support import assert_same_rows, collect_rows

READING_COLUMNS = "id bigint, at timestamp_ntz, value double, host string"
WRITE_COLUMNS = "write_id bigint, from_id string, to_id string, valid_from timestamp_ntz, valid_to timestamp_ntz"
# Falls in the daylight saving time gap of the test session's time zone.
START_TIME = datetime(2024, 3, 10, 2)


def second(offset: float) -> datetime:
    return START_TIME + timedelta(seconds=offset)


def timestamp_at_day(offset: int | None) -> datetime | None:
    return None if offset is None else START_TIME + timedelta(days=offset)


def deliver(job: StreamJob, rows: list[tuple], schema: str) -> int:
    """Append `rows` as a new source file, restart the job, and return the resulting number of state rows."""
    create_local_dataframe(job.spark, rows, schema).coalesce(1).write.mode(
        "append"
    ).parquet(f"{job.folder}-source")
    query = job.start(
        file_stream(job.spark, f"{job.folder}-source", schema), availableNow=True
    )
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.mark.parametrize(("period", "step"), [(10, 5), (7, 5), (2, 5), (5, 5)])
def test_windows_end_at_multiples_of_step(spark, period, step):
    readings_df = spark.range(-30, 30).selectExpr(
        "id", "timestamp_millis(id * 500) AS at"
    )
    windowed_df = (
        WindowConfig(period, step, 0)
        .spread(readings_df)
        .selectExpr("id", "unix_seconds(window.end)")
    )
    window_ends = range(-30, 30, step)
    assert_same_rows(
        windowed_df,
        [
            (n, end)
            for n in range(-30, 30)
            for end in window_ends
            if end - period <= n / 2 < end
        ],
    )


def test_windows_close_once_evict_state_and_emit_corrections_for_late_data(
    spark, folder
):
    def collect_window_counts(df) -> list[tuple]:
        return sorted(collect_rows(df.select("window_end", "readings")))

    job = WindowedStatisticsStream(
        spark, folder, "host string", WindowConfig(10, 5, 60), unique=True
    )
    first_row = (1, second(1), 4.0, None)
    boundary_row = (2, second(70), float("nan"), None)
    assert deliver(job, [first_row, first_row, boundary_row], READING_COLUMNS) == 2 * 3
    assert collect_window_counts(job.closed.read()) == [(second(5), 1)]

    partially_late_row = (3, second(2), 8.0, None)
    pre_epoch_row = (4, datetime(1969, 1, 1), 1.0, "old")
    history = [(n, second(n), 1.0, "busy") for n in range(100, 1000)]
    rows = [
        first_row,
        partially_late_row,
        partially_late_row,
        pre_epoch_row,
        *history,
        (5, second(5000), None, None),
    ]
    assert deliver(job, rows, READING_COLUMNS) == 2 * 2
    assert collect_window_counts(job.closed.read().where("host IS NULL")) == [
        (second(n), 1 + (n == 10)) for n in (5, 10, 75, 80)
    ]
    assert (
        collect_window_counts(job.corrections.read())[2:] == [(second(5), 1)]
        and len(collect_window_counts(job.open.read())) == 2
    )
    result = collect_rows(job.result())
    assert (
        sum(row[2] for row in result) == 2 * 905
        and (second(5), None, 2, 2, 4.0, 8.0, 6.0) in result
    )
    with pytest.raises(ValueError, match="was started with"):
        WindowedStatisticsStream(
            spark, folder, "host string", WindowConfig(20, 5, 60), unique=True
        )


def test_live_snapshots_emit_ticks_expire_edges_and_apply_late_writes(spark, folder):
    ticks = Ticks(START_TIME)
    vertices_df = create_local_dataframe(
        spark,
        [(name, START_TIME) for name in "abcd"],
        "v_id string, joined timestamp_ntz",
    )
    job = LiveSnapshots(
        folder, ticks.spans(vertices_df, "joined", None), ticks, timedelta(days=1)
    )

    def write_edges(*writes) -> int:
        return deliver(
            job,
            [
                (n, *endpoints, timestamp_at_day(start_day), timestamp_at_day(end_day))
                for n, endpoints, start_day, end_day in writes
            ],
            WRITE_COLUMNS,
        )

    def collect_totals() -> list[tuple]:
        return [row[2:] for row in sorted(collect_rows(job.result()))]

    assert (
        write_edges(
            (2, "ab", 0, 1), (3, "bc", 1, 4), (4, "cd", 4, None), (5, "aa", 50, None)
        )
        == 2
    )
    assert collect_totals() == [(1, 2), (2, 3), (1, 2)] and collect_rows(
        job.current_edges()
    ) == [("b", "c")]
    assert write_edges((1, "cb", 0, None), (6, "ba", 1, 2), (7, "ad", 8, 7)) == 0
    assert collect_totals() == [(0, 0), (2, 3), (2, 3), (1, 2), (2, 3), (1, 2), (1, 2)]
    assert collect_rows(job.current_edges()) == [("c", "d")]
    assert spark.read.parquet(f"{folder}/published/parts/*").count() == 7 + 2


class IdCollector(StreamJob):
    """Stores all IDs and runs a callback in each micro-batch so tests can add source files mid-stream."""

    def __init__(self, spark, folder, on_increment=lambda increment: None):
        super().__init__(spark, folder)
        self._ids = self.table("ids", "id bigint, increment int")
        self._arrive = on_increment

    def update(self, batch_df, increment):
        self._ids.add(increment, batch_df.selectExpr("id", f"{increment} AS increment"))
        self._arrive(increment + 1)

    def result(self):
        return self._ids.read()


def test_running_job_ingests_new_files_and_stops_after_idle_timeout(
    spark, tmp_path, folder
):
    def append_source_file(increment: int) -> None:
        if increment < 3:
            spark.range(increment, increment + 1, numPartitions=1).write.mode(
                "append"
            ).parquet(str(tmp_path / "source"))

    append_source_file(0)
    stream = file_stream(spark, str(tmp_path / "source"), "id bigint")
    assert_same_rows(
        IdCollector(spark, folder, append_source_file).follow(stream, idle_seconds=0.1),
        [(0, 0), (1, 1), (2, 2)],
    )
    start_time = datetime.now()
    assert IdCollector(spark, folder).follow(stream, idle_seconds=1.5).count() == 3
    assert (
        datetime.now() - start_time > timedelta(seconds=1.5)
        and not spark.streams.active
    )


def test_single_file_is_replayed_in_ranges_without_copying(spark, tmp_path, folder):
    pq.write_table(spark.range(8).toArrow(), tmp_path / "lone.parquet")
    stream = replay_as_stream(
        spark, str(tmp_path / "lone.parquet"), "id bigint", folder
    )
    assert [path.name for path in tmp_path.rglob("*.parquet")] == ["lone.parquet"]
    increments_df = (
        IdCollector(spark, folder)
        .catch_up(stream)
        .groupBy("increment")
        .agg({"id": "collect_list"})
    )
    assert sorted(sorted(ids) for _, ids in collect_rows(increments_df)) == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7],
    ]
