"""Watermark tracking and event-time timers for streams that must not drop late rows."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from knotwork import files
from knotwork.functions.json_values import from_json_text, to_json_text
from knotwork.plans.frames import get_shuffle_partitions


class Watermark:
    """Tracks the maximum event time seen minus a delay, in epoch milliseconds.

    Spark does not expose its watermark to `foreachBatch`, so this class mirrors it in one file per micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, delay_ms: int):
        if delay_ms < 0:
            raise ValueError("The allowed delay cannot be negative.")
        self._spark = spark
        self._folder = folder
        self._delay_ms = delay_ms

    def applied_to(self, stream: DataFrame, event_time_column: str) -> DataFrame:
        return stream.withWatermark(event_time_column, f"{self._delay_ms} milliseconds")

    def during(self, batch_id: int) -> int:
        """Return the watermark set by earlier micro-batches, which Spark uses to evict state and fire timers."""
        return files.read_json(self._spark, self._file(batch_id - 1)) if batch_id else 0

    def advance(self, batch_id: int, max_event_time_ms: int | None) -> None:
        if not files.exists(self._spark, self._file(batch_id)):
            watermark_ms = max(
                self.during(batch_id), (max_event_time_ms or 0) - self._delay_ms
            )
            files.publish_json(self._spark, self._file(batch_id), watermark_ms)

    def _file(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id:012d}.json"


def buffer_until_watermark(stream: DataFrame, watermark: Watermark) -> DataFrame:
    """Emit the `row` struct of each `(row, due_ms, at)` once the watermark on `at` has passed `due_ms`.

    Rows are buffered in keyed state with a timeout and evicted when emitted. Rows with a null `due_ms` are never
    emitted. To keep Spark from dropping late rows, each is split into a payload row with no event time and a
    timestamp-only row that advances the watermark.
    """
    row_type = dict(stream.dtypes)["row"]
    payload_sql = to_json_text("`row`", row_type)
    split_rows = stream.selectExpr(
        f"stack(2, NULL, due_ms, {payload_sql}, at, NULL, NULL) AS (at, due_ms, packed)"
    )
    pending = watermark.applied_to(split_rows, "at").where(
        "if(at IS NULL, due_ms IS NOT NULL, false)"
    )
    salted = pending.withColumn(
        "lane",
        F.pmod(
            F.xxhash64("packed"), F.lit(get_shuffle_partitions(stream.sparkSession))
        ),
    )
    emitted = salted.groupBy("due_ms", "lane").applyInPandasWithState(
        _buffer_rows_in_state,
        "packed string",
        "waiting array<string>",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return emitted.selectExpr(f"inline(array({from_json_text('packed', row_type)}))")


def _buffer_rows_in_state(
    key: tuple[int, int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    due_ms = int(key[0])
    buffered_rows = [
        *(state.get[0] if state.exists else ()),
        *(row for pdf in arrivals for row in pdf["packed"]),
    ]
    if due_ms < max(state.getCurrentWatermarkMs(), 1):
        state.remove()
        yield pd.DataFrame({"packed": buffered_rows})
    else:
        state.update((buffered_rows,))
        state.setTimeoutTimestamp(due_ms)
