"""Event-time sliding window aggregation that records late readings as corrections."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.functions.times import EPOCH, as_instant, add_seconds
from knotwork.functions.vectors import is_finite
from knotwork.plans.frames import union_all
from knotwork.plans.workspace import materialize_with_metrics
from knotwork.streaming.event_time import Watermark
from knotwork.streaming.job import StreamJob
from knotwork.streaming.tables import OverwriteTable, aggregate_by

# Statistic name -> (data type, aggregate expression, function that merges partial aggregates).
STATISTICS = {
    "readings": ("bigint", "count(*)", "sum"),
    "valued": ("bigint", "count(value)", "sum"),
    "min_value": ("double", "min(value)", "min"),
    "max_value": ("double", "max(value)", "max"),
    "sum_value": ("double", "sum(value)", "sum"),
}
CELL = ["end_second", "group"]
HOUR_SQL = "unix_seconds(at) div 3600 AS hour"


@dataclass(frozen=True)
class WindowConfig:
    """Windows of `period` seconds that end at every multiple of `step`, and close more than `delay` seconds later."""

    period: int
    step: int
    delay: int

    def __post_init__(self):
        if min(self.period, self.step) < 1 or self.delay < 0:
            raise ValueError(
                "Windows need a period and a step of a second or more, and a delay of none or more."
            )

    def spread(self, readings: DataFrame) -> DataFrame:
        """Explode each reading into one row per `window` that contains it.

        Spark does not support gaps between windows, so readings that fall in a gap are filtered out afterwards.
        """
        duration = max(self.period, self.step)
        window = F.window(
            "at",
            *(
                f"{seconds} seconds"
                for seconds in (duration, self.step, -duration % self.step)
            ),
        )
        return readings.withColumn("window", window).where(
            f"at >= window.end - INTERVAL {self.period} SECONDS"
        )


class WindowedStatisticsStream(StreamJob):
    """Computes `STATISTICS` per window and group from readings `(id, at, value, group columns...)`.

    Non-finite values are treated as null. The state store holds only open windows. Once the watermark passes a
    window, it is finalized in `closed`. Spark drops late data for closed windows, so the raw readings also bypass
    the aggregation, and those whose window was not updated go to `corrections`.

    With `unique`, readings are deduplicated by id. The state store tracks the ids for open windows; only late
    readings are looked up, by hour, in the table of all seen ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group_ddl: str,
        window_config: WindowConfig,
        unique: bool,
    ):
        super().__init__(spark, folder)
        self._group = StructType.fromDDL(group_ddl).names
        self._windowing = window_config
        self._unique = unique
        self.keep_settings(
            group=self._group,
            period=window_config.period,
            step=window_config.step,
            unique=unique,
        )
        # Spark closes a window as soon as the watermark reaches its end; add 1 ms so `delay` must be strictly exceeded.
        self._watermark = Watermark(
            spark, f"{folder}/watermark", 1000 * window_config.delay + 1
        )
        statistics_ddl = ", ".join(
            f"{name} {data_type}" for name, (data_type, _, _) in STATISTICS.items()
        )
        schema = f"window_end timestamp_ntz, {group_ddl}, {statistics_ddl}"
        self.open = OverwriteTable(spark, f"{folder}/open", schema)
        self.closed = self.table("closed", schema)
        self.corrections = self.table("corrections", schema, self._merged)
        self._ids = self.table("ids", "hour bigint, id bigint")

    def plan(self, stream: DataFrame) -> DataFrame:
        readings = stream.where("at IS NOT NULL").selectExpr(
            "id",
            f"{as_instant('at')} AS at",
            f"if({is_finite('value')}, value, NULL) AS value",
            f"struct({', '.join(self._group)}) AS group",
        )
        windowed = self._windowing.spread(
            self._watermark.applied_to(readings, "at")
        ).drop("at")
        windowed = (
            windowed.dropDuplicates(["window", "id"]) if self._unique else windowed
        )
        return union_all(
            [
                _with_window_end(_aggregate_statistics(windowed, "window", "group")),
                readings,
            ]
        )

    def update(self, batch_df: DataFrame, increment: int) -> None:
        batch_df, metrics = materialize_with_metrics(
            batch_df, latest_ms="max(unix_millis(at))"
        )
        self._watermark.advance(increment, metrics["latest_ms"])
        readings = batch_df.where("at IS NOT NULL").select("id", "at", "value", "group")
        updated_stats = batch_df.where("at IS NULL").select(*CELL, *STATISTICS)
        late_readings = _with_window_end(self._windowing.spread(readings)).join(
            updated_stats, CELL, "left_anti"
        )
        outputs = {}
        if self._unique:
            late_readings = self._first_copies(late_readings, increment)
            outputs[self._ids] = readings.selectExpr(
                HOUR_SQL, "id"
            ).sortWithinPartitions("hour")
        latest_exprs = {name: f"max_by({name}, readings)" for name in STATISTICS}
        running_stats = self.open.read(before=increment).unionByName(
            self._stored(updated_stats)
        )
        running_stats = aggregate_by(["window_end", *self._group], **latest_exprs)(
            running_stats
        )
        is_closed = f"window_end <= {add_seconds(EPOCH, f'{self._watermark.during(increment) // 1000}L')}"
        outputs[self.closed], outputs[self.open] = running_stats.where(
            is_closed
        ), running_stats.where(f"NOT ({is_closed})")
        self.add_all(
            increment,
            outputs
            | {
                self.corrections: self._stored(
                    _aggregate_statistics(late_readings, *CELL)
                )
            },
        )

    def result(self) -> DataFrame:
        """Merge closed windows, open windows and corrections, replacing the sum with the mean."""
        tables = (self.closed, self.open, self.corrections)
        num_committed = min(len(table.increments()) for table in tables)
        merged = self._merged(
            union_all(table.read(before=num_committed) for table in tables)
        )
        return merged.selectExpr(
            "* EXCEPT (sum_value)", "try_divide(sum_value, valued) AS avg_value"
        )

    def _first_copies(self, late_readings: DataFrame, increment: int) -> DataFrame:
        late_readings, metrics = materialize_with_metrics(
            late_readings.distinct().selectExpr("*", HOUR_SQL),
            hours="to_json(collect_set(hour))",
        )
        seen_ids = self._ids.read(before=increment).where(
            f"hour IN ({metrics['hours'][1:-1] or 'NULL'})"
        )
        return late_readings.join(seen_ids, ["hour", "id"], "left_anti")

    def _stored(self, window_stats: DataFrame) -> DataFrame:
        return window_stats.selectExpr(
            f"{add_seconds(EPOCH, 'end_second')} AS window_end", "group.*", *STATISTICS
        )

    def _merged(self, partial_stats: DataFrame) -> DataFrame:
        merge_exprs = {
            name: f"{merge_fn}({name})" for name, (_, _, merge_fn) in STATISTICS.items()
        }
        return aggregate_by(["window_end", *self._group], **merge_exprs)(partial_stats)


def _aggregate_statistics(readings: DataFrame, *keys: str) -> DataFrame:
    return aggregate_by(
        keys, **{name: sql for name, (_, sql, _) in STATISTICS.items()}
    )(readings)


def _with_window_end(df: DataFrame) -> DataFrame:
    return df.selectExpr("* EXCEPT (window)", "unix_seconds(window.end) AS end_second")
