"""Jobs that report service monitoring metrics."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs.tables import read_table
from knotwork.operators.monitoring import (
    ALL_DATAPOINTS,
    DatapointFilter,
    summarize_latencies,
    get_latest_datapoints,
)
from knotwork.plans.workspace import tidy


def as_datapoints(events: DataFrame) -> DataFrame:
    return events.withColumnsRenamed({"event_type": "category", "user_id": "host"})


@tidy
def latest_datapoints(
    spark: SparkSession,
    data_dir: str,
    latest: int = 3,
    only: DatapointFilter = ALL_DATAPOINTS,
) -> DataFrame:
    """Return the latest monitoring datapoints for each category and host."""
    datapoints = get_latest_datapoints(
        as_datapoints(read_table(spark, data_dir, "events")), latest, only
    )
    return datapoints.select("category", "host", "rank", "event_id", "ts", "value")


LATEST_DATAPOINTS_SQL = """
SELECT event_type AS category, user_id AS host,
    row_number() OVER (PARTITION BY category, host ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST) AS rank,
    event_id, ts, value
FROM events WHERE ts IS NOT NULL QUALIFY rank <= 3
"""


@tidy
def latency_statistics(
    spark: SparkSession, data_dir: str, seconds: int = 60, segments: int = 10
) -> DataFrame:
    """Report call counts and latency percentiles per endpoint and period."""
    return summarize_latencies(
        read_table(spark, data_dir, "query_calls"), seconds, segments
    )
