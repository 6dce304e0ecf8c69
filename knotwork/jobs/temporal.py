"""Jobs that build point-in-time snapshots from validity intervals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs.tables import WITH_EDGES_SQL, open_graph
from knotwork.learning.temporal import (
    Ticks,
    build_edge_snapshots,
    feature_from_nested_children,
    compute_active_edge_spans,
    build_vertex_snapshots,
)
from knotwork.plans.workspace import (
    materialize,
    resolve_output_folder,
    tidy,
    write_tables,
)

MARCH_TWO_WEEK_TICKS = Ticks(datetime(2024, 3, 1), datetime(2024, 3, 15))


@tidy
def temporal_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ticks: Ticks = MARCH_TWO_WEEK_TICKS,
    graph_dir: str | None = None,
) -> DataFrame:
    """Write per-tick snapshots of persons and active friendships, and return each person's presence and degree."""
    graph = open_graph(spark, data_dir, graph_dir, "Friendship")
    persons = ticks.spans(graph.table("Person"), "joined_at", "left_at")
    friendship_spans = ticks.spans(
        graph.table("Friendship").where("from_id <> to_id"),
        "connect_day",
        "end_day",
        end_inclusive=True,
    )
    active_df = materialize(
        compute_active_edge_spans(friendship_spans, persons, persons)
    )
    tables = {
        "vertices": build_vertex_snapshots(persons, active_df, ticks),
        "edges": build_edge_snapshots(active_df, ticks),
    }
    output_tables = write_tables(
        tables, resolve_output_folder(spark, output_dir, "snapshots")
    )
    return output_tables["vertices"].withColumnRenamed("v_id", "person_id")


def with_snapshots_sql(start_date: str, end_date: str) -> str:
    """Build daily CTEs for person presence (`presence`) and active friendships in both directions (`live`)."""
    return f"""{WITH_EDGES_SQL},
days AS (SELECT generate_series(TIMESTAMP '{start_date}', TIMESTAMP '{end_date}', INTERVAL 1 DAY)),
presence AS (
    SELECT tick, person_id, coalesce(joined_at <= tick AND (left_at IS NULL OR left_at > tick), false) AS present
    FROM (SELECT *, unnest((FROM days)) AS tick FROM persons)),
live AS (
    SELECT p.tick, unnest([a, b]) AS person_id, 1 AS ends
    FROM friend_edges JOIN presence p ON p.person_id = a JOIN presence q ON q.person_id = b AND q.tick = p.tick
    WHERE a <> b AND p.present AND q.present AND connect_day <= p.tick AND (end_day IS NULL OR end_day >= p.tick))
"""


DAILY_DEGREES_SQL = f"""{with_snapshots_sql("2024-03-01", "2024-03-14")}
SELECT tick, person_id, present AS vertex_present, count(ends) AS degree
FROM presence LEFT JOIN live USING (tick, person_id) GROUP BY ALL
"""


@tidy
def temporal_feature_transfer(
    spark: SparkSession,
    data_dir: str,
    ticks: Ticks = MARCH_TWO_WEEK_TICKS,
    graph_dir: str | None = None,
) -> DataFrame:
    """Return the price of each movie's current edition as of each tick."""
    movies = open_graph(spark, data_dir, graph_dir, "Movie").table("Movie")
    prices = feature_from_nested_children(
        movies, ticks, "editions", "valid_from", "valid_to", "price"
    )
    return prices.toDF("tick", "movie_id", "present_editions", "edition_price")


DAILY_PRICES_SQL = """
WITH dated AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-14', INTERVAL 1 DAY)) AS tick
    FROM movies),
valid AS (
    SELECT *, [e FOR e IN editions IF e.valid_from <= tick AND (e.valid_to IS NULL OR e.valid_to > tick)] AS present
    FROM dated)
SELECT tick, movie_id, coalesce(len(present), 0)::INT AS present_editions,
    coalesce(present[-1].price, 0) AS edition_price
FROM valid
"""
