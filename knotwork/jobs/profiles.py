"""Jobs that count, profile and validate the graph's data."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph import Vertex
from knotwork.jobs.tables import (
    SCHEMA,
    SOURCE_TABLES,
    WITH_EDGES_SQL,
    open_graph,
    read_feed,
)
from knotwork.operators import statistics
from knotwork.operators.reads import EdgeLookup
from knotwork.operators.validation import find_feed_violations, find_vertex_violations
from knotwork.plans.frames import union_all
from knotwork.plans.workspace import (
    resolve_output_folder,
    run_concurrently,
    tidy,
    write_table,
)

COUNT_CONDITIONS = {
    "Person": "age>=30",
    "Movie": 'genre="drama"',
    "Paper": "train_mask=true",
    "Likes": "weight>=7",
    "Friendship": 'connect_day>="2024-03-01"',
    "Cite": "is_train=true",
}


@tidy
def graph_counts(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] | None = None,
    conditions: Mapping[str, str] = COUNT_CONDITIONS,
    source: Sequence | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Return total and filtered counts per vertex or edge type, optionally restricted to a (type, id) source vertex."""
    return statistics.type_counts(
        open_graph(spark, data_dir, graph_dir),
        types,
        conditions,
        source and Vertex(*source),
    )


TYPE_COUNTS_SQL = f"""{WITH_EDGES_SQL}
SELECT 'Person' AS type_name, NULL::VARCHAR AS from_type, NULL::VARCHAR AS to_type, count(*) AS total,
    count(*) FILTER (age >= 30) AS matching FROM persons
UNION ALL SELECT 'Movie', NULL, NULL, count(*), count(*) FILTER (genre = 'drama') FROM movies
UNION ALL SELECT 'Paper', NULL, NULL, count(*), count(*) FILTER (train_mask) FROM papers
UNION ALL SELECT 'Likes', 'Person', 'Movie', count(*), count(*) FILTER (weight >= 7 AND NOT isnan(weight))
    FROM like_edges
UNION ALL SELECT 'Friendship', 'Person', 'Person', count(*), count(*) FILTER (connect_day >= '2024-03-01')
    FROM friend_edges
UNION ALL SELECT 'Cite', 'Paper', 'Paper', count(*), count(*) FILTER (is_train) FROM cite_edges
"""


@tidy
def edge_counts_per_vertex(
    spark: SparkSession,
    data_dir: str,
    v_type: str = "Person",
    graph_dir: str | None = None,
) -> DataFrame:
    """Compute the out-degree of each `v_type` vertex per edge type, to find hubs and choose sample sizes."""
    counts = statistics.edge_counts_by_type(
        open_graph(spark, data_dir, graph_dir), EdgeLookup(v_type)
    )
    return counts.withColumnRenamed("from_id", SCHEMA.vertex_type(v_type).id_name)


PERSON_EDGE_COUNTS_SQL = f"""{WITH_EDGES_SQL}
SELECT person_id, 'Likes' AS e_type, 'Movie' AS to_type, count(*) AS edges FROM like_edges GROUP BY ALL
UNION ALL SELECT person_id, 'Friendship', 'Person', count(*)
FROM (SELECT unnest(list_distinct([a, b])) AS person_id FROM friend_edges) GROUP BY ALL
"""


@tidy
def attribute_statistics(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] = ("Person", "Paper", "Likes", "Cite"),
    graph_dir: str | None = None,
) -> DataFrame:
    """Report the min, max and mean of numeric attributes, and the count of true values for boolean attributes."""
    return statistics.attribute_statistics(
        open_graph(spark, data_dir, graph_dir, *types), types
    )


ATTRIBUTE_STATISTICS_SQL = f"""{WITH_EDGES_SQL},
numbers(type_name, attribute, v) AS (
    SELECT 'Person', unnest(['age', 'points']), unnest([age, points])::DOUBLE FROM persons
    UNION ALL SELECT 'Paper', unnest(['y', 'impact', 'pub_year']), unnest([y, impact, pub_year]) FROM papers
    UNION ALL SELECT 'Likes', 'weight', weight FROM like_edges
    UNION ALL SELECT 'Cite', unnest(['weight', 'cite_year']), unnest([weight, cite_year]) FROM cite_edges),
flags(type_name, attribute, v) AS (
    SELECT 'Person', 'verified', verified FROM persons
    UNION ALL SELECT 'Paper', unnest(['train_mask', 'val_mask', 'test_mask']),
        unnest([train_mask, val_mask, test_mask]) FROM papers
    UNION ALL SELECT 'Cite', unnest(['is_train', 'is_val']), unnest([is_train, is_val]) FROM cite_edges)
SELECT type_name, attribute, count(v) AS filled, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value,
    NULL::BIGINT AS true_count
FROM (SELECT * REPLACE (if(isfinite(v), v, NULL) AS v) FROM numbers) GROUP BY type_name, attribute
UNION ALL
SELECT type_name, attribute, count(v), NULL, NULL, NULL, count(*) FILTER (v) FROM flags GROUP BY type_name, attribute
"""


@tidy
def attribute_profile(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] = ("Person", "Movie", "Paper"),
    graph_dir: str | None = None,
) -> DataFrame:
    """Report each attribute's kind, completeness and approximate distinct count."""
    return statistics.profile_attributes(
        open_graph(spark, data_dir, graph_dir, *types), types
    )


# For each feed, the attribute that might distinguish repeated writes of the same vertex pair.
CANDIDATE_DISCRIMINATORS = {
    "Likes": "liked_at",
    "Friendship": "connect_day",
    "Cite": "cite_year",
}


@tidy
def edge_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each edge feed, to decide whether its type should be directed or allow parallel edges."""
    return union_all(
        statistics.profile_feed(
            SCHEMA.edge_type(name),
            read_feed(spark, data_dir, name),
            "write_id",
            discriminator,
        )
        for name, discriminator in CANDIDATE_DISCRIMINATORS.items()
    )


FEED_PROFILES_SQL = """
WITH types(e_type, from_type, to_type, directed) AS (
    VALUES ('Likes', 'Person', 'Movie', true), ('Friendship', 'Person', 'Person', false),
        ('Cite', 'Paper', 'Paper', true)),
feeds(e_type, id, a, b, mark) AS (
    SELECT 'Likes', like_id, person_id, movie_id, liked_at::VARCHAR FROM likes
    UNION SELECT 'Friendship', friendship_id, from_id, to_id, connect_day::VARCHAR FROM friendships
    UNION SELECT 'Cite', cite_id, from_id::VARCHAR, to_id::VARCHAR, cite_year::VARCHAR FROM cites),
pairs AS (
    SELECT e_type, a, b, count(*) AS n, count(DISTINCT [mark]) AS marks
    FROM feeds WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL)
SELECT t.*, coalesce(sum(p.n), 0)::BIGINT AS writes, count(p.n) AS pairs,
    count(*) FILTER (p.n > 1) AS repeated_pairs,
    count(*) FILTER (from_type = to_type AND p.a = p.b) AS self_loops,
    count(q.n) FILTER (from_type = to_type AND p.a <> p.b) AS mutual_pairs,
    coalesce(bool_and(p.n = p.marks), true) AS discriminator_unique
FROM types t LEFT JOIN pairs p ON p.e_type = t.e_type
LEFT JOIN pairs q ON q.e_type = p.e_type AND q.a = p.b AND q.b = p.a GROUP BY ALL
"""


@tidy
def validate_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Validate source rows against the schema, write the violations and per-rule counts, and return the violations."""
    graph = open_graph(spark, data_dir, graph_dir)
    folder = resolve_output_folder(spark, output_dir, "validation")

    def validate_type(type_name: str) -> DataFrame:
        if SCHEMA.type(type_name) in SCHEMA.vertex_types:
            type_violations = find_vertex_violations(graph, type_name)
        else:
            type_violations = find_feed_violations(
                graph, type_name, read_feed(spark, data_dir, type_name), "write_id"
            )
        return type_violations.select(
            F.lit(SOURCE_TABLES[type_name]).alias("table_name"), "row_id", "rule"
        )

    violations_per_type = run_concurrently(
        spark, [partial(validate_type, name) for name in SCHEMA.type_names]
    )
    violations = write_table(union_all(violations_per_type), f"{folder}/violations")
    write_table(violations.groupBy("table_name", "rule").count(), f"{folder}/counts")
    return violations


VIOLATIONS_SQL = """
WITH known(v_type, id) AS (
    SELECT 'Person', person_id FROM persons UNION ALL SELECT 'Movie', movie_id FROM movies
    UNION ALL SELECT 'Paper', paper_id::VARCHAR FROM papers),
feeds(table_name, id, a_type, a, b_type, b) AS (
    SELECT 'likes', like_id, 'Person', person_id, 'Movie', movie_id FROM likes
    UNION ALL SELECT 'friendships', friendship_id, 'Person', if(from_id > to_id, to_id, from_id),
        'Person', if(from_id > to_id, from_id, to_id) FROM friendships
    UNION ALL SELECT 'cites', cite_id, 'Paper', from_id::VARCHAR, 'Paper', to_id::VARCHAR FROM cites)
SELECT table_name, id::VARCHAR AS row_id, 'null_end' AS rule FROM feeds WHERE a IS NULL OR b IS NULL
UNION SELECT table_name, f.id::VARCHAR, 'dangling_end'
    FROM feeds f ANTI JOIN known k ON v_type = a_type AND k.id = a WHERE a IS NOT NULL
UNION SELECT table_name, f.id::VARCHAR, 'dangling_end'
    FROM feeds f ANTI JOIN known k ON v_type = b_type AND k.id = b WHERE b IS NOT NULL
UNION SELECT table_name, id::VARCHAR, 'repeated_row' FROM feeds GROUP BY table_name, id HAVING count(*) > 1
UNION SELECT table_name, id::VARCHAR, 'superseded' FROM feeds WHERE a IS NOT NULL AND b IS NOT NULL
    QUALIFY id < max(id) OVER (PARTITION BY table_name, a, b)
UNION SELECT 'persons', person_id, 'negative_uint' FROM persons WHERE age < 0
UNION SELECT 'persons', person_id, 'repeated_set_value' FROM persons WHERE list_unique(tags) < list_count(tags)
UNION SELECT 'persons', person_id, 'uneven_map' FROM persons WHERE len(visits.keylist) <> len(visits.valuelist)
UNION SELECT 'movies', movie_id, 'wrong_length' FROM movies WHERE len(embedding) <> 24
UNION SELECT 'papers', paper_id::VARCHAR, 'wrong_length' FROM papers WHERE len(x) <> 32
"""
