"""Tests for splits, batching, neighbor sampling, tokenization, snapshots and metrics."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from knotwork.jobs import monitoring, profiles
from knotwork.jobs.tables import PERSON, SOURCE_TABLES, load_source_graph
from knotwork.learning.batches import (
    BatchConfig,
    map_batches,
    build_vertex_batches,
    select_worker_batches,
)
from knotwork.learning.features import build_feature_vector_sql
from knotwork.learning.splits import random_split
from knotwork.learning.temporal import (
    Ticks,
    feature_from_child_vertices,
    compute_active_edge_spans,
)
from knotwork.learning.typed_batches import (
    TypeSelection,
    build_mixed_batches,
    typed_subgraph_batches,
)
from knotwork.plans.frames import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, group_by_key, collect_rows, write_tables


@pytest.mark.parametrize("ratios", [[], [-0.1], [1.1], [0.6, 0.7], [0.1] * 4])
def test_invalid_split_ratios_are_rejected(ratios):
    with pytest.raises(ValueError):
        random_split(None, ["Person"], dict(zip("abcd", ratios, strict=False)))


@pytest.mark.parametrize(
    "name", ["full_name", "tags", "visits", "joined_at", "shoe_size"]
)
def test_features_must_be_numeric_attributes(name):
    with pytest.raises(ValueError):
        build_feature_vector_sql(PERSON, ["age", name])


def test_shuffled_batches_are_sharded_across_workers(spark, odd):
    batches_df = build_vertex_batches(
        load_source_graph(spark, odd.folder, "Movie"),
        "Movie",
        BatchConfig(count=7, shuffle=True),
    )
    rows = batches_df.orderBy("batch_id", "position").collect()
    assert (
        [row.v_id for row in rows]
        != sorted(row.v_id for row in rows)
        == list(odd.by_id("movies"))
    )
    assert list(Counter(row.batch_id for row in rows).values()) == [72] * 6 + [68]
    assert sorted(
        row
        for worker in range(3)
        for row in select_worker_batches(batches_df, worker, 3).collect()
    ) == sorted(rows)


def check_neighbor_samples(
    samples: list[tuple], seeds, neighbors: dict, get_fanout
) -> int:
    """Assert that `(hop, vertex, neighbor)` rows form a complete two-hop sample, and return the first hop's size."""
    assert len(set(samples)) == len(samples)
    frontier = set(seeds)
    for hop in (1, 2):
        sampled = group_by_key(
            (vertex, neighbor)
            for sample_hop, vertex, neighbor in samples
            if sample_hop == hop
        )
        assert sampled.keys() <= frontier
        for vertex in frontier:
            assert set(sampled[vertex]) <= neighbors[vertex]
            assert Counter(map(get_fanout, sampled[vertex])) == {
                fanout: min(fanout, n)
                for fanout, n in Counter(map(get_fanout, neighbors[vertex])).items()
            }
        frontier = {
            neighbor
            for sampled_neighbors in sampled.values()
            for neighbor in sampled_neighbors
        }
    return sum(hop == 1 for hop, _, _ in samples)


def fixed_fanout(_vertex) -> int:
    return 10


def check_tokens(tables, tokens_by_paper: dict) -> None:
    """Assert that `{paper: (anchors, distances, context)}` contains the expected tokens."""
    ranked_vertices = sorted(
        tables.linked,
        key=lambda v: (-(((v + 42) * 1664525 + 1013904223) % 2147483647 % 100000), v),
    )
    anchor_distances = [
        brute_force.distances(tables.linked, anchor)
        for anchor in sorted(ranked_vertices[: len(ranked_vertices) // 100])
    ]
    in_degrees = Counter(target for _, target in tables.citations)
    for paper, (anchors, distances, context) in tokens_by_paper.items():
        nearest_anchors = sorted(
            (4 + hops[paper], 12 + n)
            for n, hops in enumerate(anchor_distances)
            if hops.get(paper, 6) <= 5
        )
        assert (
            list(zip(distances, anchors, strict=True))
            == (nearest_anchors + [(0, 0)] * 10)[:10]
        )
        edge_token_counts = Counter(
            {10: len(tables.cited[paper]), 11: in_degrees[paper]}
        )
        unpadded_context = context[: edge_token_counts.total()]
        assert (
            context == (sorted(unpadded_context) + [0] * 10)[:10]
            and Counter(unpadded_context) <= edge_token_counts
        )


def test_typed_subgraphs_include_vertex_data_and_reject_unknown_names(spark, tmp_path):
    persons = [("al", None, 30), ("bo", None, 40), ("cy",)]
    likes = [(1, "bo", "m"), (2, "al", "m")]
    graph = load_source_graph(
        spark,
        write_tables(
            spark, tmp_path, persons=persons, movies=[("m", "Up")], likes=likes
        ),
    )
    edge_selections = {"Likes": TypeSelection()}
    single_batch = BatchConfig(count=1)
    vertex_selections = {
        "Person": TypeSelection(["age"]),
        "Movie": TypeSelection(attributes=["title"]),
    }
    tables = typed_subgraph_batches(
        graph, edge_selections, vertex_selections, single_batch
    )
    assert_same_rows(tables["Person"], [("al", 0, 0, [30.0]), ("bo", 0, 1, [40.0])])
    assert_same_rows(tables["Movie"], [("m", 0, 0, "Up")])
    for invalid_selections in (
        {"Paper": TypeSelection()},
        {"Person": TypeSelection(["shoe_size"])},
    ):
        with pytest.raises(ValueError):
            typed_subgraph_batches(
                graph, edge_selections, invalid_selections, single_batch
            )
    with pytest.raises(ValueError):
        build_mixed_batches(graph, {"Alien": TypeSelection()}, single_batch)


def test_batch_size_limit_applies_only_when_mapping_batches(spark):
    batches_df = BatchConfig(count=2).cut(spark.range(100), ["id"])
    assert_same_rows(batches_df.groupBy("batch_id").count(), [(0, 50), (1, 50)])
    with pytest.raises(PySparkException, match="fits no task"):
        map_batches(
            batches_df,
            lambda batch: batch.append_column("same", batch["id"]),
            "same bigint",
            max_rows=10,
        ).collect()


def test_spans_at_tick_boundaries(spark):
    start = datetime(2024, 3, 10)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    ticks = Ticks(start, start + 5 * hour, hour)
    intervals = [
        (start + hour, start + 3 * hour),
        (start + hour + microsecond, start + 3 * hour + microsecond),
        (start - 9 * hour, None),
        (None, None),
    ]
    intervals_df = create_local_dataframe(
        spark, intervals, "since timestamp_ntz, until timestamp_ntz"
    )
    assert [
        row[2:] for row in collect_rows(ticks.spans(intervals_df, "since", "until"))
    ] == [(1, 2), (2, 3), (0, 4), (5, 4)]
    assert [
        row[3]
        for row in collect_rows(
            ticks.spans(intervals_df, "since", "until", end_inclusive=True)
        )
    ] == [3, 3, 4, 4]


def test_feature_propagates_from_child_vertices_to_parent(spark):
    ticks = Ticks(datetime(2024, 1, 1), datetime(2024, 1, 6))
    span_schema = "v_id string, first_tick bigint, last_tick bigint"
    items_df = create_local_dataframe(spark, [("lamp", 1, 4)], span_schema)
    offers_df = create_local_dataframe(spark, [("a", 0, 2), ("b", 2, 3)], span_schema)
    edges_df = create_local_dataframe(
        spark,
        [
            ("a", "lamp", 2.5, 0, 4),
            ("b", "lamp", 6.0, 0, 4),
            ("gone", "lamp", 9.0, 0, 4),
        ],
        "from_id string, to_id string, price double, first_tick bigint, last_tick bigint",
    )
    prices_df = feature_from_child_vertices(
        items_df,
        compute_active_edge_spans(edges_df, offers_df, items_df),
        ticks,
        "price",
    ).orderBy("tick")
    assert [row[2:] for row in collect_rows(prices_df)] == [
        (0, 0.0),
        (1, 2.5),
        (2, 6.0),
        (1, 6.0),
        (0, 0.0),
    ]


def predictions(spark, *batches):
    rows = [
        (len(batch) * 10 + n, 0, batch_no, scores, float(y))
        for batch_no, batch in enumerate(batches)
        for n, (scores, y) in enumerate(batch)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "prediction_id bigint, run_id bigint, batch_no bigint, scores array<double>, y double",
    )


def test_latency_percentiles(spark, odd):
    groups = group_by_key(
        (
            (c["endpoint"], c["called_at"].replace(second=0, microsecond=0)),
            c["latency_ms"],
        )
        for c in odd.rows("query_calls")
    )
    rows = monitoring.latency_statistics(spark, odd.folder).collect()
    assert {row[:2]: row.calls for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        latencies = sorted(
            value
            for value in groups[row[:2]]
            if value is not None and np.isfinite(value)
        )
        assert row[3:7] == pytest.approx(
            (len(latencies), latencies[0], latencies[-1], np.mean(latencies))
            if latencies
            else (0, None, None, None)
        )
        for percent, value in zip(
            range(10, 101, 10), row.percentiles or (), strict=bool(latencies)
        ):
            assert (
                value
                in latencies[
                    ((percent - 1) * len(latencies) - 1)
                    // 100 : ((percent + 1) * len(latencies) + 99)
                    // 100
                ]
            )
    with pytest.raises(ValueError):
        monitoring.latency_statistics(spark, odd.folder, seconds=61)


def test_attribute_profile(spark, odd):
    rows = profiles.attribute_profile(spark, odd.folder).collect()
    assert len(rows) == 22
    for row in rows:
        count_exprs = (
            f"count({row.attribute}), count(*), count(DISTINCT {row.attribute})"
        )
        non_null, total, distinct = odd.database.sql(
            f"SELECT {count_exprs} FROM {SOURCE_TABLES[row.type_name]}"
        ).fetchall()[0]
        assert (row.filled, row.missing) == (non_null, total - non_null)
        assert row.distinct_values == (
            None if row.kind in ("LIST", "TUPLE") else pytest.approx(distinct, rel=0.03)
        )
