"""Tests for user-defined accumulators and table functions."""

from collections import Counter
from itertools import batched
from operator import add

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from knotwork import GraphSchema, PropertyGraph
from knotwork.jobs.user_functions import user_table_function
from knotwork.operators.accumulators import (
    UserAccumulator,
    aggregate_groups,
    top_k_accumulator,
)
from knotwork.operators.user_queries import TableFunction, run_query
from knotwork.plans.frames import create_local_dataframe
from tests import brute_force
from tests.support import (
    build_adjacency,
    assert_same_rows,
    group_by_key,
    collect_rows,
    settings,
)


@pytest.mark.parametrize("tasks", [1, 7])
def test_skewed_key_is_preaggregated_per_task_and_results_are_partition_independent(
    spark, tasks
):
    input_df = spark.range(0, 3000, numPartitions=tasks).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 40, 7)) AS key",
        "id * 7919 % 3001 AS score",
        "string(id % 11) AS kind",
    )
    accumulators = {
        "best": top_k_accumulator(
            {"score": "bigint", "kind": "string"},
            3,
            lambda entry: -entry[0],
            one_per="kind",
        ),
        "odd_sum": UserAccumulator(
            "score", "bigint", int, add, add, where="score % 2 = 1"
        ),
        "nulls": UserAccumulator(
            "nullif(kind, '0')",
            "bigint",
            int,
            lambda count, kind: count + (kind is None),
            add,
        ),
        "states": UserAccumulator("1", "int", int, lambda count, _: 1, add),
    }
    groups = group_by_key(
        (key, (score, kind)) for key, score, kind in collect_rows(input_df)
    )
    expected = []
    for key in [*groups, 99]:
        top_k = sorted(
            {kind: (score, kind) for score, kind in sorted(groups[key])}.values(),
            reverse=True,
        )[:3]
        odd_sum = sum(score for score, _ in groups[key] if score % 2)
        null_count = sum(kind == "0" for _, kind in groups[key])
        expected.append(
            (
                key,
                [score for score, _ in top_k],
                [kind for _, kind in top_k],
                odd_sum,
                null_count,
            )
        )
    with settings(spark, execution_arrow_maxRecordsPerBatch="50"):
        aggregated_df = aggregate_groups(
            input_df,
            "key",
            accumulators,
            create_local_dataframe(spark, [(0,), (99,)], "key bigint"),
        )
        actual = collect_rows(
            aggregated_df.select(
                "key", "best.score", "best.kind", "odd_sum", "nulls", "states"
            )
        )
    assert sorted((row[:-1] for row in actual), key=repr) == sorted(expected, key=repr)
    assert [row[-1] for row in actual if row[0] == 0] == [tasks]


def test_table_function_receives_complete_sorted_groups(spark):
    def collect_ids(group: pa.Table) -> pa.Table | None:
        copies = group["part"][0].as_py()
        return (
            pa.table(
                {"ids": [group["id"].to_pylist()] * copies, "part": [copies] * copies}
            )
            if copies
            else None
        )

    def run_table_function(df, max_rows=1000):
        query = "SELECT * FROM listed(TABLE({rows}) PARTITION BY part ORDER BY id DESC) WHERE part < :below"
        function = TableFunction(collect_ids, "part int, ids array<bigint>", max_rows)
        return run_query(
            PropertyGraph(spark, GraphSchema()),
            query,
            {"rows": df, "below": 4},
            {"listed": function},
        )

    input_df = spark.range(0, 500, numPartitions=4).selectExpr(
        "id", "nullif(id % 6, 5) AS part"
    )
    with settings(spark, execution_arrow_maxRecordsPerBatch="30"):
        assert_same_rows(
            run_table_function(input_df),
            [(n, list(range(n, 500, 6))[::-1]) for n in range(4) for _ in range(n)],
        )
    assert collect_rows(run_table_function(input_df.where("id < 0"))) == []
    with pytest.raises(PythonException, match="over 50 rows"):
        run_table_function(input_df, max_rows=50).collect()


def test_connected_components_per_batch_match_brute_force(spark, odd):
    expected = []
    for batch_id, edges in enumerate(batched(sorted(odd.citations), 1024)):
        neighbors, component_by_paper = (
            build_adjacency({vertex for edge in edges for vertex in edge}, edges),
            {},
        )
        for paper in sorted(neighbors):
            component_by_paper |= (
                {}
                if paper in component_by_paper
                else dict.fromkeys(brute_force.distances(neighbors, paper), paper)
            )
        sizes, edge_counts = Counter(component_by_paper.values()), Counter(
            component_by_paper[source] for source, _ in edges
        )
        expected += [
            (batch_id, component, size, edge_counts[component])
            for component, size in sizes.items()
            if size >= 3
        ]
    assert_same_rows(user_table_function(spark, odd.folder), expected)
