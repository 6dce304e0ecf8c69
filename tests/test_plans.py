import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from knotwork import files
from knotwork.jobs import monitoring, profiles, reads
from knotwork.plans.frames import create_local_dataframe
from knotwork.plans.iteration import Adjacency
from knotwork.plans.ordinals import number_rows, with_group_ordinal, with_running_totals
from knotwork.plans.ranking import top_per_group
from knotwork.plans.skew import (
    join_aggregates,
    join_aggregates_salted,
    fan_out_join,
    with_group_total,
)
from knotwork.plans.workspace import (
    CheckpointedState,
    materialize,
    scratch_scope,
    shared_root,
    tidy,
)
from tests.support import assert_same_rows, settings


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_ordinals_are_consecutive_across_partitions(spark):
    df = spark.range(1000).selectExpr(
        "id * 37 % 1000 AS n", "if(id * 37 % 1000 < 900, 'hot', 'cold') AS g"
    )
    with settings(spark, adaptive_coalescePartitions_enabled="false"):
        numbered_df, row_count = number_rows(df, [F.desc("n")], "place")
        group_ordinals_df = with_group_ordinal(df, ["g"], ["n"], "place")
    assert row_count == 1000 and len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df.select("n", "place"), [(n, 999 - n) for n in range(1000)]
    )
    assert_same_rows(
        group_ordinals_df.select("n", "place"), [(n, n % 900) for n in range(1000)]
    )
    assert number_rows(df.where("n < 0"), ["n"], "place")[1] == 0


def test_running_totals_accumulate_across_blocks(spark):
    steps = [-(2**40), -1, 0, 5, 70_000, 70_001, 2**50]
    df = create_local_dataframe(
        spark,
        [(group, step, n) for group in (1, 2) for n, step in enumerate(steps)],
        "g int, step bigint, n bigint",
    )
    totals_df = with_running_totals(df, ["g"], "step", {"total": "n"}).select(
        "step", "total"
    )
    assert_same_rows(totals_df, 2 * list(zip(steps, accumulate(range(7)), strict=True)))


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_with_small_and_large_limits(spark, limit):
    top_df = top_per_group(
        spark.range(20_000).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], limit
    )
    assert_same_rows(top_df, [(n % 2, n, n // 2 + 1) for n in range(2 * limit)])


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(3000).selectExpr("if(id < 2990, 0, id) AS k", f"id AS {name}")
        for name in "ab"
    )
    joined_df = fan_out_join(left_df.where("a > 2950"), right_df, "k", deal_by="b")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 39 * 2990 + 10
    assert max(partition_sizes) < 0.7 * sum(partition_sizes)


@pytest.mark.parametrize("lazy", [False, True])
def test_group_totals_use_adaptive_skew_join(spark, capsys, lazy):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id < 57000, 0, id) AS k", "xxhash64(id) AS noise", "1 AS n"
    )
    skew_conf = {
        "adaptive_skewJoin_skewedPartitionThresholdInBytes": "10k",
        "adaptive_advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, autoBroadcastJoinThreshold="-1", **skew_conf):
        joined_df = (
            with_group_total(df, "k", "n", "count")
            if lazy
            else join_aggregates(df, df.groupBy("k").count(), ["k"])
        )
        assert max(joined_df.toArrow()["count"].to_pylist()) == 57_000
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_filters_and_limits_are_pushed_down(spark, medium, capsys):
    plan = get_query_plan(reads.select_vertices(spark, medium.folder), capsys)
    assert "GreaterThanOrEqual(age,30)" in plan and "TakeOrderedAndProject" in plan
    assert "tags" not in plan and "Exchange" not in plan


def test_unused_edge_attributes_are_pruned(spark, medium, capsys):
    assert "liked_at" not in get_query_plan(
        profiles.graph_counts(spark, medium.folder, ["Likes"]), capsys
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, medium, capsys):
    assert "row_number(), 3, Partial" in get_query_plan(
        monitoring.latest_datapoints(spark, medium.folder), capsys
    )


def test_intermediate_tables_are_cleaned_up(spark):
    state = CheckpointedState()
    first_checkpoint_file = state.save(spark.range(3))[0].inputFiles()[0]
    second_checkpoint_df, metrics = state.save(spark.range(4), total="sum(id)")
    with scratch_scope():
        scratch_file = materialize(second_checkpoint_df).inputFiles()[0]
    assert metrics == {"total": 6} and second_checkpoint_df.count() == 4
    assert not files.exists(spark, first_checkpoint_file) and not files.exists(
        spark, scratch_file
    )


def test_job_cleanup_retains_only_tables_referenced_by_result(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("knotwork.plans.workspace.shared_root", lambda _: folder)

    @tidy
    def run_inner_job():
        return materialize(materialize(spark.range(3)))

    @tidy
    def run_outer_job():
        return materialize(run_inner_job()).union(run_inner_job())

    assert (
        run_outer_job().count() == 6
        and len(files.list_names(spark, f"{folder}/knotwork-scratch")) == 2
    )


def test_only_changed_rows_are_joined_to_edges(spark, capsys):
    state_df = materialize(spark.range(3).selectExpr("id", "id = 1 AS changed"))
    with Adjacency(
        materialize(spark.range(3).selectExpr("id AS src", "id + 1 AS dst"))
    ) as adjacency:
        messages_df = adjacency.send_changes(state_df)
        plan = get_query_plan(messages_df, capsys)
        assert_same_rows(
            messages_df.select("id", "dst"), [(0, 0), (1, 1), (2, 2), (1, 2)]
        )
    assert "Join condition: None" in plan
    assert re.search(r"Condition : .*changed", plan.partition("Join condition")[0])


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = materialize(spark.range(9000).selectExpr("if(id < 8000, 0, id) AS k", "id"))
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"):
        joined_df = join_aggregates_salted(
            df, df.groupBy("k").count(), "k", deal_by="id"
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
    assert (
        sum(row[2] for row in partition_stats) == 8000**2 + 1000
        and max(row[1] for row in partition_stats) < 7000
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        shared_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
            )
        )
        == "hdfs:///work"
    )
