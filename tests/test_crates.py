"""Test that packed shuffles preserve rows and that each block receives each requested lookup row once."""

import pyarrow as pa

from knotwork.algorithms.recommendation import recommend_all
from knotwork.plans.crates import repartition_packed, map_blocks_with_lookup
from tests.support import assert_same_rows, settings


def test_repartition_packed_preserves_types_and_nulls_and_assigns_partitions(spark):
    exprs = {
        "extreme": "if(id % 2 = 0, 9223372036854775807L, -9223372036854775808L)",
        "moment": "timestamp_seconds(id * 999999)",
        "local": "timestamp_ntz'2024-03-10 02:30:00'",
        "longs": "array(id, NULL)",
        "nested": "struct(id AS number, array(string(id)) AS texts)",
        "mapped": "map(string(id), float('inf'))",
    }
    df = spark.range(50).selectExpr(
        "id", *(f"if(id % 5 > 0, {sql}, NULL) AS {name}" for name, sql in exprs.items())
    )
    repartitioned = repartition_packed(df, 4, "id % 4").selectExpr(
        "*", "spark_partition_id()"
    )
    assert (
        sorted(repartitioned.collect()) == df.selectExpr("*", "int(id % 4)").collect()
    )


def test_lookup_rows_are_deduplicated_per_block(spark):
    def emit_lookup_rows(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(lookup_rows)),
                "square": lookup_rows["square"],
            }
        )

    df = spark.range(40).selectExpr(
        "id div 20 AS block", "array(0, id div 2) AS wanted"
    )
    lookup_table = spark.range(99).selectExpr("id", "id * id AS square")
    with settings(spark, execution_arrow_maxRecordsPerBatch="7"):
        actual = map_blocks_with_lookup(
            df,
            "wanted",
            lookup_table,
            4,
            emit_lookup_rows,
            "block bigint, square bigint",
        )
        assert_same_rows(actual, [(1, 0), *((n // 10, n * n) for n in range(20))])


def test_recommend_all_does_not_materialize_user_peer_pairs(spark, saved_rows):
    ratings = spark.range(1, 101).selectExpr(
        "id", "explode(array(0, id)) AS feature", "double(id) AS weight"
    )
    top_item_by_user = {user: 21 if user <= 20 else 20 for user in range(1, 101)}
    expected = [
        (user, item, float(item), 1, 1) for user, item in top_item_by_user.items()
    ]
    assert_same_rows(recommend_all(ratings, peers=20, top_k=1), expected)
    assert max(saved_rows) <= 200
