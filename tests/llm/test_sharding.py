import random
from collections import Counter
from pathlib import Path
from knotwork.llm.sharding import (
    _partition_by_shard,
    build_directory,
    record_bytes,
    write_shards,
)
from knotwork.plans.frames import create_local_dataframe
from knotwork.plans.workspace import materialize
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support import assert_same_rows, group_by_key, collect_rows


def reference_buckets(
    sizes: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    total_bytes = sum(size for _, size in sizes)
    if total_bytes <= max_bytes or len({bits for bits, _ in sizes}) == 1:
        return [(f"b{prefix}", len(sizes), total_bytes)] if sizes else []
    children = {
        child_prefix: [row for row in sizes if row[0].startswith(child_prefix)]
        for child_prefix in (prefix + "0", prefix + "1")
    }
    return [
        bucket
        for child_prefix, rows in children.items()
        for bucket in reference_buckets(rows, max_bytes, child_prefix)
    ]


def test_only_oversized_buckets_are_split_at_any_depth(spark):
    rng = random.Random(1)
    sizes = [(rng.getrandbits(64) - 2**63, rng.randrange(30)) for _ in range(200)]
    sizes += [(-(2**45), 70), (-(2**44), 70), (2**62, 500), (2**61, 60), (2**61, 60)]
    directory = build_directory(
        create_local_dataframe(spark, sizes, "hash bigint, n_bytes bigint"), 100
    )
    expected = reference_buckets(
        [(f"{value % 2**64:064b}", size) for value, size in sizes], 100
    )
    assert_same_rows(directory.select("bucket", "n_rows", "n_bytes"), expected)


def test_shards_preserve_edge_case_rows_and_respect_size_limit(spark, folder):
    rows = [
        *edge_case_rows(),
        *((n, prose("copy", 100)) for n in range(60)),
        *[(7, "the same row")] * 300,
    ]
    documents = make_documents(spark, rows)
    shards = write_shards(
        documents.selectExpr("*", "1 AS shard"), folder, max_bytes=10_000
    )
    assert_same_rows(shards.documents.drop("shard"), collect_rows(documents))
    sizes_by_shard = group_by_key(
        collect_rows(
            shards.documents.select(
                "shard", record_bytes(shards.documents.drop("shard"))
            )
        )
    )
    assert all(
        sum(row_sizes) <= 10_000 or len(row_sizes) == 1
        for row_sizes in sizes_by_shard.values()
    )
    file_counts = Counter(
        file.parent.name for file in Path(folder, "shards").glob("*/*.parquet")
    )
    assert file_counts == {f"shard={shard}": 1 for shard in sizes_by_shard}
    assert [shards.find(doc_id).count() for doc_id in (3, 7, 4242)] == [1, 301, 0]


def test_uniform_corpus_gets_one_partition_per_shard_in_one_shuffle(spark, capsys):
    df = spark.range(6400).selectExpr(
        "xxhash64(id) AS hash", "1L AS n_bytes", "struct(id) AS record"
    )
    partitioned = _partition_by_shard(
        df, materialize(build_directory(df.drop("record"), 600))
    )
    assignments = partitioned.selectExpr("shard", "spark_partition_id()")
    assert set(map(tuple, assignments.collect())) == {
        (f"b{partition_id:04b}", partition_id) for partition_id in range(16)
    }
    partitioned.explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input_produces_no_shards(spark, folder):
    shards = write_shards(make_documents(spark, []), folder)
    assert shards.documents.count() == shards.directory.count() == 0
