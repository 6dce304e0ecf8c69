"""Split a corpus into size-bounded shards using extendible hashing.

A shard holds the documents whose hash starts with its prefix. Only oversized buckets split on the next bit, so
prefix lengths vary between shards, and growing the corpus splits only the shards that overflow.
The directory remains a DataFrame throughout and is never collected to the driver.
"""

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import partition_by, union_all
from knotwork.plans.ordinals import with_group_ordinal
from knotwork.plans.workspace import materialize_with_metrics, write_table

MAX_SHARD_BYTES = 32 * 2**20
HASH_BITS = 64
# Number of extra prefix bits to look ahead in one pass over the row sizes.
BITS_PER_PASS = 4
# A prefix used as a partition id must fit in a signed 32-bit integer.
MAX_ROOT_BITS = 31
MAX_WRITE_TASKS = 2**17


@dataclass(frozen=True)
class ShardedDataset:
    """The written documents with their `shard` column, and the bucket directory from `build_directory`."""

    documents: DataFrame
    directory: DataFrame

    def find(self, doc_id: int) -> DataFrame:
        """Return the rows for `doc_id`, reading only the shards of its bucket."""
        id_hash = F.xxhash64(F.lit(doc_id).cast("bigint"))
        entry = self.directory.where(
            _hash_prefix(id_hash, F.col("depth")) == F.col("prefix")
        ).first()
        in_bucket = F.substring_index("shard", "-", 1) == (entry and entry["bucket"])
        return self.documents.where(in_bucket & (F.col("doc_id") == doc_id))


def record_bytes(documents: DataFrame) -> Column:
    """Return a row's uncompressed size: the total UTF-8 byte length of its values cast to strings."""
    values = (
        documents[index].cast("string") for index in range(len(documents.columns))
    )
    return sum(
        (F.zeroifnull(F.octet_length(value)) for value in values),
        F.lit(0).cast("bigint"),
    )


def _hash_prefix(hash_value: Column, depth: Column | int) -> Column:
    depth = F.lit(depth)
    return F.when(
        depth > 0, F.call_function("shiftrightunsigned", hash_value, HASH_BITS - depth)
    ).otherwise(0)


def build_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return `(bucket, depth, prefix, n_rows, n_bytes, page_rows)` per non-empty bucket of `(hash, n_bytes)` rows.

    `bucket` encodes `prefix` as `depth` binary digits. Rows with the same hash cannot be split by prefix. If together
    they exceed `max_bytes`, their bucket overflows into pages of `page_rows` rows; otherwise that column is null.
    """
    sizes, metrics = materialize_with_metrics(sizes, total="coalesce(sum(n_bytes), 0)")
    pending = sizes.selectExpr(
        "hash AS low", "hash AS high", "1L AS n_rows", "n_bytes", "n_bytes AS largest"
    )
    agg_exprs = [
        F.min("low"),
        F.max("high"),
        F.sum("n_rows"),
        F.sum("n_bytes"),
        F.max("largest"),
    ]
    agg_exprs = [
        expr.alias(name) for expr, name in zip(agg_exprs, pending.columns, strict=True)
    ]
    leaf_buckets, min_depth = [], 0
    max_depth = ceil(log2(max(metrics["total"] / max_bytes, 1))) + BITS_PER_PASS
    while True:
        prefix_stats = pending.groupBy(_hash_prefix(F.col("low"), max_depth)).agg(
            *agg_exprs
        )
        buckets, metrics = materialize_with_metrics(
            prefix_stats.withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
            )
            .groupBy(
                "depth", _hash_prefix(F.col("low"), F.col("depth")).alias("prefix")
            )
            .agg(*agg_exprs)
            .withColumn("splits", F.expr(f"n_bytes > {max_bytes} AND low <> high")),
            still_splitting=f"count_if(splits AND depth = {max_depth})",
        )
        children = buckets.where("splits").selectExpr(
            "depth + 1 AS depth",
            "explode(array(shiftleft(prefix, 1), shiftleft(prefix, 1) | 1)) AS prefix",
        )
        unsplit = buckets.where("NOT splits")
        leaf_buckets += [
            unsplit.where(f"depth = {min_depth}"),
            unsplit.join(children, ["depth", "prefix"], "left_semi"),
        ]
        if not metrics["still_splitting"]:
            break
        oversized = buckets.where(f"splits AND depth = {max_depth}").select("prefix")
        pending = pending.join(
            oversized,
            _hash_prefix(F.col("low"), max_depth) == F.col("prefix"),
            "left_semi",
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + 2 * BITS_PER_PASS, HASH_BITS)
    return union_all(leaf_buckets).selectExpr(
        "concat('b', lpad(bin(prefix), depth, '0')) AS bucket",
        "depth",
        "prefix",
        "n_rows",
        "n_bytes",
        f"if(n_bytes > {max_bytes} AND n_rows > 1, greatest({max_bytes} DIV largest, 1), NULL) AS page_rows",
    )


def write_shards(
    documents: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> ShardedDataset:
    """Write `(doc_id, text, ...)` rows to a new folder as one Parquet file per shard, sorted by hash.

    No shard exceeds `max_bytes`, as measured by `record_bytes`, unless it holds a single oversized row. Rows are
    hashed by id, or by text if the id is null. Duplicate ids share a bucket, using overflow shards such as
    `b0110-2` if needed. All rows and columns are written unchanged, including nulls, except that an existing
    `shard` column is replaced. Empty input produces no shards.
    """
    documents = documents.drop("shard")
    rows = documents.select(
        F.xxhash64(
            F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
        ).alias("hash"),
        record_bytes(documents).alias("n_bytes"),
        F.struct("*").alias("record"),
    )
    directory = write_table(
        build_directory(rows.drop("record"), max_bytes), f"{output_dir}/directory"
    )
    sharded = (
        _partition_by_shard(rows.drop("n_bytes"), directory)
        .sortWithinPartitions("shard", "hash")
        .select("record.*", "shard")
    )
    sharded.write.partitionBy("shard").parquet(f"{output_dir}/shards")
    return ShardedDataset(
        documents.sparkSession.read.schema(sharded.schema).parquet(
            f"{output_dir}/shards"
        ),
        directory,
    )


def _partition_by_shard(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Return `(shard, hash, record)` rows with each shard in a single partition.

    The join key is the hash prefix at the minimum bucket depth, which matches only a few buckets if the hash is
    uniform. One shuffle serves both the directory lookup and the write. The prefix is also the partition id, so
    tasks are balanced and their number scales with the corpus size.
    """
    root_depth, n_overflow_buckets = directory.selectExpr(
        "coalesce(min(depth), 0)", "count(page_rows)"
    ).first()
    root_depth = min(root_depth, MAX_ROOT_BITS)
    n_partitions = min(2**root_depth, MAX_WRITE_TASKS)
    rows = rows.withColumn("root", _hash_prefix(F.col("hash"), root_depth).cast("int"))
    entries = directory.withColumn(
        "root", F.expr(f"int(shiftrightunsigned(prefix, depth - {root_depth}))")
    )
    in_bucket = _hash_prefix(F.col("hash"), F.col("depth")) == F.col("prefix")
    regular_rows = (
        rows.repartitionById(n_partitions, "root")
        .join(
            entries.where("page_rows IS NULL")
            .repartitionById(n_partitions, "root")
            .hint("shuffle_hash"),
            "root",
        )
        .where(in_bucket)
        .selectExpr("bucket AS shard", "hash", "record")
    )
    if not n_overflow_buckets:
        return regular_rows
    overflow_rows = rows.join(entries.where("page_rows IS NOT NULL"), "root").where(
        in_bucket
    )
    paged_rows = with_group_ordinal(
        overflow_rows, ["bucket"], [F.xxhash64("record.text")], "position"
    )
    paged_rows = paged_rows.selectExpr(
        "concat(bucket, '-', position DIV page_rows) AS shard", "hash", "record"
    )
    return regular_rows.union(partition_by(paged_rows, "shard"))
