"""Merge-on-read tables stored as a base plus patches, so write cost scales with the change rather than the table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from knotwork.plans.frames import get_shuffle_partitions, union_all
from knotwork.plans.tiers import count_parts_to_compact

# Per-row merge metadata: whether the row already existed, and how many writes were applied to it.
EXISTED = "_existed"
WRITES = "_writes"
# Tombstone flag for patch rows that delete their key from the table.
REMOVED = "_removed"
BUCKET = "_bucket"
# Lookups apply a Bloom filter before joining parts with at least this many rows. Its size limit is in 64-bit words.
MIN_SIFTED_ROWS = 2**18
MAX_BLOOM_FILTER_WORDS = 2**20


def merge_patches(patches: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge patches, given oldest first, keeping the latest row per key.

    Only rows from the last patch retain their write metadata.
    """
    *older_dfs, latest_df = patches
    if not older_dfs:
        return latest_df
    newest_first = [latest_df, *map(_reset_write_metadata, reversed(older_dfs))]
    combined_df = union_all(
        df.withColumn("_age", F.lit(age)) for age, df in enumerate(newest_first)
    )
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("_age"))
    return (
        combined_df.withColumn("_rank", rank).where("_rank = 1").drop("_age", "_rank")
    )


def apply_patches(
    table: DataFrame, patches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Apply patches, given oldest first, to a table using a single join. Columns missing from a patch are null."""
    if not patches:
        return table
    unchanged_df = table.join(
        union_all(df.select(*key) for df in patches), list(key), "left_anti"
    )
    merged_df = union_all(
        [_reset_write_metadata(unchanged_df), merge_patches(patches, key)]
    )
    return (
        merged_df.where(f"{REMOVED} IS NOT TRUE").drop(REMOVED)
        if REMOVED in merged_df.columns
        else merged_df
    )


def make_delete_patch(keys: DataFrame) -> DataFrame:
    """Build a patch of tombstones for `keys`, which must be distinct."""
    return keys.withColumn(REMOVED, F.lit(True))


def _reset_write_metadata(rows: DataFrame) -> DataFrame:
    return rows.withColumns({EXISTED: F.lit(True), WRITES: F.expr("0L")})


def bloom_filter_rows(rows: DataFrame, keys: DataFrame, num_words: int) -> DataFrame:
    """Filter `rows` to those matching `keys`, plus some false positives, without shuffling `rows`.

    Column types must match. Only a Bloom filter of `num_words` words is broadcast, regardless of the number of keys.
    Each key sets two bits in one word.
    """
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (52, 58)
    )
    word_sql = f"pmod({hash_sql}, {num_words})"
    bloom_df = keys.groupBy(F.expr(f"{word_sql} AS _word")).agg(
        F.expr(f"bit_or({mask_sql}) AS _set")
    )
    # Use a semi join: with an inner join, the optimizer would move the caller's exact join ahead of it.
    return rows.join(
        F.broadcast(bloom_df),
        F.expr(f"_word = {word_sql} AND (({mask_sql}) & ~_set) = 0"),
        "left_semi",
    )


class Part(NamedTuple):
    path: str
    columns: dict
    rows: int
    buckets: int


@dataclass(frozen=True)
class StoredTable:
    """A table of Parquet parts under `root`. Each part patches earlier ones by `key`, or is appended if `is_log`.

    Parts are hash-partitioned by key, with the partition id stored as a bucket column. Each file therefore covers a
    narrow range of buckets, so lookups can skip files using Parquet statistics.
    """

    spark: SparkSession
    root: str
    key: Sequence[str]
    is_log: bool = False
    parts: Sequence[Part] = ()

    @property
    def location(self) -> str:
        """The path of the latest write, which uniquely identifies this version of the table."""
        return f"{self.root}/{self.parts[-1].path}"

    def read(self) -> DataFrame:
        return self._as_one(list(map(self._scan, self.parts)))

    def last_write(self) -> DataFrame:
        return self._scan(self.parts[-1])

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the materialized `keys`. Only their bucket ids are collected to the driver."""

        def cast_keys(types: Sequence[DataType]) -> list[Column]:
            return [
                F.col(name).try_cast(data_type)
                for name, data_type in zip(self.key, types, strict=True)
            ]

        @cache
        def get_bucket_ids(buckets: int, *types: DataType) -> list[int]:
            return keys.agg(F.collect_set(_bucket(buckets, *cast_keys(types)))).first()[
                0
            ]

        def read_matching_rows(part: Part) -> DataFrame:
            schema = StructType.fromJson(part.columns)
            types = [schema[name].dataType for name in self.key]
            candidates_df = self._scan(part, get_bucket_ids(part.buckets, *types))
            if part.rows >= MIN_SIFTED_ROWS:
                num_words = min(part.rows // 16 + 1, MAX_BLOOM_FILTER_WORDS)
                candidates_df = bloom_filter_rows(
                    candidates_df,
                    keys.select(*cast_keys(types)).toDF(*self.key),
                    num_words,
                )
            return candidates_df.join(
                keys.select(*self.key), list(self.key), "left_semi"
            )

        return self._as_one(list(map(read_matching_rows, self.parts)))

    def replaced(self, path: str, rows: DataFrame) -> "StoredTable":
        return replace(self, parts=[self._write(path, rows)])

    def extended(self, path: str, rows: DataFrame) -> "StoredTable":
        """Append a part, first compacting earlier parts of similar size.

        The base is compacted only once the patches have reached its size.
        """
        parts = [self.parts[0], *(part for part in self.parts[1:] if part.rows)]
        if count := count_parts_to_compact([part.rows for part in parts]):
            dfs = list(map(self._scan, parts[-count:]))
            compacted_df = (
                self._as_one(dfs)
                if self.is_log or count == len(parts)
                else merge_patches(dfs, self.key)
            )
            parts[-count:] = [self._write(f"{path}.merged", compacted_df)]
        return replace(self, parts=[*parts, self._write(path, rows)])

    def _as_one(self, dfs: list[DataFrame]) -> DataFrame:
        return (
            union_all(dfs) if self.is_log else apply_patches(dfs[0], dfs[1:], self.key)
        )

    def _scan(self, part: Part, buckets: list[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(part.columns).add(BUCKET, "integer")
        df = self.spark.read.schema(schema).parquet(f"{self.root}/{part.path}")
        return (df if buckets is None else df.where(F.col(BUCKET).isin(buckets))).drop(
            BUCKET
        )

    def _write(self, path: str, rows: DataFrame) -> Part:
        num_buckets = get_shuffle_partitions(self.spark)
        observation = Observation()
        bucketed_df = rows.repartition(*self.key).withColumn(
            BUCKET, _bucket(num_buckets, *self.key)
        )
        bucketed_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{self.root}/{path}"
        )
        return Part(
            path,
            rows.schema.toNullable().jsonValue(),
            observation.get["rows"],
            num_buckets,
        )


def _bucket(buckets: int, *key: str | Column) -> Column:
    """Compute the bucket id with the same function as Spark's hash partitioning."""
    return F.pmod(F.hash(*key), F.lit(buckets))
