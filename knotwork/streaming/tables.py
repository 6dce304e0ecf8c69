"""Incremental Parquet tables that commit each numbered micro-batch (increment) exactly once."""

import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.plans.frames import (
    create_local_dataframe,
    get_shuffle_partitions,
    union_all,
)

INCREMENT = "_increment"
BUCKET = "bucket_no"
# This many consecutive small parts trigger compaction. Full-size parts are never rewritten.
MAX_PARTS = 16
FULL_PART_BYTES = 2**32

MergeFunction = Callable[[DataFrame], DataFrame]


def appended(parts: DataFrame) -> DataFrame:
    """Keep all rows from all micro-batches (append-only merge)."""
    return parts.drop(INCREMENT)


def keep_latest_by(*key: str) -> MergeFunction:
    """Return a merge function that keeps the most recently committed row for each key."""

    def merge(parts: DataFrame) -> DataFrame:
        value_columns = parts.drop(INCREMENT, *key).columns
        return parts.groupBy(*key).agg(
            *(F.max_by(name, INCREMENT).alias(name) for name in value_columns)
        )

    return merge


def aggregate_by(key: Sequence[str], **aggregates: str) -> MergeFunction:
    """Return a merge function that combines the micro-batches' partial results by key using SQL aggregates."""
    return lambda parts: parts.groupBy(*key).agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )


class Part(NamedTuple):
    path: str
    size: int
    buckets: int


class IncrementalTable:
    """A merge-on-read table where each micro-batch writes only its own rows. Small parts are compacted periodically.

    A part becomes visible once its commit file exists. A replayed micro-batch finds that file and changes nothing.
    If `lookup` columns are given, parts are hash-bucketed by them, so a lookup reads only the buckets for its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        merge: MergeFunction = appended,
        folder_by: Sequence[str] = (),
        lookup: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._merge = merge
        self._folder_by = folder_by
        self._lookup = lookup

    def increments(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in files.list_names(self._spark, f"{self._path}/commits")
        ]

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was `before` a given micro-batch and filtered to the keys in `among`."""
        return self._merged(self._parts(before), among)

    def add(self, batch_id: int, rows: DataFrame) -> None:
        if files.exists(self._spark, self._commit_file(batch_id)):
            # A stateful stream commits its state only if its output is fully consumed.
            rows.write.format("noop").mode("append").save()
            return
        parts = self._carried_over(self._parts(before=batch_id))
        buckets = parts[0].buckets if parts else get_shuffle_partitions(self._spark)
        files.publish_json(
            self._spark,
            self._commit_file(batch_id),
            [*parts, self._write(rows, buckets)],
        )

    def _carried_over(self, parts: list[Part]) -> list[Part]:
        """Return the parts to retain in the next commit, compacting the newest small parts if needed.

        Compaction stops at a part larger than the selected parts combined, which limits write amplification.
        """
        small_parts = list(
            takewhile(lambda part: part.size < FULL_PART_BYTES, reversed(parts))
        )
        if len(small_parts) < MAX_PARTS:
            return parts
        count = 2
        while count < len(small_parts) and small_parts[count].size <= sum(
            part.size for part in small_parts[:count]
        ):
            count += 1
        return [
            *parts[:-count],
            self._write(self._merged(parts[-count:]), parts[0].buckets),
        ]

    def _merged(self, parts: list[Part], among: DataFrame | None = None) -> DataFrame:
        if not parts:
            return create_local_dataframe(self._spark, [], self._columns)
        reader = self._spark.read.schema(
            f"{self._columns}, {BUCKET} int" if self._lookup else self._columns
        )
        part_dfs = (reader.parquet(f"{self._path}/{part.path}") for part in parts)
        rows = union_all(
            df.withColumn(INCREMENT, F.lit(index)) for index, df in enumerate(part_dfs)
        )
        if among is not None:
            if self._lookup and set(self._lookup) <= set(among.columns):
                bucket_ids = among.agg(
                    F.collect_set(self._bucket(parts[0].buckets))
                ).first()[0]
                rows = rows.where(F.col(BUCKET).isin(bucket_ids))
            rows = rows.join(among, among.columns, "left_semi")
        return self._merge(rows.drop(BUCKET))

    def _bucket(self, buckets: int) -> Column:
        """Compute the bucket ID with Spark's partitioning hash, so each bucket is one file unless it is skewed."""
        return F.pmod(F.hash(*self._lookup), F.lit(buckets))

    def _commit_file(self, batch_id: int) -> str:
        return f"{self._path}/commits/{batch_id:012d}.json"

    def _parts(self, before: int | None) -> list[Part]:
        if before and files.exists(self._spark, self._commit_file(before - 1)):
            commits = [before - 1]
        else:
            commits = [
                batch_id
                for batch_id in self.increments()
                if before is None or batch_id < before
            ]
        return (
            [
                Part(*part)
                for part in files.read_json(self._spark, self._commit_file(commits[-1]))
            ]
            if commits
            else []
        )

    def _write(self, rows: DataFrame, buckets: int) -> Part:
        path = f"parts/{uuid.uuid4().hex}"
        partition_columns = list(self._folder_by)
        if self._lookup:
            rows = rows.hint("rebalance", *self._lookup).withColumn(
                BUCKET, self._bucket(buckets)
            )
            partition_columns.append(BUCKET)
        rows.write.partitionBy(*partition_columns).parquet(f"{self._path}/{path}")
        return Part(
            path, files.total_size(self._spark, f"{self._path}/{path}"), buckets
        )


class OverwriteTable(IncrementalTable):
    """A small table that is fully overwritten by each micro-batch."""

    def _carried_over(self, parts: list[Part]) -> list[Part]:
        return []
