"""A persistent LSH index for cosine similarity search, with incremental updates.

Each vector has an entry in one bucket of every hash table. Entries store their vector inline, so a search reads only
the buckets it probes. An update appends a Parquet *segment*, sorted by hash code, containing the new entries and a
tombstone in the bucket of each stale entry. The update is committed when its manifest is published.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knotwork import files
from knotwork.functions.vectors import dot, is_complete_nonzero
from knotwork.plans.arrays import as_matrix
from knotwork.plans.crates import BatchProcessor, meet_groups
from knotwork.plans.frames import union_all
from knotwork.plans.ranking import comparable, top_per_group
from knotwork.plans.skew import Lanes
from knotwork.plans.tiers import count_parts_to_compact
from knotwork.plans.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from knotwork.search.blocks import BOUND_SLACK, in_slices
from knotwork.search.nearest import (
    ExactSearch,
    distinct_vectors,
    for_all_members,
    unit_vectors,
)
from knotwork.search.sign_hashes import (
    CODE_BITS,
    FLIPPED_BITS,
    ProbeSequence,
    SignHashes,
)

# A row with a null vector is a tombstone for the entry with the same key.
ENTRY_KEY = ["code", "id", "version"]
VECTORS_PER_BUCKET = 8
# Files are skipped by shard (the `shelf` column): the table index plus this many leading bits of the hash code.
SHARD_BITS = 8
# A query that cannot reach its recall target retries with bucket prefixes this many bits shorter.
WIDENING_BITS = 3
# Buckets with more entries than this are salted to limit skew.
LANE_ENTRIES = 8192
_CHANGE_COUNTS = {
    "added": "count_if(former IS NULL)",
    "replaced": "count_if(former IS NOT NULL AND vector IS NOT NULL)",
    "removed": "count_if(vector IS NULL)",
}


class IndexChanges(NamedTuple):
    """Counts of added, replaced and removed vectors, and the resulting index size."""

    added: int
    replaced: int
    removed: int
    indexed: int

    @property
    def count(self) -> int:
        return self.added + self.replaced + self.removed


class VectorIndex:
    """A vector index stored in `folder`, supporting a single writer and any number of concurrent readers.

    Vectors are supplied as `(id, vector)` rows and stored as floats. Incomplete and all-zero vectors are treated as
    missing, rows with a null id are ignored, and duplicate ids are resolved by keeping the maximum vector.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in files.list_names(self.spark, f"{self.folder}/versions")
        ]

    def changes_of(self, version: int) -> IndexChanges:
        return IndexChanges(**self._manifest(version)["changes"])

    def build(self, vectors: DataFrame, hashes: SignHashes) -> IndexChanges:
        """Build the first version. Raise `FileExistsError` if the folder already contains an index."""
        if self.versions():
            raise FileExistsError(
                f"{self.folder} holds an index already; update it, or name another folder."
            )
        schema = f"shelf int, code bigint, id {vectors.dtypes[0][1]}, version int, vector array<float>"
        manifest = {
            "version": 0,
            "hashes": asdict(hashes),
            "columns": schema,
            "segments": [],
            "changes": {"indexed": 0},
        }
        return self._commit(manifest, vectors, is_whole_set=True)

    def status(self, vectors: DataFrame) -> IndexChanges:
        """Count the changes needed to sync the index with `vectors`, without writing anything."""
        manifest = self._manifest()
        counts = (f"{sql} AS {name}" for name, sql in _CHANGE_COUNTS.items())
        return _build_index_changes(
            manifest,
            **self._differences(manifest, vectors, True)
            .selectExpr(*counts)
            .first()
            .asDict(),
        )

    def update(self, vectors: DataFrame) -> IndexChanges:
        """Sync the index with a full snapshot. Only the diff is written, and an empty diff creates no version."""
        return self._commit(self._manifest(), vectors, is_whole_set=True)

    def apply(self, changes: DataFrame) -> IndexChanges:
        """Upsert the given vectors and delete ids whose vector is missing, leaving all other ids unchanged."""
        return self._commit(self._manifest(), changes, is_whole_set=False)

    def vectors(self) -> DataFrame:
        return self._members(self._manifest()).select("id", "vector")

    def search(
        self, queries: DataFrame, top_k: int = 10, recall: float = 0.95
    ) -> DataFrame:
        """Return `(query, item, score, rank)` for `top_k` items per query (or all, if fewer), ranked by exact cosine.

        Each query probes its own buckets first. It then probes enough others to find, with probability `recall`,
        any vector as similar as its current k-th match. Queries with close neighbours stay cheap, while a query
        with none falls back to a full table scan.
        """
        if top_k < 1 or not 0 < recall < 1:
            raise ValueError(
                "top_k must be positive and recall between 0 and 1; for all neighbours, use ExactSearch."
            )
        manifest = self._manifest()
        hashes = SignHashes(**manifest["hashes"])
        index_size = manifest["changes"]["indexed"]
        distinct_queries, members = distinct_vectors(
            materialize(unit_vectors(queries, hashes.length))
        )
        pending = distinct_queries.selectExpr(
            "id AS query", "vector", "-1D AS to_beat", "0 AS probed"
        )
        schema = f"{pending.schema.toNullable().toDDL()}, buckets array<bigint>, is_final boolean"
        depth = min(
            math.ceil(math.log2(max(index_size / max(VECTORS_PER_BUCKET, top_k), 1))),
            CODE_BITS,
        )
        matches, last_depth, has_pending = [], None, True
        while has_pending:
            planner = partial(_plan_probes, hashes, last_depth, depth, 1 - recall)
            probe_plan, metrics = materialize_with_metrics(
                pending.mapInArrow(planner, schema), open="count_if(NOT is_final)"
            )
            matches.append(
                materialize(
                    _top_k_matches(
                        self._probe(manifest, probe_plan, depth, top_k), top_k
                    )
                )
            )
            kth_matches = _top_k_matches(union_all(matches), top_k).where(
                f"rank = {top_k}"
            )
            pending = probe_plan.where("NOT is_final").join(
                kth_matches, "query", "left"
            )
            pending = pending.selectExpr(
                "query", "vector", "coalesce(score, -1) AS to_beat", "probed"
            )
            has_pending = metrics["open"]
            last_depth = depth
            depth = max(depth - WIDENING_BITS * (len(matches) > 1), 0)
        return for_all_members(_top_k_matches(union_all(matches), top_k), members)

    def measured_recall(
        self, queries: DataFrame, results: DataFrame, top_k: int = 10
    ) -> float | None:
        """Return the fraction of `results` that reach the lowest score in their query's exact top-k."""
        ground_truth = ExactSearch(queries, self._manifest()["hashes"]["length"]).among(
            self.vectors(), top_k
        )
        thresholds = ground_truth.groupBy("query").agg(F.min("score").alias("bar"))
        return (
            results.join(thresholds, "query")
            .selectExpr(f"avg(int(score >= bar - {BOUND_SLACK}))")
            .first()[0]
        )

    def _probe(
        self, manifest: dict, probe_plan: DataFrame, depth: int, top_k: int
    ) -> DataFrame:
        """Score queries against the entries in their probed buckets. Only `top_k` duplicates of a vector are needed."""
        probes = probe_plan.selectExpr(
            "query", "vector AS asked", "to_beat", "explode(buckets) AS bucket"
        )
        suffix_bits = CODE_BITS - depth
        dimension = manifest["hashes"]["length"]
        shards = f"sequence({_shelf(f'bucket << {suffix_bits}')}, {_shelf(f'((bucket + 1) << {suffix_bits}) - 1')})"
        shards = (
            probes.selectExpr(f"explode({shards}) AS shelf")
            .agg(F.collect_set("shelf"))
            .first()[0]
        )
        stored = self._read(manifest, manifest["segments"]).where(
            f"shelf IN ({', '.join(map(str, [-1, *shards]))})"
        )
        entries = _get_live_entries(stored).withColumn(
            "bucket", F.shiftright("code", suffix_bits)
        )
        entries = entries.join(
            probes.select("bucket").distinct(), "bucket", "left_semi"
        )
        entries = top_per_group(
            entries, ["bucket", "vector"], ["id"], top_k
        ).selectExpr(
            "bucket",
            "id AS item",
            "vector",
            f"sqrt({dot('vector', 'vector', dimension)}) AS norm",
        )
        entries = materialize(entries)
        salting = Lanes(entries, ["bucket"], LANE_ENTRIES)
        schema = f"query {dict(probes.dtypes)['query']}, item {dict(entries.dtypes)['item']}, score double"
        salted_inputs = salting.deal(entries, "item"), salting.copy(probes)
        return meet_groups(
            *salted_inputs, salting.join_keys, partial(_make_scorer, top_k), schema
        )

    def _differences(
        self, manifest: dict, vectors: DataFrame, is_whole_set: bool
    ) -> DataFrame:
        """Return `(id, vector, former, version)` for each id whose incoming vector differs from the stored one."""
        incoming = (
            vectors.toDF("id", "vector")
            .selectExpr("id", "CAST(vector AS array<float>)")
            .dropna(subset="id")
        )
        dedup_sql = f"max(if({is_complete_nonzero('vector', manifest['hashes']['length'])}, vector, NULL)) AS vector"
        stored = self._members(manifest).selectExpr("id", "vector AS former", "version")
        joined = (
            incoming.groupBy("id")
            .agg(F.expr(dedup_sql))
            .join(stored, "id", "full" if is_whole_set else "left")
        )
        return joined.where("vector IS DISTINCT FROM former")

    def _commit(
        self, parent: dict, vectors: DataFrame, is_whole_set: bool
    ) -> IndexChanges:
        version = parent["version"] + 1
        hashes = SignHashes(**parent["hashes"])
        with scratch_scope():
            diff, counts = materialize_with_metrics(
                self._differences(parent, vectors, is_whole_set), **_CHANGE_COUNTS
            )
            changes = _build_index_changes(parent, **counts)
            if parent["version"] and not changes.count:
                return changes
            rows = diff.selectExpr(
                "id",
                f"stack(2, vector, {version}, vector, former, version, NULL) AS (hashed, version, vector)",
            )
            entries = rows.dropna(subset="hashed").withColumn(
                "code", F.explode(_make_hash_udf(hashes)("hashed"))
            )
            segments = [*parent["segments"], self._write(parent, entries)]
        if num_to_compact := count_parts_to_compact(
            [segment["rows"] for segment in segments]
        ):
            segments[-num_to_compact:] = [
                self._write(
                    parent,
                    _compact_entries(self._read(parent, segments[-num_to_compact:])),
                )
            ]
        manifest = parent | {
            "version": version,
            "segments": segments,
            "changes": changes._asdict(),
        }
        files.publish_json(
            self.spark, f"{self.folder}/versions/{version:08d}.json", manifest
        )
        return changes

    def _write(self, manifest: dict, entries: DataFrame) -> dict:
        segment = {"path": f"segments/{uuid.uuid4().hex}"}
        rows = entries.selectExpr(f"{_shelf('code')} AS shelf", *ENTRY_KEY, "vector")
        rows.repartitionByRange(*ENTRY_KEY).sortWithinPartitions("code").write.parquet(
            f"{self.folder}/{segment['path']}"
        )
        return segment | {"rows": self._read(manifest, [segment]).count()}

    def _read(self, manifest: dict, segments: list[dict]) -> DataFrame:
        paths = (f"{self.folder}/{segment['path']}" for segment in segments)
        return self.spark.read.schema(manifest["columns"]).parquet(*paths)

    def _members(self, manifest: dict) -> DataFrame:
        """Return the live entries of the first hash table, which has one entry per indexed vector."""
        return _get_live_entries(
            self._read(manifest, manifest["segments"]).where(f"shelf < {2**SHARD_BITS}")
        )

    def _manifest(self, version: int | None = None) -> dict:
        if not (versions := self.versions()):
            raise FileNotFoundError(
                f"{self.folder} holds no vector index; build one first."
            )
        return files.read_json(
            self.spark, f"{self.folder}/versions/{version or versions[-1]:08d}.json"
        )


def _build_index_changes(
    manifest: dict, added: int, replaced: int, removed: int
) -> IndexChanges:
    return IndexChanges(
        added, replaced, removed, manifest["changes"]["indexed"] + added - removed
    )


def _shelf(code: str) -> str:
    return f"int(({code}) >> {CODE_BITS - SHARD_BITS})"


def _get_live_entries(rows: DataFrame) -> DataFrame:
    return rows.where("vector IS NOT NULL").join(
        rows.where("vector IS NULL").select(*ENTRY_KEY), ENTRY_KEY, "left_anti"
    )


def _compact_entries(rows: DataFrame) -> DataFrame:
    """Return the live entries of the segments being compacted, plus tombstones that apply to older segments."""
    tombstones = rows.where("vector IS NULL").join(
        rows.where("vector IS NOT NULL").select(*ENTRY_KEY), ENTRY_KEY, "left_anti"
    )
    return _get_live_entries(rows).unionByName(tombstones)


def _top_k_matches(matches: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` distinct matches per query.

    Multiple hash tables may return the same item, so matches are filtered by dense rank before deduplication.
    """
    order = [F.expr(comparable("score")).desc(), "item"]
    ranked = matches.select(
        "query",
        "item",
        "score",
        F.dense_rank().over(Window.partitionBy("query").orderBy(*order)),
    )
    return (
        ranked.toDF("query", "item", "score", "rank")
        .where(f"rank <= {top_k}")
        .distinct()
    )


def _make_scorer(top_k: int, entries: pa.RecordBatch) -> BatchProcessor:
    """Build a scorer that uses a matrix product to select each query's top-k candidates from a bucket.

    Candidate scores are recomputed with a fixed summation order, so an item scores identically in every hash table.
    """
    vectors = as_matrix(entries["vector"])
    norms = entries["norm"].to_numpy()
    normalized = (vectors / norms[:, None]).T

    def score_probes(probes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(probes, len(entries)):
            queries, thresholds = (
                as_matrix(batch["asked"]),
                batch["to_beat"].to_numpy()[:, None] - BOUND_SLACK,
            )
            scores = queries @ normalized
            if len(
                over_limit := np.flatnonzero((scores >= thresholds).sum(axis=1) > top_k)
            ):
                thresholds[over_limit] = (
                    np.partition(scores[over_limit], -top_k, axis=1)[:, [-top_k]]
                    - BOUND_SLACK
                )
            rows, columns = np.nonzero(scores >= thresholds)
            if len(rows):
                dot_products = sum(
                    q[rows] * v[columns]
                    for q, v in zip(queries.T, vectors.T, strict=True)
                )
                pairs = {
                    "query": batch["query"].take(rows),
                    "item": entries["item"].take(columns),
                }
                yield pa.record_batch(pairs | {"score": dot_products / norms[columns]})

    return score_probes


def _make_hash_udf(hashes: SignHashes):
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        batches = in_slices(vectors, hashes.tables * CODE_BITS)
        codes = np.concatenate(
            [
                hashes.codes(hashes.margins(as_matrix(batch))).ravel()
                for batch in batches
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(codes) + 1, hashes.tables, dtype=np.int32), codes
        )

    return F.arrow_udf(hash_vectors, "array<bigint>")


def _plan_probes(
    hashes: SignHashes,
    last_depth: int | None,
    depth: int,
    allowed_miss: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Select each query's next `buckets`: none if its previous probes meet the recall target for its current top-k."""
    for batch in (
        chunk
        for input_batch in batches
        for chunk in in_slices(input_batch, hashes.tables * 2**FLIPPED_BITS)
    ):
        vectors = as_matrix(batch["vector"])
        thresholds = batch["to_beat"].to_numpy()
        rows = np.arange(len(batch))
        sequence = ProbeSequence(hashes, vectors, depth)
        probe_counts = np.ones(len(batch), np.int32)
        is_final = np.zeros(len(batch), bool)
        if last_depth is not None:
            previous_miss_probs = ProbeSequence(
                hashes, vectors, last_depth
            ).miss_chances(thresholds)
            is_done = (
                previous_miss_probs[rows, batch["probed"].to_numpy() - 1]
                <= allowed_miss
            )
            meets_recall = sequence.miss_chances(thresholds) <= allowed_miss
            probe_counts = np.where(
                is_done, 0, (~meets_recall[:, :-1]).sum(axis=1, dtype=np.int32) + 1
            )
            is_final = is_done | meets_recall[:, -1]
        is_full_scan = probe_counts == 2**depth
        table_mask = (
            np.arange(hashes.tables) < np.where(is_full_scan, 1, hashes.tables)[:, None]
        )
        probe_mask = table_mask[..., None] & (
            np.arange(sequence.buckets.shape[-1]) < probe_counts[:, None, None]
        )
        buckets = pa.ListArray.from_arrays(
            np.append(0, probe_mask.sum(axis=(1, 2)).cumsum()),
            sequence.buckets[probe_mask],
        )
        probe_plan = {
            "probed": probe_counts,
            "buckets": buckets,
            "is_final": is_final | is_full_scan,
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names} | probe_plan
        )
