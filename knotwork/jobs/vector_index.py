"""Jobs that build, update, monitor and search the document graph's persisted vector index."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.times import time_literal
from knotwork.jobs.tables import (
    EMBEDDING_LENGTH,
    read_document_nodes,
    read_search_calls,
)
from knotwork.plans.frames import create_local_dataframe
from knotwork.plans.workspace import resolve_output_folder, tidy
from knotwork.search.nodes import current_nodes
from knotwork.search.sign_hashes import SignHashes
from knotwork.search.vector_index import IndexChanges, VectorIndex

HASHES = SignHashes(EMBEDDING_LENGTH)
REPORT_COLUMNS = "step string, version int, added bigint, replaced bigint, removed bigint, indexed bigint"


def _build_report_row(
    index: VectorIndex, step: str, changes: IndexChanges
) -> DataFrame:
    return create_local_dataframe(
        index.spark, [(step, index.versions()[-1], *changes)], REPORT_COLUMNS
    )


def _load_current_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_nodes(read_document_nodes(spark, data_dir)).select(
        "v_id", "embedding"
    )


@tidy
def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str,
    before: str | None = None,
    hashes: SignHashes = HASHES,
) -> DataFrame:
    """Index the current nodes or, if `before` is set, all nodes last updated before that timestamp."""
    index = VectorIndex(spark, index_dir)
    vectors = _load_current_embeddings(spark, data_dir)
    if before:
        older_nodes = read_document_nodes(spark, data_dir).where(
            f"updated_at < {time_literal(datetime.fromisoformat(before))}"
        )
        vectors = older_nodes.select(*vectors.columns)
    return _build_report_row(index, "build", index.build(vectors, hashes))


@tidy
def vector_index_status(
    spark: SparkSession, data_dir: str, index_dir: str
) -> DataFrame:
    """Count the changes not yet applied to the index."""
    index = VectorIndex(spark, index_dir)
    return _build_report_row(
        index, "pending", index.status(_load_current_embeddings(spark, data_dir))
    )


@tidy
def update_vector_index(
    spark: SparkSession, data_dir: str, index_dir: str
) -> DataFrame:
    """Sync the index with the current nodes by adding, replacing and removing vectors."""
    index = VectorIndex(spark, index_dir)
    return _build_report_row(
        index, "update", index.update(_load_current_embeddings(spark, data_dir))
    )


@tidy
def search_vector_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str,
    top_k: int = 10,
    recall: float = 0.95,
) -> DataFrame:
    """Return the `top_k` matches from the index for each search call."""
    matches = VectorIndex(spark, index_dir).search(
        read_search_calls(spark, data_dir), top_k, recall
    )
    return matches.selectExpr(
        "query AS call_id", "rank", "item AS node_id", "score AS cosine"
    )


@tidy
def maintain_vector_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_before: str = "2024-03-01",
) -> DataFrame:
    """Build the index from the older nodes if it does not exist, update it, and run the search calls against it.

    Pending change counts from before and after the update are appended to the `status` table in the index folder.
    The search results include the counts from the last update that changed the index.
    """
    index = VectorIndex(spark, resolve_output_folder(spark, output_dir, "vector-index"))
    if not index.versions():
        build_vector_index(spark, data_dir, index.folder, built_before)
    steps = {
        "before": vector_index_status,
        "update": update_vector_index,
        "after": vector_index_status,
    }
    status_rows = [
        (step, *job(spark, data_dir, index.folder).first()[1:])
        for step, job in steps.items()
    ]
    create_local_dataframe(spark, status_rows, REPORT_COLUMNS).coalesce(1).write.mode(
        "append"
    ).parquet(f"{index.folder}/status")
    *previous_versions, latest_version = index.versions()
    changes = index.changes_of(latest_version)
    counts = {
        "added": changes.added if previous_versions else 0,
        "removed": changes.removed,
        "indexed": changes.indexed,
    }
    results = search_vector_index(spark, data_dir, index.folder)
    return results.selectExpr(
        "*", *(f"{count}L AS {name}" for name, count in counts.items())
    )
