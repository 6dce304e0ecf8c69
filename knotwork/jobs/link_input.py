"""Prepare link-prediction input from a stored graph, in three jobs that each read only that graph."""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.algorithms.catalog import AlgorithmCatalog
from knotwork.graph import PropertyGraph
from knotwork.jobs.tables import (
    load_current_graph,
    open_graph_store,
    without_self_citations,
)
from knotwork.learning.batches import (
    BatchConfig,
    build_link_batches,
    read_batches,
    write_batches,
)
from knotwork.learning.splits import random_split
from knotwork.plans.frames import union_all
from knotwork.plans.workspace import run_concurrently, tidy
from knotwork.sources.store import GraphStore
from knotwork.topology import end_types

# Maps each attribute name to (algorithm name, result column).
FEATURES = {"degree": ("degree", "degree"), "pagerank": ("pagerank", "score")}
# These flag names differ from the citations' existing flag columns, which must not be overwritten.
SPLIT_RATIOS = {"split_train": 0.6, "split_val": 0.2, "split_test": 0.2}
TRAINING_EDGE_BATCHING = BatchConfig(size=1024, filter_by="split_train", shuffle=True)
COMPLETED_STEPS_KEY = "link_input"


def _commit_step_once(
    store: GraphStore, step: str, settings: list, change: Callable[..., PropertyGraph]
) -> PropertyGraph:
    """Commit a step, unless it already ran with the same settings and only these steps have changed the graph since."""
    graph = store.load()
    settings = json.dumps(settings)
    _, version = graph.origin
    progress = graph.notes.get(COMPLETED_STEPS_KEY, {})
    completed_steps = progress["steps"] if progress.get("version") == version else {}
    if completed_steps.get(step) == settings:
        return graph
    progress = {"version": version + 1, "steps": completed_steps | {step: settings}}
    return store.commit(change(graph).with_note(COMPLETED_STEPS_KEY, progress))


@tidy
def add_vertex_features(
    spark: SparkSession,
    graph_dir: str,
    e_type: str = "Cite",
    features: Mapping[str, tuple[str, str]] = FEATURES,
) -> DataFrame:
    """Run algorithms on an edge type of a stored graph, and store their results as vertex attributes."""

    def featurize(graph: PropertyGraph) -> PropertyGraph:
        return AlgorithmCatalog().with_features(graph, e_type, features)

    graph = _commit_step_once(
        GraphStore(spark, graph_dir), "features", [e_type, dict(features)], featurize
    )
    return graph.table(end_types(graph, e_type)[0]).select("v_id", *features)


@tidy
def split_stored_edges(
    spark: SparkSession,
    graph_dir: str,
    e_type: str = "Cite",
    ratios: Mapping[str, float] = SPLIT_RATIOS,
    seed: int = 42,
) -> DataFrame:
    """Randomly split the edges of a stored graph, and store split membership as boolean attributes."""

    def split(graph: PropertyGraph) -> PropertyGraph:
        return random_split(graph, [e_type], ratios, seed)

    graph = _commit_step_once(
        GraphStore(spark, graph_dir), "split", [e_type, dict(ratios), seed], split
    )
    return graph.table(e_type).select(*graph.schema.edge_type(e_type).key, *ratios)


@tidy
def batch_stored_edges(
    spark: SparkSession,
    graph_dir: str,
    e_type: str = "Cite",
    batching: BatchConfig = TRAINING_EDGE_BATCHING,
    end_attributes: Sequence[str] = tuple(FEATURES),
) -> DataFrame:
    """Batch the edges of a stored graph, including attributes of both endpoints.

    Batches are cached in a subdirectory of `batches` keyed by graph version and settings, and are reused
    if that directory already exists.
    """
    graph = GraphStore(spark, graph_dir).load()
    settings_hash = hashlib.sha256(
        repr((batching, tuple(end_attributes))).encode()
    ).hexdigest()[:8]
    batch_dir = f"{graph_dir}/batches/{graph.origin[1]:08d}-{e_type}-{batching.filter_by or 'all'}-{settings_hash}"
    if not files.exists(spark, batch_dir):
        batches = build_link_batches(graph, e_type, batching, end_attributes)
        files.publish_folder(
            spark,
            batch_dir,
            lambda staging_dir: write_batches({"edges": batches}, staging_dir),
        )
    return read_batches(spark, f"{batch_dir}/edges")


@tidy
def featurize_split_and_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batching: BatchConfig = TRAINING_EDGE_BATCHING,
) -> DataFrame:
    """Store the citation graph, compute paper features, split the citations, and batch each split.

    Rerunning with the same output directory resumes after the last completed job.
    """
    store = open_graph_store(spark, output_dir)
    if "Cite" not in (graph := load_current_graph(store, data_dir, "Cite")).stored:
        store.commit(without_self_citations(graph))
    add_vertex_features(spark, store.path)
    split_stored_edges(spark, store.path, seed=batching.seed)

    def build_split_batches(split_column: str) -> DataFrame:
        batches = batch_stored_edges(
            spark, store.path, batching=replace(batching, filter_by=split_column)
        )
        return batches.withColumn("split", F.lit(split_column.removeprefix("split_")))

    feature_columns = (
        f"{endpoint}_{name}" for name in FEATURES for endpoint in ("from", "to")
    )
    batches = union_all(
        run_concurrently(
            spark,
            [
                partial(build_split_batches, split_column)
                for split_column in SPLIT_RATIOS
            ],
        )
    )
    return batches.select("from_id", "to_id", "split", "batch_id", *feature_columns)
