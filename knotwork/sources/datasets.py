"""Write and ingest datasets: folders with a manifest that defines a schema, a loading job and the source files."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from knotwork import files
from knotwork.graph import PropertyGraph
from knotwork.operators.upserts import ColumnMapping
from knotwork.schema import GraphSchema
from knotwork.sources.lines import SourceFile, read_lines, write_line_files
from knotwork.sources.loading import Field, LineFormat, LoadingJob
from knotwork.sources.store import GraphStore

MANIFEST = "dataset.json"


def write_dataset_manifest(
    spark: SparkSession,
    folder: str,
    schema: GraphSchema,
    job: LoadingJob,
    sources: Sequence[SourceFile],
) -> None:
    """Write a dataset manifest for existing source files in `folder`."""
    file_entries = [
        asdict(replace(source, path=source.path.removeprefix(f"{folder}/")))
        for source in sources
    ]
    formats = {tag: asdict(line_format) for tag, line_format in job.formats.items()}
    manifest = {"schema": schema.to_json(), "formats": formats, "files": file_entries}
    files.publish_json(spark, f"{folder}/{MANIFEST}", manifest)


def write_dataset(
    lines: DataFrame, folder: str, schema: GraphSchema, job: LoadingJob
) -> None:
    """Write a DataFrame of lines as a dataset, unless `folder` already contains a complete one."""
    if not files.exists(lines.sparkSession, f"{folder}/{MANIFEST}"):
        sources = write_line_files(
            lines, f"{folder}/lines-{uuid.uuid4().hex[:8]}", job.separators
        )
        write_dataset_manifest(lines.sparkSession, folder, schema, job, sources)


def ingest(spark: SparkSession, dataset_dir: str, graph_dir: str) -> GraphStore:
    """Build a new graph from a dataset, unless the graph already exists.

    The graph is written in a single commit, so an interrupted run is safe to retry.
    """
    store = GraphStore(spark, graph_dir)
    if not store.exists():
        manifest = files.read_json(spark, f"{dataset_dir}/{MANIFEST}")
        sources = [
            SourceFile(**entry | {"path": f"{dataset_dir}/{entry['path']}"})
            for entry in manifest["files"]
        ]
        job = LoadingJob(
            {
                tag: _parse_line_format(**spec)
                for tag, spec in manifest["formats"].items()
            }
        )
        empty_graph = PropertyGraph(spark, GraphSchema.from_json(manifest["schema"]))
        store.commit(*job.run(empty_graph, read_lines(spark, sources)))
    return store


def _parse_line_format(
    fields: list[dict], targets: list[dict], separator: str | None
) -> LineFormat:
    return LineFormat(
        tuple(Field(**field) for field in fields),
        tuple(ColumnMapping(**target) for target in targets),
        separator,
    )
