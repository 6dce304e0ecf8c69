"""Export and import a graph and its schema as delimited files."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.graph import PropertyGraph
from knotwork.plans.workspace import run_concurrently
from knotwork.schema import GraphSchema
from knotwork.sources.delimited import DelimitedText

SCHEMA_FILE = "schema.json"


def export_graph(
    graph: PropertyGraph,
    folder: str,
    separator: str = ",",
    line_end: str = "\n",
    schema_only: bool = False,
) -> None:
    """Write each type and ledger to its own folder. The schema file is written last and acts as a success marker."""
    text_format = DelimitedText(separator, line_end)

    def write_table(section: str, name: str, table: DataFrame) -> dict:
        observation = Observation()
        text_format.write(
            table.observe(observation, F.count("*").alias("rows")),
            f"{folder}/{section}/{name}",
        )
        return {
            "section": section,
            "name": name,
            "columns": dict(table.dtypes),
            "rows": observation.get["rows"],
        }

    write_tasks = [
        partial(write_table, "tables", name, graph.table(name))
        for name in graph.schema.type_names
    ]
    write_tasks += [
        partial(write_table, "ledgers", name, ledger)
        for name, ledger in graph.ledgers.items()
    ]
    entries = [] if schema_only else run_concurrently(graph.spark, write_tasks)
    manifest = {
        "schema": graph.schema.to_json(),
        "text": asdict(text_format),
        "contents": entries,
    }
    files.publish_json(graph.spark, f"{folder}/{SCHEMA_FILE}", manifest)


def import_graph(spark: SparkSession, folder: str) -> PropertyGraph:
    """Load a graph from a self-contained export. Raise `ValueError` if any row count differs from the manifest."""
    manifest = files.read_json(spark, f"{folder}/{SCHEMA_FILE}")
    text_format = DelimitedText(**manifest["text"])
    entries = manifest["contents"]
    tables = [
        text_format.read(spark, f"{folder}/{e['section']}/{e['name']}", e["columns"])
        for e in entries
    ]
    row_counts = run_concurrently(spark, [table.count for table in tables])
    sections = {"tables": {}, "ledgers": {}}
    for entry, table, row_count in zip(entries, tables, row_counts, strict=True):
        if row_count != entry["rows"]:
            raise ValueError(
                f"{entry['name']} was exported with {entry['rows']} rows but now has {row_count}."
            )
        sections[entry["section"]][entry["name"]] = table
    return PropertyGraph(spark, GraphSchema.from_json(manifest["schema"]), **sections)
