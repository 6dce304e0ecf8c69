"""Versioned graph storage as a directory of Parquet tables, with one small manifest per version."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from knotwork import files
from knotwork.graph import PropertyGraph
from knotwork.plans.patches import Part, StoredTable
from knotwork.plans.workspace import run_concurrently
from knotwork.schema import GraphSchema


class VersionConflict(FileExistsError):
    """Raised when the graph being committed is not based on the store's latest version."""


class GraphStore:
    """Versioned store for one graph, supporting a single writer and any number of concurrent readers.

    Commits are atomic: data is written to new directories, then a manifest referencing them is published. Until then,
    readers see the previous version, which a failed commit leaves unchanged. Upserts, deletes and ledger entries are
    written incrementally. A table is fully rewritten only if it was replaced, for example by a schema change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in files.list_names(self.spark, f"{self.path}/versions")
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def load(self, version: int | None = None) -> PropertyGraph:
        """Load the given version of the graph, defaulting to the latest."""
        manifest = self._manifest(version)
        stored_tables = self._tables(manifest)
        return PropertyGraph(
            self.spark,
            GraphSchema.from_json(manifest["schema"]),
            tables={
                name: table.read()
                for name, table in stored_tables.items()
                if not table.is_log
            },
            ledgers={
                name: table.read()
                for name, table in stored_tables.items()
                if table.is_log
            },
            notes=manifest["notes"],
            dropped_types=frozenset(manifest["dropped_types"]),
            origin=(self.path, manifest["version"]),
            stored=stored_tables,
        )

    def report(self, name: str, version: int | None = None) -> DataFrame:
        """Read a report table committed with a version, such as its rejected rows."""
        entry = self._manifest(version)["reports"][name]
        return self.spark.read.schema(StructType.fromJson(entry["columns"])).parquet(
            f"{self.path}/{entry['path']}"
        )

    def commit(
        self, graph: PropertyGraph, reports: Mapping[str, DataFrame] | None = None
    ) -> PropertyGraph:
        """Commit `graph` and its mutation reports as a new version, and return the reloaded graph.

        Unless the store is empty, the graph must be based on the latest version.
        """
        latest_version, reports = max(self.versions(), default=0), reports or {}
        if latest_version and graph.origin != (self.path, latest_version):
            raise VersionConflict(
                f"{self.path} holds a graph at version {latest_version}, which this one does not stem from."
            )
        previous_tables = (
            self._tables(self._manifest(latest_version)) if latest_version else {}
        )
        commit_dir = f"data/{latest_version + 1:08d}-{uuid.uuid4().hex[:8]}"

        def write_table(name: str) -> dict:
            path = f"{commit_dir}/tables/{name}"
            is_log = name in graph.ledgers
            if name in previous_tables and name in graph.stored:
                table = previous_tables[name]
            elif name in previous_tables and name in graph.patches:
                table = previous_tables[name].extended(path, graph.patches[name])
            else:
                df = graph.ledgers[name] if is_log else graph.audited_table(name)
                table = StoredTable(
                    self.spark, self.path, graph.key_of(name), is_log
                ).replaced(path, df)
            return {
                "key": table.key,
                "is_log": is_log,
                "parts": [part._asdict() for part in table.parts],
            }

        def write_report(name: str) -> dict:
            reports[name].write.parquet(f"{self.path}/{commit_dir}/reports/{name}")
            return {
                "path": f"{commit_dir}/reports/{name}",
                "columns": reports[name].schema.jsonValue(),
            }

        table_names = [*graph.schema.type_names, *graph.ledgers]
        tasks = [
            *(partial(write_table, name) for name in table_names),
            *(partial(write_report, name) for name in reports),
        ]
        entries = run_concurrently(self.spark, tasks)
        manifest = {
            "schema": graph.schema.to_json(),
            "dropped_types": sorted(
                graph.dropped_types.difference(graph.schema.type_names)
            ),
            "notes": dict(graph.notes),
            "tables": dict(zip(table_names, entries[: len(table_names)], strict=True)),
            "reports": dict(zip(reports, entries[len(table_names) :], strict=True)),
        }
        files.publish_json(
            self.spark, self._manifest_path(latest_version + 1), manifest
        )
        return self.load(latest_version + 1)

    def new_dry_run_folder(self) -> str:
        """Return a unique directory path for dry-run reports, which are not part of any version."""
        return f"{self.path}/dry_runs/{uuid.uuid4().hex[:12]}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"

    def _manifest(self, version: int | None) -> dict:
        versions = self.versions()
        if not versions or version not in (None, *versions):
            raise FileNotFoundError(
                f"{self.path} holds no such version of a graph; it has {versions}."
            )
        version = version or versions[-1]
        return files.read_json(self.spark, self._manifest_path(version)) | {
            "version": version
        }

    def _tables(self, manifest: dict) -> dict[str, StoredTable]:
        def build_table(key: list[str], is_log: bool, parts: list[dict]) -> StoredTable:
            return StoredTable(
                self.spark, self.path, key, is_log, [Part(**part) for part in parts]
            )

        return {
            name: build_table(**entry) for name, entry in manifest["tables"].items()
        }
