"""Shared test helpers for comparing rows, reading tables without Spark, and generating dirty data."""

import math
import random
from collections import defaultdict
from contextlib import contextmanager
from functools import cached_property
from itertools import zip_longest

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from knotwork.jobs.tables import TABLE_SCHEMAS
from knotwork.plans.frames import create_local_dataframe
from knotwork.topology import Topology

NON_NULL_COLUMNS = {
    "load_lines": {"file_name", "file_tag"},
    "write_requests": {"sent_at", "verb", "is_atomic", "is_permanent"},
    "batch_messages": {"topic", "layout", "sent_at"},
    "query_calls": {"called_at", "endpoint"},
    "predictions": {"run_id", "task", "batch_no", "logged_at"},
    "doc_nodes": {"node_kind", "updated_at"},
}
TABLES_ALLOWING_DUPLICATES = {
    "likes",
    "friendships",
    "cites",
    "referrals",
    "write_requests",
    "batch_messages",
    "query_calls",
    "predictions",
    "events",
    "questions",
}
PAPER_ID_COLUMNS = {
    "papers": ["paper_id"],
    "cites": ["from_id", "to_id"],
    "query_calls": ["source_id", "target_id"],
}


class SourceTables:
    """Expose a directory of source tables as Python objects and DuckDB views."""

    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, name: str) -> list[dict]:
        """Return a table's rows, deduplicated and sorted by the first column."""
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        by_id = {row[table.column_names[0]]: row for row in table.to_pylist()}
        return [by_id[key] for key in sorted(by_id)]

    def by_id(self, name: str) -> dict:
        return {next(iter(row.values())): row for row in self.rows(name)}

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(name)
        return connection

    @cached_property
    def citations(self) -> dict[tuple, dict]:
        papers = self.by_id("papers")
        latest = {(row["from_id"], row["to_id"]): row for row in self.rows("cites")}
        return {
            (src, dst): row
            for (src, dst), row in latest.items()
            if src != dst and src in papers and dst in papers
        }

    @cached_property
    def likes(self) -> dict[tuple, dict]:
        persons = self.by_id("persons")
        movies = self.by_id("movies")
        latest = {
            (row["person_id"], row["movie_id"]): row for row in self.rows("likes")
        }
        return {
            (src, dst): row
            for (src, dst), row in latest.items()
            if src in persons and dst in movies
        }

    @cached_property
    def cited(self) -> dict[int, set]:
        return build_adjacency(self.by_id("papers"), self.citations, directed=True)

    @cached_property
    def linked(self) -> dict[int, set]:
        return build_adjacency(self.by_id("papers"), self.citations)

    @cached_property
    def friends(self) -> dict[str, set]:
        return build_adjacency(
            self.by_id("persons"),
            [(row["from_id"], row["to_id"]) for row in self.rows("friendships")],
        )


def build_adjacency(vertices, edges, directed=False) -> dict:
    adjacency = {vertex: set() for vertex in vertices}
    for src, dst in edges:
        if src != dst and src in adjacency and dst in adjacency:
            adjacency[src].add(dst)
            if not directed:
                adjacency[dst].add(src)
    return adjacency


def create_topology(spark, adjacency: dict) -> Topology:
    edges = [(src, dst) for src, neighbors in adjacency.items() for dst in neighbors]
    return Topology(
        create_local_dataframe(spark, [(v,) for v in adjacency], "id bigint"),
        create_local_dataframe(spark, edges, "src bigint, dst bigint"),
    )


def write_dirty_tables(source_dir: str, target_dir: str) -> SourceTables:
    """Copy tables with synthetic data quality issues, preserving only the invariants that jobs may rely on."""
    rng = random.Random(7)

    def corrupt(value, probability):
        if rng.random() < probability:
            return (
                rng.choice([None, math.nan, math.inf, -value])
                if isinstance(value, float)
                else None
            )
        if isinstance(value, list):
            return [corrupt(item, probability / len(value)) for item in value]
        return (
            {key: corrupt(item, probability) for key, item in value.items()}
            if isinstance(value, dict)
            else value
        )

    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        required_cols = {table.column_names[0], *NON_NULL_COLUMNS.get(name, ())}
        rows = (
            SourceTables(source_dir).rows(name)
            if name in TABLES_ALLOWING_DUPLICATES
            else table.to_pylist()
        )
        rows = [
            {
                c: value if c in required_cols else corrupt(value, 0.02)
                for c, value in row.items()
            }
            for row in rows
        ]
        for row in rows:
            row |= {
                column: _remap_to_extreme_id(row[column])
                for column in PAPER_ID_COLUMNS.get(name, ())
                if row[column]
            }
        rows += (
            rng.sample(rows, len(rows) // 30)
            if name in TABLES_ALLOWING_DUPLICATES
            else []
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )
    return SourceTables(target_dir)


def write_tables(spark, folder, **rows_by_table: list[tuple]) -> str:
    """Write all source tables, leaving unspecified ones empty. Missing trailing columns are filled with nulls."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(create_local_dataframe(spark, [], columns).schema)
        records = [
            dict(zip(schema.names, row, strict=False))
            for row in rows_by_table.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def _remap_to_extreme_id(original_id: int) -> int:
    """Remap a subset of IDs to either end of the signed 64-bit range."""
    return {1: 2**63 - original_id, 2: original_id - 2**63}.get(
        original_id % 11, original_id
    )


@contextmanager
def settings(spark, **values):
    """Temporarily override spark.sql settings. Underscores in keyword names are replaced with dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def collect_rows(df) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _mask_floats(value):
    if isinstance(value, list | tuple):
        return tuple(map(_mask_floats, value))
    return "number" if isinstance(value, float) else value


def _approx_equal(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_approx_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def assert_same_rows(df, expected) -> None:
    """Assert that rows are equal as multisets, with a tolerance for floating-point summation order."""
    found, wanted = (
        sorted(map(tuple, rows), key=lambda row: (repr(_mask_floats(row)), repr(row)))
        for rows in (collect_rows(df), expected)
    )
    mismatches = [
        pair for pair in zip_longest(found, wanted) if not _approx_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"Found {len(found)} rows and wanted {len(wanted)}; the first to differ: {mismatches[0]}"
