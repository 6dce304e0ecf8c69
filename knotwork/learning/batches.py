"""Vertex and edge batching. A single job produces all batches, each identified by `batch_id`."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.functions.draws import random_bits
from knotwork.graph import PropertyGraph
from knotwork.learning.features import build_feature_vector_sql
from knotwork.plans.arrays import ranges, rebatch_by_key
from knotwork.plans.crates import repartition_packed
from knotwork.plans.frames import partition_by, get_shuffle_partitions, union_all
from knotwork.plans.ordinals import number_rows, with_group_ordinal
from knotwork.plans.workspace import materialize_counted, run_concurrently
from knotwork.schema import ElementType

# Batch functions receive a whole batch at once, so each batch must fit in one task's memory.
MAX_BATCH_ROWS = 1_000_000
LAYOUT_FILE = "_layout.json"
EDGE_ORDER = ("greatest(from_id, to_id)", "from_id < to_id", "least(from_id, to_id)")


@dataclass(frozen=True)
class BatchConfig:
    """Batching options: `size` rows per batch or at most `count` batches, over rows where `filter_by` is true."""

    size: int | None = None
    count: int | None = None
    filter_by: str | None = None
    shuffle: bool = False
    seed: int = 42

    def __post_init__(self):
        if (self.size is None) == (self.count is None) or (
            self.size or self.count or 0
        ) < 1:
            raise ValueError(
                "Give either a positive batch size or a positive batch count."
            )

    def eligible(self, element: ElementType) -> Column:
        if self.filter_by and element.attribute(self.filter_by).kind != "BOOL":
            raise ValueError(
                f"Batches are filtered by a boolean attribute, which {self.filter_by} is not."
            )
        return F.col(self.filter_by) if self.filter_by else F.lit(True)

    def size_for(self, num_rows: int) -> int:
        return self.size or max(1, -(-num_rows // self.count))

    def count_for(self, num_rows: int) -> int:
        return self.count or max(1, -(-num_rows // self.size))

    def cut(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add zero-based `batch_id` and `position` columns. The SQL expressions in `order` must define a total order."""
        order = [random_bits(self.seed, *order), *order] if self.shuffle else order
        numbered_df, num_rows = number_rows(df, [F.expr(sql) for sql in order], "_row")
        size = self.size_for(num_rows)
        position_sql = (
            f"CAST(_row % {size} AS {'int' if size <= 2**31 else 'bigint'}) AS position"
        )
        return numbered_df.selectExpr(
            "* EXCEPT (_row)", f"_row div {size} AS batch_id", position_sql
        )


def build_batch_columns(
    element: ElementType, features: Sequence[str], attributes: Sequence[str]
) -> list[str]:
    """Return SQL expressions for a type's key, its `features` vector if any, and its passthrough attributes."""
    feature_columns = (
        [f"{build_feature_vector_sql(element, features)[0]} AS features"]
        if features
        else []
    )
    passthrough_columns = [
        f"`{element.attribute(name).name}`"
        for name in attributes
        if name not in element.key
    ]
    return [*element.key, *feature_columns, *passthrough_columns]


def build_vertex_batches(
    graph: PropertyGraph,
    v_type: str,
    batching: BatchConfig,
    features: Sequence[str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Split a type's vertices into disjoint batches, in id order unless shuffled."""
    vertex_type = graph.schema.vertex_type(v_type)
    vertices = graph.table(v_type).where(batching.eligible(vertex_type))
    return batching.cut(
        vertices.selectExpr(*build_batch_columns(vertex_type, features, attributes)),
        ["v_id"],
    )


def build_edge_batches(
    graph: PropertyGraph,
    e_type: str,
    batching: BatchConfig,
    features: Sequence[str] = (),
    attributes: Sequence[str] = (),
    order: Sequence[str] = EDGE_ORDER,
) -> DataFrame:
    """Split a type's edges into disjoint batches, ordered by the larger endpoint id by default."""
    edge_type = graph.schema.edge_type(e_type)
    column_types = graph.schema.column_types(e_type)
    edges = (
        graph.table(e_type)
        .where(batching.eligible(edge_type))
        .selectExpr(*build_batch_columns(edge_type, features, attributes))
    )
    return batching.cut(
        edges,
        [
            *(order if column_types["from_id"] == column_types["to_id"] else ()),
            *edge_type.key,
        ],
    )


def build_link_batches(
    graph: PropertyGraph,
    e_type: str,
    batching: BatchConfig,
    endpoint_attributes: Sequence[str],
) -> DataFrame:
    """Return `build_edge_batches` joined with both endpoints' attributes as `from_<name>` and `to_<name>`."""
    edge_type = graph.schema.edge_type(e_type)
    if edge_type.has_mixed_ends:
        raise ValueError(
            f"{e_type} joins several pairs of types; take a subgraph with just one."
        )
    endpoints = {}
    for side, v_type in zip(("from", "to"), edge_type.ends[0], strict=True):
        names = [
            graph.schema.vertex_type(v_type).attribute(name).name
            for name in endpoint_attributes
        ]
        endpoints[side] = graph.table(v_type).selectExpr(
            f"v_id AS {side}_id", *(f"`{n}` AS `{side}_{n}`" for n in names)
        )
    return (
        build_edge_batches(graph, e_type, batching)
        .join(endpoints["from"], "from_id")
        .join(endpoints["to"], "to_id")
    )


def build_subgraph_batches(
    graph: PropertyGraph,
    e_type: str,
    batching: BatchConfig,
    features: Sequence[str] = (),
    labels: Sequence[str] = (),
    edge_attributes: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Assign the edges within one vertex type to batches by hashing their endpoint ids, without sorting them.

    Returns `vertices`, each batch's distinct endpoints with a zero-based `index`, and `edges` with their
    endpoint indexes and labels. Batch sizes vary, but match the requested size on average.
    """
    edge_type = graph.schema.edge_type(e_type)
    if len({v_type for pair in edge_type.ends for v_type in pair}) > 1:
        raise ValueError(
            f"{e_type} joins different vertex types; use typed_subgraph_batches."
        )
    vertex_type = graph.schema.vertex_type(edge_type.ends[0][0])
    eligible_edges = (
        graph.table(e_type)
        .where(batching.eligible(edge_type))
        .selectExpr(*build_batch_columns(edge_type, (), edge_attributes))
    )
    eligible_edges, num_edges = materialize_counted(eligible_edges)
    num_batches = batching.count_for(num_edges)
    if vertex_type.id_type == "bigint" and not batching.shuffle:
        batch_id_sql = cantor_remainder(num_batches, "from_id", "to_id")
    else:
        batch_id_sql = (
            f"pmod({random_bits(batching.seed, 'from_id', 'to_id')}, {num_batches})"
        )
    edges = eligible_edges.selectExpr("*", f"{batch_id_sql} AS batch_id")
    endpoints = edges.selectExpr(
        "batch_id", "explode(array(from_id, to_id)) AS v_id"
    ).distinct()
    vertex_attributes = graph.table(vertex_type.name).selectExpr(
        *build_batch_columns(vertex_type, features, labels)
    )
    vertices = with_group_ordinal(endpoints, ["batch_id"], ["v_id"], "index").join(
        vertex_attributes, "v_id"
    )
    for side in ("from", "to"):
        endpoint_df = vertices.selectExpr(
            "batch_id",
            f"v_id AS {side}_id",
            *(f"{n} AS {side}_{n}" for n in ["index", *labels]),
        )
        edges = edges.join(endpoint_df, ["batch_id", f"{side}_id"])
    return {"vertices": vertices, "edges": edges}


def cantor_remainder(modulus: int, first: str, second: str) -> str:
    """Return SQL for the Cantor pairing modulo `modulus`, reducing by its period (2 * modulus) to avoid overflow."""
    period = 2 * modulus
    sum_sql = (
        f"CAST(pmod({first}, {period}) + pmod({second}, {period}) AS decimal(18, 0))"
    )
    return f"(bigint({sum_sql} * ({sum_sql} + 1) % {period}) div 2 + pmod({second}, {modulus})) % {modulus}"


def map_batches(
    batches: DataFrame,
    function: Callable[[pa.Table], pa.Table],
    added_columns: str,
    max_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Apply `function` to each batch. The function must return its input with `added_columns` appended."""
    schema = f"{batches.schema.toNullable().toDDL()}, {added_columns}"
    size_check = F.assert_true(
        F.col("position") < max_rows, f"A batch of over {max_rows} rows fits no task."
    )
    batches = (
        batches.where(size_check.isNull()) if "position" in batches.columns else batches
    )
    return (
        partition_by(batches, "batch_id")
        .groupBy("batch_id")
        .applyInArrow(function, schema)
    )


def with_batch_lists(
    batches: DataFrame, items: DataFrame, list_column: str
) -> DataFrame:
    """Add `list_column` to each row, holding its batch's non-null items from the `(batch_id, item)` rows.

    The caller must bound the number of items per batch.
    """
    columns = batches.columns
    num_partitions = get_shuffle_partitions(batches.sparkSession)

    def attach_item_lists(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(record_batches, "batch_id"):
            batch_rows = rows.filter(rows[list_column].is_null()).select(columns)
            item_rows = rows.filter(rows[list_column].is_valid())
            item_batch_ids, row_batch_ids = (
                item_rows["batch_id"].to_numpy(),
                batch_rows["batch_id"].to_numpy(),
            )
            starts, ends = (
                np.searchsorted(item_batch_ids, row_batch_ids, side)
                for side in ("left", "right")
            )
            values = item_rows[list_column].take(ranges(starts, ends - starts))
            yield batch_rows.append_column(
                list_column,
                pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(ends - starts)), values
                ),
            )

    combined_df = repartition_packed(
        union_all([batches, items.toDF("batch_id", list_column)]),
        num_partitions,
        _shelf("batch_id", num_partitions),
    )
    return combined_df.sortWithinPartitions("batch_id").mapInArrow(
        attach_item_lists,
        combined_df.withColumn(list_column, F.array(list_column)).schema,
    )


def write_batches(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables so that `read_batch` can skip most of the data, without creating one file per batch.

    Batches are hashed by id into buckets (the `shelf` partition column). Each bucket is a folder with
    one sorted Parquet file, whose statistics locate the batch.
    """
    spark = next(iter(tables.values())).sparkSession
    num_buckets = get_shuffle_partitions(spark)

    def write_table(df: DataFrame, path: str) -> DataFrame:
        bucket_sql = _shelf("batch_id", num_buckets)
        bucketed_df = repartition_packed(df, num_buckets, bucket_sql).selectExpr(
            "*", f"{bucket_sql} AS shelf"
        )
        bucketed_df.sortWithinPartitions("shelf", "batch_id").write.partitionBy(
            "shelf"
        ).parquet(path, compression="zstd")
        files.publish_json(
            spark,
            f"{path}/{LAYOUT_FILE}",
            {"shelves": num_buckets, "columns": bucketed_df.schema.toDDL()},
        )
        return spark.read.schema(bucketed_df.schema).parquet(path).drop("shelf")

    write_tasks = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all batches from a table written by `write_batches`."""
    return (
        spark.read.schema(files.read_json(spark, f"{path}/{LAYOUT_FILE}")["columns"])
        .parquet(path)
        .drop("shelf")
    )


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Read one batch from a table written by `write_batches`."""
    layout = files.read_json(spark, f"{path}/{LAYOUT_FILE}")
    predicate = (
        f"shelf = {_shelf(f'{batch_id}L', layout['shelves'])} AND batch_id = {batch_id}"
    )
    return (
        spark.read.schema(layout["columns"])
        .parquet(path)
        .where(predicate)
        .drop("shelf")
    )


def _shelf(batch_id_sql: str, num_buckets: int) -> str:
    """Return SQL for a batch's hash bucket. Buckets match Spark partitions, so each task writes exactly one."""
    return f"pmod(hash({batch_id_sql}), {num_buckets})"


def select_worker_batches(
    batches: DataFrame, worker_id: int, num_workers: int, column: str = "batch_id"
) -> DataFrame:
    """Return one worker's shard of the batches. Shards are disjoint and together cover all batches."""
    if not 0 <= worker_id < num_workers:
        raise ValueError("Workers are numbered from 0 up to the size of their group.")
    return batches.where(f"pmod({column}, {num_workers}) = {worker_id}")
