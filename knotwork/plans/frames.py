"""Common DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork import files

SMALL_FILE_BYTES = 256 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a local relation from a small list of rows, so that the planner knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition into the full number of shuffle partitions before a step that is expensive for its input size.

    Adaptive query execution (AQE) sizes tasks by input bytes and would otherwise coalesce these partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input read from a few small files before expensive per-row work. Larger inputs are unchanged."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    is_small = 0 < len(paths) <= num_cores and all(
        files.file_size(spark, path) <= SMALL_FILE_BYTES for path in paths
    )
    return rows.repartition(num_cores) if is_small else rows
