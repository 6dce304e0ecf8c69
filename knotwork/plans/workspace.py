"""Intermediate tables in the cluster's shared checkpoint folder.

Lineage is truncated by writing Parquet and reading it back. The resulting table survives executor loss,
supports column pruning, and gives the planner accurate size statistics, so it is broadcast in joins
only when it is actually small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from knotwork.files import TemporaryFolder

MAX_CONCURRENT_ACTIONS = 8
# Intermediate tables hold mostly ids, which only compress with entropy coding.
SCRATCH_COMPRESSION = "zstd"
_SCRATCH_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="knotwork-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, label: str
) -> str:
    """Return `output_folder` if given, otherwise a unique path under the shared checkpoint folder."""
    return (
        output_folder
        or f"{shared_root(spark)}/knotwork-output/{label}-{uuid.uuid4().hex[:12]}"
    )


def create_scratch_folder(
    spark: SparkSession, scope: list[TemporaryFolder] | None = None
) -> TemporaryFolder:
    folder = TemporaryFolder(spark, f"{shared_root(spark)}/knotwork-scratch")
    (_SCRATCH_SCOPE.get([]) if scope is None else scope).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[list[TemporaryFolder]]:
    """Delete intermediate tables written inside the block when it exits, rather than when the application ends."""
    folders: list[TemporaryFolder] = []
    token = _SCRATCH_SCOPE.set(folders)
    try:
        yield folders
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in folders:
            folder.discard()


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate tables when it returns or fails, except those its result reads."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as folders:
            result_df = job(*args, **kwargs)
            input_path_segments = {
                name
                for path in (result_df.inputFiles() if folders else ())
                for name in path.split("/")
            }
            retained_folders = [
                folder for folder in folders if folder.name in input_path_segments
            ]
            folders[:] = [
                folder for folder in folders if folder.name not in input_path_segments
            ]
        _SCRATCH_SCOPE.get([]).extend(retained_folders)
        return result_df

    return wrapper


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several new tables concurrently, each to a subfolder named after the table."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


class CheckpointedState:
    """Checkpointed state for an iterative job. Saving a new state deletes the previous checkpoint.

    Checkpoints belong to the scratch scope in which this object was created, so they outlive per-iteration scopes.
    """

    def __init__(self):
        self._folder: TemporaryFolder | None = None
        self._scope = _SCRATCH_SCOPE.get([])

    def save(self, rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
        """Write `rows`, and evaluate the SQL aggregates in `metrics` in the same pass."""
        folder = create_scratch_folder(rows.sparkSession, self._scope)
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(F.expr(sql).alias(name) for name, sql in metrics.items())
            )
        materialized_df = write_table(rows, folder.path, SCRATCH_COMPRESSION)
        folder.discard_on_exit()
        self.discard()
        self._folder = folder
        return materialized_df, observation.get if metrics else {}

    def discard(self) -> None:
        if self._folder:
            self._folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to Parquet so that downstream steps can reuse the result without recomputing it."""
    return CheckpointedState().save(rows)[0]


def materialize_with_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    return CheckpointedState().save(rows, **metrics)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(rows, rows_written="count(*)")
    return materialized_df, metrics["rows_written"]


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
