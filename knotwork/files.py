"""Helpers for small metadata files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _resolve_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or under `path` is added, deleted or rewritten. Reads only metadata."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return listing.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content) -> None:
    """Write a JSON file atomically by renaming a staging file. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, staging_path = _resolve_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        fs.delete(staging_path, False)
        raise FileExistsError(path)


def write_or_verify_manifest(spark: SparkSession, path: str, content) -> None:
    """Write a manifest of the inputs a directory's results depend on, or raise if an existing manifest differs."""
    if not exists(spark, path):
        publish_json(spark, path, content)
    elif (existing := read_json(spark, path)) != content:
        raise ValueError(
            f"{path.rpartition('/')[0]} was started with {existing}; name another folder for {content}."
        )


def publish_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a hidden staging directory, then rename it to `path`. Never overwrites an existing directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write(staging_path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


class TemporaryFolder:
    """A uniquely named temporary directory that can be deleted explicitly or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_path(spark, self.path)

    def discard_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
