"""Read WARC archives in parallel byte ranges, ignoring false record headers inside payloads.

A task cannot tell whether a record in its range is top-level or embedded in a payload, such as a nested archive, so
it only reports candidates, each with the offset at which its successor would start. The valid records are those on
the successor chain from the start of the file. Pointer jumping finds that chain in a logarithmic number of steps:
first within each range, then across the ranges of a file.
"""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from knotwork.llm.texts import SLICE_BYTES, batch_by_size
from knotwork.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    parse_record,
    payload_digest,
    find_record_end,
)
from knotwork.llm.warc_writer import resolve_filesystem
from knotwork.plans.frames import partition_by
from knotwork.plans.workspace import (
    CheckpointedState,
    materialize,
    materialize_with_metrics,
)

RANGE_BYTES = 32 * 2**20
READ_AHEAD_BYTES = 2**16
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return `(path, size)` for each `.warc` and `.warc.gz` file in a directory."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(directory)
    )
    return files_df.selectExpr("path", "length AS size")


def read_archives(
    archives: DataFrame, range_bytes: int = RANGE_BYTES, allow_damage: bool = False
) -> DataFrame:
    """Read the `(path, size)` files into one `RECORD_SCHEMA` row per record, treating `.gz` files as compressed.

    The payload is the record block without its HTTP header. Its size and base32 SHA-1 are computed from the bytes read.
    Revisit records have no payload, so their declared size and digest are used. Records may be larger than a range.
    Empty files yield no records, duplicate file entries are read once, and rows with nulls are ignored.

    Raises ValueError if a record chain breaks before the end of its file. With `allow_damage`, the records before
    the break are returned instead.
    """
    archives = (
        archives.select("path", "size")
        .where("path IS NOT NULL AND size > 0")
        .distinct()
    )
    ranges_df = archives.withColumn(
        "start", F.expr(f"explode(sequence(0L, size - 1, {range_bytes}))")
    )
    ranges_df = partition_by(
        ranges_df.withColumn("end", F.expr(f"least(start + {range_bytes}, size)")),
        "path",
        "start",
    )
    schema = "path string, size long, start long, offsets array<long>, successors array<long>, exits array<long>"
    candidates_df, metrics = materialize_with_metrics(
        ranges_df.mapInArrow(_scan, schema), last="coalesce(max(start), 0)"
    )
    entry_points_df = _find_range_entry_points(
        candidates_df, range_bytes, metrics["last"] // range_bytes
    )
    if not allow_damage:
        exits_df = entry_points_df.selectExpr("path", "exit AS size")
        if (
            corrupt_path := archives.join(exits_df, ["path", "size"], "left_anti")
            .agg(F.min("path"))
            .first()[0]
        ):
            raise ValueError(
                f"The chain of records breaks before the end of {corrupt_path}."
            )
    valid_ranges_df = candidates_df.join(
        entry_points_df.selectExpr("path", "start", "offset AS entry"),
        ["path", "start"],
    )
    return partition_by(valid_ranges_df, "path", "entry").mapInArrow(
        _read, from_arrow_schema(RECORD_SCHEMA)
    )


@contextmanager
def _open_range(uri: str, start: int, length: int) -> Iterator[io.BufferedReader]:
    """Open a file and buffer one byte range, so that seeks within the range need no further I/O."""
    filesystem, path = resolve_filesystem(uri)
    with io.BufferedReader(
        filesystem.open_input_file(path), length + READ_AHEAD_BYTES
    ) as stream:
        stream.seek(start)
        stream.peek()
        yield stream


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each range for candidates, yielding their offsets, successors and where each chain exits or breaks."""
    for byte_range in (
        byte_range for batch in batches for byte_range in batch.to_pylist()
    ):
        start, length, is_compressed = (
            byte_range["start"],
            byte_range.pop("end") - byte_range["start"],
            byte_range["path"].endswith(".gz"),
        )
        magic = GZIP_MAGIC if is_compressed else PLAIN_MAGIC
        with _open_range(byte_range["path"], start, length) as stream:
            magic_offsets = (
                start + match.start()
                for match in re.finditer(
                    re.escape(magic), stream.read(length + len(magic) - 1)
                )
            )
            links = [
                (offset, end)
                for offset in magic_offsets
                if (
                    end := find_record_end(
                        stream, offset, byte_range["size"], is_compressed
                    )
                )
            ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        tail_indices = _resolve_successor_indices(offsets, successors)
        for _ in range(len(tail_indices).bit_length()):
            tail_indices = tail_indices[tail_indices]
        chains = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        yield pa.RecordBatch.from_pylist([byte_range | chains])


def _resolve_successor_indices(
    offsets: np.ndarray, successors: np.ndarray
) -> np.ndarray:
    """Return the index of each candidate's successor within the range, or its own index if there is none."""
    next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )


def _find_range_entry_points(
    candidates_df: DataFrame, range_bytes: int, max_hops: int
) -> DataFrame:
    """Return `(path, start, offset, exit)` for the first valid record in each range that has one.

    An entry point must be the start of a file or the exit of another range. Each iteration propagates validity from
    known valid records to their pointer targets, then doubles the distance that every pointer covers.
    """
    hops_df = candidates_df.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, exit)"
    )
    targets_df = hops_df.selectExpr(
        "path", "explode(array(0L, exit)) AS offset"
    ).distinct()
    hops_df = hops_df.join(targets_df, ["path", "offset"], "left_semi").selectExpr(
        "*", "exit AS jump", "offset = 0 AS is_real"
    )
    checkpoint = CheckpointedState()
    for _ in range(max_hops.bit_length()):
        hops_df, _ = checkpoint.save(hops_df)
        reachable_df = hops_df.where("is_real AND jump IS NOT NULL").selectExpr(
            "path", "jump AS offset", "true AS is_vouched"
        )
        next_hops_df = hops_df.selectExpr("path", "offset AS jump", "jump AS further")
        hops_df = (
            hops_df.join(reachable_df, ["path", "offset"], "left")
            .join(next_hops_df, ["path", "jump"], "left")
            .selectExpr(
                "path",
                "offset",
                "exit",
                "further AS jump",
                "is_real OR is_vouched IS NOT NULL AS is_real",
            )
        )
    start_expr = f"offset - offset % {range_bytes} AS start"
    return materialize(
        hops_df.where("is_real").selectExpr("path", start_expr, "offset", "exit")
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (
        byte_range for batch in batches for byte_range in batch.to_struct_array()
    ):
        offsets, successors = (
            byte_range[name].values.to_numpy() for name in ("offsets", "successors")
        )
        path, entry_offset = byte_range["path"].as_py(), byte_range["entry"].as_py()
        is_valid = offsets == entry_offset
        pointers = _resolve_successor_indices(offsets, successors)
        for _ in range(len(pointers).bit_length()):
            is_valid[pointers[is_valid]] = True
            pointers = pointers[pointers]
        with _open_range(path, entry_offset, int(offsets[-1]) - entry_offset) as stream:
            record_bounds = zip(
                offsets[is_valid].tolist(), successors[is_valid].tolist(), strict=True
            )
            rows = (
                {"path": path, "offset": offset} | _row(stream.read(end - offset))
                for offset, end in record_bounds
            )
            for row_batch in batch_by_size(
                rows, lambda row: len(row["payload"] or b"") + 1024, SLICE_BYTES
            ):
                yield pa.RecordBatch.from_pylist(row_batch, RECORD_SCHEMA)


def _row(record: bytes) -> dict:
    fields, payload = parse_record(record)
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
    }
    if row["record_type"] != "revisit":
        return row | {
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
            "payload": payload,
        }
    length_match = re.search(rb"(?im)^content-length: *([0-9]{1,18})", http_header)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return row | {
        "payload_bytes": length_match and int(length_match[1]),
        "payload_digest": digest,
        "payload": None,
    }
