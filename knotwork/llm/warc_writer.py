"""Write web pages to WARC archives with payload deduplication."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork import files
from knotwork.llm.warc_records import format_record, payload_digest
from knotwork.plans.skew import join_aggregates_salted
from knotwork.plans.workspace import materialize

PAGE_URN_PREFIX = "urn:knotwork:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
UNKNOWN_URL = "about:blank"
STAGING_DIR = "_drafts"


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing WARC archives.

    Payloads smaller than `min_revisit_bytes` are never deduplicated. A file rolls over after the record that
    brings it to at least `file_bytes`.
    """

    compress: bool = True
    min_revisit_bytes: int = 0
    file_bytes: int = 10**9


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id written by this module, or return null if it has none."""
    return F.regexp_extract(record_id, f"^<{PAGE_URN_PREFIX}(-?[0-9]+):", 1).try_cast(
        "bigint"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    archiving: ArchiveConfig = ArchiveConfig(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row to a new folder and return each file's `(path, size)`.

    Among pages with identical payloads, the one with the smallest id is written as a response and the rest as
    revisit records that refer to it. A null html becomes an empty payload, and a null url becomes `about:blank`.
    Pages without an id and duplicates of a response row are also written as responses. Other columns are ignored,
    and an empty input produces no files.

    Tasks write to a hidden staging directory. Only files from task attempts that Spark accepted are committed,
    so failed or retried tasks leave no partial or duplicate archives in the output.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    if files.list_names(pages.sparkSession, folder):
        raise FileExistsError(folder)
    pages = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    )
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    dedup_candidates = pages.where(
        f"page_id IS NOT NULL AND length(payload) >= {archiving.min_revisit_bytes}"
    )
    hashes = materialize(dedup_candidates.select("page_id", "content").distinct())
    originals = hashes.groupBy("content").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    revisits = join_aggregates_salted(
        hashes, originals.where("pages > 1"), "content", "page_id"
    ).where("page_id > original")
    revisits = materialize(revisits.select("page_id", "content", "original"))
    records = pages.join(revisits, ["page_id", "content"], "left").drop("content")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    staged = materialize(
        records.mapInArrow(
            partial(_write_staged_files, folder, archiving, date),
            "name string, size long",
        )
    )
    return materialize(
        staged.mapInArrow(
            partial(_commit_staged_files, folder), "path string, size long"
        )
    )


def _format_page_record(page: dict, date: str, compress: bool) -> bytes:
    digest = payload_digest(page["payload"])
    is_revisit = page["original"] is not None
    record_id = (
        uuid.uuid4().urn
        if page["page_id"] is None
        else f"{PAGE_URN_PREFIX}{page['page_id']}:{digest}"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or UNKNOWN_URL,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN_PREFIX}{page['original']}:{digest}>",
        }
    block = HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + (
        b"" if is_revisit else page["payload"]
    )
    return format_record(fields, block, compress)


def _write_staged_files(
    folder: str, archiving: ArchiveConfig, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    records = (
        _format_page_record(page, date, archiving.compress)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_record in records:
        name = f"{uuid.uuid4().hex}.warc{'.gz' if archiving.compress else ''}"
        size = 0
        filesystem.create_dir(f"{path}/{STAGING_DIR}")
        with filesystem.open_output_stream(
            f"{path}/{STAGING_DIR}/{name}", compression=None, buffer_size=2**20
        ) as stream:
            for record in chain([first_record], records):
                size += stream.write(record)
                if size >= archiving.file_bytes:
                    break
        yield pa.record_batch({"name": [name], "size": [size]})


def _commit_staged_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move staged files to the output folder. Idempotent: files moved by an earlier attempt are skipped."""
    filesystem, path = resolve_filesystem(folder)
    for batch in batches:
        names = batch["name"].to_pylist()
        for name in names:
            if not filesystem.get_file_info(f"{path}/{name}").is_file:
                filesystem.move(f"{path}/{STAGING_DIR}/{name}", f"{path}/{name}")
        yield pa.record_batch(
            {"path": [f"{folder}/{name}" for name in names], "size": batch["size"]}
        )
