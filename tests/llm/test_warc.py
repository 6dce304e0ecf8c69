"""Test WARC reading and writing. All pages and fake records in this file are synthetic."""

import base64
import gzip
import hashlib
from itertools import accumulate
from pathlib import Path

import pytest
from knotwork.llm.warc_reader import list_archives, read_archives
from knotwork.llm.warc_records import format_record
from knotwork.llm.warc_writer import ArchiveConfig, parse_page_id, write_archives
from knotwork.plans.frames import create_local_dataframe
from tests.llm.corpus import prose
from tests.support import assert_same_rows

PAGE_COLUMNS = "page_id bigint, url string, html string"


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def resource(payload: bytes, compress: bool = False) -> bytes:
    """Build a WARC resource record. Gzip uses level 0 so that magic bytes in the payload appear verbatim."""
    record = format_record({"WARC-Type": "resource"}, payload, compress=False)
    return gzip.compress(record, compresslevel=0) if compress else record


def test_ignores_records_embedded_in_payloads(spark, tmp_path):
    expected = []
    for name, compress in [("a b.warc", False), ("c.warc.gz", True)]:
        fake = resource(b"forged", compress)
        # The third payload is truncated so that its fake record points directly at the next real record.
        payloads = [
            b"",
            fake * 40,
            fake[:-4],
            b"WARC/1.1\r\n\x1f\x8b\x08" * 30,
            *(b"%d" % n for n in range(40)),
        ]
        records = [resource(payload, compress) for payload in payloads]
        (tmp_path / name).write_bytes(b"".join(records))
        expected += zip(accumulate([0, *map(len, records)]), payloads, strict=False)
    (tmp_path / "empty.warc").touch()
    records = read_archives(list_archives(spark, str(tmp_path)), range_bytes=150)
    assert_same_rows(records.select("offset", "payload"), expected)


def test_reads_headers_with_many_fields(spark, tmp_path):
    fields = {"WARC-Type": "resource"} | {f"Note-{n}": "x" for n in range(5000)}
    for name, compress in [("a.warc", False), ("b.warc.gz", True)]:
        (tmp_path / name).write_bytes(
            format_record(fields, b"wordy", compress) + resource(b"next", compress)
        )
    records = read_archives(list_archives(spark, str(tmp_path)))
    assert_same_rows(records.select("payload"), [(b"wordy",), (b"next",)] * 2)


def test_truncated_archive_raises_unless_allow_damage_is_set(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        resource(b"whole") + resource(resource(b"forged") * 2)[:-30]
    )
    archives = list_archives(spark, str(tmp_path))
    with pytest.raises(ValueError, match="cut.warc"):
        read_archives(archives)
    assert_same_rows(
        read_archives(archives, allow_damage=True).select("payload"), [(b"whole",)]
    )


def test_edge_case_pages_round_trip(spark, folder):
    long_html = prose(1, 50_000)
    fake = resource(b"forged").decode()
    rows = [
        (5, "u5", long_html),
        (-3, "u3", long_html),
        (-3, "u3", long_html),
        (None, "u", long_html),
        (9, "a\r\nWARC-Type: x", fake),
    ]
    rows += [(10, None, None), (11, "u11", ""), (5, "u5", "é😀")]
    pages = (
        create_local_dataframe(spark, rows, PAGE_COLUMNS)
        .selectExpr("*", "1 AS payload", "2 AS original")
        .coalesce(1)
    )
    archives = write_archives(
        pages,
        folder,
        ArchiveConfig(compress=False, min_revisit_bytes=1, file_bytes=100_000),
    )
    assert archives.count() > 1
    assert_same_rows(list_archives(spark, folder), archives.collect())
    records = read_archives(archives, range_bytes=200_000)
    assert_same_rows(
        records.select(
            parse_page_id("record_id"),
            "url",
            records.payload.cast("string"),
            parse_page_id("refers_to"),
        ),
        [
            (5, "u5", None, -3),
            *((*row, None) for row in rows[1:4] + rows[6:]),
            (9, "a%0D%0AWARC-Type: x", fake, None),
            (10, "about:blank", "", None),
        ],
    )
    revisits = records.where("record_type = 'revisit'").select(
        "payload_bytes", "payload_digest"
    )
    assert_same_rows(revisits, [(len(long_html.encode()), digest(long_html))])
    with pytest.raises(FileExistsError):
        write_archives(pages, folder)


def test_empty_input_writes_no_archives(spark, folder):
    assert (
        read_archives(
            write_archives(create_local_dataframe(spark, [], PAGE_COLUMNS), folder)
        ).count()
        == 0
    )
