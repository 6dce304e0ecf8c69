"""Tests that compare file format inference with a pure-Python reference that parses every line."""

import json
import re
from collections import Counter
from datetime import datetime

from knotwork import Attribute, GraphSchema, PropertyGraph, VertexType
from knotwork.jobs.loading import infer_source_formats
from knotwork.operators.upserts import ColumnMapping
from knotwork.plans.frames import create_local_dataframe
from knotwork.sources.inference import (
    infer_columns,
    get_line_format,
    merge_profiles,
    profile_lines,
)
from knotwork.sources.lines import LINE_COLUMNS
from knotwork.sources.loading import LoadingJob
from tests.support import assert_same_rows, group_by_key, collect_rows, write_tables

# Synthetic test files, including deliberately malformed lines.
FILES = {
    "numbers": [
        ' \t{"big": 12345678.50, "exp": 1e5, "text": "\\u0031\\u0032", "nested": {"a": [1]}, "two": "x", "two": -0}',
        '{"big": 123456789012345678901234567890, "exp": 2E3, "text": "a\\"1", "nested": null, "": true, "1": ""}',
        '{"big": 7, "exp": 3, "text": "-5", "at": "2024-02-29 23:59:59"}',
        '{"cut": 1',
        "[1, 2]",
        '{"a": 1} {"a": "b|c"}',
    ],
    "tie": ["a|b", "1,2,3", "4,5,6", "c|d", None, None, None],
    "times": [
        f"{n},{time}"
        for n, time in enumerate(
            ["2024-01-01 00:00:00"] * 4 + ["2023-02-29 10:00:00", "", "x"]
        )
    ],
    "half": ["1,1.5,١", "x,2, 2", ",.5,+3", ",,4\n"],
    "nulls": [None],
    "blank": ["", ""],
    "bare": ["{}"],
}
LINES = [
    (n, *line)
    for n, line in enumerate(
        (name, "any", text) for name in FILES for text in FILES[name]
    )
]


def parse_shape_and_values(text: str) -> tuple[tuple, dict]:
    try:
        value = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        value = None
    if isinstance(value, dict):
        return ("json",), {
            key: item if isinstance(item, str | None) else "other"
            for key, item in value.items()
        }
    fields = text.split("|" if "|" in text else ",")
    return ("pipe" if "|" in text else "comma", len(fields)), {
        str(n): field for n, field in enumerate(fields)
    }


def is_time(text: str) -> bool:
    try:
        return str(datetime.fromisoformat(text)) == text and len(text) == 19
    except ValueError:
        return False


def reference_inference(lines):
    type_checks = {
        "INT": re.compile("-?[0-9]+").fullmatch,
        "DOUBLE": re.compile(r"-?[0-9]+(\.[0-9]+)?").fullmatch,
    }
    for name, texts in group_by_key((name, text) for _, name, _, text in lines).items():
        parsed = [parse_shape_and_values(text) for text in texts if text is not None]
        for shape, count in Counter(shape for shape, _ in parsed).most_common(1):
            for column, values in group_by_key(
                item
                for row_shape, row in parsed
                if row_shape == shape
                for item in row.items()
            ).items():
                non_empty = list(filter(None, values))
                match_counts = {
                    data_type: len(list(filter(check, non_empty)))
                    for data_type, check in (
                        type_checks | {"DATETIME": is_time}
                    ).items()
                }
                inferred_type = next(
                    (
                        data_type
                        for data_type, match_count in match_counts.items()
                        if 2 * match_count > len(non_empty)
                    ),
                    "STRING",
                )
                mismatch_count = len(non_empty) - match_counts.get(
                    inferred_type, len(non_empty)
                )
                yield name, column, shape[0], inferred_type, len(
                    non_empty
                ), mismatch_count, len(texts) - count


def test_inferred_formats_match_reference(spark, odd):
    lines = [tuple(row.values()) for row in odd.rows("load_lines")]
    assert_same_rows(
        infer_source_formats(spark, odd.folder), reference_inference(lines)
    )


def test_merged_profiles_match_reference_on_edge_cases(spark):
    first_profile, second_profile = (
        profile_lines(create_local_dataframe(spark, LINES[start::2], LINE_COLUMNS))
        for start in (0, 1)
    )
    assert_same_rows(
        infer_columns(merge_profiles(second_profile.union(first_profile))),
        reference_inference(LINES),
    )
    assert (
        collect_rows(
            infer_columns(
                profile_lines(create_local_dataframe(spark, [], LINE_COLUMNS))
            )
        )
        == []
    )


def test_loading_job_uses_persisted_format(spark, tmp_path, folder):
    infer_source_formats(spark, write_tables(spark, tmp_path, load_lines=LINES), folder)
    mapping = ColumnMapping("Event", {"v_id": "field_0", "at": "field_1"})
    job = LoadingJob(
        {
            "any": get_line_format(
                spark.read.parquet(f"{folder}/formats"), "times", [mapping]
            )
        }
    )
    schema = GraphSchema(
        (VertexType("Event", (Attribute("at", "timestamp_ntz"),), id_type="bigint"),)
    )
    lines_df = create_local_dataframe(spark, LINES, LINE_COLUMNS).where(
        "file_name = 'times'"
    )
    loaded_df = job.run(PropertyGraph(spark, schema), lines_df).graph.table("Event")
    assert_same_rows(
        loaded_df, [*((n, datetime(2024, 1, 1)) for n in range(4)), (5, None)]
    )
