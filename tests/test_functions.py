import math
import time
from collections import Counter
from datetime import datetime

import pytest

from knotwork import Attribute, VertexType
from knotwork.functions import json_values as js
from knotwork.functions import text, times, vectors
from knotwork.functions.conditions import parse_filter, parse_selection
from knotwork.functions.draws import random_positions
from knotwork.plans.frames import create_local_dataframe
from tests.support import collect_rows

VERTEX_COLUMNS = {
    "n": "bigint",
    "w": "double",
    "s": "string",
    "flag": "boolean",
    "at": "timestamp_ntz",
}
VERTEX_TYPE = VertexType(
    "Thing", tuple(Attribute(*column) for column in VERTEX_COLUMNS.items())
)


def evaluate_expression(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in collect_rows(
            create_local_dataframe(
                spark, [(v,) for v in values], f"v {data_type}"
            ).selectExpr(expression)
        )
    ]


@pytest.mark.parametrize(
    ("where", "expected"),
    [
        ("n>0,n<3", [1, 2]),
        ("n=0", [0]),
        ("w>=1.5", [1]),
        ("w!=0.5", [1]),
        ("flag!=0", [0]),
        ('s="a,b"', [0]),
        (r's == "say \"hi\""', [1]),
        ('at>="2024-03-10 02:30:00"', [1]),
    ],
)
def test_filters_exclude_null_and_nan(spark, where, expected):
    rows = [
        (0, 0.5, "a,b", True, datetime(2024, 3, 10, 2, 29)),
        (1, 1.5, 'say "hi"', False, datetime(2024, 3, 10, 2, 30)),
        (2, math.nan, None, None, None),
    ]
    vertices_df = create_local_dataframe(
        spark, rows, ", ".join(map(" ".join, VERTEX_COLUMNS.items()))
    )
    assert [
        row.n for row in vertices_df.where(parse_filter(where, VERTEX_TYPE)).collect()
    ] == expected


@pytest.mark.parametrize(
    "where", ["size>1", "n>many", "n>1 OR 1=1", "n", "flag=2", 's="open', "n>"]
)
def test_malformed_filters_are_rejected(spark, where):
    with pytest.raises(ValueError):
        parse_filter(where, VERTEX_TYPE)


def test_selection_can_exclude_attributes():
    assert parse_selection("-w,-at", VERTEX_TYPE) == ["n", "s", "flag"]


def test_malformed_json_parses_to_null(spark):
    # The malformed inputs are synthetic test data.
    malformed = [
        None,
        "",
        '{"a": 1',
        '{"a": "x',
        '{"a": 1} more',
        "{'a': 1}",
        '{"a": NaN}',
        "{}, {}",
        "{}]",
    ]
    assert evaluate_expression(spark, js.document("v"), malformed) == [None] * len(
        malformed
    )


def test_json_members_preserve_type_and_order_and_keep_last_duplicate(spark):
    source = r'{"z": "12", "n" : 1, "o": "{}", "q\":": "é\\", "n": 12, "f": 1.0, "t": true, "e": null, "l": ["x"]}'
    member_expr = f"struct(m.key, {js.kind('m.value')}, {js.as_text('m.value')}, {js.as_type('m.value', 'bigint')})"
    (members,) = evaluate_expression(
        spark,
        f"transform({js.members(js.document('v'))}, m -> {member_expr})",
        [source],
    )
    assert [tuple(member.values()) for member in members] == [
        ("z", "string", "12", None),
        ("n", "number", "12", 12),
        ("o", "string", "{}", None),
        ('q":', "string", "é\\", None),
        ("f", "number", "1.0", None),
        ("t", "boolean", "true", None),
        ("e", "null", None, None),
        ("l", "array", '["x"]', None),
    ]


def test_long_json_with_many_escapes(spark):
    (length,) = evaluate_expression(
        spark,
        f"length({js.as_string(js.document('v'))})",
        ['"' + r"\"x\n" * 200_000 + '"'],
    )
    assert length == 600_000


@pytest.mark.parametrize(("size", "overlap"), [(5, 2), (4, 0), (3, 2)])
def test_chunking_stops_at_first_chunk_reaching_end_of_text(spark, size, overlap):
    texts = ["a😀\r\né 😀cdefghi"[:length] for length in range(15)]
    expected = [
        [
            t[start : start + size]
            for start in range(0, max(len(t) - overlap, 1), size - overlap)
            if t
        ]
        for t in texts
    ]
    assert (
        evaluate_expression(spark, text.overlapping_chunks("v", size, overlap), texts)
        == expected
    )


def test_literals_and_separators_are_escaped(spark):
    special_chars = "it's \\ ${x} \n😀"
    assert evaluate_expression(spark, text.string_literal(special_chars), [""]) == [
        special_chars
    ]
    assert evaluate_expression(
        spark, text.split_fields("v", text.string_literal("|$")), ["a|$|$b|c|$"]
    ) == [["a", "", "b|c", ""]]


def test_time_functions_use_utc_and_round_down(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 3, 10, 2, 30),
    ]
    assert evaluate_expression(
        spark, times.epoch_seconds("v"), timestamps, "timestamp_ntz"
    ) == [-1, 1710037800]
    hours = evaluate_expression(
        spark, times.period_start("v", 3600), timestamps, "timestamp_ntz"
    )
    assert hours == [datetime(1969, 12, 31, 23), datetime(2024, 3, 10, 2)]


def test_is_complete_nonzero_rejects_invalid_vectors(spark):
    candidates = [
        [1.0, 0.0],
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        None,
    ]
    assert (
        evaluate_expression(
            spark, vectors.is_complete_nonzero("v", 2), candidates, "array<double>"
        )
        == [True] + [False] * 6
    )


def test_softmax_is_numerically_stable_for_large_logits(spark):
    assert evaluate_expression(
        spark, vectors.softmax("v"), [[1000.0, 1000.0]], "array<double>"
    )[0] == pytest.approx([0.5, 0.5])


def test_random_positions_are_distinct_and_uniform(spark):
    samples = [
        row[0]
        for row in spark.range(6000)
        .selectExpr(random_positions("5", "2", 1, "id"))
        .collect()
    ]
    subset_counts = Counter(frozenset(sample) for sample in samples)
    assert len(subset_counts) == 10
    assert all(
        len(subset) == 2 and 500 < count < 700
        for subset, count in subset_counts.items()
    )


def test_duplicate_key_in_large_json_object_is_resolved_quickly(spark):
    json_text = "{" + "".join(f'"m{n}": {n}, ' for n in range(100_000)) + '"m1": -1}'
    members_expr = js.members(js.document("text"))
    parsed_df = create_local_dataframe(spark, [(json_text,)], "text string").selectExpr(
        f"inline({members_expr})"
    )
    start_time = time.monotonic()
    rows = collect_rows(parsed_df)
    assert time.monotonic() - start_time < 60
    assert len(rows) == 100_000 and rows[:3] == [("m0", "0"), ("m1", "-1"), ("m2", "2")]
