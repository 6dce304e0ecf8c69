"""Infer the layout and column types of source files from a full scan of their lines.

Lines are aggregated into a *profile*: the number of values matching each type, per line shape and column.
Profiles are additive, so they can be computed in a single pass and updated incrementally with new lines.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions import json_values
from knotwork.functions.text import (
    INTEGER_PATTERN,
    matches,
    split_fields,
    string_literal,
)
from knotwork.operators.upserts import ColumnMapping
from knotwork.sources.loading import Field, LineFormat

# A line that is not a JSON object uses the first layout whose separator it contains, falling back to the last.
SEPARATORS = {"pipe": "|", "comma": ","}
# Candidate types from narrowest to widest, mapped to their loading job field definitions.
COLUMN_TYPES = {
    "INT": Field("", "bigint", pattern=INTEGER_PATTERN),
    "DOUBLE": Field("", "double", pattern=rf"{INTEGER_PATTERN}(\.[0-9]+)?"),
    "DATETIME": Field(
        "", "timestamp_ntz", pattern=r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    ),
    "STRING": Field(""),
}
LINE_SHAPE_COLUMNS = ["file_name", "layout", "width"]


def profile_lines(
    lines: DataFrame, separators: Mapping[str, str] = SEPARATORS
) -> DataFrame:
    """Compute `lines`, `first_line` and `COLUMN_TYPES` match counts per `LINE_SHAPE_COLUMNS` and `column_name`.

    Rows with a null column name hold line-level totals. Null lines have a null layout, and JSON lines have width 0.
    """
    *preferred, fallback = separators
    layout_cases = " ".join(
        f"WHEN contains(line_text, {string_literal(separators[n])}) THEN '{n}'"
        for n in preferred
    )
    is_json = rf"line_text RLIKE r'\A\s*\{{' AND {json_values.is_object(json_values.document('line_text'))}"
    layout_sql = f"CASE WHEN {is_json} THEN 'json' {layout_cases} WHEN line_text IS NOT NULL THEN '{fallback}' END"
    fields_sql = split_fields("line_text", _separator_sql(separators))
    cells_sql = f"""if(layout = 'json', {json_values.raw_members("line_text")},
        transform(coalesce({fields_sql}, array()), (value, position) -> struct(string(position) AS key, value AS value)))"""
    values = (
        lines.selectExpr("line_id", "file_name", "line_text", f"{layout_sql} AS layout")
        .selectExpr("*", f"{cells_sql} AS cells")
        .selectExpr(
            "file_name",
            "layout",
            "if(layout = 'json', 0, size(cells)) AS width",
            "line_id AS first_line",
            "inline(array_append(cells, NULL)) AS (column_name, value)",
        )
    )
    type_flags = (
        f"if(value <> '' AND {_matches_field_type_sql(field)}, 1L, 0L) AS `{name}`"
        for name, field in COLUMN_TYPES.items()
    )
    return merge_profiles(
        values.selectExpr("* EXCEPT (value)", "1L AS lines", *type_flags)
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Aggregate a union of profiles into a single profile."""
    sums = (F.sum(name).alias(name) for name in ("lines", *COLUMN_TYPES))
    return profiles.groupBy(*LINE_SHAPE_COLUMNS, "column_name").agg(
        F.min("first_line").alias("first_line"), *sums
    )


def infer_columns(profile: DataFrame) -> DataFrame:
    """Infer `(file_name, column_name, layout, column_type, filled, misfits, bad_lines)` from a saved profile.

    Each file uses its most frequent line shape, with ties broken by first occurrence; other lines count as
    `bad_lines`. Each column uses the narrowest type that matches more than half of its non-empty (`filled`) values;
    the rest count as `misfits`.
    """
    modal_shape_sql = "min_by(struct(layout, width, lines), struct(layout IS NULL, -lines, first_line)) AS commonest"
    file_shapes = (
        profile.where("column_name IS NULL")
        .groupBy("file_name")
        .agg(F.expr(modal_shape_sql), F.sum("lines").alias("all_lines"))
        .selectExpr(
            "file_name",
            "commonest.layout",
            "commonest.width",
            "all_lines - commonest.lines AS bad_lines",
        )
    )
    *narrow_types, widest_type = COLUMN_TYPES
    cases = " ".join(
        f"WHEN 2 * `{n}` > `{widest_type}` THEN struct('{n}' AS name, `{n}` AS fit)"
        for n in narrow_types
    )
    return (
        profile.where("column_name IS NOT NULL")
        .join(file_shapes, LINE_SHAPE_COLUMNS)
        .withColumn(
            "chosen",
            F.expr(
                f"CASE {cases} ELSE struct('{widest_type}' AS name, `{widest_type}` AS fit) END"
            ),
        )
        .selectExpr(
            "file_name",
            "column_name",
            "layout",
            "chosen.name AS column_type",
            f"`{widest_type}` AS filled",
            f"`{widest_type}` - chosen.fit AS misfits",
            "bad_lines",
        )
    )


def infer_file_formats(
    columns: DataFrame, separators: Mapping[str, str] = SEPARATORS
) -> DataFrame:
    """Return one row per file with its `separator` (null for JSON) and ordered `fields`, for `get_line_format`."""
    field_sql = "struct(if(layout = 'json', 0, int(column_name)) AS position, column_name, column_type)"
    fields = F.expr(f"sort_array(collect_list({field_sql})) AS fields")
    separator = F.expr(f"{_separator_sql(separators)} AS separator")
    return columns.groupBy("file_name", "layout").agg(separator, fields)


def get_line_format(
    formats: DataFrame, file_name: str, targets: Sequence[ColumnMapping]
) -> LineFormat:
    """Return a file's inferred format for a `LoadingJob`. Targets reference JSON keys, or `field_0`, `field_1`, etc."""
    format_row = formats.where(F.col("file_name") == file_name).first()
    if format_row is None:
        raise ValueError(f"No format was inferred for {file_name!r}.")
    prefix = "field_" if format_row.separator else ""
    fields = (
        replace(COLUMN_TYPES[field.column_type], name=prefix + field.column_name)
        for field in format_row.fields
    )
    return LineFormat(tuple(fields), tuple(targets), format_row.separator)


def _matches_field_type_sql(field: Field) -> str:
    """Return a SQL predicate that checks whether `value` matches the field's type.

    Numbers are checked by pattern only, with no range check. Timestamps must also be valid dates and times.
    """
    predicates = [matches("value", field.pattern)] if field.pattern else ["true"]
    return " AND ".join(
        predicates
        + ["try_cast(value AS timestamp_ntz) IS NOT NULL"]
        * (field.data_type == "timestamp_ntz")
    )


def _separator_sql(separators: Mapping[str, str]) -> str:
    """Return SQL that maps a row's `layout` to its separator."""
    cases = " ".join(
        f"WHEN '{name}' THEN {string_literal(separator)}"
        for name, separator in separators.items()
    )
    return f"CASE layout {cases} END"
