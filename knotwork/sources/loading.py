"""Loading jobs that validate source lines against declared formats and upsert the valid records."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions import json_values
from knotwork.functions.text import matches, split_fields, string_literal
from knotwork.graph import PropertyGraph
from knotwork.operators.merging import MutationResult
from knotwork.operators.upserts import ColumnMapping, upsert_frames
from knotwork.plans.workspace import materialize


@dataclass(frozen=True)
class Field:
    """A field in an input line. Its text must match `pattern` and be castable to `data_type`."""

    name: str
    data_type: str = "string"
    required: bool = False
    pattern: str | None = None

    def is_valid(self, text: str) -> str:
        conditions = [f"try_cast({text} AS {self.data_type}) IS NOT NULL"]
        conditions += [matches(text, self.pattern)] if self.pattern else []
        conditions += [f"{text} <> ''"] if self.required else []
        return f"if({text} IS NULL, {not self.required}, {' AND '.join(conditions)})"


@dataclass(frozen=True)
class LineFormat:
    """Parsing rules and target graph types for the lines of one file tag.

    With a separator, lines are parsed as unquoted delimited text and empty fields become null. Otherwise, each
    line is parsed as a JSON object, and a string field is null unless its value is a JSON string.
    """

    fields: tuple[Field, ...]
    targets: tuple[ColumnMapping, ...]
    separator: str | None = None

    def field_texts(self) -> str:
        if self.separator:
            split_expr = split_fields(
                "line_text", f"coalesce(separator, {string_literal(self.separator)})"
            )
            return f"transform({split_expr}, piece -> if(piece = '', NULL, piece))"
        parsers = {
            field.name: (
                json_values.as_string
                if field.data_type == "string"
                else json_values.as_text
            )
            for field in self.fields
        }
        return json_values.extract_members(json_values.document("line_text"), parsers)

    def rejection_reason(self) -> str:
        invalid_field_cases = " ".join(
            f"WHEN NOT {field.is_valid(f'get(fields, {position})')} THEN 'bad {field.name}'"
            for position, field in enumerate(self.fields)
        )
        return f"""CASE WHEN line_text IS NULL THEN 'null line' WHEN fields IS NULL THEN 'no JSON object'
            WHEN size(fields) <> {len(self.fields)} THEN 'wrong field count' {invalid_field_cases} END"""


@dataclass(frozen=True)
class ErrorLimits:
    """Per-file error thresholds. A file is aborted if its invalid lines exceed `count` or `percent`."""

    count: int | None = None
    percent: float | None = None

    def exceeded(self) -> str:
        conditions = [] if self.count is None else [f"bad_lines > {self.count}"]
        conditions += (
            []
            if self.percent is None
            else [f"bad_lines * 100 > lines * {self.percent}"]
        )
        return " OR ".join(conditions) or "false"


NO_LIMITS = ErrorLimits()


@dataclass(frozen=True)
class LoadingJob:
    """Loads source lines into a graph using one line format per file tag."""

    formats: Mapping[str, LineFormat]

    @property
    def separators(self) -> dict[str, str | None]:
        return {tag: line_format.separator for tag, line_format in self.formats.items()}

    def only(self, tag: str) -> "LoadingJob":
        return LoadingJob({tag: self.formats[tag]})

    def check(self, lines: DataFrame) -> DataFrame:
        """Parse each line once and materialize its `fields` if valid, or its raw text and rejection `reason`."""
        if "separator" not in lines.columns:
            lines = lines.selectExpr("*", "string(NULL) AS separator")
        tag_formats = [
            (string_literal(tag), line_format)
            for tag, line_format in self.formats.items()
        ]
        field_cases = " ".join(
            f"WHEN {tag} THEN {line_format.field_texts()}"
            for tag, line_format in tag_formats
        )
        reason_cases = " ".join(
            f"WHEN {tag} THEN {line_format.rejection_reason()}"
            for tag, line_format in tag_formats
        )
        return materialize(
            lines.selectExpr("*", f"CASE file_tag {field_cases} END AS fields")
            .selectExpr(
                "*", f"CASE file_tag {reason_cases} ELSE 'unknown tag' END AS reason"
            )
            .selectExpr(
                "line_id",
                "file_name",
                "file_tag",
                "reason",
                "if(reason IS NULL, fields, NULL) AS fields",
                "if(reason IS NULL, NULL, line_text) AS line_text",
            )
        )

    def records(self, parsed_lines: DataFrame, tag: str) -> DataFrame:
        """Return the valid lines for `tag` as typed columns, along with their `line_id`."""
        cast_exprs = (
            f"try_cast(get(fields, {position}) AS {field.data_type}) AS `{field.name}`"
            for position, field in enumerate(self.formats[tag].fields)
        )
        return parsed_lines.where(
            f"file_tag = {string_literal(tag)} AND reason IS NULL"
        ).selectExpr("line_id", *cast_exprs)

    def run(
        self,
        graph: PropertyGraph,
        lines: DataFrame,
        limits: ErrorLimits = NO_LIMITS,
        dry_run: bool = False,
    ) -> MutationResult:
        """Upsert the valid lines, with later lines taking precedence, and create any missing edge endpoints.

        Aborted files are skipped, and a dry run loads nothing. Produces the `files` and `rejected_lines` reports.
        """
        parsed_lines = self.check(lines)
        reports = {
            "files": build_file_report(parsed_lines, limits),
            "rejected_lines": rejected_lines(parsed_lines),
        }
        if dry_run:
            return MutationResult(graph, reports)
        if limits != NO_LIMITS:
            reports["files"] = materialize(reports["files"])
            parsed_lines = parsed_lines.join(
                reports["files"].where("aborted"),
                ["file_name", "file_tag"],
                "left_anti",
            )
        sources = [
            (self.records(parsed_lines, tag), target)
            for tag, line_format in self.formats.items()
            for target in line_format.targets
        ]
        return MutationResult(
            upsert_frames(graph, sources, order="line_id").graph, reports
        )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where("reason IS NOT NULL").drop("fields")


def build_file_report(
    parsed_lines: DataFrame, limits: ErrorLimits = NO_LIMITS
) -> DataFrame:
    return (
        parsed_lines.groupBy("file_name", "file_tag")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(reason) AS bad_lines"),
            F.expr("100D * count(reason) / count(*) AS bad_percent"),
            F.expr("min(line_id) FILTER (WHERE reason IS NOT NULL) AS first_bad_line"),
        )
        .withColumn("aborted", F.expr(limits.exceeded()))
    )
