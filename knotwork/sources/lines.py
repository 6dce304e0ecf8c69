"""Read source files into a DataFrame of `(line_id, file_name, file_tag, line_text)`, numbered in load order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.functions.text import split_fields, string_literal
from knotwork.plans.frames import create_local_dataframe, union_all
from knotwork.plans.ordinals import with_ordinal
from knotwork.plans.ranking import top_per_group
from knotwork.sources.delimited import DelimitedText

LINE_COLUMNS = "line_id bigint, file_name string, file_tag string, line_text string"
NUMBERED_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_text": "string"}


@dataclass(frozen=True)
class SourceFile:
    """A file, or a directory of files in the same format, whose `tag` selects its format in a loading job.

    `separator` overrides the format's separator. In a `numbered` file, each line is prefixed with its
    position in the load order and its original file name.
    """

    path: str
    tag: str
    separator: str | None = None
    line_end: str = "\n"
    numbered: bool = False


def read_lines(spark: SparkSession, sources: Sequence[SourceFile]) -> DataFrame:
    """Read the lines of all sources. Lines of plain files are numbered in source order, then by position."""
    if len({source.numbered for source in sources}) > 1:
        raise ValueError(
            "Numbered and plain files have no common order; load them one after the other."
        )
    if not sources:
        return create_local_dataframe(spark, [], LINE_COLUMNS)
    lines = union_all(
        _read_source(spark, source, source_index).withColumns(
            {
                "file_tag": F.lit(source.tag),
                "separator": F.lit(source.separator).cast("string"),
            }
        )
        for source_index, source in enumerate(sources)
    )
    return (
        lines
        if sources[0].numbered
        else with_ordinal(lines, ["place"], "line_id").drop("place")
    )


def _read_source(
    spark: SparkSession, source: SourceFile, source_index: int
) -> DataFrame:
    if source.numbered:
        return DelimitedText("\t", source.line_end).read(
            spark, source.path, NUMBERED_COLUMNS
        )
    sort_key = f"""struct({source_index} AS source, _metadata.file_path AS file,
        _metadata.file_block_start AS block, monotonically_increasing_id() AS line)"""
    return spark.read.text(source.path, lineSep=source.line_end).selectExpr(
        "_metadata.file_path AS file_name", "value AS line_text", f"{sort_key} AS place"
    )


def text_to_lines(
    spark: SparkSession, text: str, tag: str, line_end: str = "\n"
) -> DataFrame:
    """Convert in-memory text to a DataFrame of lines, treating it as a single file."""
    lines = text.removesuffix(line_end).split(line_end) if text else []
    return create_local_dataframe(
        spark, [(i, "<text>", tag, line) for i, line in enumerate(lines)], LINE_COLUMNS
    )


def write_line_files(
    lines: DataFrame,
    output_dir: str,
    separators: Mapping[str, str | None],
    line_end: str = "\n",
) -> list[SourceFile]:
    """Write the lines whose tag is in `separators` as numbered files, partitioned by tag."""
    tags = list(separators)
    tag_index_expr = f"array_position(array({', '.join(map(string_literal, tags))}), file_tag) AS tag"
    selected_lines = lines.where(F.col("file_tag").isin(tags)).selectExpr(
        tag_index_expr, *NUMBERED_COLUMNS
    )
    DelimitedText("\t", line_end).write(selected_lines, output_dir, folder_by=("tag",))
    partition_dirs = files.list_names(lines.sparkSession, output_dir)
    return [
        SourceFile(
            f"{output_dir}/tag={tag_index}",
            tag,
            separators[tag],
            line_end,
            numbered=True,
        )
        for tag_index, tag in enumerate(tags, start=1)
        if f"tag={tag_index}" in partition_dirs
    ]


def preview_lines(
    lines: DataFrame, separators: Mapping[str, str | None], num_lines: int = 10
) -> DataFrame:
    """Return each file's first lines split into fields, with its total line count. Lines are not validated."""
    fields_expr = "array(line_text)"
    for tag, separator in separators.items():
        if separator:
            split_expr = split_fields("line_text", string_literal(separator))
            fields_expr = (
                f"if(file_tag = {string_literal(tag)}, {split_expr}, {fields_expr})"
            )
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("file_lines"))
    return (
        top_per_group(lines, ["file_name"], ["line_id"], num_lines, rank="line_no")
        .selectExpr(
            "file_name",
            "line_no",
            f"if(line_text IS NULL, NULL, {fields_expr}) AS fields",
        )
        .join(line_counts, "file_name")
    )
