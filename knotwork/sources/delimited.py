"""A lossless, splittable delimited text format.

Special characters are percent-encoded because quoting would force a single task to read the whole file.
Nested values are encoded as JSON, binary values as hexadecimal, and nulls as a dedicated marker.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions.json_values import from_json_text, to_json_text
from knotwork.functions.text import split_fields, string_literal

NULL_MARKER = "%NULL"
# Other readers would misparse embedded line breaks, and a byte order mark is stripped from the start of a file.
ALWAYS_ESCAPED = "%\r\n\ufeff"


@dataclass(frozen=True)
class DelimitedText:
    separator: str = ","
    line_end: str = "\n"

    def __post_init__(self):
        if (
            not self.separator
            or not self.line_end
            or set(self.separator) & set(self.line_end)
        ):
            raise ValueError(
                "Separator and line end must not be empty or share a character."
            )
        if any(
            character == "%" or character.isalnum()
            for character in self.separator + self.line_end
        ):
            raise ValueError(
                "Separator and line end must not hold letters, digits or a percent sign."
            )

    def write(self, df: DataFrame, path: str, folder_by: tuple[str, ...] = ()) -> None:
        fields = [
            self._encode(f"`{name}`", data_type)
            for name, data_type in df.dtypes
            if name not in folder_by
        ]
        line_sql = (
            f"concat_ws({string_literal(self.separator)}, {', '.join(fields)}) AS value"
        )
        df.selectExpr(*folder_by, line_sql).write.partitionBy(*folder_by).text(
            path, lineSep=self.line_end
        )

    def read(
        self, spark: SparkSession, path: str, column_types: dict[str, str]
    ) -> DataFrame:
        """Read delimited text with an explicit schema. Malformed lines fail the job instead of producing nulls."""
        lines = spark.read.text(path, lineSep=self.line_end)
        fields = lines.selectExpr(
            f"{split_fields('value', string_literal(self.separator))} AS fields"
        )
        validation_sql = f"if(size(fields) = {len(column_types)}, fields, raise_error('Wrong number of fields.'))"
        return fields.selectExpr(f"{validation_sql} AS fields").selectExpr(
            *(
                f"{self._decode(f'fields[{position}]', data_type)} AS `{name}`"
                for position, (name, data_type) in enumerate(column_types.items())
            )
        )

    def _escapes(self) -> list[tuple[str, str]]:
        special_chars = dict.fromkeys(ALWAYS_ESCAPED + self.separator + self.line_end)
        return [
            (string_literal(c), f"'%{c.encode().hex('%').upper()}'")
            for c in special_chars
        ]

    def _encode(self, column: str, data_type: str) -> str:
        if "<" in data_type:
            text_sql = to_json_text(column, data_type)
        else:
            text_sql = (
                f"hex({column})" if data_type == "binary" else f"string({column})"
            )
        for character, escape in self._escapes():
            text_sql = f"replace({text_sql}, {character}, {escape})"
        return f"coalesce({text_sql}, '{NULL_MARKER}')"

    def _decode(self, field: str, data_type: str) -> str:
        text_sql = f"if({field} = '{NULL_MARKER}', NULL, {field})"
        for character, escape in reversed(self._escapes()):
            text_sql = f"replace({text_sql}, {escape}, {character})"
        if "<" in data_type:
            return from_json_text(text_sql, data_type)
        return (
            f"unhex({text_sql})"
            if data_type == "binary"
            else f"CAST({text_sql} AS {data_type})"
        )
