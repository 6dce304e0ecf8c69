"""SQL expressions for traversing JSON with dynamic keys, such as ids and labels.

A *value* is a string whose first character identifies its JSON type: objects, arrays, numbers and
booleans are their JSON text, a string is a quote followed by its decoded content, and null is NULL.
`from_json` alone cannot distinguish "12" from 12, so `document` marks the strings once, before any parsing.
Unlike the variant type, this encoding preserves member order and accepts duplicate keys; the last value wins.
"""

import re
from collections.abc import Callable

STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
# Skips punctuation, numbers and object keys up to the opening quote of the next string value.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+")({_STRING_REST})'
_MARKED_REPLACEMENT = r'$1\\"$2'


def _let(expression: str, name: str, body: str) -> str:
    """Bind `expression` to `name` so that it is evaluated once, however often `body` references it."""
    return f"transform(array({expression}), {name} -> {body})[0]"


def document(text: str) -> str:
    """Parse JSON text into an encoded value, or NULL unless the text is exactly one well-formed JSON value."""
    marked = (
        f"regexp_replace({text}, r'{_NEXT_STRING_VALUE}', r'{_MARKED_REPLACEMENT}')"
    )
    parsed = f"from_json(concat('[', {marked}, ',true]'), 'array<string>', {STRICT_JSON_OPTIONS})"
    return _let(
        parsed,
        "found",
        "if(size(found) = 2 AND get(found, 1) = 'true', found[0], NULL)",
    )


def is_object(value: str) -> str:
    return f"coalesce(startswith({value}, '{{'), false)"


def is_array(value: str) -> str:
    return f"coalesce(startswith({value}, '['), false)"


def members(value: str) -> str:
    """Return an object's `(key, value)` members in document order, or an empty array for any other value.

    A duplicate key keeps its first position and its last value.
    """
    parsed = f"map_entries(from_json({value}, 'map<string,string>'))"
    return f"if({is_object(value)}, {_deduplicate_entries(parsed)}, array())"


def parsed_members(column: str) -> str:
    """Like `members`, but for a map column already parsed by `from_json`. Returns NULL for a null map."""
    entries = f"map_entries({column})"
    return f"if(size({column}) > 1, {_deduplicate_entries(entries)}, {entries})"


def _deduplicate_entries(entries: str) -> str:
    """Deduplicate entries by key, keeping the first position and last value. Sorting makes duplicates adjacent."""

    def run_boundaries(offset: str) -> str:
        return f"filter(named, (m, at) -> get(named, at {offset}).key IS DISTINCT FROM m.key).place"

    sorted_keys = "sort_array(transform(found, (m, place) -> struct(m.key AS key, place AS place)))"
    runs = f"zip_with({run_boundaries('- 1')}, {run_boundaries('+ 1')}, (a, b) -> struct(a AS first, b AS last))"
    last_per_key = _let(
        sorted_keys, "named", f"transform(sort_array({runs}), run -> found[run.last])"
    )
    return _let(
        entries,
        "found",
        f"if(size(array_distinct(found.key)) = size(found), found, {last_per_key})",
    )


def raw_members(text: str) -> str:
    """Return the members of a well-formed JSON object's text, with strings decoded and numbers kept verbatim."""
    next_number_pattern = rf'\G((?:[^"0-9-]++|"{_STRING_REST})*+)([0-9-][0-9.eE+-]*+)'
    quoted = f"""regexp_replace(substring({text}, instr({text}, '{{')), r'{next_number_pattern}', '$1"$2"')"""
    return _let(quoted, "quoted", members("quoted"))


def record(value: str, *names: str) -> str:
    """Return a struct of an object's named members, or NULL for any other value."""
    fields = ", ".join(f"`{name}` string" for name in names)
    return f"if({is_object(value)}, from_json({value}, '{fields}'), NULL)"


def extract_members(value: str, parsers: dict[str, Callable[[str], str]]) -> str:
    """Return an array of an object's named members, each converted by its parser, or NULL for any other value."""
    extracted = ", ".join(parse(f"picked.`{name}`") for name, parse in parsers.items())
    parsed = _let(value, "whole", record("whole", *parsers))
    return _let(parsed, "picked", f"if(picked IS NULL, NULL, array({extracted}))")


def elements(value: str) -> str:
    """Return the elements of a JSON array, or an empty array for any other value."""
    return f"if({is_array(value)}, from_json({value}, 'array<string>'), array())"


def kind(value: str) -> str:
    return f"""CASE coalesce(left({value}, 1), 'n')
        WHEN 'n' THEN 'null' WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def as_string(value: str) -> str:
    """Return the content of a string, or NULL for any other value."""
    return f"""if(startswith({value}, '"'), substring({value}, 2), NULL)"""


def as_text(value: str) -> str:
    """Return the content of a string, or the JSON text of any other value."""
    unmarked = rf"""regexp_replace({value}, r'\G((?:[^"]++|"{_STRING_REST}:)*+")\\"({_STRING_REST})', '$1$2')"""
    return f"coalesce({as_string(value)}, {unmarked})"


def as_type(value: str, data_type: str) -> str:
    """Cast a value to a Spark SQL type, or NULL if its JSON type is incompatible. Timestamps must be JSON strings."""
    base_type = data_type.partition("<")[0]
    if base_type == "string":
        return as_string(value)
    if base_type in ("timestamp_ntz", "binary"):
        return f"try_cast({as_string(value)} AS {data_type})"
    if base_type == "boolean":
        return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if base_type == "map":
        return _as_map(
            value, *data_type.removeprefix("map<").removesuffix(">").split(",", 1)
        )
    if base_type in ("array", "struct"):
        type_matches = is_array(value) if base_type == "array" else is_object(value)
        return f"if({type_matches}, {from_json_text(as_text(value), data_type)}, NULL)"
    return f"try_cast({value} AS {data_type})"


def _as_map(value: str, key_type: str, value_type: str) -> str:
    """Parse a map from an object or {"keylist": [...], "valuelist": [...]}. Keys must be castable and unique."""
    list_form = (
        f"from_json(text, 'keylist array<string>, valuelist array<{value_type}>')"
    )
    object_form = f"from_json(text, 'map<string,{value_type}>')"
    unzipped = f"struct(map_keys({object_form}) AS keylist, map_values({object_form}) AS valuelist)"
    parts = f"if({list_form}.keylist IS NULL, {unzipped}, {list_form})"
    keys = (
        f"array_distinct(array_compact(try_cast(parts.keylist AS array<{key_type}>)))"
    )
    is_valid = f"size({keys}) = size(parts.keylist) AND size(parts.keylist) = size(parts.valuelist)"
    map_sql = _let(
        parts,
        "parts",
        f"if({is_valid}, map_from_arrays({keys}, parts.valuelist), NULL)",
    )
    return f"if({is_object(value)}, {_let(as_text(value), 'text', map_sql)}, NULL)"


def to_json_text(column: str, data_type: str) -> str:
    """Serialize a nested column to standard JSON text, with timestamps at microsecond precision."""
    options = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return f"to_json(CAST({column} AS {_with_string_keys(data_type)}), {options})"


def from_json_text(text: str, data_type: str) -> str:
    return f"CAST(from_json({text}, '{_with_string_keys(data_type)}') AS {data_type})"


def _with_string_keys(data_type: str) -> str:
    """Replace every map key type with string, since JSON only supports string keys."""
    return re.sub(r"map<\w+,", "map<string,", data_type)
