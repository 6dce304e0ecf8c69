"""SQL expressions for splitting and matching strings."""

INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def string_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, escaping any special characters."""
    escaped = (f"\\u{ord(c):04X}" if c in "\\'$" or ord(c) < 32 else c for c in text)
    return f"'{''.join(escaped)}'"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return f"({text} RLIKE {string_literal(rf'\A(?:{pattern})\z')})"


def split_fields(line: str, separator: str) -> str:
    """Split on a literal separator of any length, keeping empty fields. Both arguments are SQL expressions."""
    return rf"split({line}, regexp_replace({separator}, r'\p{{Punct}}', r'\\$0'), -1)"


def split_lines(text: str) -> str:
    """Split a string into its non-empty lines. Returns an empty array for NULL."""
    return rf"array_remove(split(coalesce({text}, ''), '\n'), '')"


def overlapping_chunks(text: str, size: int, overlap: int) -> str:
    """Split a string into overlapping chunks of `size` code points, stopping at the first that reaches the end.

    Uses a single regex pass because each `substring` call would rescan from the start.
    """
    if not 0 <= overlap < size:
        raise ValueError("The overlap must be at least 0 and smaller than the window.")
    has_new_content = rf"(?:\A|(?=.{{{overlap + 1}}}))"
    return rf"regexp_extract_all({text}, r'(?s)\G{has_new_content}(?=(.{{1,{size}}}+)).{{1,{size - overlap}}}+', 1)"
