"""Parsers for the shorthand syntax of column selections, filters and sort orders.

select  "full_name,age"             or "-tags" for everything but tags
where   'age>=30,gender="female"'   commas mean AND; null and NaN never match
sort    "-points,full_name"         a minus sorts descending; nulls come last
"""

import operator
import re
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from knotwork.functions.times import time_literal
from knotwork.schema import Attribute, ElementType

Condition = str | Column | None

COMPARISONS = {
    ">=": operator.ge,
    "<=": operator.le,
    "!=": operator.ne,
    "==": operator.eq,
    "=": operator.eq,
    ">": operator.gt,
    "<": operator.lt,
}
TRUTH_VALUES = {"0": False, "1": True, "false": False, "true": True}
COMPARISON_PATTERN = rf'\s*(\w+)\s*({"|".join(COMPARISONS)})\s*("(?:[^"\\]|\\.)*"|[^,"<>=\s][^,"<>=]*?)\s*(?:,|\Z)'


def parse_filter(where: Condition, element: ElementType) -> Column:
    """Parse a filter on an element type's attributes into a plain Column that supports predicate pushdown."""
    if isinstance(where, Column):
        return where
    if not where:
        return F.lit(True)
    if not re.fullmatch(f"(?:{COMPARISON_PATTERN})+", where):
        raise ValueError(f"Cannot read the condition {where!r}.")
    predicates = (
        _build_comparison(element.attribute(name), op, text)
        for name, op, text in re.findall(COMPARISON_PATTERN, where)
    )
    return reduce(operator.and_, predicates)


def parse_sort_order(sort: str | None, element: ElementType) -> list[Column]:
    order = []
    for item in _items(sort):
        direction = F.desc_nulls_last if item.startswith("-") else F.asc_nulls_last
        order.append(direction(element.attribute(item.removeprefix("-")).name))
    return order


def parse_selection(select: str | None, element: ElementType) -> list[str]:
    items = _items(select)
    excluded = {
        element.attribute(item[1:]).name for item in items if item.startswith("-")
    }
    included = [
        element.attribute(item).name for item in items if not item.startswith("-")
    ]
    return [
        name for name in included or element.attribute_names if name not in excluded
    ]


def _items(text: str | None) -> list[str]:
    return [item.strip() for item in text.split(",")] if text else []


def _build_comparison(attribute: Attribute, op: str, text: str) -> Column:
    if text.startswith('"'):
        text = re.sub(r"\\(.)", r"\1", text[1:-1])
    try:
        value = _value(attribute, text)
    except (KeyError, ValueError):
        raise ValueError(
            f"{text!r} cannot be compared with the {attribute.kind} {attribute.name}."
        ) from None
    predicate = COMPARISONS[op](F.col(attribute.name), value)
    return (
        predicate & ~F.isnan(attribute.name)
        if attribute.kind == "DOUBLE"
        else predicate
    )


def _value(attribute: Attribute, text: str) -> Column:
    parsers = {
        "STRING": lambda: F.lit(text),
        "INT": lambda: F.lit(
            int(text) if re.fullmatch(r"[+-]?\d+", text) else float(text)
        ),
        "DOUBLE": lambda: F.lit(float(text)).cast(attribute.data_type),
        "BOOL": lambda: F.lit(TRUTH_VALUES[text.lower()]),
        "DATETIME": lambda: F.expr(time_literal(datetime.fromisoformat(text))),
    }
    return parsers[attribute.kind]()
