"""Apply ordered attribute operators (+, -, max, min, and, or, overwrite, ignore_if_exists) as an aggregation.

Every operator, and therefore every sequence of operators, transforms the stored value x as

    x is null ? on_null : clamp(x + shift, low, high)

These four parameters define an *effect*. Effects are closed under composition, so writes to a hot key can be
tree-reduced in blocks across many tasks instead of being replayed sequentially in a single task.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.merging import ChangeSet
from knotwork.plans.patches import WRITES
from knotwork.schema import Attribute

OVERWRITE = "overwrite"
IGNORE_IF_EXISTS = "ignore_if_exists"
NAMED_OPERATORS = ("+", "-", "max", "min", "and", "or", IGNORE_IF_EXISTS)
# Operators supported by each attribute kind, in addition to overwrite and ignore_if_exists.
OPERATORS_BY_KIND = {
    "INT": ("+", "-", "max", "min"),
    "DOUBLE": ("+", "-", "max", "min"),
    "DATETIME": ("max", "min"),
    "BOOL": ("and", "or"),
}
BLOCK_BITS = 14


def get_supported_operators(attribute: Attribute) -> tuple[str, ...]:
    return (OVERWRITE, IGNORE_IF_EXISTS, *OPERATORS_BY_KIND.get(attribute.kind, ()))


def write_effect_sql(
    attribute: Attribute, op: str, value: str, allowed_ops: Collection[str]
) -> str:
    """Build SQL for the effect of one write, which is NULL if the value is null or the operator is not allowed."""
    valid_ops = (
        ", ".join(
            f"'{name}'"
            for name in get_supported_operators(attribute)
            if name in allowed_ops
        )
        or "NULL"
    )
    # Widen to decimal so integer sums stay exact even if a partial sum would overflow the attribute's type.
    value = f"CAST({value} AS decimal(38, 0))" if attribute.kind == "INT" else value
    signed = f"if({op} = '-', -{value}, {value})" if attribute.is_numeric else value
    shift = f"if({op} IN ('+', '-'), {signed}, 0)" if attribute.is_numeric else "0"
    low = f"if({op} IN ('{OVERWRITE}', 'max', 'or'), {value}, NULL)"
    high = f"if({op} IN ('{OVERWRITE}', 'min', 'and'), {value}, NULL)"
    return f"if({op} IN ({valid_ops}) AND {value} IS NOT NULL, {_effect_struct_sql(signed, shift, low, high)}, NULL)"


def reduce_effects(
    writes: DataFrame,
    key: Sequence[str],
    attributes: Sequence[Attribute],
    order_column: str,
    span: int,
) -> ChangeSet:
    """Compose the `_effect_<attribute>` columns for each key, ordered by the integer column `order_column`.

    `span` is the width of that column's value range. It determines how many aggregation levels are needed to
    limit each group to 2 ** BLOCK_BITS distinct positions.
    """
    effects = writes.withColumns({"_at": F.col(order_column), WRITES: F.lit(1)})
    agg_exprs = [F.expr(f"sum({WRITES}) AS {WRITES}")]
    agg_exprs += [
        F.expr(f"{_compose_effects_sql(attribute)} AS _effect_{attribute.name}")
        for attribute in attributes
    ]
    while span := span >> BLOCK_BITS:
        block = F.shiftright("_at", BLOCK_BITS).alias("_block")
        effects = (
            effects.groupBy(*key, block)
            .agg(*agg_exprs)
            .withColumnRenamed("_block", "_at")
        )
    return ChangeSet(
        effects.groupBy(*key).agg(*agg_exprs),
        {a.name: _updated_value_sql(a) for a in attributes},
        writes.select(*key),
    )


def _effect_struct_sql(on_null: str, shift: str, low: str, high: str) -> str:
    return (
        f"struct({on_null} AS on_null, {shift} AS shift, {low} AS low, {high} AS high)"
    )


def _apply_effect_sql(attribute: Attribute, effect: str, value: str) -> str:
    """Build SQL that applies an effect to a non-null value. A null bound means unbounded."""
    if attribute.kind not in OPERATORS_BY_KIND:
        return f"coalesce({effect}.low, {value})"
    shifted = f"{value} + {effect}.shift" if attribute.is_numeric else value
    return f"least(greatest({shifted}, {effect}.low), {effect}.high)"


def _compose_effects_sql(attribute: Attribute) -> str:
    effect = f"_effect_{attribute.name}"
    if attribute.kind not in OPERATORS_BY_KIND:
        last = f"max_by({effect}.low, if({effect}.low IS NULL, NULL, _at))"
        first = f"min_by({effect}.on_null, if({effect} IS NULL, NULL, _at))"
        return f"if(count({effect}) = 0, NULL, {_effect_struct_sql(f'coalesce({last}, {first})', '0', last, last)})"
    low, high = (
        f"if(earlier.{bound} IS NULL, later.{bound}, {_apply_effect_sql(attribute, 'later', f'earlier.{bound}')})"
        for bound in ("low", "high")
    )
    composed = _effect_struct_sql(
        _apply_effect_sql(attribute, "later", "earlier.on_null"),
        "earlier.shift + later.shift",
        low,
        high,
    )
    ordered = f"sort_array(collect_list(if({effect} IS NULL, NULL, struct(_at, {effect})))).{effect}"
    return f"aggregate(slice({ordered}, 2, size({ordered})), get({ordered}, 0), (earlier, later) -> {composed})"


def _updated_value_sql(attribute: Attribute) -> str:
    effect = f"_effect_{attribute.name}"
    stored = f"`{attribute.name}`"
    updated = f"if({stored} IS NULL, {effect}.on_null, {_apply_effect_sql(attribute, effect, stored)})"
    return f"if({effect} IS NULL, {stored}, CAST({updated} AS {attribute.data_type}))"
