"""Validate data against the graph schema. Each check returns distinct `(row_id, rule)` violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph, conform_to_schema
from knotwork.operators.integrity import ENDPOINTS
from knotwork.plans.skew import join_aggregates
from knotwork.schema import ElementType


def _build_attribute_rules(element: ElementType) -> list[tuple[str, str]]:
    rules = []
    for attribute in element.attributes:
        column = f"`{attribute.name}`"
        if attribute.unsigned:
            rules.append(("negative_uint", f"{column} < 0"))
        if attribute.is_set:
            values = f"array_compact({column})"
            rules.append(
                (
                    "repeated_set_value",
                    f"array_size(array_distinct({values})) < array_size({values})",
                )
            )
        if attribute.is_listed_map:
            rules.append(
                (
                    "uneven_map",
                    f"array_size({column}.keylist) <> array_size({column}.valuelist)",
                )
            )
        if attribute.length is not None:
            size_function = "array_size" if attribute.kind == "LIST" else "length"
            rules.append(
                ("wrong_length", f"{size_function}({column}) <> {attribute.length}")
            )
    return rules


def _violated_rules_sql(rules: list[tuple[str, str]]) -> str:
    checks_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules
    )
    return f"array_distinct(array_compact(array({checks_sql})))"


def find_vertex_violations(graph: PropertyGraph, v_type: str) -> DataFrame:
    """Find null or duplicate primary ids, and values that violate attribute constraints."""
    vertices = graph.table(v_type)
    rules = [
        ("null_id", "v_id IS NULL"),
        *_build_attribute_rules(graph.schema.vertex_type(v_type)),
    ]
    violations = vertices.selectExpr(
        "string(v_id) AS row_id", f"explode({_violated_rules_sql(rules)}) AS rule"
    ).distinct()
    duplicate_ids = (
        vertices.groupBy("v_id").count().where("v_id IS NOT NULL AND count > 1")
    )
    return violations.union(duplicate_ids.selectExpr("string(v_id)", "'repeated_id'"))


def find_feed_violations(
    graph: PropertyGraph, e_type: str, feed: DataFrame, order: str
) -> DataFrame:
    """Find edge writes that are duplicated or superseded, or that have null or dangling endpoints or invalid values.

    `order` identifies a write; rows with the same `order` value are duplicates.
    """
    edge = graph.schema.edge_type(e_type)
    row_rules = [
        ("null_end", "from_id IS NULL OR to_id IS NULL"),
        *_build_attribute_rules(edge),
    ]
    feed = conform_to_schema(feed, graph.schema, e_type)
    writes = feed.selectExpr(
        order, *edge.key, f"{_violated_rules_sql(row_rules)} AS broken"
    )
    writes = writes.groupBy(*writes.columns).count()
    overwritten_keys = (
        feed.groupBy(*edge.key)
        .agg(F.min(order).alias("first_write"), F.max(order).alias("last_write"))
        .where("first_write < last_write")
    )
    writes = join_aggregates(writes, overwritten_keys, edge.key, "left")
    for endpoint in ENDPOINTS:
        join_keys = [
            column
            for column in (f"{endpoint}_type", f"{endpoint}_id")
            if column in edge.key
        ]
        existing_ids = graph.vertex_ids(edge.end_types(endpoint)).toDF(
            f"{endpoint}_type", f"{endpoint}_id"
        )
        feed_ids = feed.select(*join_keys).distinct()
        missing_ids = feed_ids.join(existing_ids, join_keys, "left_anti").withColumn(
            f"{endpoint}_unknown", F.lit(True)
        )
        writes = join_aggregates(writes, missing_ids, join_keys, "left")
    cross_row_rules = [
        ("dangling_end", "from_unknown OR to_unknown"),
        ("superseded", f"{order} < last_write"),
        ("repeated_row", "count > 1"),
    ]
    return writes.selectExpr(
        f"string({order}) AS row_id",
        f"explode(broken || {_violated_rules_sql(cross_row_rules)}) AS rule",
    )
