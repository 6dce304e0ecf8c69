"""Parse JSON query results into DataFrames.

vertex  {"v_id", "v_type", "attributes"}
edge    {"e_type", "from_type", "from_id", "to_type", "to_id", "directed", "attributes"}
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions import json_values as js
from knotwork.plans.frames import repartition_small_input
from knotwork.plans.workspace import materialize
from knotwork.schema import KEY_COLUMNS


def _documents(responses: DataFrame) -> DataFrame:
    deduplicated = repartition_small_input(
        responses.select("call_id", "response").distinct()
    )
    return deduplicated.selectExpr("*", f"{js.document('response')} AS document")


def _with_element_fields(items: DataFrame) -> DataFrame:
    """Extract the key fields of the JSON `item` column as text, and its `attributes` as a JSON value."""
    return items.selectExpr(
        "*", f"inline(array({js.record('item', *KEY_COLUMNS, 'attributes')}))"
    ).withColumns({name: F.expr(js.as_text(name)) for name in KEY_COLUMNS})


def parse_result_sets(responses: DataFrame, attributes: Mapping[str, str]) -> DataFrame:
    """Explode each `(call_id, response)` containing a vertex set or edge set into one row per element.

    `attributes` maps the attributes to extract as columns to their data types.
    """
    items = _documents(responses).selectExpr(
        "call_id", f"posexplode({js.elements('document')}) AS (item_no, item)"
    )
    return (
        _with_element_fields(items)
        .withColumn("attributes", F.expr(js.record("attributes", *attributes)))
        .selectExpr(
            "call_id",
            "item_no",
            *KEY_COLUMNS,
            *(
                f"{js.as_type(f'attributes.`{name}`', data_type)} AS `{name}`"
                for name, data_type in attributes.items()
            ),
        )
    )


class QueryOutput:
    """Parses `(call_id, response)` rows whose responses are arrays of objects mapping labels to any JSON value."""

    def __init__(self, responses: DataFrame):
        self._documents = materialize(
            _documents(responses).withColumn(
                "response", F.expr(f"if({js.is_array('document')}, NULL, response)")
            )
        )
        items = (
            self._documents.selectExpr(
                "call_id", f"posexplode({js.elements('document')}) AS (part_no, part)"
            )
            .selectExpr(
                "call_id",
                "part_no",
                f"posexplode({js.members('part')}) AS (label_no, labelled)",
            )
            .selectExpr(
                "*",
                "labelled.key AS label",
                f"{js.is_array('labelled.value')} AS listed",
            )
            .selectExpr(
                "* EXCEPT (labelled)",
                f"posexplode_outer(if(listed, {js.elements('labelled.value')}, array(labelled.value)))"
                " AS (item_no, item)",
            )
        )
        self._items = materialize(
            _with_element_fields(items)
            .selectExpr(
                "*", "if(listed, coalesce(v_type, e_type), NULL) AS element_type"
            )
            .selectExpr(
                "call_id",
                "struct(part_no, label_no, item_no) AS place",
                "label",
                "element_type",
                "if(v_type IS NULL, concat(from_type, '(', from_id, ')->', to_type, '(', to_id, ')'), v_id)"
                " AS element_id",
                "if(element_type IS NULL, item, attributes) AS content",
            )
        )

    def unparsable(self) -> DataFrame:
        return self._documents.where(f"NOT {js.is_array('document')}").select(
            "call_id", "response"
        )

    def other_values(self) -> DataFrame:
        """Return values that are neither vertices nor edges, with their label and position in the response."""
        other_items = self._items.where("element_type IS NULL")
        return other_items.selectExpr(
            "call_id", "label", "place.*", f"{js.as_text('content')} AS value"
        )

    def elements(self, attributes: Mapping[str, str]) -> DataFrame:
        """Deduplicate vertices and edges per call, collecting labels and keeping each attribute's last value."""

        def build_last_value_expr(name: str, data_type: str) -> str:
            value_expr = f"max_by(given['{name}'], if(map_contains_key(given, '{name}'), place, NULL))"
            return f"{js.as_type(value_expr, data_type)} AS `{name}`"

        return (
            self._items.where("element_type IS NOT NULL")
            .withColumn("given", F.expr(f"map_from_entries({js.members('content')})"))
            .groupBy("call_id", "element_type", "element_id")
            .agg(
                F.expr("count(*) AS occurrences"),
                F.expr(
                    "sort_array(collect_list(struct(place, label))).label AS sources"
                ),
                F.expr(
                    "sort_array(array_distinct(flatten(collect_set(map_keys(given))))) AS attribute_names"
                ),
                *(
                    F.expr(build_last_value_expr(name, data_type))
                    for name, data_type in attributes.items()
                ),
            )
        )
