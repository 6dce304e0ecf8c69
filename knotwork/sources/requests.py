"""Write requests with JSON payloads, as flat rows.

upsert  {"vertices": {TYPE: {ID: ENTRY}}, "edges": {TYPE: {ID: {EDGE_TYPE: {TYPE: {ID: ENTRY}}}}}}
ENTRY   {ATTRIBUTE: {"value": VALUE, "op": OPERATOR}}
delete  {"v_type": TYPE, "ids": [ID, ...]}
"""

from collections.abc import Callable
from copy import copy

from pyspark.sql import DataFrame

from knotwork.functions import json_values as js
from knotwork.plans.frames import repartition_small_input
from knotwork.plans.workspace import materialize_with_metrics

REQUEST_COLUMNS = (
    "request_id bigint, sent_at timestamp_ntz, verb string, upsert_mode string,"
    " is_atomic boolean, is_permanent boolean, payload string"
)
UNPARSABLE_COLUMNS = (
    "request_id bigint, sent_at timestamp_ntz, verb string, payload string"
)
ENTRY_KEY = ["v_type", "v_id", "e_type", "to_type", "to_id"]
ENTRY_COLUMNS = (
    "request_id bigint, v_type string, v_id string, e_type string, to_type string, to_id string,"
    " writes array<struct<attribute: string, op: string, value: string>>"
)


class WriteRequests:
    """Distinct requests, parsed once. `request_id` is the order in which they apply; a retry is an exact copy."""

    def __init__(self, requests: DataFrame):
        distinct = repartition_small_input(requests.distinct())
        parsed = distinct.selectExpr(
            "*", f"{js.document('payload')} AS document"
        ).selectExpr(
            "* EXCEPT (payload)",
            f"{js.is_object('document')} AS parsable",
            f"if({js.is_object('document')}, NULL, payload) AS payload",
        )
        self.parsed, ids = materialize_with_metrics(
            parsed, first="min(request_id)", last="max(request_id)"
        )
        self.id_span = (ids["last"] or 0) - (ids["first"] or 0)

    def narrowed(self, choose: Callable[[DataFrame], DataFrame]) -> "WriteRequests":
        """The requests that `choose` keeps, without parsing them again."""
        chosen = copy(self)
        chosen.parsed = choose(self.parsed)
        return chosen

    def unparsable(self) -> DataFrame:
        """The requests whose payload is null or no JSON object, as they were sent."""
        return self.parsed.where("NOT parsable").select(
            "request_id", "sent_at", "verb", "payload"
        )

    def entries(self) -> DataFrame:
        """One row per upsert entry, with `writes`: its `(attribute, op, value)` items, still as JSON values.

        Vertex entries have null `e_type`, `to_type` and `to_id`.
        """
        return self._entries_of("vertices", ENTRY_KEY[:2]).unionByName(
            self._entries_of("edges", ENTRY_KEY)
        )

    def _entries_of(self, section: str, levels: list[str]) -> DataFrame:
        """A section is parsed once, into nested maps. Only one that has another shape is opened level by level."""
        shape = (
            "map<string, " * (len(levels) + 1)
            + "struct<op: string, value: string>"
            + ">" * (len(levels) + 1)
        )
        parsed = f"from_json(document, '{section} {shape}, misfit string', map('columnNameOfCorruptRecord', 'misfit'))"
        carried = ["request_id", "upsert_mode", "is_atomic"]
        rows = (
            self.parsed.where("verb = 'upsert' AND parsable")
            .selectExpr(
                *carried, f"inline(array({parsed})) AS (maps, misfit)", "document"
            )
            .selectExpr(
                *carried,
                "if(misfit IS NULL, maps, NULL) AS maps",
                f"if(misfit IS NULL, NULL, {js.record('document', section)}.{section}) AS inside",
            )
        )
        opened = f"arrays_zip(coalesce({js.parsed_members('maps')}, array()), {js.members('inside')})"
        for depth, level in enumerate(levels):
            rows = rows.selectExpr(
                *carried, *levels[:depth], f"inline({opened}) AS (fit, odd)"
            ).selectExpr(
                *carried,
                *levels[:depth],
                # A name that cannot be null lets a condition on the kind of entry skip the whole other section.
                f"coalesce(fit.key, odd.key, '') AS {level}",
                "fit.value AS maps",
                "odd.value AS inside",
            )
        parts = f"transform({js.members('inside')}, a -> struct(a.key, {js.record('a.value', 'op', 'value')} AS value))"
        write = "struct(a.key AS attribute, a.value.op AS op, a.value.value AS value)"
        return rows.where(f"maps IS NOT NULL OR {js.is_object('inside')}").selectExpr(
            *carried,
            *(
                name if name in levels else f"string(NULL) AS {name}"
                for name in ENTRY_KEY
            ),
            f"transform(if(maps IS NULL, {parts}, {js.parsed_members('maps')}), a -> {write}) AS writes",
        )

    def attribute_writes(self) -> DataFrame:
        """One row per upsert entry and attribute with its value by kind; one row for an empty entry."""
        return (
            self.entries()
            .selectExpr("request_id", *ENTRY_KEY, "inline_outer(writes)")
            .selectExpr(
                "request_id",
                *ENTRY_KEY,
                "attribute",
                f"{js.as_text('op')} AS op",
                f"if(attribute IS NULL, NULL, {js.kind('value')}) AS value_kind",
                f"coalesce({js.as_string('value')}, string({js.as_type('value', 'boolean')})) AS value_text",
                f"{js.as_type('value', 'double')} AS value_number",
            )
        )

    def deletions(self) -> DataFrame:
        """`(request_id, is_permanent, v_type, v_id)` for each id that a delete request names."""
        return (
            self.parsed.where("verb = 'delete'")
            .selectExpr(
                "request_id",
                "is_permanent",
                f"{js.record('document', 'v_type', 'ids')} AS body",
            )
            .selectExpr("*", f"{js.as_string('body.v_type')} AS v_type")
            .selectExpr(
                "request_id",
                "is_permanent",
                "v_type",
                f"explode({js.elements('body.ids')}) AS id",
            )
            .selectExpr(
                "request_id", "is_permanent", "v_type", f"{js.as_text('id')} AS v_id"
            )
            .where("v_type IS NOT NULL AND v_id IS NOT NULL")
        )
