"""Run user-supplied Spark SQL over a graph, with bound parameters and user-defined functions."""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from knotwork.functions.times import time_literal
from knotwork.graph import PropertyGraph, Vertex

ID_PYTHON_TYPES = {"string": str, "bigint": int, "int": int, "timestamp_ntz": datetime}


@dataclass(frozen=True)
class TableFunction:
    """A UDTF that maps one group of rows to any number of rows with the schema `columns`, both as Arrow tables.

    Call it in SQL as `name(TABLE(rows) PARTITION BY batch_id ORDER BY position)`. It receives each group in full and
    in that order, so a group must fit in a task's memory. A group larger than `max_rows` fails the query.
    """

    function: Callable[[pa.Table], pa.Table | None]
    columns: str
    max_rows: int = 1_000_000

    def as_udtf(self) -> UserDefinedTableFunction:
        function = self.function
        max_rows = self.max_rows
        return_type = StructType.fromDDL(self.columns)
        arrow_schema = to_arrow_schema(return_type)

        class GroupedMapUDTF:
            def __init__(self):
                self._batches, self._rows = [], 0

            def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
                self._batches.append(batch)
                self._rows += len(batch)
                if self._rows > max_rows:
                    raise ValueError(
                        f"A group has over {max_rows} rows; partition more finely or raise max_rows."
                    )
                return iter(())

            def terminate(self) -> Iterator[pa.Table]:
                if self._rows and (
                    result := function(pa.Table.from_batches(self._batches))
                ):
                    yield result.select(arrow_schema.names).cast(arrow_schema)

        return F.arrow_udtf(GroupedMapUDTF, returnType=return_type)


def run_query(
    graph: PropertyGraph,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    functions: Mapping[str, Callable | TableFunction] | None = None,
) -> DataFrame:
    """Run a SQL query in which `{Name}` refers to a vertex, edge or reverse type and `:name` to a parameter.

    Parameters are bound as values and never interpolated into the SQL: primitives, datetimes, lists and sets
    (as arrays), dicts (as maps) and `Vertex` values (as structs of `v_type` and `v_id`). A DataFrame parameter, such
    as a large vertex set, is referenced as `{name}`. `functions` (Spark UDFs or `TableFunction`s) are callable by name.
    """
    parameters = parameters or {}
    for name, function in (functions or {}).items():
        if isinstance(function, TableFunction):
            graph.spark.udtf.register(name, function.as_udtf())
        else:
            graph.spark.udf.register(name, function)
    tables = {
        name: value
        for name, value in parameters.items()
        if isinstance(value, DataFrame)
    }
    bound_args = {
        name: _bind_parameter(graph, value)
        for name, value in parameters.items()
        if name not in tables
    }
    vertex_types = {vertex.name for vertex in graph.schema.vertex_types}
    for name in set(re.findall(r"\{(\w+)\}", query)) & {
        *graph.schema.type_names,
        *graph.schema.reverse_names,
    }:
        tables[name] = graph.table(name) if name in vertex_types else graph.edges(name)
    return graph.spark.sql(query, args=bound_args, **tables)


def _bind_parameter(graph: PropertyGraph, value: Any) -> Column:
    if isinstance(value, tuple):
        vertex = _validate_vertex(graph, value)
        return F.struct(
            F.lit(vertex.v_type).alias("v_type"),
            _bind_parameter(graph, vertex.v_id).alias("v_id"),
        )
    if isinstance(value, Mapping):
        return F.create_map(
            *(_bind_parameter(graph, part) for item in value.items() for part in item)
        )
    if isinstance(value, list | set | frozenset):
        return F.array(
            *(
                _bind_parameter(graph, item)
                for item in (value if isinstance(value, list) else sorted(value))
            )
        )
    return F.expr(time_literal(value)) if isinstance(value, datetime) else F.lit(value)


def _validate_vertex(graph: PropertyGraph, value: tuple) -> Vertex:
    if len(value) != len(Vertex._fields):
        raise ValueError(f"A vertex parameter is a (type, id) pair, not {value!r}.")
    vertex = Vertex(*value)
    id_type = graph.schema.vertex_type(vertex.v_type).id_type
    if type(vertex.v_id) is not ID_PYTHON_TYPES.get(id_type):
        raise ValueError(
            f"{vertex.v_id!r} cannot be the id of a {vertex.v_type}, which is a {id_type}."
        )
    return vertex
