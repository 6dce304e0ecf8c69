"""Property-graph analytics on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from knotwork.graph import PropertyGraph, Vertex
from knotwork.schema import Attribute, EdgeType, GraphSchema, VertexType
from knotwork.sources.store import GraphStore
from knotwork.topology import Topology

__all__ = [
    "Attribute",
    "EdgeType",
    "GraphSchema",
    "GraphStore",
    "PropertyGraph",
    "Topology",
    "Vertex",
    "VertexType",
]

# Pickle the few functions that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
