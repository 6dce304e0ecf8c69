"""Build edge tables from change feeds with last-write-wins semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import PropertyGraph, conform_to_schema
from knotwork.operators.integrity import drop_dangling_edges
from knotwork.schema import GraphSchema


def get_latest_writes(
    feed: DataFrame, schema: GraphSchema, e_type: str, order_col: str
) -> DataFrame:
    """Return the latest write for each edge by `order_col`. Ties are assumed to be duplicates.

    Each attribute is aggregated separately, so unused columns are pruned and never read or shuffled.
    """
    edge = schema.edge_type(e_type)
    writes = conform_to_schema(
        feed.where(" AND ".join(f"{name} IS NOT NULL" for name in edge.key)),
        schema,
        e_type,
    )
    latest_values = [
        F.max_by(name, order_col).alias(name)
        for name in edge.columns
        if name not in edge.key
    ]
    return writes.groupBy(*edge.key).agg(
        F.max(order_col).alias(order_col), *latest_values
    )


def with_feed(
    graph: PropertyGraph, e_type: str, feed: DataFrame, order_col: str
) -> PropertyGraph:
    """Replace an edge type's table with the latest writes from a feed, dropping dangling edges."""
    edges = get_latest_writes(feed, graph.schema, e_type, order_col).drop(order_col)
    return graph.with_tables({e_type: drop_dangling_edges(graph, e_type, edges)})
