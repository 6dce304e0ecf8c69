"""Assembling attributes into numeric feature vectors."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.embeddings import neighbor_means
from knotwork.functions.vectors import unrolled_array, complete_or_zeros, zeros
from knotwork.graph import PropertyGraph
from knotwork.plans.frames import union_all
from knotwork.plans.workspace import materialize
from knotwork.schema import ElementType
from knotwork.topology import Topology, vertex_key_sql

NUMERIC_ARRAY_TYPES = tuple(
    f"array<{name}>"
    for name in ("tinyint", "smallint", "int", "bigint", "float", "double")
)
# Walk probabilities below this threshold are rounding error and are treated as zero.
SHARE_EPSILON = 1e-9


class Features(NamedTuple):
    """`(id, vector)` rows and the length of their vectors."""

    rows: DataFrame
    length: int


def build_feature_vector_sql(
    element: ElementType, names: Sequence[str], finite: bool = False
) -> tuple[str, int]:
    """Return SQL that assembles the named attributes into one array of doubles, and the array's length.

    Supports numbers, booleans and numeric lists of declared length. Null or incomplete values become zeros.
    Infinite and NaN scalars are preserved unless `finite` is set, which zeroes them for model training.
    """
    parts, length = [zeros(0)], 0
    for attribute in map(element.attribute, names):
        if attribute.is_numeric or attribute.kind == "BOOL":
            array_sql = f"array(coalesce(double(`{attribute.name}`), 0D))"
            size = 1
            parts.append(complete_or_zeros(array_sql, size) if finite else array_sql)
        elif (
            attribute.data_type in NUMERIC_ARRAY_TYPES
            and attribute.length
            and not attribute.is_set
        ):
            size = attribute.length
            parts.append(complete_or_zeros(f"`{attribute.name}`", size))
        else:
            raise ValueError(
                f"{attribute.name} is no number, boolean or numeric list of declared length."
            )
        length += size
    return f"concat({', '.join(parts)})", length


def build_vertex_features(
    graph: PropertyGraph, attributes: Mapping[str, Sequence[str]]
) -> Features:
    """Build feature vectors for one or more vertex types. Each type fills its own slice; the rest is zero-padded."""
    vectors = {
        name: build_feature_vector_sql(
            graph.schema.vertex_type(name), names, finite=True
        )
        for name, names in attributes.items()
    }
    total_length = sum(length for _, length in vectors.values())
    offset = 0
    dfs = []
    for v_type, (vector_sql, length) in vectors.items():
        padded_sql = f"concat({zeros(offset)}, {vector_sql}, {zeros(total_length - offset - length)}) AS vector"
        key_sql = vertex_key_sql(graph, list(attributes), f"'{v_type}'", "v_id")
        dfs.append(graph.table(v_type).selectExpr(f"{key_sql} AS id", padded_sql))
        offset += length
    return Features(union_all(dfs), total_length)


def with_neighborhood_means(
    topology: Topology, features: Features, hops: int = 2, predicate: str = "true"
) -> Features:
    """Append per-hop neighbourhood means to each vector and materialize the rows that match `predicate`.

    A model on these features has the receptive field of a network with `hops` message-passing layers, but its
    examples are independent rows, so training needs no access to the graph (Frasca et al., SIGN).
    """
    means = neighbor_means(topology, features.rows, features.length, hops)
    concat_args = ", ".join(["vector", *(f"hop{hop}" for hop in range(1, hops + 1))])
    combined_df = features.rows.join(means, "id").selectExpr(
        "id", f"CAST(concat({concat_args}) AS array<float>) AS vector"
    )
    return Features(
        materialize(combined_df.where(predicate)), features.length * (hops + 1)
    )


def extended(features: Features, extra_features: Features) -> Features:
    """Concatenate each vertex's vector with its vector in `extra_features`, or with zeros if that is missing."""
    joined_df = features.rows.join(extra_features.rows.toDF("id", "more"), "id", "left")
    vector_sql = f"CAST(vector || coalesce(more, {zeros(extra_features.length)}) AS array<float>) AS vector"
    return Features(
        joined_df.selectExpr("id", vector_sql), features.length + extra_features.length
    )


def build_degree_features(topology: Topology) -> Features:
    """Build a `log1p(degree)` feature, since neighbourhood means do not capture degree."""
    return Features(
        topology.unweighted()
        .undirected()
        .out_degrees()
        .selectExpr("id", "array(log1p(degree))"),
        1,
    )


def build_category_features(categories: DataFrame, num_bits: int = 32) -> Features:
    """Encode `(id, category)` rows of any cardinality as vectors of hash bits (-1 or 1), dropping rows with nulls."""
    signs_sql = unrolled_array(
        num_bits, lambda bit: f"2D * getbit(xxhash64(category), {bit}) - 1"
    )
    return Features(
        categories.toDF("id", "category").dropna().selectExpr("id", signs_sql), num_bits
    )


def build_two_hop_label_features(
    topology: Topology, known_labels: Features
) -> Features:
    """Compute the mean of the known labels reached by a two-step random walk, excluding the start vertex.

    A vertex's own label is removed from its mean to prevent label leakage.
    """
    topology = topology.unweighted().undirected().saved()
    length = known_labels.length
    labels_with_count = known_labels.rows.toDF("id", "label").selectExpr(
        "id", "CAST(label AS array<double>) || array(1D) AS own"
    )
    label_vectors = topology.for_every_vertex(
        labels_with_count, own=zeros(length + 1)
    ).join(topology.out_degrees(), "id")
    # Append 1 / degree: its mean over the neighbours is the probability that a walk returns to its start.
    label_vectors = materialize(
        label_vectors.selectExpr("id", "own || array(1 / degree) AS own")
    )
    two_hop_sums = (
        neighbor_means(topology, label_vectors, length + 2)
        .join(label_vectors, "id")
        .withColumn("chance_to_return", F.col("hop1")[length + 1])
        .selectExpr(
            "id",
            "explode(array(zip_with(hop2, own, (met, mine) -> met - mine * chance_to_return))) AS sums",
        )
        .where(f"sums[{length}] > {SHARE_EPSILON}")
    )
    return Features(
        two_hop_sums.selectExpr(
            "id", unrolled_array(length, lambda i: f"sums[{i}] / sums[{length}]")
        ),
        length,
    )
