"""Models are evaluated on held-out labels, without label leakage."""

import time

import numpy as np
import pytest

from knotwork.functions.vectors import softmax
from knotwork.learning.features import Features, build_two_hop_label_features
from knotwork.plans.frames import create_local_dataframe
from tests.support import build_adjacency, assert_same_rows, settings, create_topology


def test_two_hop_features_exclude_own_label(spark):
    topology = create_topology(
        spark,
        build_adjacency(range(6), [(0, 1), (1, 2), (1, 3), (4, 5)], directed=True),
    )
    labels_df = create_local_dataframe(
        spark, [(0, [2.0]), (2, [8.0]), (4, [1.0])], "id bigint, label array<double>"
    )
    assert_same_rows(
        build_two_hop_label_features(topology, Features(labels_df, 1)).rows,
        [(0, [8.0]), (2, [2.0]), (3, [5.0])],
    )


def test_softmax_runtime_is_linear_in_class_count(spark):
    logits = np.arange(5000) / 100
    logits_df = create_local_dataframe(
        spark, [(logits.tolist(),)], "logits array<double>"
    ).repartition(1)
    start_time = time.monotonic()
    probabilities = logits_df.selectExpr(softmax("logits")).first()[0]
    assert time.monotonic() - start_time < 30
    assert probabilities == pytest.approx(np.exp(logits - np.logaddexp.reduce(logits)))


def test_labels_propagate_through_hub_without_edge_join(spark):
    topology = (
        create_topology(
            spark, build_adjacency(range(41), [(0, n) for n in range(1, 40)])
        )
        .undirected()
        .saved()
    )
    labels_df = spark.range(1, 41).selectExpr("id", "array(double(id)) AS label")
    features_df = build_two_hop_label_features(topology, Features(labels_df, 1)).rows
    assert set(features_df.inputFiles()).isdisjoint(topology.edges.inputFiles())
    assert_same_rows(
        features_df, [(n, [(sum(range(40)) - n) / 38]) for n in range(1, 40)]
    )
