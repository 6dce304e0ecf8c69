import json

import numpy as np
import pytest

from knotwork import GraphSchema, PropertyGraph
from knotwork.plans.frames import create_local_dataframe
from knotwork.search import entities
from tests.support import assert_same_rows, settings


def create_vectors_df(spark, matrix):
    invalid_rows = [(-1, None), (-2, [0.0] * matrix.shape[1]), (-3, [1.0])]
    return create_local_dataframe(
        spark,
        [*enumerate(matrix.tolist()), *invalid_rows],
        "id bigint, vector array<double>",
    )


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_cooccurrences_count_once_per_document_with_long_and_duplicate_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(entities, "PAIRS_PER_LANE", 1)
    texts = ["Aa bb cc\nbb, AA!", "Aa bb cc\nbb, AA!", "aa\nbb cc Ää", "ää9cc", None]
    documents_df = create_local_dataframe(
        spark, list(enumerate(texts)), "document_id bigint, content string"
    )
    graph = entities.with_entities(
        PropertyGraph(spark, GraphSchema()),
        documents_df,
        entities.EntityRules(2, 2, 1.0, 2),
    )
    assert_same_rows(
        graph.table("Relationship"),
        [("aa", "bb", 2), ("aa", "cc", 2), ("bb", "cc", 3), ("cc", "ää", 2)],
    )
