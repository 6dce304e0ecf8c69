"""Tests for the feature, split and batch jobs run in sequence on one stored graph."""

from collections import Counter

import pytest

from knotwork import GraphStore
from knotwork.jobs import link_input, maintenance
from knotwork.learning.batches import BatchConfig, read_batch
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


def test_interrupted_run_resumes_and_preserves_unrelated_data(
    spark, odd, tmp_path, folder, monkeypatch
):
    maintenance.schema_change_job(spark, odd.folder, folder, edits=(), types=["Movie"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(link_input, "random_split", lambda *args: 1 / 0)
        link_input.featurize_split_and_batch(spark, odd.folder, folder)
    result_df = link_input.featurize_split_and_batch(spark, odd.folder, folder)

    degrees = Counter(vertex for edge in odd.citations for vertex in edge)
    ranks = brute_force.pagerank(odd.cited)
    expected = [
        (src, dst, degrees[src], degrees[dst], ranks[src], ranks[dst])
        for src, dst in odd.citations
    ]
    assert_same_rows(result_df.drop("split", "batch_id"), expected)
    batch_sizes = Counter(collect_rows(result_df.select("split", "batch_id")))
    for split, fraction in {"train": 0.6, "val": 0.2, "test": 0.2}.items():
        *full_sizes, last_size = (
            batch_sizes[split, batch_id]
            for batch_id in range(sum(name == split for name, _ in batch_sizes))
        )
        assert (
            set(full_sizes) == {1024}
            and 0 < last_size <= 1024
            and abs((sum(full_sizes) + last_size) / len(expected) - fraction) < 0.05
        )

    store = GraphStore(spark, folder)
    assert_same_rows(
        link_input.featurize_split_and_batch(spark, "no tables are read", folder),
        collect_rows(result_df),
    )
    assert store.versions() == [1, 2, 3, 4] and store.load().table(
        "Movie"
    ).count() == len(odd.by_id("movies"))
    train_flags_df = store.load().table("Cite").select("from_id", "to_id", "is_train")
    assert_same_rows(
        train_flags_df,
        [(*edge, row["is_train"]) for edge, row in odd.citations.items()],
    )
    assert (
        read_batch(
            spark, str(next(tmp_path.glob("*/batches/*split_val*/edges"))), 0
        ).count()
        == 1024
    )
    for invalid_kwargs in (
        {"batching": BatchConfig(size=5, filter_by="unknown")},
        {"end_attributes": ["unknown"]},
    ):
        with pytest.raises(ValueError, match="unknown"):
            link_input.batch_stored_edges(spark, folder, **invalid_kwargs)
