from collections import Counter
from importlib import resources

import numpy as np
import pytest

import corpus_pipeline
from knotwork.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder
from knotwork.plans.frames import create_local_dataframe
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support import group_by_key, collect_rows


def test_pipeline_applies_every_stage_and_reuses_outputs_on_rerun(
    spark, tmp_path, folder, monkeypatch
):
    # The low-quality documents and the credential are synthetic test data.
    clean_rows = [(n, prose(n, 200)) for n in range(40)]
    low_quality_rows = [(n, prose(n, 200).replace(" ", "$$ ")) for n in range(40, 80)]
    injected_rows = [
        (100, clean_rows[3][1]),
        (101, f"{prose(101, 100)} {prose('item', 30)}"),
        (102, f"{prose(102, 200)} pwd=g8Tz!w2Kq"),
    ]
    documents = make_documents(
        spark, [*clean_rows, *low_quality_rows, *injected_rows, *edge_case_rows()]
    )
    documents = documents.selectExpr("*", "bigint(length(text)) AS n_chars")
    tables = {
        "documents": documents,
        "labels": create_local_dataframe(
            spark,
            [(n, int(n < 40)) for n in range(5, 75)],
            "doc_id bigint, quality int",
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, prose("item", 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path), folder)

    stage_outputs = [
        spark.read.parquet(f"{folder}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_outputs)
    ids = [
        sorted(
            doc_id
            for (doc_id,) in collect_rows(df.select("doc_id"))
            if doc_id in range(200)
        )
        for df in stage_outputs
    ]
    assert ids == [
        [*range(40), *rest] for rest in ([100, 101, 102], [101, 102], [102], [102])
    ]
    assert stage_outputs[-1].where("n_chars <> length(text)").count() == 0
    pieces = group_by_key(collect_rows(packed.orderBy("piece").select("doc_id", "ids")))
    decode = TokenEncoder().tokenizer.decode
    for doc_id, text in [
        (102, f"{prose(102, 200)} pwd=[REDACTED]"),
        edge_case_rows()[10],
    ]:
        assert (
            decode(
                np.frombuffer(b"".join(pieces[doc_id]), TOKEN_ID_DTYPE)[:-1].tolist()
            )
            == text
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, str(tmp_path), folder).count() == packed.count()
    documents.limit(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="was started with"):
        corpus_pipeline.run(spark, str(tmp_path), folder)


def test_every_stage_handles_edge_case_rows(spark, small):
    documents = make_documents(spark, edge_case_rows())
    stages = dict(corpus_pipeline.STAGES)

    def run_stage(name: str) -> Counter:
        return Counter(
            collect_rows(
                stages[name](spark, documents, small.folder).select("doc_id", "text")
            )
        )

    input_counts = Counter(edge_case_rows())
    assert run_stage("quality_classifier").items() <= input_counts.items()
    assert run_stage("simhash_near_dedup") == Counter(
        edge_case_rows()[n] for n in (0, 3, 4, 5, 7, 8, 10, 11)
    )
    assert (
        run_stage("benchmark_decontamination")
        == run_stage("secret_scan")
        == input_counts
    )
    first_pieces = (
        stages["best_fit_packing"](spark, documents, small.folder)
        .where("piece = 0")
        .select("doc_id")
    )
    assert Counter(collect_rows(first_pieces)) == Counter(
        (doc_id,) for doc_id, _ in edge_case_rows()
    )


def test_every_stage_handles_empty_input(spark, medium):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents(spark, []), medium.folder).count() == 0


def test_readme_example_runs(spark):
    readme = (
        resources.files("knotwork.llm")
        .joinpath("README.md")
        .read_text(encoding="utf-8")
    )
    namespace = {
        "documents": make_documents(
            spark, [(1, "a clean text"), (2, "a test question")]
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, "Test question?")], "item_id bigint, text string"
        ),
        "tokenizer_path": None,
    }
    exec(readme.split("```python")[1].split("```")[0], namespace)
    assert collect_rows(namespace["sequences"].select("n_tokens", "doc_ids")) == [
        (4, [1])
    ]
