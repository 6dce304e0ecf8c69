from pathlib import Path

from knotwork.plans.frames import create_local_dataframe


def test_readme_example_runs(spark, folder):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    rows = [(1, "a", "b", 5.0), (2, "b", "c", 1.0), (3, "a", "c", 9.0)]
    payments_df = create_local_dataframe(
        spark, rows, "payment_id bigint, payer string, payee string, amount double"
    )
    namespace = {"spark": spark, "graph_dir": folder, "payments": payments_df}
    exec(readme.split("```python")[1].split("```")[0], namespace)
    assert [row.v_id for row in namespace["leaders"].collect()] == ["c"]
