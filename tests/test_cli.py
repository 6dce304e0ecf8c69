import pytest

from knotwork.cli import find_jobs, main


def test_runs_job_by_name(spark, medium, folder):
    main(
        [
            "select_vertices",
            medium.folder,
            "where=age>=30",
            "limit=5",
            "--result",
            folder,
        ],
        spark,
    )
    assert spark.read.parquet(folder).where("age >= 30").count() == 5


def test_unknown_parameter_exits_with_usage_message(capsys):
    with pytest.raises(SystemExit):
        main(["pagerank", "/tables", "speed=2"])
    assert "has no parameter 'speed'" in capsys.readouterr().err
