import os

import pytest

from knotwork.plans.workspace import CheckpointedState
from knotwork.session import build_session
from tests.support import SourceTables, write_dirty_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving and a half-hour offset to expose code that assumes UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def load_test_tables(scale_factor: str) -> SourceTables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return SourceTables(f"{os.environ['TEST_DATA_DIR']}/{scale_factor}")


@pytest.fixture(scope="session")
def small() -> SourceTables:
    """Tables small enough for quadratic algorithms in pure Python."""
    return load_test_tables("sf0.001")


@pytest.fixture(scope="session")
def medium() -> SourceTables:
    """Tables large enough for statistics and model training."""
    return load_test_tables("sf0.01")


@pytest.fixture(scope="session")
def odd(medium, tmp_path_factory) -> SourceTables:
    """The `medium` tables with nulls, duplicates, non-finite numbers and extreme ids injected."""
    return write_dirty_tables(medium.folder, str(tmp_path_factory.mktemp("odd")))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def saved_rows(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table as it is checkpointed."""
    original_save = CheckpointedState.save
    row_counts = []

    def save_and_count(state, df, **metric_exprs):
        saved_df, metrics = original_save(
            state, df, **metric_exprs, all_saved="count(*)"
        )
        row_counts.append(metrics["all_saved"])
        return saved_df, metrics

    monkeypatch.setattr(CheckpointedState, "save", save_and_count)
    return row_counts
