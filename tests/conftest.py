import os
from pathlib import Path

import pytest

from newsloom.session import build_session
from newsloom.sources.store import Store
from tests.odd_export import generate_edge_case_tables, write_export


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST and a half-hour offset to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still span multiple tasks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the standard and edge-case exports."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def stored_plans(spark, no_broadcasts, monkeypatch, capsys):
    """Provide a function that returns the plans checkpointed or explained since its last call."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain("formatted") or checkpoint(df)
    )
    return lambda: capsys.readouterr().out
