"""Shared fixtures: one Spark session and three landing areas."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from optledger.operators import keyed
from optledger.operators.sliced_window import SLICE_ROWS_SETTING
from optledger.session import create_session, overriding
from tests.awkward import write_edge_case_landing, write_empty_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Small inputs do not need large sort buffers or a garbage collector tuned for large heaps.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Denver",
    }
    session = create_session("optledger-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the sample landing areas."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overriding(spark, settings))


@pytest.fixture
def tiny_slices(configure):
    """Lower the slice size so that any key with more than a few rows is treated as a hot key."""
    configure({SLICE_ROWS_SETTING: 3})


@pytest.fixture
def many_keys(configure, monkeypatch):
    """Lower the thresholds so that even a small key set is too large to broadcast unpacked."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(keyed, "MAX_UNPACKED_KEYS", 0)


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame that the test writes as Parquet."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """A small landing area of realistic rows, with one file per table."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A landing area of edge-case rows, with a directory of two files per table."""
    landing_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_landing(landing_dir)
    return str(landing_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A landing area of empty tables."""
    landing_dir = tmp_path_factory.mktemp("empty")
    write_empty_landing(landing_dir)
    return str(landing_dir)


@pytest.fixture(params=["sample", "awkward", "empty"])
def location(request) -> str:
    """Parametrize a test over the sample, edge-case and empty landing areas."""
    return request.getfixturevalue(request.param)
