"""Fixtures shared by all tests."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tallyhouse.session import create_session, run_concurrently
from tests.odd_data import generate_edge_case_tables
from tests.support import LOW_LIMITS_CONF, configured, track_row_reads, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_limits(spark):
    """Force small tables onto large-table code paths: splitting, salting, tree and multi-pass plans."""
    with configured(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def parquet_reads(spark, monkeypatch):
    """Return an accumulator that counts rows read from all Parquet files, including staged files."""
    rows_read = spark.sparkContext.accumulator(0)
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: track_row_reads(read_parquet(*args), rows_read)[0],
    )
    return rows_read


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample datasets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_every_dataset(spark, sample_dir, odd_dir, empty_dir):
    """Return a function that runs a check concurrently on the sample, edge-case and empty datasets."""

    def run_check(check, data_dir):
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"on the dataset {data_dir}")
            raise

    data_dirs = (sample_dir, odd_dir, empty_dir)
    return lambda check: run_concurrently(
        spark, *(partial(run_check, check, path) for path in data_dirs)
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
