"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.shards import SHARD_BYTES_CONF
from tests.support import LOW_LIMITS_CONF, configured


@pytest.fixture(params=["usual shards", "tiny shards"])
def any_shards(request, spark):
    """Run with default settings, then with low limits that force many shards, hot keys and salting."""
    small_shard_conf = {**LOW_LIMITS_CONF, SHARD_BYTES_CONF: "2000"}
    with configured(spark, small_shard_conf if request.param == "tiny shards" else {}):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return (doc_id, text) for every sample document."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
