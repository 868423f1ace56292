"""Stage intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

No data is stored on executors, so losing one only requires retrying its running tasks.
"""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from tallyhouse.storage.files import UniqueFolder, unique_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Results up to this size are collected to the driver, as they are too small to be worth staging.
MAX_LOCAL_RESULT_ROWS = 1_000
_STAGE_OPTIONS = {
    # Dictionary encoding slows writes and makes file sizes greatly understate the data size.
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_root_lock = threading.Lock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in scratch space."""
    return unique_path(_scope.get() or _root(spark), label)


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in scratch space and return a DataFrame that reads it.

    This truncates the lineage. Unlike a checkpoint, it also allows downstream column pruning and
    gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.options(**_STAGE_OPTIONS).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_summary(df: DataFrame, *aggregates: Column) -> tuple[DataFrame, Row]:
    """Stage ``df`` and compute the named aggregates during the write."""
    observation = Observation()
    staged_df = stage(df.observe(observation, *aggregates))
    return staged_df, Row(**observation.get)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a top-N result as a local relation if it is small; otherwise stage it."""
    head_rows = df.limit(MAX_LOCAL_RESULT_ROWS + 1).toArrow()
    if head_rows.num_rows > MAX_LOCAL_RESULT_ROWS:
        return stage(df)
    return df.sparkSession.createDataFrame(head_rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch data to a new folder within this context, and delete the folder on exit.

    DataFrames that read staged data must be consumed before the context exits.
    """
    folder = UniqueFolder(spark, _root(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _root_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()
