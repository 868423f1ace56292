"""File and folder utilities for any Hadoop file system available to the Spark session."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def existing(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no folder or file {path}")
    return path


def find_max_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in ``folder`` matching the glob ``pattern``, if any."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return None
    statuses = file_system.listStatus(
        hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern)
    )
    return max((status.getPath().getName() for status in statuses), default=None)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_text(
    spark: SparkSession, path: str, chunks: Iterable[str], *, replace: bool
) -> None:
    """Write UTF-8 text to a temporary file and rename it, so readers never see a partial write.

    Raises ``FileExistsError`` if the target exists and ``replace`` is false.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    try:
        with closing(file_system.create(temp_path, False)) as stream:
            for chunk in chunks:
                stream.write(chunk.encode("utf-8"))
        if file_system.exists(target) or not file_system.rename(temp_path, target):
            if not replace:
                raise FileExistsError(f"{path} already exists")
            _rename_with_overwrite(spark, file_system, temp_path, target)
    except Exception:
        file_system.delete(temp_path, False)
        raise


class UniqueFolder:
    """A uniquely named folder under ``parent``, created by this instance and so safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = unique_path(parent, label)
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)


def unique_path(parent: str, label: str) -> str:
    """Generate a unique path under ``parent``."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves to the same location across runs."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def _rename_with_overwrite(spark: SparkSession, file_system, source, target) -> None:
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    get_file_context = _get_hadoop_class(spark, "FileContext").getFileContext
    get_file_context(file_system.getUri(), file_system.getConf()).rename(
        source, target, options
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    file_system = hadoop_path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")
