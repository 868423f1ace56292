"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. A small numbered commit file then lists the folders that
make up the table, and readers use only the latest commit. Uncommitted output is therefore
invisible, appends do not rewrite existing files, and earlier data is never deleted.

In addition to its rows, a table has named auxiliary parts, such as its quarantine, and metadata
(``facts``), such as the last generated id. All of them are committed together.
"""

import json
import logging
import posixpath
from collections.abc import Collection, Mapping
from functools import partial
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, input_file_name, lit, substring_index
from pyspark.sql.types import StructType

from tallyhouse.schemas import TableDefinition
from tallyhouse.session import run_concurrently
from tallyhouse.storage import files

ROWS = "rows"
QUARANTINE = "quarantine"
LAST_ID = "last_id"

_logger = logging.getLogger(__name__)


class CommitLog:
    """Versioned JSON commit records in ``<location>/_commits``. The highest version is current."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = f"{location}/_commits"
        latest_file = files.find_max_name(spark, self._folder, "[0-9]" * 10 + ".json")
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0

    def read(self, version: int) -> dict[str, Any]:
        """Read the commit record for ``version``."""
        return json.loads(files.read_text(self._spark, self._path(version)))

    def publish(self, record: Mapping[str, Any]) -> None:
        """Commit ``record`` as the next version. Fails if a concurrent writer committed first."""
        text = json.dumps(record, indent=1)
        files.write_text(
            self._spark, self._path(self.version + 1), [text], replace=False
        )
        self.version += 1

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


class UncommittedWrite(NamedTuple):
    """A written but uncommitted table ``folder``, and a DataFrame that reads its ``rows``."""

    folder: str
    rows: DataFrame


class Table:
    """The latest committed snapshot of the table at a location; empty before the first commit."""

    def __init__(
        self, spark: SparkSession, location: str, definition: TableDefinition
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.definition = definition
        self._log = CommitLog(spark, self.location)
        if self._log.version:
            self._state = self._log.read(self._log.version)
        else:
            self._state = {
                "parts": {ROWS: _build_part_metadata(definition.schema, [])},
                "facts": {},
            }

    @classmethod
    def create_if_absent(
        cls,
        spark: SparkSession,
        location: str,
        definition: TableDefinition,
        adopt: str | None = None,
    ) -> Self:
        """Open a table, creating it if it does not exist. An existing table is left unchanged.

        A new table starts empty, or with the Parquet data at ``adopt``. That data is referenced
        in place and is never copied or modified.
        """
        table = cls(spark, location, definition)
        if table.version == 0:
            folders = [files.qualify_path(spark, adopt)] if adopt else []
            metadata = {}
            if definition.generated_ids:
                metadata[LAST_ID] = (
                    table.read(folders=folders).agg(F.max("id")).first()[0] or 0
                )
            table.publish(
                {
                    "parts": {ROWS: _build_part_metadata(definition.schema, folders)},
                    "facts": metadata,
                }
            )
        return table

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing table using the schema from its latest commit."""
        commit_log = CommitLog(spark, location)
        if commit_log.version == 0:
            raise FileNotFoundError(f"there is no table at {location}")
        schema = StructType.fromJson(
            commit_log.read(commit_log.version)["parts"][ROWS]["schema"]
        )
        return cls(spark, location, TableDefinition(location, schema))

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if the table does not exist."""
        return self._log.version

    @property
    def last_id(self) -> int:
        """The last generated id. Unlike the maximum stored id, it never decreases after a delete."""
        return self._state["facts"][LAST_ID]

    @property
    def parts(self) -> list[str]:
        """The names of the main part and every auxiliary part that has been written."""
        return list(self._state["parts"])

    def fact(self, name: str, default: Any = None) -> Any:
        """Return a committed metadata value, or ``default`` if it is not set."""
        return self._state["facts"].get(name, default)

    def has(self, part: str) -> bool:
        """Return whether the table contains ``part``."""
        return part in self.parts

    def folders(self, part: str = ROWS) -> list[str]:
        """List a part's folders, oldest first. A partly rewritten one appears as its live files."""
        return list(self._state["parts"][part]["folders"])

    def read(
        self,
        part: str = ROWS,
        *,
        version: int | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table part, optionally as of an earlier ``version`` or limited to ``folders``."""
        part_metadata = (self._state if version is None else self._log.read(version))[
            "parts"
        ][part]
        schema = (
            self.definition.schema
            if part == ROWS
            else StructType.fromJson(part_metadata["schema"])
        )
        return self._scan(
            schema, part_metadata["folders"] if folders is None else folders
        )

    def file_of_row(self) -> Column:
        """Return each row's data file path. Only valid when scanning rows written by ``commit``."""
        relative_path = substring_index(input_file_name(), "/", -2)
        return concat(lit(f"{self.location}/{ROWS}/"), relative_path)

    def draft(self, part: str, rows: DataFrame) -> UncommittedWrite:
        """Write uncommitted rows to an auxiliary part, so other parts of the commit can use them."""
        folder = files.unique_path(f"{self.location}/{part}", "batch")
        rows.write.parquet(folder)
        return UncommittedWrite(folder, self._scan(rows.schema, [folder]))

    def commit(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        facts: Mapping[str, Any] | None = None,
        retire: Collection[str] = (),
        drafts: Mapping[str, UncommittedWrite] | None = None,
    ) -> None:
        """Write the given parts and commit them atomically once every write has succeeded.

        ``retire`` lists data files that the caller has rewritten, to be removed from the snapshot.
        They remain in storage for readers of earlier versions. ``drafts`` are appended to their
        auxiliary parts without being rewritten.
        """
        replace = replace or {}
        part_dfs = {**(append or {}), **replace}
        if ROWS in part_dfs:
            part_dfs[ROWS] = conform(part_dfs[ROWS], self.definition)
        paths = {
            name: files.unique_path(f"{self.location}/{name}", "batch")
            for name in part_dfs
        }
        run_concurrently(
            self.spark,
            *(partial(df.write.parquet, paths[name]) for name, df in part_dfs.items()),
        )
        for name, uncommitted_write in (drafts or {}).items():
            paths[name], part_dfs[name] = uncommitted_write
        parts = {
            name: {**part, "folders": self._without(part["folders"], retire)}
            for name, part in self._state["parts"].items()
            if name not in replace
        }
        for name, df in part_dfs.items():
            retained_paths = parts[name]["folders"] if name in parts else []
            parts[name] = _build_part_metadata(
                df.schema, [*retained_paths, paths[name]]
            )
        self.publish(
            {"parts": parts, "facts": {**self._state["facts"], **(facts or {})}}
        )

    def publish(self, state: dict[str, Any]) -> None:
        """Finalize a commit by writing ``state`` to the log, making its data visible to readers."""
        self._log.publish(state)
        self._state = state
        _logger.info("published version %d of %s", self.version, self.location)

    def _without(self, folders: list[str], removed_files: Collection[str]) -> list[str]:
        affected_folders = {posixpath.dirname(file) for file in removed_files}
        paths = []
        for folder in folders:
            if folder in affected_folders:
                file_names = map(
                    posixpath.basename, self.read(folders=[folder]).inputFiles()
                )
                paths += [f"{folder}/{name}" for name in sorted(file_names)]
            else:
                paths.append(folder)
        return [path for path in paths if path not in removed_files]

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_columns)
        return self.spark.read.schema(schema).parquet(*folders)


def conform(rows: DataFrame, definition: TableDefinition) -> DataFrame:
    """Select and cast to the table schema by name. Defaults fill missing columns, but not nulls."""
    input_columns = set(rows.columns)
    missing_columns = (
        set(definition.schema.names) - input_columns - set(definition.defaults)
    )
    if missing_columns:
        raise ValueError(
            f"rows for {definition.name} lack the columns {sorted(missing_columns)}"
        )
    default_columns = {
        name: lit(v)
        for name, v in definition.defaults.items()
        if name not in input_columns
    }
    return rows.withColumns(default_columns).selectExpr(
        *(
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in definition.schema
        )
    )


def _build_part_metadata(schema: StructType, folders: list[str]) -> dict[str, Any]:
    return {"schema": schema.jsonValue(), "folders": folders}
