"""Warehouse folder layout for tables, exports and reports."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TableDefinition
from tallyhouse.storage import files
from tallyhouse.storage.exports import (
    Document,
    fits_in_document,
    write_document,
    write_sorted_lines,
)
from tallyhouse.storage.scratch import MAX_LOCAL_RESULT_ROWS, materialize_result, stage
from tallyhouse.storage.tables import ROWS, Table


@dataclass(frozen=True)
class Warehouse:
    """An output folder, with subfolders for ``tables``, JSON ``exports`` and Parquet ``reports``.

    ``adopt`` maps table names to existing Parquet data used to initialize them on creation.
    """

    spark: SparkSession
    folder: str
    adopt: Mapping[str, str] = field(default_factory=dict)

    def table(self, definition: TableDefinition) -> Table:
        """Open a table, creating it if it does not exist."""
        name = definition.name
        return Table.create_if_absent(
            self.spark, self.table_path(name), definition, self.adopt.get(name)
        )

    def table_path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/tables/{name}"

    def export_path(self, name: str) -> str:
        """Return the storage path of an export."""
        return f"{self.folder}/exports/{name}"

    def export(self, name: str, document: Document) -> None:
        """Write ``exports/<name>.json``, overwriting any previous export."""
        write_document(self.spark, self.export_path(f"{name}.json"), document)

    def export_list(self, name: str, df: DataFrame, limit: int | None) -> DataFrame:
        """Export a top-N result of at most ``limit`` rows and return exactly the exported rows.

        The result is written as a JSON array. If the limit is missing or too large, it is instead
        written in parallel as JSON Lines files under ``exports/<name>``.
        """
        if not fits_in_document(limit):
            write_sorted_lines(df, ["pos"], self.export_path(name))
            return df
        df = materialize_result(df) if limit <= MAX_LOCAL_RESULT_ROWS else stage(df)
        self.export(name, df)
        return df

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the current version of report ``name`` and read it back."""
        return self.publish_parts(name, df).read()

    def publish_parts(
        self, name: str, df: DataFrame, **auxiliary_parts: DataFrame
    ) -> Table:
        """Publish a report and its auxiliary parts in a single commit."""
        definition = TableDefinition(name, df.schema)
        report = Table(self.spark, f"{self.folder}/reports/{name}", definition)
        report.commit(replace={ROWS: df, **auxiliary_parts})
        return report

    def report(self, name: str) -> DataFrame:
        """Read the current version of a published report."""
        return Table.existing(self.spark, f"{self.folder}/reports/{name}").read()

    def create_views(self) -> None:
        """Register each current table and report as a Spark SQL temporary view of the same name.

        Views of auxiliary parts are prefixed with the table name, as in ``products_quarantine``.
        """
        for parent in (f"{self.folder}/tables", f"{self.folder}/reports"):
            for name in files.list_subfolders(self.spark, parent):
                # A job that was stopped before its first commit leaves a folder but no table.
                with suppress(FileNotFoundError):
                    table = Table.existing(self.spark, f"{parent}/{name}")
                    for part in table.parts:
                        view_name = name if part == ROWS else f"{name}_{part}"
                        table.read(part).createOrReplaceTempView(f"`{view_name}`")
