"""Data skipping for append-only auxiliary table parts, using per-folder min/max statistics.

Each commit that appends to such a part records the minimum and maximum value in the new folder.
"""

from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.storage.tables import Table


def build_range_metadata(
    table: Table, part: str, low: int | None, high: int | None
) -> dict[str, Any]:
    """Build the min/max metadata for an append to ``part``. Bounds are None for an empty append."""
    return {f"spans:{part}": [*_get_folder_ranges(table, part), [low, high]]}


def read_span(table: Table, part: str, low: int | None, high: int | None) -> DataFrame:
    """Read the folders of ``part`` that overlap ``[low, high]``, or none if the bounds are None."""
    folders = [
        folder
        for folder, (folder_min, folder_max) in zip(
            table.folders(part), _get_folder_ranges(table, part), strict=True
        )
        if None not in (low, folder_min) and folder_min <= high and low <= folder_max
    ]
    return table.read(part, folders=folders)


def get_upper_bound(table: Table, part: str) -> int | None:
    """Return an upper bound on the values in ``part``, or None if all its folders are empty."""
    return max(
        (high for _, high in _get_folder_ranges(table, part) if high is not None),
        default=None,
    )


def _get_folder_ranges(table: Table, part: str) -> list[list[int | None]]:
    recorded_ranges = table.fact(f"spans:{part}", [])
    num_missing = (
        len(table.folders(part)) - len(recorded_ranges) if table.has(part) else 0
    )
    return [[-(2**63), 2**63 - 1]] * num_missing + recorded_ranges
