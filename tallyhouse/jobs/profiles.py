"""Export and publish table profiles."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.reports.profile import ProfileSpec
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize_result
from tallyhouse.storage.tables import Table
from tallyhouse.storage.warehouse import Warehouse


def write_profile(
    warehouse: Warehouse, table: Table, profile: ProfileSpec
) -> DataFrame:
    """Export each top-N list as ``<table>_<list>.json``; publish and return ``<table>_profile``."""
    df = table.read()
    table_name = table.definition.name

    def export_top_list(list_name: str) -> DataFrame:
        top_list = profile.top_lists[list_name]
        return warehouse.export_list(
            f"{table_name}_{list_name}", top_list.of(df), top_list.limit
        )

    stats, counts, *top_list_dfs = run_concurrently(
        warehouse.spark,
        lambda: materialize_result(profile.figures(df)),
        lambda: profile.counts(df),
        *(partial(export_top_list, list_name) for list_name in profile.top_lists),
    )
    entries = profile.entries(
        dict(zip(profile.top_lists, top_list_dfs, strict=True)), stats, counts
    )
    return warehouse.publish(f"{table_name}_profile", entries.hint("rebalance"))
