"""Incrementally clean and ingest product files, maintaining running totals per category."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tallyhouse.jobs import ledger
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.sources.product_csv import PRODUCT_FILES, repair_products
from tallyhouse.storage.tables import LAST_ID, ROWS, Table
from tallyhouse.streaming.runner import process_new_files

# Auxiliary part of the product table that stores running totals for all streamed records.
INTAKE_TOTALS = "intake_totals"

# Maps each metric to its per-row SQL expression and the aggregate function that merges its values.
_METRICS = {
    "product_count": ("1L", F.sum),
    "available_count": ("is_available", F.sum),
    "total_quantity": ("quantity", F.sum),
    "min_price": ("price", F.min),
    "max_price": ("price", F.max),
    "total_price": ("price", F.sum),
    "priced": ("bigint(price IS NOT NULL)", F.sum),
}


def take_product_files(
    landing: str, products: Table, files_per_batch: int = 100_000
) -> None:
    """Ingest product files that have arrived since the last call into the product table."""

    def append_batch(files_df: DataFrame, batch_metadata: Mapping[str, Any]) -> None:
        parsed_files = ParsedFiles(files_df, PRODUCT_FILES)
        raw_df, last_id = parsed_files.numbered("id", after=products.last_id)
        cleaned_df = repair_products(raw_df)
        agg_exprs = (
            agg_func(name).alias(name) for name, (_, agg_func) in _METRICS.items()
        )
        totals_df = (
            _select_metrics(cleaned_df)
            .union(_read_totals(products))
            .groupBy("category")
            .agg(*agg_exprs)
        )
        products.commit(
            append={ROWS: cleaned_df, **ledger.entries([parsed_files], landing)},
            replace={INTAKE_TOTALS: totals_df},
            facts={**batch_metadata, LAST_ID: last_id},
        )

    process_new_files(
        landing, products, PRODUCT_FILES.source, append_batch, files_per_batch
    )


def summarize_intake_by_category(products: Table) -> DataFrame:
    """Return count, stock and price metrics per category for all records streamed so far."""
    summary_df = _read_totals(products).withColumn(
        "avg_price", try_divide("total_price", "priced")
    )
    return summary_df.drop("total_price", "priced")


def _select_metrics(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "category", *(f"{sql} AS {name}" for name, (sql, _) in _METRICS.items())
    )


def _read_totals(products: Table) -> DataFrame:
    if products.has(INTAKE_TOTALS):
        return products.read(INTAKE_TOTALS)
    return _select_metrics(products.read(folders=[]))
