"""Output warehouse setup for dataset queries."""

from pyspark.sql import SparkSession

from tallyhouse.sources.dataset import get_stored_table_paths
from tallyhouse.storage.scratch import scratch_path
from tallyhouse.storage.warehouse import Warehouse


def create_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Warehouse:
    """Create a warehouse in ``output_dir`` or scratch space, seeded with the dataset's tables."""
    return Warehouse(
        spark,
        output_dir or scratch_path(spark, "output"),
        get_stored_table_paths(data_dir),
    )
