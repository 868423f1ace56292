"""Size limits, read from the Spark session so that a cluster can tune them with ``--conf``.

They only control how work is partitioned and never affect which rows a result contains.
"""

from pyspark.sql import SparkSession

GROUP_ROWS_KEY = "spark.tallyhouse.groupRows"
PIECE_BYTES_KEY = "spark.tallyhouse.pieceBytes"


def group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group. Keys with more rows are split."""
    return _get_int_setting(spark, GROUP_ROWS_KEY, default=1 << 16, minimum=2)


def get_chunk_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which a file is split into chunks for parallel parsing."""
    return _get_int_setting(spark, PIECE_BYTES_KEY, default=1 << 20, minimum=1)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for steps too expensive per byte to let Spark coalesce them."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _get_int_setting(spark: SparkSession, key: str, default: int, minimum: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < minimum:
        raise ValueError(f"{key} must be at least {minimum}, not {value}")
    return value
