"""Select a holdout set of labelled rows for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

HOLDOUT_PERCENT = 20


def is_holdout(*group_cols: Column | str) -> Column:
    """Flag about 20% of groups as holdout, using a deterministic hash independent of row order."""
    return pmod(xxhash64(lit("hold-out"), *group_cols), lit(100)) < HOLDOUT_PERCENT
