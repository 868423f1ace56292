"""User-defined reports on the stored tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.reports.custom import ReportRequest
from tallyhouse.sources.dataset import read_table
from tallyhouse.storage.exports import row_as_json

# Default requests: an overview of all four tables.
OVERVIEW_REQUESTS = (
    ReportRequest(
        "properties", "top", "views", "floors >= 5", limit=10, descending=True
    ),
    ReportRequest("reviews", "frequency", "floor(rating)"),
    ReportRequest("tracks", "stats", "duration_ms / 1000", "year >= 2000"),
    ReportRequest(
        "products", "top", "price * quantity", "is_available = 1", 10, descending=True
    ),
)


def custom_report(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[ReportRequest] = OVERVIEW_REQUESTS,
) -> DataFrame:
    """Run top-N, statistics and frequency requests and union the results.

    ``report`` is the 1-based request index. Schemas differ between reports, so each row is
    serialised as JSON in ``entry``. For typed columns, call ``ReportRequest.run`` on a table.
    """
    reports = []
    for report_no, request in enumerate(requests, 1):
        report_df = request.run(read_table(spark, data_dir, f"stored_{request.table}"))
        reports.append(
            report_df.select(
                lit(report_no).cast("bigint").alias("report"),
                lit(request.table).alias("table_name"),
                lit(request.kind).alias("kind"),
                lit(request.field).alias("field"),
                "pos",
                row_as_json(report_df.drop("pos").columns).alias("entry"),
            )
        )
    return reduce(DataFrame.union, reports)
