"""Queries on property listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs.ledger import FILES
from tallyhouse.jobs.properties import load_properties, run_properties_job
from tallyhouse.operators.claims import find_duplicate_ids
from tallyhouse.operators.summaries import compute_field_statistics, count_frequencies
from tallyhouse.plans.output import create_warehouse
from tallyhouse.reports.profile import TopNSpec
from tallyhouse.reports.properties import (
    CHEAPEST,
    LEAST_VIEWED_WITH_PARKING,
    NUMERIC_FIELDS,
    find_duplicate_groups,
)
from tallyhouse.schemas import PROPERTIES
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.sources.property_json import PROPERTY_FILES
from tallyhouse.storage.exports import read_sorted_lines, write_sorted_lines
from tallyhouse.storage.tables import Table


def properties_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the property files, export two top-N lists, and report view statistics and city counts.

    Returns one row per entry in the ``cheapest``, ``parking``, ``views`` and ``city`` sections.
    """
    files = read_table(spark, data_dir, "property_files")
    return run_properties_job(create_warehouse(spark, data_dir, output_dir), files)


def properties_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the source files, enforcing unique ids, and return the property table.

    A file is quarantined in full if it contains duplicate ids or an id already in the table when it
    is processed. A redelivered file therefore loads only once, while a corrected copy of a rejected
    file is accepted.
    """
    return _load_properties_table(spark, data_dir, output_dir).read()


def properties_load_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the load outcome of each property file, including rejections for id conflicts."""
    return (
        _load_properties_table(spark, data_dir, output_dir)
        .read(FILES)
        .drop("delivery", "source", "stamp")
    )


def check_property_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that would violate the primary key if every readable file were loaded."""
    incoming = ParsedFiles(
        read_table(spark, data_dir, "property_files"), PROPERTY_FILES
    ).records()
    return find_duplicate_ids(incoming, _stored(spark, data_dir))


def properties_cheapest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: TopNSpec = CHEAPEST,
) -> DataFrame:
    """Export the 26 properties with the lowest estimated price.

    Null prices sort first, and ties are broken by lowest id. Pass ``top`` to override the ranking.
    """
    warehouse = create_warehouse(spark, data_dir, output_dir)
    return warehouse.export_list(
        "properties_cheapest", top.of(_stored(spark, data_dir)), top.limit
    )


def properties_parking_least_viewed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: TopNSpec = LEAST_VIEWED_WITH_PARKING,
) -> DataFrame:
    """Export the 26 least viewed properties that have parking."""
    warehouse = create_warehouse(spark, data_dir, output_dir)
    return warehouse.export_list(
        "properties_parking", top.of(_stored(spark, data_dir)), top.limit
    )


def properties_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full table as JSON Lines sorted by price, then read it back.

    Files are written in parallel. ``pos`` is the global position by file name, then line number.
    """
    export_dir = create_warehouse(spark, data_dir, output_dir).export_path(
        "properties_by_price"
    )
    write_sorted_lines(_stored(spark, data_dir), ["prob_price", "id"], export_dir)
    return read_sorted_lines(spark, export_dir)


def properties_field_stats(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Return the count, exact sum, minimum, maximum and mean of each of the integer ``fields``."""
    stats = compute_field_statistics(_stored(spark, data_dir), fields)
    return stats.withColumn("total", col("total").cast("bigint"))


def properties_city_frequency(
    spark: SparkSession, data_dir: str, field: str = "city"
) -> DataFrame:
    """Count properties grouped by ``field``, which defaults to city."""
    return count_frequencies(_stored(spark, data_dir), field, field, "property_count")


def property_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that share a name or address as candidate duplicates of one building.

    Matches are transitive, so each group is a connected component. ``group_id`` is its lowest id.
    """
    return find_duplicate_groups(_stored(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_properties")


def _load_properties_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Table:
    table = create_warehouse(spark, data_dir, output_dir).table(PROPERTIES)
    load_properties(table, read_table(spark, data_dir, "property_files"))
    return table


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

CHEAPEST_SQL = """
SELECT row_number() OVER (ORDER BY prob_price NULLS FIRST, id) AS pos, *
FROM stored_properties QUALIFY pos <= 26"""

PARKING_LEAST_VIEWED_SQL = """
SELECT row_number() OVER (ORDER BY views NULLS FIRST, id) AS pos, *
FROM stored_properties WHERE parking = 1 QUALIFY pos <= 26"""

IN_PRICE_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY prob_price NULLS FIRST, id) AS pos, * FROM stored_properties"""

FIELD_STATS_SQL = " UNION ALL ".join(f"""
    SELECT '{field}' AS field, count({field}) AS filled, sum({field})::BIGINT AS total,
           min({field}) AS minimum, max({field}) AS maximum, avg({field}) AS mean
    FROM stored_properties""" for field in NUMERIC_FIELDS)

CITY_FREQUENCY_SQL = (
    "SELECT city, count(*) AS property_count FROM stored_properties GROUP BY city"
)
