"""Queries on products and the source files that update them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.gaps import find_rolled_back_logs
from tallyhouse.jobs.products import (
    apply_log_files,
    load_backlog,
    load_products,
    run_products_job,
    write_product_report,
)
from tallyhouse.plans.output import create_warehouse
from tallyhouse.reports.products import (
    filter_above_mean_price,
    aggregate_by_category,
    find_conflicting_duplicates,
    compute_mean_price,
    get_most_updated,
    get_most_updated_names,
    estimate_price_quantiles,
    compute_price_tiers,
)
from tallyhouse.schemas import PRODUCTS
from tallyhouse.sources.change_log_pickles import CHANGE_LOG_FILES
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.intake import ParsedFiles


def products_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the product files, apply the change log files, and write the nested report.

    All files are appended first, so updates and removals also apply to new products.
    Returns the report entries in the same format as ``products_report``.
    """
    warehouse = create_warehouse(spark, data_dir, output_dir)
    return run_products_job(warehouse, *read_product_and_log_files(spark, data_dir))


def products_backfill_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the product table as if the product job had run once per ``file_no``.

    Appends and logs are interleaved, so commands do not affect rows appended later and a removed
    name can be reinserted. The table is written once, and its nested report is exported.
    """
    warehouse = create_warehouse(spark, data_dir, output_dir)
    table = warehouse.table(PRODUCTS)
    load_backlog(table, *read_product_and_log_files(spark, data_dir))
    write_product_report(warehouse, table.read())
    return table.read()


def products_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the repaired rows from the source files and return the product table.

    New rows get consecutive ids in load order and an ``update_count`` of 0. No rows are merged.
    """
    table = create_warehouse(spark, data_dir, output_dir).table(PRODUCTS)
    load_products(table, read_table(spark, data_dir, "product_files"))
    return table.read()


def products_apply_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log files and return the product table.

    Nulls propagate through arithmetic. Each file is one transaction. Files that are unreadable or
    contain an invalid command are quarantined and have no effect.
    """
    table = create_warehouse(spark, data_dir, output_dir).table(PRODUCTS)
    apply_log_files(table, read_table(spark, data_dir, "change_log_files"))
    return table.read()


def products_apply_logs_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log files in strict mode and return the product table.

    Arithmetic on a null rolls back the entire log. Rollbacks can cascade to later logs that depend
    on a price the rolled-back log would have set.
    """
    table = create_warehouse(spark, data_dir, output_dir).table(PRODUCTS)
    apply_log_files(table, read_table(spark, data_dir, "change_log_files"), strict=True)
    return table.read()


def check_log_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log files that strict mode would roll back, with the failing command of each."""
    parsed_files = ParsedFiles(
        read_table(spark, data_dir, "change_log_files"), CHANGE_LOG_FILES
    )
    return find_rolled_back_logs(
        _stored(spark, data_dir), parsed_files.numbered("seq").rows
    )


def products_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, minimum, maximum and mean price per category."""
    return aggregate_by_category(_stored(spark, data_dir), "price")


def products_quantity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, minimum, maximum and mean quantity per category."""
    return aggregate_by_category(_stored(spark, data_dir), "quantity")


def products_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall mean price as a single row."""
    return compute_mean_price(_stored(spark, data_dir))


def products_above_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products priced above the overall mean."""
    above_mean = filter_above_mean_price(_stored(spark, data_dir))
    return above_mean.select("id", "name", "category", "price", "avg_price")


def products_top_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most updated products, deduplicated by name and update count."""
    return get_most_updated_names(_stored(spark, data_dir))


def products_top_updated_above_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most updated products among those priced above the mean."""
    most_updated = get_most_updated(filter_above_mean_price(_stored(spark, data_dir)))
    return most_updated.select("pos", "name", "update_count", "price", "avg_price")


def products_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four product analyses as one JSON document and return its entries.

    The sections are ``top_updated``, ``price`` and ``quantity`` per category, ``avg_price``, and
    ``high_price`` for the most updated products above that mean. ``label`` is a name or category,
    and ``n`` is its update count or row count.
    """
    warehouse = create_warehouse(spark, data_dir, output_dir)
    return write_product_report(warehouse, _stored(spark, data_dir))


def check_product_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose price or quantity conflicts with the first row of the same name.

    Updates read only that first row, so they would overwrite the conflicting values.
    """
    return find_conflicting_duplicates(_stored(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and other price percentiles per category.

    Unlike the mean, these are robust to a few high-priced outliers.
    """
    return estimate_price_quantiles(_stored(spark, data_dir))


def product_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier the skewed prices by repeatedly keeping those above the mean (head/tail breaks).

    Tier 0 contains every priced product. The last tier is the first whose prices are all equal.
    """
    return compute_price_tiers(_stored(spark, data_dir))


def read_product_and_log_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the dataset's product files and change log files."""
    return (
        read_table(spark, data_dir, "product_files"),
        read_table(spark, data_dir, "change_log_files"),
    )


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_products")


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

_BY_CATEGORY_TEMPLATE = """
SELECT category, sum({0})::{1} AS total_{0}, min({0}) AS min_{0}, max({0}) AS max_{0},
       avg({0}) AS avg_{0}, count(*) AS product_count
FROM stored_products GROUP BY category"""

PRICE_BY_CATEGORY_SQL = _BY_CATEGORY_TEMPLATE.format("price", "DOUBLE")

QUANTITY_BY_CATEGORY_SQL = _BY_CATEGORY_TEMPLATE.format("quantity", "BIGINT")

AVG_PRICE_SQL = "SELECT favg(price) AS avg_price FROM stored_products"

ABOVE_AVG_PRICE_SQL = f"""
SELECT id, name, category, price, ({AVG_PRICE_SQL}) AS avg_price
FROM stored_products WHERE price > ({AVG_PRICE_SQL})"""

TOP_UPDATED_SQL = """
SELECT row_number() OVER (ORDER BY update_count DESC, min(id)) AS pos, name, update_count
FROM stored_products GROUP BY name, update_count QUALIFY pos <= 10"""

TOP_UPDATED_ABOVE_AVG_SQL = f"""
SELECT row_number() OVER (ORDER BY update_count DESC, id) AS pos, name, update_count, price,
       ({AVG_PRICE_SQL}) AS avg_price
FROM stored_products WHERE price > ({AVG_PRICE_SQL}) QUALIFY pos <= 10"""

_CATEGORY_SECTION_TEMPLATE = """
SELECT '{0}', row_number() OVER (ORDER BY category), category, count(*),
       sum({0}), min({0}), max({0}), avg({0}), NULL
FROM stored_products GROUP BY category"""

REPORT_ENTRIES_SQL = f"""
SELECT 'high_price' AS section, pos, name AS label, update_count AS n, NULL::DOUBLE AS total,
       NULL::DOUBLE AS minimum, NULL::DOUBLE AS maximum, NULL::DOUBLE AS mean, price
FROM ({TOP_UPDATED_ABOVE_AVG_SQL})
UNION ALL {_CATEGORY_SECTION_TEMPLATE.format("price")}
UNION ALL {_CATEGORY_SECTION_TEMPLATE.format("quantity")}
UNION ALL SELECT 'avg_price', 1, NULL, NULL, NULL, NULL, NULL, ({AVG_PRICE_SQL}), NULL
UNION ALL SELECT 'top_updated', *, NULL, NULL, NULL, NULL, NULL FROM ({TOP_UPDATED_SQL})"""

CONFLICTING_DUPLICATES_SQL = """
SELECT p.id, name, p.price, p.quantity,
       f.id AS first_id, f.price AS first_price, f.quantity AS first_quantity
FROM stored_products p
JOIN (SELECT DISTINCT ON (name) * FROM stored_products ORDER BY name, id) f USING (name)
WHERE p.price IS DISTINCT FROM f.price OR p.quantity IS DISTINCT FROM f.quantity"""
