"""Test helpers for building datasets and comparing results."""

import math
import pickle
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.settings import GROUP_ROWS_KEY, PIECE_BYTES_KEY
from tallyhouse.sources.dataset import SCHEMAS, table_path

LOW_LIMITS_CONF = {
    GROUP_ROWS_KEY: "16",
    PIECE_BYTES_KEY: "61",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def configured(spark, overrides):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(rows, schema):
    """Create an Arrow table from dicts or tuples, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples. ``schema`` is a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_products_df(spark, *rows):
    """Create products from (name, price, quantity, is_available), with ids from 1 and 0 updates."""
    fields = ("name", "price", "quantity", "is_available")
    products = (
        {"id": id, **dict(zip(fields, row)), "category": "tools", "update_count": 0}
        for id, row in enumerate(rows, 1)
    )
    return create_df(spark, products, schemas.PRODUCTS.schema)


def serialize_change_log(*commands):
    """Pickle (name, method, param) commands as a change log."""
    return pickle.dumps(
        [dict(zip(("name", "method", "param"), command)) for command in commands]
    )


def create_file_rows(contents):
    """Create file table rows from the given contents, preserving their order."""
    return [(10 * n, f"_file{n}", content) for n, content in enumerate(contents, 1)]


def delivery(spark, *contents):
    """Create a binary files DataFrame from strings or bytes, with ``file_no`` 10, 20 and so on."""
    encoded = (c.encode() if isinstance(c, str) else c for c in contents)
    return create_df(spark, create_file_rows(encoded), schemas.BINARY_FILES)


def write_files(folder, contents):
    """Write strings or bytes verbatim to their relative paths under ``folder``."""
    for relative_path, content in contents.items():
        path = Path(folder, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def write_dataset(folder, **tables):
    """Write a dataset as Parquet. Omitted tables are written with no rows."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        table = create_arrow_table(tables.get(table_name, []), schema)
        pq.write_table(table, table_path(folder, table_name), row_group_size=50)
    return str(folder)


def read_rows(data_dir, table_name):
    """Read a dataset table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def track_row_reads(df, rows_read=None):
    """Return an equivalent DataFrame and an accumulator counting rows later jobs read from it."""
    rows_read = rows_read or df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def assert_same_rows(df, expected):
    """Assert that ``df`` matches the expected dicts in any order, with a tolerance for doubles."""
    if expected:
        assert df.columns == list(expected[0])
    expected_rows = sorted(
        (tuple(map(_localize_naive_to_utc, row.values())) for row in expected),
        key=_sort_key,
    )
    actual_rows = collect_sorted_tuples(df)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _localize_naive_to_utc(value):
    is_naive = isinstance(value, datetime) and value.tzinfo is None
    return value.replace(tzinfo=UTC) if is_naive else value


def _sort_key(row):
    def get_value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return [get_value_key(value) for value in row]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected and type(actual) is type(expected)
