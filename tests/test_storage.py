"""Tests for tables, exports and scratch space."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from tallyhouse.schemas import BIGINT, PRODUCTS, TableDefinition, columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import table_path
from tallyhouse.storage.exports import (
    read_sorted_lines,
    write_document,
    write_sorted_lines,
)
from tallyhouse.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    MAX_LOCAL_RESULT_ROWS,
    scratch_path,
    scratch_scope,
    stage,
)
from tallyhouse.storage.tables import ROWS, Table, conform
from tallyhouse.storage.warehouse import Warehouse
from tests.support import (
    configured,
    create_df,
    create_products_df,
    read_rows,
    collect_sorted_tuples,
)

NUMBERS = TableDefinition("numbers", columns(id=BIGINT))


def to_local_path(uri):
    return Path(urlparse(uri).path)


def test_create_if_absent_preserves_existing_rows(spark, tmp_path):
    table = Table.create_if_absent(spark, str(tmp_path), NUMBERS)
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()
    table.commit(append={ROWS: spark.range(2)})
    table.commit(append={ROWS: spark.range(1)})
    reopened = Table.create_if_absent(spark, str(tmp_path), NUMBERS)
    assert collect_sorted_tuples(reopened.read()) == [(0,), (0,), (1,)]


def test_table_opens_at_latest_version_when_oldest_commit_is_missing(spark, tmp_path):
    table = Table.create_if_absent(spark, str(tmp_path), NUMBERS)
    for _ in range(3):
        table.commit(append={ROWS: spark.range(1)})
    min((tmp_path / "_commits").glob("*.json")).unlink()
    reopened = Table.existing(spark, str(tmp_path))
    assert (reopened.version, reopened.read().count()) == (4, 3)


def test_registered_external_file_is_not_copied_or_modified(spark, tmp_path, odd_dir):
    source = Path(table_path(odd_dir, "stored_products"))
    original_bytes = source.read_bytes()
    table = Table.create_if_absent(spark, str(tmp_path), PRODUCTS, adopt=str(source))
    assert [to_local_path(file) for file in table.read().inputFiles()] == [source]
    table.commit(replace={ROWS: table.read().limit(0)})
    assert table.read().isEmpty() and table.read(version=1).count() == 100
    assert table.last_id == max(
        row["id"] for row in read_rows(odd_dir, "stored_products")
    )
    assert source.read_bytes() == original_bytes


def test_commit_is_atomic_when_one_write_fails(spark, tmp_path):
    table = Table.create_if_absent(spark, str(tmp_path), NUMBERS)
    failing_df = spark.range(1).filter(raise_error("planned failure").isNull())
    with pytest.raises(Exception, match="planned failure"):
        table.commit(
            append={ROWS: spark.range(5), "notes": failing_df}, facts={"done": True}
        )
    for handle in (table, Table.existing(spark, str(tmp_path))):
        assert (
            handle.read().isEmpty()
            and not handle.has("notes")
            and handle.fact("done") is None
        )


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    first, second = (
        Table.create_if_absent(spark, str(tmp_path), NUMBERS) for _ in range(2)
    )
    first.commit(append={ROWS: spark.range(1)})
    with pytest.raises(Exception, match="already exists"):
        second.commit(append={ROWS: spark.range(9)})
    assert collect_sorted_tuples(Table.existing(spark, str(tmp_path)).read()) == [(0,)]


def test_successive_commits_remove_individual_data_files(spark, tmp_path):
    table = Table.create_if_absent(spark, str(tmp_path / "100% é"), NUMBERS)
    table.commit(append={ROWS: spark.range(6, numPartitions=3)})
    for id, remaining_ids in [(0, [2, 3, 4, 5]), (5, [2, 3])]:
        file_by_id = dict(table.read().select("id", table.file_of_row()).collect())
        table.commit(retire={file_by_id[id]})
        assert collect_sorted_tuples(table.read()) == list(zip(remaining_ids))
    assert table.read(version=2).count() == 6


def test_conform_defaults_missing_columns_and_preserves_nulls(spark):
    df = create_products_df(spark, ("a", 1, 1, 1)).drop("update_count", "is_available")
    conformed = conform(df, PRODUCTS)
    assert collect_sorted_tuples(
        conformed, "is_available", "views", "update_count"
    ) == [(0, None, 0)]
    with pytest.raises(ValueError, match="price"):
        conform(df.drop("price"), PRODUCTS)


def test_write_document_overwrites_and_preserves_order_nulls_and_unicode(
    spark, tmp_path
):
    path = tmp_path / "report.json"
    df = create_df(
        spark, [(2, None, 2**63 - 1), (1, 'Ё "x"', None)], "pos int, z string, a bigint"
    )
    write_document(spark, str(path), {"an earlier and much longer report": "x" * 999})
    write_document(
        spark, str(path), {"mean": None, "inner": {"rows": df, "none": df.limit(0)}}
    )
    expected_rows = [[("z", 'Ё "x"'), ("a", None)], [("z", None), ("a", 2**63 - 1)]]
    text = path.read_text("utf-8")
    assert json.loads(text, object_pairs_hook=list) == [
        ("mean", None),
        ("inner", [("rows", expected_rows), ("none", [])]),
    ]
    assert "Ё" in text


@pytest.mark.parametrize("length", [MAX_LOCAL_RESULT_ROWS, 3 * MAX_LOCAL_RESULT_ROWS])
def test_export_list_writes_all_rows(spark, tmp_path, length):
    df = spark.range(length).selectExpr(f"{length} - id AS pos", "id")
    assert collect_sorted_tuples(
        Warehouse(spark, str(tmp_path)).export_list("long", df, length)
    ) == collect_sorted_tuples(df)
    exported = json.loads((tmp_path / "exports" / "long.json").read_text())
    assert exported == [{"id": id} for id in reversed(range(length))]


def test_export_list_without_limit_uses_distributed_write(
    spark, tmp_path, tight_limits
):
    warehouse = Warehouse(spark, str(tmp_path))
    df = spark.range(90).selectExpr("id + 1 AS pos", "id")
    warehouse.export_list("all", df, None)
    assert len(list(tmp_path.glob("exports/all/export-*/*.json"))) == 3
    assert collect_sorted_tuples(
        read_sorted_lines(spark, warehouse.export_path("all"))
    ) == collect_sorted_tuples(df)


def test_failed_export_preserves_previous_export(spark, tmp_path):
    path = tmp_path / "list.json"
    write_document(spark, str(path), "earlier")
    failing_df = spark.range(1).selectExpr(
        "id AS pos", "string(raise_error('planned failure')) AS x"
    )
    with pytest.raises(Exception, match="planned failure"):
        write_document(spark, str(path), failing_df)
    assert json.loads(path.read_text()) == "earlier"
    assert not list(tmp_path.glob("*.draft"))


def test_sorted_lines_are_in_order_across_files_and_splits(
    spark, tmp_path, tight_limits
):
    write_sorted_lines(spark.range(5), ["id"], str(tmp_path))
    df = spark.range(900).selectExpr("id", "nullif('я' || id % 3, 'я0') AS text")
    export_dir = to_local_path(write_sorted_lines(df, ["text", "id"], str(tmp_path)))
    expected = [row.asDict() for row in df.orderBy("text", "id").collect()]
    contents = [file.read_text("utf-8") for file in sorted(export_dir.glob("*.json"))]
    assert len(contents) == 3 and "я" in contents[-1]
    assert [json.loads(line) for line in "".join(contents).splitlines()] == expected
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        actual = collect_sorted_tuples(read_sorted_lines(spark, str(tmp_path)))
    assert actual == [(pos, *row.values()) for pos, row in enumerate(expected, 1)]


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        staged = run_concurrently(
            spark, lambda: stage(spark.range(1)), lambda: stage(spark.range(2))
        )
        scoped_paths = [to_local_path(df.inputFiles()[0]) for df in staged]
        assert all(
            path.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
            for path in scoped_paths
        )
    assert not any(path.exists() for path in scoped_paths)
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")
