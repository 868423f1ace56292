"""Tests for listing and reading files from directories on disk."""

import pytest

from tallyhouse.operators.ranking import ranked_summary
from tallyhouse.sources.dataset import FORMATS
from tallyhouse.sources.deliveries import read_bytes, read_whole_files
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.sources.listing import list_files
from tallyhouse.sources.track_text import TRACK_TEXT_FILES
from tests.brute_force import queries as plain
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_tuples,
    write_files,
)


def test_files_with_special_characters_in_paths_load_in_natural_order(spark, tmp_path):
    input_dir = tmp_path / "_new delivery 100% é"
    names = ["a b/_x[1]*#?.txt", "part_1", "_part_2", "part_10", "я%20"]
    write_files(
        input_dir,
        {name: name for name in [*names, "_SUCCESS", ".upload", "_temporary/x"]},
    )
    listing = list_files(spark, str(input_dir))
    assert collect_sorted_tuples(
        read_whole_files(listing), "file_no", "file_name", "content"
    ) == [(file_no, name, name.encode()) for file_no, name in enumerate(names, 1)]


def test_natural_sort_applies_to_nested_paths(spark, tmp_path):
    names = [
        "0",
        "00",
        "2/9",
        "2/deep/1",
        "_010/a",
        "11",
        f"{10**30}",
        "day9/x",
        "day10/_1",
    ]
    write_files(tmp_path, dict.fromkeys([*names, "2/.hidden", "day9/_SUCCESS"], "abc"))
    (tmp_path / "empty").mkdir()
    listing = collect_sorted_tuples(
        list_files(spark, str(tmp_path)), "file_no", "file_name", "size"
    )
    assert listing == [(file_no, name, 3) for file_no, name in enumerate(names, 1)]


def test_path_sort_keys_are_precomputed(spark, tmp_path, monkeypatch, capsys):
    def explain_and_rank(df, order):
        df.orderBy(*order).explain()
        return ranked_summary(df, order)

    monkeypatch.setattr("tallyhouse.sources.listing.ranked_summary", explain_and_rank)
    names = ["a", "a2", "a10", "a 1", "a-1", "ab"]
    write_files(tmp_path, dict.fromkeys(names, "abc"))
    listing = list_files(spark, str(tmp_path))
    assert collect_sorted_tuples(listing, "file_no", "file_name") == list(
        enumerate(names, 1)
    )
    (sort_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "Sort [" in line
    )
    assert "regexp" not in sort_node


def test_small_files_are_packed_into_partitions_without_losing_parallelism(spark):
    def count_partitions(file_count, file_size):
        listing = spark.range(file_count).selectExpr(
            "id AS file_no",
            "string(id) AS file_name",
            "'file:/unread' AS folder",
            f"{file_size}L AS size",
            "0L AS modified",
        )
        return read_whole_files(listing).rdd.getNumPartitions()

    cores = spark.sparkContext.defaultParallelism
    assert cores <= count_partitions(10_000 * cores, 2_000) <= 3 * cores
    assert count_partitions(500 * cores, 10) == cores
    assert count_partitions(6_400, 1 << 20) >= 100


@pytest.mark.parametrize("only", ["a/_stock", "./a/"])
def test_selected_file_keeps_its_relative_path(spark, tmp_path, only):
    write_files(tmp_path, {"a/_stock": "yes", "b/_stock": "no"})
    files_df = read_whole_files(list_files(spark, str(tmp_path), only))
    assert collect_sorted_tuples(files_df, "file_no", "file_name", "content") == [
        (1, "a/_stock", b"yes")
    ]
    with pytest.raises(FileNotFoundError, match="not inside"):
        list_files(spark, str(tmp_path / "b"), f"../{only}")


def test_missing_directory_is_treated_as_empty_delivery(spark, tmp_path):
    parsed = ParsedFiles(list_files(spark, str(tmp_path / "absent")), TRACK_TEXT_FILES)
    assert parsed.verdicts().isEmpty() and parsed.records().isEmpty()


def test_file_contents_are_read_after_joins_and_shuffles(spark, tmp_path, capsys):
    write_files(tmp_path, {"1": "first", "2": "second", "3": ""})
    selected_df = create_df(
        spark, [(2, "late"), (3, None)], "file_no bigint, reason string"
    )
    chunks_df = read_bytes(list_files(spark, str(tmp_path)), selected_df)
    assert collect_sorted_tuples(chunks_df, "reason", "content") == [
        (None, b""),
        ("late", b"second"),
    ]
    chunks_df.explain()
    downstream_plan, _ = capsys.readouterr().out.split("MapInArrow")
    assert "Join" not in downstream_plan and "Exchange" not in downstream_plan


@pytest.mark.parametrize(
    "file_format", FORMATS, ids=lambda file_format: file_format.source
)
def test_small_chunks_preserve_records_and_quarantined_content(
    spark, odd_dir, tmp_path, file_format, tight_limits
):
    files = plain.files(odd_dir, file_format.source)
    file_no_map = {file["file_no"]: n for n, file in enumerate(files, 1)}
    write_files(
        tmp_path,
        {f"_{file_no_map[file['file_no']]}": file["content"] for file in files},
    )
    parsed = ParsedFiles(list_files(spark, str(tmp_path)), file_format)
    expected = plain.records(odd_dir, file_format.source)
    renumbered = [row | {"file_no": file_no_map[row["file_no"]]} for row in expected]
    assert_same_rows(parsed.records(), renumbered)

    quarantined = {}
    for name, _, content in collect_sorted_tuples(
        parsed.quarantine(), "file_name", "piece", "content"
    ):
        quarantined[name] = quarantined.get(name, b"") + content
    rejected = collect_sorted_tuples(
        parsed.verdicts().filter("NOT accepted"), "file_name"
    )
    assert quarantined == {name: (tmp_path / name).read_bytes() for (name,) in rejected}
