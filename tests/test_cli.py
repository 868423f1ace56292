"""End-to-end CLI tests, from a directory of synthetic files to tables and reports."""

import json
import pickle
from datetime import UTC, datetime

import pytest

from tallyhouse import cli
from tallyhouse.jobs.ledger import CHANGED
from tallyhouse.plans.custom import custom_report
from tallyhouse.reports.custom import ReportRequest
from tallyhouse.schemas import CHANGE_LOG, PRODUCTS, PROPERTIES
from tallyhouse.sources.product_csv import HEADER
from tallyhouse.storage.exports import read_sorted_lines
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.log_activity import HOURLY_ACTIVITY
from tests.brute_force import queries as plain
from tests.support import (
    create_df,
    serialize_change_log,
    run_sql,
    collect_sorted_tuples,
    write_files,
)

LISTING = {
    **dict.fromkeys(PROPERTIES.schema.names),
    "id": 7,
    "name": "Дом",
    "parking": True,
}
LANDING_FILES = {
    "property_files/_a.json": json.dumps([LISTING]),
    "property_files/b.json": json.dumps([LISTING]),
    "review_files/r.csv": "name;rating;convenience;security;functionality;comment\nДом;5;1;2;3;",
    "track_text_files/_t.text": "artist::A\nsong::One\nyear::2011\n=====\n",
    "track_pickle_files/_t.pkl": pickle.dumps(
        [{"artist": "A", "song": song, "year": "2011"} for song in ("One", "Two")]
    ),
    "product_files/_p.csv": f"{HEADER}\r\r\npear;2;1;fruit;Oslo;True;1\r\r\nsaw;8;2;Oslo;True;9",
    "change_log_files/_log_2.pkl": serialize_change_log(
        ("pear", "price_abs", 10), ("saw", "remove", None)
    ),
    "change_log_files/log_10.pkl": serialize_change_log(("pear", "price_percent", 0.5)),
    "change_log_files/log_11.pkl": b"",
}


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return [
            tuple(json.loads(line).values())
            for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_delivery_is_validated_loaded_and_reported(spark, run, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_files(input_dir, LANDING_FILES)
    assert [row[2] for row in run("check", "--input", input_dir) if not row[3]] == [
        "log_11.pkl"
    ]
    assert not output_dir.exists()

    assert run("run", "--input", input_dir, "--output", output_dir) == [
        ("properties", 0, 1, 0, 1, 1, 0),
        ("reviews", 0, 1, 0, 1, 0, 0),
        ("tracks", 0, 2, 0, 2, 0, 0),
        ("products", 0, 2, 1, 1, 1, 0),
    ]
    assert sorted(path.stem for path in (output_dir / "exports").glob("*.json")) == [
        "products_report",
        "properties_cheapest",
        "properties_parking",
        "tracks_recent",
        "tracks_shortest",
    ]
    warehouse = Warehouse(spark, str(output_dir))
    assert collect_sorted_tuples(warehouse.report("review_ratings")) == [
        ("Дом", 5.0, 1, 1)
    ]
    assert warehouse.report("log_methods").count() == 3
    (output_dir / "reports" / "never_committed").mkdir()
    query = """
        SELECT name, rating, review_count, (SELECT max(file_name) FROM products_quarantine)
        FROM properties JOIN review_ratings USING (name) JOIN reviews ON property_name = name"""
    assert run("sql", query, "--output", output_dir) == [("Дом", 5.0, 1, "log_11.pkl")]

    write_files(
        input_dir,
        {
            "change_log_files/log_1.pkl": serialize_change_log(
                ("pear", "price_percent", 1)
            )
        },
    )
    rerun_counts = run(
        "run", "--input", input_dir, "--output", output_dir, "--jobs", "products"
    )
    assert rerun_counts == [("products", 1, 0, 0, 1, 1, 4)]
    assert run("report", "frequency", "products", "price", "--output", output_dir) == [
        (1, 30.0, 1)
    ]


def test_loads_single_file_and_exports_report(spark, run, tmp_path):
    write_files(
        tmp_path, {"shop/_stock.csv": f"{HEADER}\npear;2;1\nsaw;8;2", "shop/notes": "-"}
    )
    input_args = ("--input", tmp_path)
    output_args = ("--output", tmp_path / "out")
    source_args = ("--source", "product_files=shop/_stock.csv")
    row_counts = run(
        "run", *input_args, *output_args, *source_args, "--jobs", "products"
    )
    assert row_counts == [("products", 0, 2, 0, 2, 0, 0)]

    report_args = ("report", "top", "products", "price", *output_args)
    assert run(*report_args, "--descending", "--limit", 5, "--export", "dearest") == []
    exported = json.loads((tmp_path / "out" / "exports" / "dearest.json").read_text())
    assert [row["name"] for row in exported] == ["saw", "pear"]
    run(*report_args, "--export", "all")
    exported_df = read_sorted_lines(spark, str(tmp_path / "out" / "exports" / "all"))
    assert collect_sorted_tuples(exported_df, "pos", "name") == [
        (1, "pear"),
        (2, "saw"),
    ]
    with pytest.raises(SystemExit, match="colour"):
        run(*report_args, "--where", "colour = 1")
    with pytest.raises(SystemExit, match="typo"):
        run("check", *input_args, "--source", "product_files=typo")


def test_modified_files_are_loaded_or_quarantined(spark, run, tmp_path):
    def load_files(contents, *extra_args):
        write_files(tmp_path / "in" / "product_files", contents)
        path_args = "--input", tmp_path / "in", "--output", tmp_path / "out"
        return run("run", *path_args, "--jobs", "products", *extra_args)[0][1:]

    assert load_files({"_stock.csv": f"{HEADER}\npear", "more.csv": "no header"}) == (
        0,
        1,
        0,
        1,
        1,
        0,
    )
    modified_files = {"_stock.csv": f"{HEADER}\nplum", "more.csv": f"{HEADER}\nsaw"}
    assert load_files(modified_files) == (1, 1, 0, 2, 2, 0)
    quarantine_df = (
        Warehouse(spark, str(tmp_path / "out")).table(PRODUCTS).read("quarantine")
    )
    assert collect_sorted_tuples(
        quarantine_df.filter("file_name = '_stock.csv'"), "reason", "content"
    ) == [(CHANGED, modified_files["_stock.csv"].encode())]
    assert load_files({}, "--delivery", "next") == (2, 2, 0, 4, 0, 0)


def test_check_reads_input_files_stored_in_tables(run, odd_dir):
    validation_results = [row[:-1] for row in run("check", "--input", odd_dir)]
    assert validation_results == sorted(
        tuple(row.values()) for row in plain.file_verdicts(odd_dir)
    )


def test_stream_and_weekly_commands_update_tables(spark, run, tmp_path):
    landing_dir = tmp_path / "landing"
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    write_files(landing_dir, {"_1": f"{HEADER}\npear;2;1"})
    days = [datetime(2024, 3, day, tzinfo=UTC) for day in (3, 4)]
    commands = [
        (n, n, "pear", "price_percent", 1, day, day) for n, day in enumerate(days)
    ]
    create_df(spark, commands, CHANGE_LOG).write.parquet(str(feed_dir))

    run("stream", "product_intake", "--input", landing_dir, "--output", output_dir)
    run("stream", "log_activity", "--input", feed_dir, "--output", output_dir)
    run("weekly", "--input", feed_dir, "--output", output_dir, "--before", "2024-03-05")
    warehouse = Warehouse(spark, str(output_dir))
    assert collect_sorted_tuples(warehouse.table(PRODUCTS).read(), "name", "price") == [
        ("pear", 4.0)
    ]
    assert collect_sorted_tuples(
        warehouse.table(HOURLY_ACTIVITY).read(), "hour_start"
    ) == list(zip(days))


def test_missing_directory_or_table_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="no folder"):
        run("run", "--input", tmp_path / "typo", "--output", tmp_path)
    with pytest.raises(SystemExit, match="no table"):
        run("report", "top", "tracks", "tempo", "--output", tmp_path)


def approx_row(row):
    return row | {
        key: pytest.approx(v, 1e-12) for key, v in row.items() if type(v) is float
    }


def test_default_custom_reports_match_reference_sql(spark, data_dir):
    queries = [
        "FROM stored_properties WHERE floors >= 5 ORDER BY views DESC, id LIMIT 10",
        """SELECT floor(rating) AS value, count(*) AS rows FROM stored_reviews
           GROUP BY 1 ORDER BY 1 NULLS FIRST""",
        """SELECT 'duration_ms / 1000' AS field, count(s) AS filled, sum(s) AS total,
                  min(s) AS minimum, max(s) AS maximum, avg(s) AS mean
           FROM (SELECT duration_ms / 1000 AS s FROM stored_tracks WHERE year >= 2000)""",
        "FROM stored_products WHERE is_available = 1 ORDER BY price * quantity DESC, id LIMIT 10",
    ]
    actual = collect_sorted_tuples(
        custom_report(spark, data_dir), "report", "pos", "entry"
    )
    assert [(report, pos, json.loads(entry)) for report, pos, entry in actual] == [
        (report, pos, approx_row(row))
        for report, sql in enumerate(queries, 1)
        for pos, row in enumerate(run_sql(data_dir, sql), 1)
    ]


def test_descending_frequency_report_lists_most_frequent_first(spark, odd_dir):
    request = ReportRequest(
        "products", "frequency", "upper(name)", limit=1, descending=True
    )
    (entry,) = custom_report(spark, odd_dir, [request]).select("entry").first()
    assert json.loads(entry)["value"] == "HOT"
    with pytest.raises(ValueError, match="kind"):
        ReportRequest("products", "median", "price")
