"""Command-line interface: ``python -m tallyhouse <command>``. Results are printed as JSON Lines."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.run_all import JOBS, run_jobs
from tallyhouse.jobs.weekly import apply_feed_by_week
from tallyhouse.reports.custom import REPORT_KINDS, ReportRequest
from tallyhouse.reports.deliveries import build_ingestion_report
from tallyhouse.schemas import CHANGE_LOG, INCOMING_TRACKS, PRODUCTS, TABLES
from tallyhouse.session import create_session
from tallyhouse.sources.dataset import (
    FORMATS,
    discover_source_files,
    get_stored_table_paths,
)
from tallyhouse.storage import files
from tallyhouse.storage.exports import get_latest_export, fits_in_document, row_as_json
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.log_activity import HOURLY_ACTIVITY, follow_log_activity
from tallyhouse.streaming.product_changes import follow_change_feed
from tallyhouse.streaming.product_intake import take_product_files
from tallyhouse.streaming.review_ratings import RATING_TOTALS, take_review_files
from tallyhouse.streaming.runner import read_parquet_stream
from tallyhouse.streaming.track_inserts import STREAMED_TRACKS, follow_track_feed

_SOURCES = [file_format.source for file_format in FORMATS]
# Streams that read a Parquet feed: name -> (job, target table, feed schema).
_FEED_STREAMS = {
    "product_changes": (follow_change_feed, PRODUCTS, CHANGE_LOG),
    "track_inserts": (follow_track_feed, STREAMED_TRACKS, INCOMING_TRACKS),
    "log_activity": (follow_log_activity, HOURLY_ACTIVITY, CHANGE_LOG),
}
# Streams that read a landing folder: name -> (job, target table).
_FILE_STREAMS = {
    "product_intake": (take_product_files, PRODUCTS),
    "review_ratings": (take_review_files, RATING_TOTALS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result. Each commit is logged to standard error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = create_session(args.master)
    with scratch_scope(spark):
        try:
            result = args.run(spark, args)
        except (FileNotFoundError, AnalysisException) as error:
            raise SystemExit(
                f"tallyhouse: {str(error).strip().splitlines()[0]}"
            ) from None
        if result is not None:
            for (line,) in result.select(row_as_json(["*"])).toLocalIterator():
                print(line)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets a ``run(spark, args)`` handler."""
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input",
        required=True,
        help=f"folder with a subfolder, or a <name>.parquet, for any of {', '.join(_SOURCES)}",
    )
    input_parser.add_argument(
        "--source",
        action="append",
        type=_parse_source_path,
        default=[],
        metavar="NAME=PATH",
        help="take a source from another file or subfolder of the input; may be repeated",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder of the tables, exports and reports"
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Load files, report on tables."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    add_command = parser.add_subparsers(required=True, metavar="command").add_parser

    check = add_command(
        "check", parents=[input_parser], help="tell which files would be rejected"
    )
    check.set_defaults(run=_handle_check)

    run = add_command(
        "run",
        parents=[input_parser, output_parser],
        help="load a delivery and report on it",
    )
    run.add_argument(
        "--jobs", nargs="+", choices=JOBS, default=JOBS, help="default: all"
    )
    run.add_argument(
        "--delivery", help="label under which a file loads once; default: the input"
    )
    run.add_argument(
        "--adopt", help="folder whose stored_<table>.parquet new tables start with"
    )
    run.add_argument(
        "--strict", action="store_true", help="roll back logs that meet a null"
    )
    run.set_defaults(run=_handle_run)

    weekly = add_command(
        "weekly", parents=[output_parser], help="apply the change feed week by week"
    )
    weekly.add_argument("--input", required=True, help="the change feed, as Parquet")
    weekly.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="take the weeks that ended before this UTC date, usually today's",
    )
    weekly.set_defaults(run=_handle_weekly)

    stream = add_command(
        "stream", parents=[output_parser], help="catch up with a feed or landing folder"
    )
    stream.add_argument("name", choices=[*_FEED_STREAMS, *_FILE_STREAMS])
    stream.add_argument(
        "--input", required=True, help="the folder in which new files appear"
    )
    stream.set_defaults(run=_handle_stream)

    report = add_command(
        "report", parents=[output_parser], help="a top list, statistics or counts"
    )
    report.add_argument("kind", choices=REPORT_KINDS)
    report.add_argument("table", choices=list(TABLES))
    report.add_argument("field", help="a column, or any Spark SQL expression")
    report.add_argument("--where", help="a Spark SQL predicate")
    report.add_argument("--limit", type=int, help="default: none")
    report.add_argument("--descending", action="store_true")
    report.add_argument(
        "--export",
        metavar="NAME",
        help="write exports/NAME.json, or without a limit JSON Lines files under exports/NAME",
    )
    report.set_defaults(run=_handle_report)

    sql = add_command(
        "sql",
        parents=[output_parser],
        help="query the tables and reports with Spark SQL",
    )
    sql.add_argument("query", help="SHOW VIEWS lists what there is to query")
    sql.set_defaults(run=_handle_sql)
    return parser


def _handle_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_ingestion_report(_open_input_deliveries(spark, args)).orderBy(
        "source", "file_no"
    )


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    candidate_paths = (
        get_stored_table_paths(files.existing(spark, args.adopt)) if args.adopt else {}
    )
    seed_paths = {
        name: path
        for name, path in candidate_paths.items()
        if files.exists(spark, path)
    }
    return run_jobs(
        Warehouse(spark, args.output, seed_paths),
        _open_input_deliveries(spark, args),
        args.jobs,
        args.delivery or files.qualify_path(spark, args.input),
        strict=args.strict,
    )


def _handle_weekly(spark: SparkSession, args: argparse.Namespace) -> None:
    feed = spark.read.schema(CHANGE_LOG).parquet(files.existing(spark, args.input))
    apply_feed_by_week(Warehouse(spark, args.output).table(PRODUCTS), feed, args.before)


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    input_dir = files.existing(spark, args.input)
    warehouse = Warehouse(spark, args.output)
    if args.name in _FILE_STREAMS:
        ingest_files, table = _FILE_STREAMS[args.name]
        ingest_files(input_dir, warehouse.table(table))
    else:
        start_query, table, schema = _FEED_STREAMS[args.name]
        start_query(
            read_parquet_stream(spark, input_dir, schema), warehouse.table(table)
        ).awaitTermination()


def _handle_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    request = ReportRequest(
        args.table,
        args.kind,
        args.field,
        args.where,
        args.limit,
        args.descending,
    )
    warehouse = Warehouse(spark, args.output)
    rows = request.run(
        Table.existing(spark, warehouse.table_path(request.table)).read()
    )
    if args.export is None:
        return rows.orderBy("pos")
    warehouse.export_list(args.export, rows, request.limit)
    if not fits_in_document(request.limit):
        export_dir, _ = get_latest_export(spark, warehouse.export_path(args.export))
        print(json.dumps({"folder": export_dir}))
    return None


def _handle_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    Warehouse(spark, files.existing(spark, args.output)).create_views()
    return spark.sql(args.query)


def _open_input_deliveries(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    return discover_source_files(
        spark, files.existing(spark, args.input), dict(args.source)
    )


def _parse_source_path(argument: str) -> tuple[str, str]:
    source, _, path = argument.partition("=")
    if source not in _SOURCES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name among {_SOURCES}"
        )
    return source, path
