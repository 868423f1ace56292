"""Parser for change log files: pickled lists of commands, one transaction per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, transform, when

from tallyhouse.changes.commands import is_invalid_update
from tallyhouse.sources.formats import FileFormat, build_struct
from tallyhouse.sources.pickles import PickleListSplitter, decode_pickles, text_or_null

KEYS = ("name", "method", "param")


def parse_change_logs(chunks: DataFrame) -> DataFrame:
    """Parse commands, converting booleans to 1 or 0. A missing key or invalid update is an error.

    Unknown names and methods pass validation; they are no-ops when the log is applied.
    """
    commands = transform(transform("dicts", _parse_command), _validate_command)
    return decode_pickles(chunks).withColumn("records", commands)


def _parse_command(entries: Column) -> Column:
    name, method, param = (entries[key] for key in KEYS)
    missing_key_errors = (
        when(entries[key].isNull(), f"{key} is missing") for key in KEYS
    )
    return build_struct(
        {
            "name": text_or_null(name),
            "method": text_or_null(method),
            "param": when(param.kind != "text", param.text).try_cast("double"),
            "fault": coalesce(*missing_key_errors),
        }
    )


def _validate_command(command: Column) -> Column:
    is_invalid = is_invalid_update(command.method, command.param)
    error = coalesce(command.fault, when(is_invalid, "param does not suit the method"))
    return command.withField("fault", error)


CHANGE_LOG_FILES = FileFormat(
    "change_log_files", parse_change_logs, PickleListSplitter()
)
