"""Clean up a job's intermediate results when the job ends."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec

from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import Table

_Rest = ParamSpec("_Rest")


def cleans_up(
    func: Callable[Concatenate[Table, _Rest], None],
) -> Callable[Concatenate[Table, _Rest], None]:
    """Decorate a function that modifies a table to use a scratch folder that is removed on exit.

    A load's staged data is as large as its delivery and is not needed after the commit.
    """

    @wraps(func)
    def wrapper(table: Table, *args: _Rest.args, **kwargs: _Rest.kwargs) -> None:
        with scratch_scope(table.spark):
            func(table, *args, **kwargs)

    return wrapper
