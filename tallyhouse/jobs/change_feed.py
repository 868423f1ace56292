"""Jobs that apply the decoded change feed to the product table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import isnull

from tallyhouse.changes.commands import REMOVE
from tallyhouse.changes.feed import ValidatedFeed
from tallyhouse.changes.replay import mark_removed, replay_and_report
from tallyhouse.jobs.scoping import cleans_up
from tallyhouse.storage.tables import ROWS, Table

# Auxiliary datasets of the product table.
QUARANTINED_COMMANDS = "quarantined_commands"
FEED_NULL_OPERANDS = "feed_null_operands"
LAST_DELETED = "last_deleted"


@cleans_up
def apply_feed(
    table: Table,
    feed: DataFrame,
    *,
    facts: Mapping[str, Any] | None = None,
    append: Mapping[str, DataFrame] | None = None,
    rejected_before: DataFrame | None = None,
    heavy_names: Sequence[Row] | None = None,
) -> None:
    """Apply the valid logs of a feed in ``seq`` order, in one commit with ``facts`` and ``append``.

    Commands from rejected logs are written to ``quarantined_commands``, and updates that have a
    null operand or overflow to ``feed_null_operands``. The feed is scanned three times: for
    validation, replay and quarantine. See ``apply_changes`` for ``heavy_names``.
    """
    validated = ValidatedFeed(feed, rejected_before=rejected_before)
    result = replay_and_report(table.read(), validated.divided(), heavy_names)
    reports = {
        QUARANTINED_COMMANDS: validated.quarantine(),
        FEED_NULL_OPERANDS: result.lost,
    }
    table.commit(
        append={**reports, **(append or {})}, replace={ROWS: result.rows}, facts=facts
    )


def apply_removals(table: Table, feed: DataFrame) -> DataFrame:
    """Apply only the remove commands of valid logs; return the deleted rows with ``removed_seq``."""
    marked = mark_removed(
        table.read(), ValidatedFeed(feed, [REMOVE], to_fold=False).accepted()
    )
    is_retained = isnull("removed_seq")
    table.commit(
        replace={
            ROWS: marked.filter(is_retained),
            LAST_DELETED: marked.filter(~is_retained),
        }
    )
    return table.read(LAST_DELETED)
