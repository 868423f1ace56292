"""Properties job: load JSON deliveries, then profile the table."""

from pyspark.sql import DataFrame

from tallyhouse.jobs import ledger
from tallyhouse.jobs.ledger import DEFAULT_DELIVERY
from tallyhouse.jobs.profiles import write_profile
from tallyhouse.jobs.scoping import cleans_up
from tallyhouse.operators.claims import find_conflicting_files
from tallyhouse.reports.properties import PROPERTY_PROFILE
from tallyhouse.schemas import PROPERTIES
from tallyhouse.sources.property_json import PROPERTY_FILES
from tallyhouse.storage.tables import ROWS, Table
from tallyhouse.storage.warehouse import Warehouse


@cleans_up
def load_properties(
    table: Table, files: DataFrame, delivery: str = DEFAULT_DELIVERY
) -> None:
    """Append property files as if each were loaded atomically, in order.

    ``id`` is the primary key: a file is rejected if it contains a duplicate id, or an id already in
    the table or in an earlier accepted file. Names do not have to be unique.
    """
    batch = ledger.read_pending(table, files, PROPERTY_FILES, delivery)
    if batch is None:
        return
    batch.reject(find_conflicting_files(batch.records(), table.read()))
    table.commit(append={ROWS: batch.records(), **ledger.entries([batch], delivery)})


def run_properties_job(
    warehouse: Warehouse, files: DataFrame, delivery: str = DEFAULT_DELIVERY
) -> DataFrame:
    """Load the files, export the two top-N reports, and return the table profile."""
    table = warehouse.table(PROPERTIES)
    load_properties(table, files, delivery)
    return write_profile(warehouse, table, PROPERTY_PROFILE)
