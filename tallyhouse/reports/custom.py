"""Ad hoc top-N, statistics and frequency reports on any stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyhouse.operators.ranking import get_top_n, get_top_n_by_field
from tallyhouse.operators.summaries import compute_field_statistics, count_frequencies
from tallyhouse.schemas import TABLES

REPORT_KINDS = ("top", "stats", "frequency")


@dataclass(frozen=True)
class ReportRequest:
    """A request for a report on the rows of ``table`` that match ``predicate``.

    ``field`` and ``predicate`` are Spark SQL expressions that run with the caller's privileges, so
    they must come from a trusted user. ``kind`` selects the report type:

    - ``top``: full rows sorted by ``field``, ascending unless ``descending``, then by lowest id.
    - ``stats``: the count, sum, min, max and mean of the field's non-null values.
    - ``frequency``: row counts per value, sorted by value or most frequent first if ``descending``.

    ``limit`` caps the rows in a top-N or frequency report; ``None`` or a negative number means no
    limit.
    """

    table: str
    kind: str
    field: str
    predicate: str | None = None
    limit: int | None = None
    descending: bool = False

    def __post_init__(self) -> None:
        if self.table not in TABLES:
            raise ValueError(f"table must be one of {list(TABLES)}, not {self.table!r}")
        if self.kind not in REPORT_KINDS:
            raise ValueError(
                f"kind must be one of {list(REPORT_KINDS)}, not {self.kind!r}"
            )

    def run(self, df: DataFrame) -> DataFrame:
        """Return the report rows, with the rank ``pos`` as the first column."""
        filtered_df = df if self.predicate is None else df.filter(self.predicate)
        if self.kind == "top":
            return get_top_n_by_field(
                filtered_df, self.field, self.limit, descending=self.descending
            )
        if self.kind == "stats":
            return compute_field_statistics(filtered_df, [self.field]).selectExpr(
                "1L AS pos", "*"
            )
        order_by = [desc("rows"), "value"] if self.descending else ["value"]
        return get_top_n(
            count_frequencies(filtered_df, self.field, "value", "rows"),
            order_by,
            self.limit,
        )
