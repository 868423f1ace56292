"""Standard table profile: two top-N lists, summary statistics and value counts."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.ranking import ranked_summary, get_top_n_by_field
from tallyhouse.operators.summaries import count_frequencies, build_statistics_agg


@dataclass(frozen=True)
class TopNSpec:
    """A query for the first ``limit`` rows matching ``predicate``, by ``sort_field`` ascending."""

    sort_field: str
    limit: int | None
    predicate: str | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Return the top-N rows with their rank ``pos`` and all input columns."""
        return get_top_n_by_field(df, self.sort_field, self.limit, self.predicate)


@dataclass(frozen=True)
class ProfileSpec:
    """Table profile configuration. ``label`` is the column that labels rows in the top-N lists."""

    label: str
    top_lists: Mapping[str, TopNSpec]
    statistics_field: str
    frequency_field: str

    def figures(self, df: DataFrame) -> DataFrame:
        """Return the statistics field's sum, min, max and avg as ``pos``, ``label``, ``value``."""
        return df.agg(
            build_statistics_agg(df, self.statistics_field).alias("s")
        ).selectExpr(
            """
            stack(4, 1L, 'sum', double(s.total), 2L, 'min', double(s.minimum),
                     3L, 'max', double(s.maximum), 4L, 'avg', s.mean) AS (pos, label, value)"""
        )

    def counts(self, df: DataFrame) -> DataFrame:
        """Return the frequency field's value counts as ``pos``, ``label``, ``value``."""
        return ranked_summary(
            count_frequencies(df, self.frequency_field, "label", "value"), ["label"]
        )

    def entries(
        self,
        top_n_dfs: Mapping[str, DataFrame],
        stats_df: DataFrame,
        counts_df: DataFrame,
    ) -> DataFrame:
        """Union the profile sections into rows of section, pos, id, label and value."""
        sections = [
            _build_section(name, top_n_dfs[name], "id", self.label, spec.sort_field)
            for name, spec in self.top_lists.items()
        ]
        sections.append(_build_section(self.statistics_field, stats_df))
        sections.append(_build_section(self.frequency_field, counts_df))
        return reduce(DataFrame.union, sections)


def _build_section(
    name: str,
    df: DataFrame,
    id_expr: str = "NULL",
    label_col: str = "label",
    value_col: str = "value",
) -> DataFrame:
    entries_df = df.selectExpr(
        "pos",
        f"bigint({id_expr}) AS id",
        f"string({label_col}) AS label",
        f"double({value_col}) AS value",
    )
    return entries_df.select(lit(name).alias("section"), "*")
