"""Compute multiple aggregations in a single scan using grouping sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import named
from tillbook.sources.scratch import materialize

# Column holding the number of input rows that each aggregated row represents.
ROW_COUNT_COLUMN = "_rows"


def tally(
    df: DataFrame, groupings: Sequence[Sequence[str]], **metrics: Column
) -> list[DataFrame]:
    """Return a materialized DataFrame per grouping, with ``ROW_COUNT_COLUMN`` and ``metrics``."""
    group_cols = list(
        dict.fromkeys(name for grouping in groupings for name in grouping)
    )
    grouped = df.groupingSets(
        [[*map(named, grouping)] for grouping in groupings], *map(named, group_cols)
    )
    aggregates = {
        "_left_out": F.grouping_id(),
        ROW_COUNT_COLUMN: F.count("*"),
        **metrics,
    }
    aggregated_df = materialize(
        grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())), "tally"
    )

    def select_grouping(grouping: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in grouping
        )
        groups = aggregated_df.filter(F.col("_left_out") == grouping_id)
        return groups.select(*map(named, grouping), ROW_COUNT_COLUMN, *metrics)

    return [select_grouping(grouping) for grouping in groupings]


def copies(weight: str | None) -> Column:
    """Return each row's frequency weight: the ``weight`` column, or 1 if none is given."""
    return F.lit(1) if weight is None else F.col(weight)
