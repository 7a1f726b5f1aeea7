"""Sorting, row numbering and selecting the first or last rows.

A column given by name sorts ascending with nulls last, and strings sort by Unicode code point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, null_safe_join
from tillbook.operators.skew import (
    hot_key_condition,
    row_fingerprint,
    salt_hot_rows,
    shuffle_partitions,
)
from tillbook.sources.scratch import checkpoint, materialize

Order = Sequence[Column | str]

# Spark pads part file numbers to five digits, so more partitions would not list in order.
_MAX_RANGES = 100_000
# A salt bucket of duplicate rows cannot be split, so it must be much smaller than a partition.
_BUCKETS_PER_RANGE = 32


def _sort_keys(order_by: Order) -> list[Column]:
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def sort_rows(df: DataFrame, by: Order) -> DataFrame:
    """Sort all rows by the given keys."""
    return df.orderBy(*_sort_keys(by))


def preview(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows with a 1-based ``ordinal``, without a full sort."""
    sort_keys = _sort_keys(order_by)
    ordinal = F.row_number().over(Window.orderBy(*sort_keys))
    return df.orderBy(*sort_keys).limit(n).select(ordinal.alias("ordinal"), "*")


def last_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows of each group, numbered from 1 in ``ordinal``.

    Spark also applies the limit before the shuffle, so tasks emit at most ``n`` rows per group.
    """
    desc_window = Window.partitionBy(*by).orderBy(*map(F.desc_nulls_first, order_by))
    last_n = df.withColumn("_from_end", F.row_number().over(desc_window)).filter(
        F.col("_from_end") <= n
    )
    ordinal = F.max("_from_end").over(Window.partitionBy(*by)) - F.col("_from_end") + 1
    return last_n.select(ordinal.alias("ordinal"), *df.columns)


def recent_history(
    df: DataFrame,
    key: str,
    value: object,
    date_col: str,
    cols: Sequence[str],
    n: int = 30,
) -> DataFrame:
    """Return the last ``n`` dated rows of one series, oldest first, breaking ties by ``cols``."""
    order_by = [date_col, *cols]
    series = df.filter((F.col(key) == value) & F.col(date_col).isNotNull()).select(
        *order_by
    )
    return preview(
        series.orderBy(*map(F.desc_nulls_first, order_by)).limit(n), order_by, n
    )


def number_rows(
    df: DataFrame,
    order_by: Order,
    partition_by: Sequence[str] = (),
    name: str = "ordinal",
    unique: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each ``partition_by`` group.

    Equivalent to ``row_number``, but not limited to one task per group. Rows are range-partitioned,
    sorted and counted, and each partition is offset by the row count of the preceding ones. Without
    ``partition_by``, the output partitions are ordered, as are the files written from them.

    Tied rows, including exact duplicates, are also spread across partitions. Set ``unique`` if
    there are no ties, to skip detecting heavily duplicated rows.
    """
    sort_keys = _sort_keys([*partition_by, *order_by])
    num_ranges = min(shuffle_partitions(df.sparkSession), _MAX_RANGES)
    num_salts = _BUCKETS_PER_RANGE * num_ranges
    salted = (
        df
        if unique
        else salt_hot_rows(df, hot_key_condition(df, df.columns), num_salts, "_lot")
    )
    tie_breakers = [] if unique else [row_fingerprint(salted)]
    # Range boundaries are resampled on each execution, so checkpoint to keep the partitions stable.
    partitioned = checkpoint(
        salted.repartitionByRange(num_ranges, *sort_keys, *tie_breakers)
        .drop("_lot")
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offset_keys = [*partition_by, "_range"]
    cumulative_window = Window.partitionBy(*partition_by).orderBy("_range")
    offsets = (
        partitioned.groupBy(offset_keys)
        .agg(F.count("*").alias("_size"), F.max("_id").alias("_last"))
        .select(
            *offset_keys,
            (F.sum("_size").over(cumulative_window) - F.col("_last")).alias("_shift"),
        )
    )
    # Without groups there is one offset per range, so ``_MAX_RANGES`` bounds the broadcast size.
    with_offsets = null_safe_join(
        partitioned, offsets if partition_by else F.broadcast(offsets), offset_keys
    )
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(name)
    )


def rank_descending(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """Add a 1-based rank by ``column`` descending. Ties share a rank, as in SQL ``RANK``."""
    numbered = number_rows(df, [F.desc_nulls_last(column)], name=name)
    ranks = materialize(numbered.groupBy(column).agg(F.min(name).alias(name)), "ranks")
    return lookup(numbered.drop(name), ranks, [column])
