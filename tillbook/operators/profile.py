"""Data profiling: table shape, schema and column statistics.

Each operator processes all requested columns in a single scan. The optional ``weight`` names a
frequency column: the number of rows each input row represents.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tillbook.functions.labels import make_struct
from tillbook.functions.missing import named, nan_to_null
from tillbook.functions.stats import scale_round, total
from tillbook.operators.ordering import number_rows
from tillbook.operators.quantiles import summarise
from tillbook.operators.reshape import aggregate_to_rows, label_table, stack
from tillbook.operators.tallies import copies


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type, and non-missing and missing counts."""
    present_counts = {name: F.count(nan_to_null(df, name)) for name in df.columns}
    return column_profile(df, df.dtypes, present_counts, F.count("*"))


def column_profile(
    df: DataFrame,
    dtypes: Sequence[tuple[str, str]],
    n_present: Mapping[str, Column],
    n_rows: Column,
) -> DataFrame:
    """Build a ``schema_profile`` result, with counts from the given aggregates over ``df``."""
    return aggregate_to_rows(
        df,
        (
            make_struct(
                column_name=name,
                ordinal=ordinal,
                data_type=data_type,
                n_present=n_present[name],
                n_missing=n_rows - n_present[name],
            )
            for ordinal, (name, data_type) in enumerate(dtypes, start=1)
        ),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column as ``null_count``, including columns that have none."""
    return schema_profile(df).select(
        "column_name", F.col("n_missing").alias("null_count")
    )


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with ``n_distinct``, the exact count of distinct non-missing values."""
    return df.agg(F.count_distinct(nan_to_null(df, column)).alias("n_distinct"))


def column_range(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the ``min`` and ``max`` of the non-missing values."""
    value = nan_to_null(df, column)
    return df.agg(F.min(value).alias("min"), F.max(value).alias("max"))


def _unpivot_columns(df: DataFrame, cols: Sequence[str], data_type: str) -> Column:
    """Build a generator that unpivots ``cols`` to ``column_name`` and ``value`` (``data_type``)."""
    stack_args = [
        arg
        for name in cols
        for arg in (F.lit(name), nan_to_null(df, name).cast(data_type))
    ]
    return F.stack(F.lit(len(cols)), *stack_args).alias("column_name", "value")


def _columns_of_type(
    df: DataFrame, data_type: type[DataType], weight: str | None
) -> list[str]:
    names = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name != weight
    ]
    if not names:
        raise ValueError(f"There is no column of {data_type.__name__} to describe")
    return names


def _placeholder_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one placeholder row per column, so all columns are reported even for empty input."""
    return label_table(df.sparkSession, "column_name", cols).drop("ordinal")


def describe_numeric(
    df: DataFrame, cols: Sequence[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    cols = cols or _columns_of_type(df, NumericType, weight)
    unpivoted = df.select(
        _unpivot_columns(df, cols, "double"), copies(weight).alias("copies")
    )
    with_placeholders = stack([unpivoted, _placeholder_rows(df, cols)])
    return summarise(with_placeholders, ["column_name"], "value", weight="copies")


def value_counts(
    df: DataFrame, cols: Sequence[str], dropna: bool = True, weight: str | None = None
) -> DataFrame:
    """Return the ``count`` per column and value (cast to string). ``dropna`` excludes nulls."""
    # Categorical columns have few combinations, so pre-aggregate to unpivot and cast fewer rows.
    combinations = df.groupBy(*map(named, cols)).agg(
        F.sum(copies(weight)).alias("_rows")
    )
    counts = (
        combinations.select(_unpivot_columns(df, cols, "string"), "_rows")
        .groupBy("column_name", "value")
        .agg(F.sum("_rows").alias("count"))
    )
    return counts.filter(F.col("value").isNotNull()) if dropna else counts


def rank_by_frequency(
    counts: DataFrame, partition_by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Add an ``ordinal`` to value counts, ordered by descending count and then by value."""
    numbered = number_rows(
        counts, [F.desc("count"), "value"], partition_by, unique=True
    )
    return numbered.withColumn("ordinal", F.col("ordinal").cast("int"))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add each value's ``share`` of its column's non-null count. Null values get a null share."""
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count"))
    totals = counts.groupBy("column_name").agg(F.sum(non_null_count).alias("n_present"))
    # Safe to broadcast: there is only one total per column.
    with_totals = counts.join(F.broadcast(totals), "column_name")
    return with_totals.select(
        *counts.columns, (non_null_count / F.col("n_present")).alias("share")
    )


def value_shares(
    df: DataFrame, cols: Sequence[str], scale: float = 1, digits: int | None = None
) -> DataFrame:
    """Return each non-missing value's ``share`` of its column, scaled and rounded in ``shown``."""
    shares = with_shares(value_counts(df, cols)).drop("count")
    return shares.withColumn("shown", scale_round(F.col("share"), scale, digits))


def describe_categorical(
    df: DataFrame, cols: Sequence[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Compute count, distinct count and mode (smallest value on ties) per string column."""
    cols = cols or _columns_of_type(df, StringType, weight)
    mode_sort_key = make_struct(rarity=-F.col("count"), value=F.col("value"))
    return (
        stack([value_counts(df, cols, weight=weight), _placeholder_rows(df, cols)])
        .groupBy("column_name")
        .agg(
            total("count").alias("count"),
            F.count("value").alias("n_unique"),
            F.min(F.when(F.col("value").isNotNull(), mode_sort_key))["value"].alias(
                "top"
            ),
            F.max("count").alias("freq"),
        )
    )


def level_codes(
    counts: DataFrame, partition_by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Build a label encoding from value counts: ``code`` is each value's 0-based sorted index."""
    numbered = number_rows(
        counts.drop("count"), ["value"], partition_by, name="code", unique=True
    )
    return numbered.withColumn("code", F.col("code") - 1)


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Assign an integer ``code`` to each distinct non-missing value in each column."""
    return level_codes(value_counts(df, cols))
