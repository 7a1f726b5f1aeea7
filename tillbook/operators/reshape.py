"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_by_dataset(
    tables: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Union the tables after an optional ``transform``, with each table's name in ``dataset``."""
    return stack(
        (transform(table) if transform else table).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, table in tables.items()
    )


def concat_columns(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them in parallel."""
    unioned = stack(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass, and return each as a row."""
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))


def label_table(spark: SparkSession, name: str, labels: Sequence[object]) -> DataFrame:
    """Build a DataFrame with ``labels`` in column ``name`` and their 1-based ``ordinal``."""
    labels_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(labels)))
    )
    return labels_df.select(
        (F.col("pos") + 1).alias("ordinal"), F.col("col").alias(name)
    )


def reindex(df: DataFrame, column: str, labels: Sequence[object]) -> DataFrame:
    """Order rows by ``labels``, adding null rows for absent labels and dropping unlisted ones."""
    matched_df = df.filter(F.col(column).isin(*labels))
    other_cols = [name for name in df.columns if name != column]
    return (
        label_table(df.sparkSession, column, labels)
        .join(matched_df, column, "left")
        .select("ordinal", column, *other_cols)
        .orderBy("ordinal")
    )
