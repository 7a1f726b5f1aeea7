"""Missing value imputation. These operators are idempotent and never add or drop rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import nan_to_null
from tillbook.operators.quantiles import MEDIAN, column_summary


def fill_where(
    df: DataFrame, column: str, value: object, condition: Column
) -> DataFrame:
    """Fill missing values in ``column`` with ``value``, only in rows matching ``condition``."""
    should_fill = condition & nan_to_null(df, column).isNull()
    return df.withColumn(column, F.when(should_fill, value).otherwise(F.col(column)))


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Cast ``column`` to double and fill missing values with its exact median, if one exists.

    The median is computed eagerly so that downstream actions do not recompute it.
    """
    median = column_summary(df, column, MEDIAN).median
    filled = F.coalesce(
        nan_to_null(df, column).cast("double"), F.lit(median).cast("double")
    )
    return df.withColumn(column, filled)
