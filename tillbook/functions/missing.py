"""Helpers for missing values: null in any column, and NaN in floating-point columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return column ``name`` of ``df`` with NaN replaced by null, so that aggregates skip it."""
    column = named(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(column), column)
    return column


def all_not_null(*names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return reduce(and_, (named(name).isNotNull() for name in names), F.lit(True))


def is_distinct_from(column: Column, expected: object) -> Column:
    """Return true where ``column`` differs from ``expected``. Unlike ``!=``, this is null-safe."""
    return ~column.eqNullSafe(expected)
