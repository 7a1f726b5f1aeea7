"""Statistical expressions that return null when undefined, not an error or numerical noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IQR_MULTIPLIER = 1.5


def total(column: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def share(condition: Column) -> Column:
    """Aggregate: return the fraction of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("int"))


def is_non_constant(column: Column) -> Column:
    """Aggregate: return whether there are at least two distinct values.

    Compares the minimum and maximum because variance is subject to rounding error.
    """
    return F.min(column) < F.max(column)


def clamp(column: Column, lower: float, upper: float) -> Column:
    """Clamp values to ``[lower, upper]``. Unlike ``least``, this preserves nulls."""
    return F.when(column < lower, lower).when(column > upper, upper).otherwise(column)


def correlation(covariance: Column, variance_x: Column, variance_y: Column) -> Column:
    """Compute the correlation from a covariance and two variances, clamped to [-1, 1]."""
    return clamp(F.try_divide(covariance, F.sqrt(variance_x * variance_y)), -1, 1)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: return Pearson's r over non-null pairs, or null if either side is constant."""
    both_not_null = x.isNotNull() & y.isNotNull()
    x = F.when(both_not_null, x)
    y = F.when(both_not_null, y)
    r = correlation(F.covar_pop(x, y), F.covar_pop(x, x), F.covar_pop(y, y))
    return F.when(is_non_constant(x) & is_non_constant(y), r)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``, or return null if the latter is not positive."""
    return numerator / F.when(denominator > 0, denominator)


def fences(
    q1: Column, q3: Column, iqr_multiplier: float = IQR_MULTIPLIER
) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, beyond which a value is an outlier."""
    margin = iqr_multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def clamp_non_negative(column: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(column < 0, 0.0).otherwise(column)


def scale_round(column: Column, scale: float = 1, digits: int | None = None) -> Column:
    """Multiply by ``scale``, then round half-even to ``digits`` decimal places if given."""
    scaled = column * scale
    if digits is None:
        return scaled
    # Multiplication can shift an exact tie by one ULP; the inner rounding corrects this.
    return F.bround(F.bround(scaled, digits + 11), digits)
