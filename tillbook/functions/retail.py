"""Predicates on store-day rows, shared by the audits, analyses, models and streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.missing import is_distinct_from
from tillbook.schemas import STATE_HOLIDAYS


def is_open() -> Column:
    """Return whether the store was open, or null if unknown."""
    return F.col("open") == 1


def is_closed() -> Column:
    """Return whether the store was closed, or null if unknown."""
    return F.col("open") == 0


def is_trading_day() -> Column:
    """Return whether the store was open and has non-null sales."""
    return is_open() & F.col("sales").isNotNull()


def is_active_while_closed() -> Column:
    """Return whether the store was closed but its sales or customers are non-zero or null."""
    return is_closed() & (
        is_distinct_from(F.col("sales"), 0) | is_distinct_from(F.col("customers"), 0)
    )


def planned_event_flags() -> dict[str, Column]:
    """Return 0/1 indicators for events known in advance, keyed by name. Null flags map to 0."""
    conditions = {
        "promo": F.col("promo") == 1,
        "state_holiday": F.col("state_holiday").isin(*STATE_HOLIDAYS),
        "school_holiday": F.col("school_holiday") == 1,
    }
    return {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }
