"""Jobs that trade a small, bounded error for a single scan and minimal shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label
from tillbook.functions.missing import all_not_null
from tillbook.functions.retail import is_open
from tillbook.operators import sketches
from tillbook.schemas import STORE_DAY
from tillbook.sources.tables import read_history

PERCENTS = (1, 25, 50, 75, 99)
WHOLE_PERIOD = "all"


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate open-day sales quantiles per month and overall, within 0.1% rank error."""

    def period_labels(month: Column) -> list[Column]:
        return [month_label(month), F.lit(WHOLE_PERIOD)]

    df = read_history(spark, data_dir).filter(is_open() & all_not_null("date"))
    return sketches.approx_quantiles(
        df, F.trunc("date", "month"), period_labels, "sales", PERCENTS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store, store-day and sales value counts per period, to track coverage."""

    def period_labels(month: Column) -> list[Column]:
        return [month_label(month), F.date_format(month, "yyyy"), F.lit(WHOLE_PERIOD)]

    df = read_history(spark, data_dir).filter(all_not_null("date"))
    metrics = {
        "n_stores": ["store_id"],
        "n_store_days": STORE_DAY,
        "n_sales_values": ["sales"],
    }
    return sketches.approx_distinct_counts(
        df, F.trunc("date", "month"), period_labels, metrics
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.015
) -> DataFrame:
    """Estimate each history column's heavy hitters, to detect placeholders and skewed keys."""
    history = read_history(spark, data_dir)
    return sketches.approx_frequent_values(history, history.columns, min_share)
