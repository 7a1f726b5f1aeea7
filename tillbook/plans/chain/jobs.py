"""Jobs for exploratory analysis of sales across all stores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analysis import chain, segments
from tillbook.functions.labels import label_values
from tillbook.functions.retail import is_open
from tillbook.operators import correlation, distribution, effects
from tillbook.operators.sampling import sample_n
from tillbook.schemas import MEASURES
from tillbook.sources.tables import read_history, read_stores


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per date with a seven-row rolling mean."""
    return chain.sales_trend(read_history(spark, data_dir))


def peak_days(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top dates by sales relative to the preceding four weeks, with their events."""
    return chain.peak_days(read_history(spark, data_dir), n)


def store_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a daily demand index, controlling for which stores reported on each date."""
    return chain.store_and_day_effects(read_history(spark, data_dir))


def open_status_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of sales and customers by open status; closed days should be 0."""
    return effects.group_ranges(read_history(spark, data_dir), "open", MEASURES)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by weekday."""
    return effects.weekday_profile(read_history(spark, data_dir), "date", "sales")


def weekday_profile_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by weekday, for open days only."""
    return effects.weekday_profile(
        read_history(spark, data_dir), "date", "sales", is_open()
    )


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chain-wide mean, median and standard deviation of sales by promotion status."""
    return effects.group_effect(read_history(spark, data_dir), "promo", "sales")


def _promo_means(history: DataFrame, condition: Column | None) -> DataFrame:
    label = label_values(F.col("promo"), chain.PROMO_LABELS).alias("label")
    return effects.group_mean(history, "promo", "sales", condition).select(
        "promo", label, "mean_sales"
    )


def promo_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by promotion status, with labels."""
    return _promo_means(read_history(spark, data_dir), None)


def promo_mean_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by promotion status, with labels, for open days only."""
    return _promo_means(read_history(spark, data_dir), is_open())


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of sales by holiday code."""
    return effects.group_effect(read_history(spark, data_dir), "state_holiday", "sales")


def holiday_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by holiday code."""
    return effects.group_mean(read_history(spark, data_dir), "state_holiday", "sales")


def holiday_mean_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by holiday code on open days, to exclude the effect of closures."""
    return effects.group_mean(
        read_history(spark, data_dir), "state_holiday", "sales", is_open()
    )


def holiday_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each holiday's effect into closures and demand relative to the store's baseline."""
    return chain.compare_holidays_to_baseline(read_history(spark, data_dir))


def sales_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of historical sales with equal-width bins."""
    return distribution.histogram(read_history(spark, data_dir), "sales", bins)


def sales_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for sales, so plotting does not require the raw rows."""
    return distribution.box_stats(read_history(spark, data_dir), "sales")


def sales_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with sales outside the chain-wide IQR fences."""
    return distribution.box_outliers(read_history(spark, data_dir), "sales")


def scatter_sample(
    spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of the history, small enough to plot."""
    return sample_n(read_history(spark, data_dir), n, seed)


def customers_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between customers and sales over the full history."""
    return correlation.pearson(read_history(spark, data_dir), "customers", "sales")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of candidate features and sales, for a heatmap."""
    return chain.correlations(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate features by correlation with sales, from most positive to most negative."""
    return correlation.correlation_ranking(correlation_matrix(spark, data_dir), "sales")


def segment_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube of trading-day sales by store type, assortment and promotion."""
    return segments.compute_segment_totals(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )


def monthly_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales totals per store type, with like-for-like year-over-year growth."""
    return segments.monthly_type_trend(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )


def distance_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open-day sales across the quartiles of competitor distance."""
    return segments.distance_bands(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )


def distance_imputation_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputation strategies for null distances: none, median, maximum and sentinel."""
    history = read_history(spark, data_dir)
    stores = read_stores(spark, data_dir)
    return segments.compare_distance_imputations(history, stores)
