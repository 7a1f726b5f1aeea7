"""Jobs that analyse sales per store."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analysis import series, stores
from tillbook.operators.effects import daily_totals, rolling_mean
from tillbook.operators.trimming import trim_outliers
from tillbook.sources.tables import read_history


def store_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by median trading-day sales, with distribution statistics for each."""
    return stores.summarise_store_sales(read_history(spark, data_dir))


def store_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open days with sales outside their store's IQR fences."""
    return stores.find_sales_outliers(read_history(spark, data_dir))


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's normal sales by trimming IQR outliers until convergence."""
    return trim_outliers(
        stores.filter_trading_rows(read_history(spark, data_dir)), "store_id", "sales"
    )


def store_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily sales totals with a seven-row rolling mean."""
    totals = daily_totals(
        read_history(spark, data_dir), "date", "sales", by=["store_id"]
    )
    return rolling_mean(totals, "date", "sales", partition_by=["store_id"])


def weekly_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history into totals per store and ISO week."""
    return series.compute_weekly_totals(read_history(spark, data_dir))


def store_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each store's opening frequency and sales by weekday."""
    return stores.build_weekday_profiles(read_history(spark, data_dir))


def store_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure promotion lift per store, both overall and controlling for weekday."""
    return stores.promo_lift(read_history(spark, data_dir))


def customers_sales_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales on customers for each store to estimate marginal sales per customer."""
    return stores.regress_sales_on_customers(read_history(spark, data_dir))


def store_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales autocorrelation at daily, weekly and yearly lags."""
    return series.compute_autocorrelation(read_history(spark, data_dir))


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove weekly seasonality from each series so that adjacent days are comparable."""
    return series.weekly_decomposition(read_history(spark, data_dir))


def store_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely change point in each store's sales, e.g. a refit or new competitor."""
    return series.detect_level_shifts(read_history(spark, data_dir))


def similar_stores(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find each store's nearest neighbours by weekly sales pattern."""
    return stores.find_similar_stores(read_history(spark, data_dir), peers)


def store_weekday_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster stores by weekly sales pattern so that similar stores can be planned together."""
    return stores.cluster_by_weekly_pattern(read_history(spark, data_dir), k)
