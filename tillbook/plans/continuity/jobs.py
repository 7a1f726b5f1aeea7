"""Jobs that detect, measure and fill gaps in each store's daily time series."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analysis import readiness, series
from tillbook.operators import continuity
from tillbook.operators.ordering import recent_history
from tillbook.operators.reshape import union_by_dataset
from tillbook.preparation.inputs import FILL_STORE
from tillbook.schemas import STORE_DAY
from tillbook.sources.tables import read_history, read_horizon, read_panels


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date, last date and date count for each panel."""
    panels = read_panels(spark, data_dir)
    return union_by_dataset(
        panels, lambda panel: continuity.date_coverage(panel, "date")
    )


def continuity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected day counts over each store's date range."""
    return continuity.continuity_report(read_history(spark, data_dir), *STORE_DAY)


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores that were checked and those whose history has gaps."""
    return continuity.gap_summary(continuity_report(spark, data_dir))


def gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores by number of missing days."""
    counts = continuity.gap_distribution(continuity_report(spark, data_dir))
    return counts.toDF("missing_days", "number_of_stores")


def first_gapped_stores(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` stores with gaps, ordered by ID, as examples to investigate."""
    return continuity.first_gapped_keys(
        continuity_report(spark, data_dir), "store_id", n
    )


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of consecutive missing days per store, to distinguish lost reports from outages."""
    return continuity.gap_runs(read_history(spark, data_dir), *STORE_DAY)


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing store-day, for following up on missing reports."""
    return continuity.missing_dates(read_history(spark, data_dir), *STORE_DAY)


def isolated_store_days(
    spark: SparkSession, data_dir: str, min_distance: int = 28
) -> DataFrame:
    """Find isolated store-days (e.g. from a POS clock reset), which create spurious gaps."""
    return continuity.isolated_dates(
        read_history(spark, data_dir), *STORE_DAY, min_distance
    )


def dense_store_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dates from an earlier week, for models that need gap-free daily series."""
    return series.fill_missing_dates(read_history(spark, data_dir))


def closure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closures of a week or more, with the store's sales in the two weeks before and after."""
    return series.closure_spells(read_history(spark, data_dir))


def future_rows_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's horizon rows with a non-null date."""
    return continuity.observations_per_key(read_horizon(spark, data_dir), *STORE_DAY)


def future_panel_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise horizon row counts per store and count the stores at the maximum."""
    balance = continuity.panel_balance(read_horizon(spark, data_dir), *STORE_DAY)
    return balance.withColumnRenamed("n_keys", "n_stores")


def horizon_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each store's horizon is complete and starts immediately after its history."""
    return readiness.check_horizon_alignment(
        read_history(spark, data_dir), read_horizon(spark, data_dir)
    )


def recent_store_history(
    spark: SparkSession, data_dir: str, store: str = FILL_STORE, n: int = 30
) -> DataFrame:
    """Return a store's latest ``n`` observations, oldest first, to show its opening pattern."""
    history = read_history(spark, data_dir)
    return recent_history(
        history, "store_id", store, "date", readiness.REQUIRED_VALUE_COLUMNS, n
    )


def missing_open_context(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Return the latest observations for each store with a null open status in the horizon."""
    history = read_history(spark, data_dir)
    horizon = read_horizon(spark, data_dir)
    return readiness.missing_open_context(history, horizon, n)
