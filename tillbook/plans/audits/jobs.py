"""Data quality jobs. Report jobs write all report tables and return the summary table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analysis import audits, readiness, suspects
from tillbook.functions.retail import is_closed
from tillbook.functions.stats import total
from tillbook.operators import key_sets, quality
from tillbook.operators.continuity import series_sizes
from tillbook.operators.profile import schema_profile
from tillbook.operators.reshape import union_by_dataset
from tillbook.schemas import MEASURES, STORE_DAY
from tillbook.sources.folders import publish_tables
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.tables import (
    read_history,
    read_horizon,
    read_inputs,
    read_panels,
    read_stores,
)


def _publish(
    spark: SparkSession, report: audits.Report, output_dir: str | None
) -> DataFrame:
    return publish_tables(
        spark, report, output_dir or new_scratch_path(spark, "report")
    )["summary"]


def audit_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit all three inputs for shape, missing values, continuity and store ID consistency."""
    inputs = read_inputs(spark, data_dir)
    profiles = materialize(union_by_dataset(inputs, schema_profile), "columns")
    report = {
        "summary": audits.build_input_findings(inputs, profiles),
        "columns": profiles,
    }
    return _publish(spark, report, output_dir)


def inspect_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the history's size, date range, gaps, duplicates and sales on closed days."""
    return _publish(
        spark, audits.build_history_report(read_history(spark, data_dir)), output_dir
    )


def inspect_future(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the forecast horizon for panel balance, duplicates and missing values."""
    return _publish(
        spark, audits.build_horizon_report(read_horizon(spark, data_dir)), output_dir
    )


def inspect_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the store list for duplicates and nulls, which a join would propagate to the panels."""
    return _publish(
        spark, audits.build_store_list_report(read_inputs(spark, data_dir)), output_dir
    )


def explore_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sales chart tables; return the weekday, promotion and holiday bar chart data."""
    report = audits.build_exploration_report(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )
    return _publish(spark, report, output_dir)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value count for each input column that has missing values."""
    return quality.missing_report(read_inputs(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input's stores, missing values and duplicate rows."""
    inputs = read_inputs(spark, data_dir)
    return union_by_dataset(inputs, lambda df: quality.quality_summary(df, "store_id"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each input."""
    return union_by_dataset(read_inputs(spark, data_dir), quality.duplicate_rows)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates by key: store-day for the panels and store ID for the store list."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        if "date" not in df.columns:
            return quality.duplicate_keys(df, ["store_id"])
        return series_sizes(df, *STORE_DAY).agg(
            total("duplicate_keys").alias("n_duplicates")
        )

    return union_by_dataset(read_inputs(spark, data_dir), count_duplicates)


def duplicate_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each panel's duplicate store-days and the columns with conflicting values."""
    panels = read_panels(spark, data_dir)
    return union_by_dataset(
        panels, lambda panel: quality.find_duplicate_days(panel, *STORE_DAY)
    )


def closed_day_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For sales and customers separately, count closed days where the value is not 0."""
    return quality.rule_violations(read_history(spark, data_dir), is_closed(), MEASURES)


def future_customers_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ``customers`` values in the horizon, which rule it out as a forecast feature."""
    return quality.column_availability(read_horizon(spark, data_dir), "customers")


def future_missing_open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the horizon rows with a null open status."""
    return quality.rows_with_null(read_horizon(spark, data_dir), "open")


def store_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct store IDs in each input, treating null as a distinct value."""
    return key_sets.key_set_sizes(read_inputs(spark, data_dir), "store_id")


def store_sets_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair of inputs has the same set of store IDs."""
    return key_sets.key_sets_equal(read_inputs(spark, data_dir), "store_id")


def store_coverage_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores missing from the store list and listed stores that have no history."""
    return audits.find_coverage_mismatches(read_inputs(spark, data_dir))


def store_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted IDs that match a listed ID except for case, whitespace, accents or a note."""
    stores = read_stores(spark, data_dir)
    panels = read_panels(spark, data_dir)
    return union_by_dataset(
        panels, lambda panel: suspects.find_id_variants(panel, stores)
    )


def stuck_sales_runs(
    spark: SparkSession, data_dir: str, min_days: int = 7
) -> DataFrame:
    """Find stores that report identical sales on consecutive open days."""
    return suspects.find_constant_sales_runs(read_history(spark, data_dir), min_days)


def store_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all quality checks per store and flag whether it is ready for forecasting."""
    return readiness.build_quality_scorecard(*read_inputs(spark, data_dir).values())


def covariate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each flag's distribution shift between the history and the horizon, per store."""
    return readiness.covariate_shift(
        read_history(spark, data_dir), read_horizon(spark, data_dir)
    )
