"""Upsert daily reports into tables partitioned by month.

Only the partitions affected by the reports are read and rewritten.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.analysis.store_days import drop_null_keys
from tillbook.functions.dates import month_label
from tillbook.functions.missing import all_not_null
from tillbook.functions.stats import total
from tillbook.operators.joins import enrich, sparse_lookup
from tillbook.operators.reshape import stack
from tillbook.preparation.deliveries import QUARANTINE
from tillbook.schemas import HISTORY_SCHEMA, MERGED_SCHEMA, REPORTS_SCHEMA, STORE_DAY
from tillbook.sources import folders
from tillbook.sources.scratch import materialize

HISTORY_TABLE = "history"
MONTHLY_EXPORT = "monthly-history"
APPLIED_REPORTS = "applied-reports"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

_MONTH_FIELD = StructField("month", StringType())
_STORED_HISTORY_SCHEMA = StructType(
    [*REPORTS_SCHEMA, StructField("action", StringType()), _MONTH_FIELD]
)
_MONTHLY_EXPORT_SCHEMA = StructType([*MERGED_SCHEMA, _MONTH_FIELD])
_APPLIED_REPORTS_SCHEMA = StructType([*REPORTS_SCHEMA, _MONTH_FIELD])


def latest_version() -> Column:
    """Return an aggregate for a store-day's latest report, breaking ties by highest report id."""
    value_columns = (name for name in HISTORY_SCHEMA.names if name not in STORE_DAY)
    return F.max(F.struct("received_at", "report_id", *value_columns))


def winning_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each store-day, dropping reports with a null store or date."""
    latest = (
        drop_null_keys(reports)
        .groupBy(*STORE_DAY)
        .agg(latest_version().alias("latest"))
    )
    return latest.select(*STORE_DAY, "latest.*")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_label("date"))


def init_history_table(history: DataFrame, folder: str) -> None:
    """Create the history table in ``folder`` if it does not exist."""
    null_report_columns = {
        name: F.lit(None).cast(REPORTS_SCHEMA[name].dataType)
        for name in ("report_id", "received_at")
    }
    rows = _with_month(history).withColumns(
        {**null_report_columns, "action": F.lit(KEPT)}
    )
    folders.create_table(rows, folder, HISTORY_TABLE, "month")


def upsert_reports(reports: DataFrame, folder: str) -> DataFrame:
    """Upsert reports into the history table and return it with each row's ``action``.

    Each row records its source report and is overwritten only by a later one, so reports can be
    replayed or applied in batches in any order. Those with a null key go to ``quarantine``.
    """
    spark = reports.sparkSession
    path = f"{folder}/{HISTORY_TABLE}"
    null_key_reports = reports.filter(~all_not_null(*STORE_DAY)).distinct()
    folders.append_new(null_key_reports, f"{folder}/{QUARANTINE}", ["report_id"])

    updates = materialize(_with_month(winning_reports(reports)), "winning-reports")
    existing = folders.read_affected_partitions(
        updates, path, _STORED_HISTORY_SCHEMA, "month"
    )
    keys = updates.select(*STORE_DAY)
    action = F.when(F.bool_or(F.col("action") != INSERTED), UPDATED).otherwise(INSERTED)
    upserted = (
        stack([sparse_lookup(existing, keys, STORE_DAY, "left_semi"), updates])
        .groupBy(*STORE_DAY, "month")
        .agg(latest_version().alias("latest"), action.alias("action"))
        .select(*STORE_DAY, "month", "latest.*", "action")
    )
    merged = sparse_lookup(existing, keys, STORE_DAY, "left_anti").unionByName(upserted)
    folders.publish_partitions(merged, path, "month")
    full_history = folders.read_published(spark, path, _STORED_HISTORY_SCHEMA)
    return full_history.select(*HISTORY_SCHEMA.names, "action", "report_id")


def init_monthly_export(history: DataFrame, attributes: DataFrame, folder: str) -> None:
    """Create the monthly export from the history and store ``attributes`` if it does not exist."""
    enriched = _with_month(enrich(history, attributes, "store_id"))
    folders.create_table(enriched, folder, MONTHLY_EXPORT, "month")


def _upsert_applied_reports(reports: DataFrame, path: str) -> DataFrame:
    """Upsert ``reports`` into ``path``; return the latest across all runs for their store-days."""
    incoming = materialize(_with_month(winning_reports(reports)), "winning-reports")
    applied = folders.read_affected_partitions(
        incoming, path, _APPLIED_REPORTS_SCHEMA, "month"
    )
    latest = materialize(
        _with_month(winning_reports(applied.unionByName(incoming))), "latest-reports"
    )
    folders.publish_partitions(latest, path, "month")
    return materialize(
        latest.join(incoming, list(STORE_DAY), "left_semi"), "winning-reports"
    )


def refresh_monthly_export(
    reports: DataFrame, attributes: DataFrame, folder: str
) -> DataFrame:
    """Upsert reports into the monthly export and return a summary of every month.

    Applied reports are stored alongside the export, so a late-arriving older report cannot
    overwrite a newer one. To recover from an interrupted run, rerun with the same reports.
    """
    spark = reports.sparkSession
    path = f"{folder}/{MONTHLY_EXPORT}"

    def summarise_months(count_alias: str) -> DataFrame:
        export = folders.read_published(spark, path, _MONTHLY_EXPORT_SCHEMA)
        return export.groupBy("month").agg(
            F.count("*").alias(count_alias), F.sum("sales").alias("sales")
        )

    updates = _upsert_applied_reports(reports, f"{folder}/{APPLIED_REPORTS}").drop(
        "report_id", "received_at"
    )
    existing = folders.read_affected_partitions(
        updates, path, _MONTHLY_EXPORT_SCHEMA, "month"
    )
    counts_before = materialize(summarise_months("rows_before").drop("sales"), "months")

    unchanged = sparse_lookup(
        existing, updates.select(*STORE_DAY), STORE_DAY, "left_anti"
    )
    refreshed = unchanged.unionByName(enrich(updates, attributes, "store_id"))
    folders.publish_partitions(refreshed, path, "month")

    affected_months = updates.select("month", F.lit(True).alias("touched"))
    return (
        stack([counts_before, summarise_months("rows_after"), affected_months])
        .groupBy("month")
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
            total("sales").alias("sales_after"),
            (F.count("touched") > 0).alias("rewritten"),
        )
    )
