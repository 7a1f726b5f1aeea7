"""Jobs that load, clean, join and export the inputs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import enrich
from tillbook.operators.ordering import number_rows
from tillbook.operators.quality import cleaning_audit, enrich_audit
from tillbook.operators.records import infer_schemas
from tillbook.operators.reshape import union_by_dataset
from tillbook.preparation import deliveries, inputs, updates, validation
from tillbook.preparation.inputs import FILL_STORE
from tillbook.schemas import HISTORY_LINES, HISTORY_SCHEMA, HORIZON, STORES
from tillbook.sources.csv_files import csv_sink
from tillbook.sources.folders import publish_tables, publishing
from tillbook.sources.lines import read_deliveries, read_delivery
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import (
    read_history,
    read_horizon,
    read_inputs,
    read_reports,
    read_stores,
)

SORTED_EXPORT = "sorted-history"


def _export(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    with publishing(spark, output_dir or new_scratch_path(spark, name)) as staging_dir:
        csv_sink(df, f"{staging_dir}/{name}")
    return df


def export_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    fill_store: str = FILL_STORE,
) -> DataFrame:
    """Parse, clean and join a full delivery of CSV files for downstream forecasting.

    Writes ``sales-meta``, ``future-meta`` and a ``quarantine`` of malformed lines, and returns the
    union of both exports. With ``strict``, a malformed date fails the job before it writes.
    """
    target_dir = output_dir or new_scratch_path(spark, "exports")
    lines = read_deliveries(spark, data_dir)
    history, horizon = deliveries.export_deliveries(
        lines, target_dir, strict, fill_store
    )
    return union_by_dataset({"history": history, "future": horizon})


def prepare_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the cleaned store attributes to the history and export it as ``sales-meta``."""
    enriched = enrich(
        read_history(spark, data_dir), cleaned_store_list(spark, data_dir), "store_id"
    )
    return _export(enriched, output_dir, inputs.HISTORY_EXPORT)


def prepare_future(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fill_store: str = FILL_STORE,
) -> DataFrame:
    """Join the cleaned store attributes to the cleaned horizon and export it as ``future-meta``."""
    horizon = cleaned_horizon(spark, data_dir, fill_store)
    enriched = enrich(horizon, cleaned_store_list(spark, data_dir), "store_id")
    return _export(enriched, output_dir, inputs.HORIZON_EXPORT)


def cleaned_store_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store list with missing competitor distances imputed with the median."""
    return inputs.clean_stores(read_stores(spark, data_dir))


def cleaned_horizon(
    spark: SparkSession, data_dir: str, fill_store: str = FILL_STORE
) -> DataFrame:
    """Return the horizon with null open statuses set to open for ``fill_store``."""
    return inputs.clean_horizon(read_horizon(spark, data_dir), fill_store)


def fill_open_by_habit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each null open status in the horizon with the store's mode for that weekday."""
    return inputs.impute_open_by_weekday_mode(
        read_horizon(spark, data_dir), read_history(spark, data_dir)
    )


def history_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join only the competitor distance to the history, without imputation."""
    history = read_history(spark, data_dir)
    stores = read_stores(spark, data_dir)
    return enrich(history, stores, "store_id", ["competition_distance"])


def clean_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fill_store: str = FILL_STORE,
) -> DataFrame:
    """Write the cleaned horizon and store list; return per-column null counts before and after."""
    raw = read_inputs(spark, data_dir)
    cleaned = inputs.clean_tables(raw, fill_store)
    changed = {name: cleaned[name] for name in (HORIZON, STORES)}
    published = publish_tables(
        spark, changed, output_dir or new_scratch_path(spark, "cleaned")
    )
    return cleaning_audit(raw, {**cleaned, **published})


def validate_merge(
    spark: SparkSession, data_dir: str, fill_store: str = FILL_STORE
) -> DataFrame:
    """Report how joining the store list affects each panel's shape and missing values."""
    panels = inputs.clean_tables(read_inputs(spark, data_dir), fill_store)
    stores = panels.pop(STORES)
    return union_by_dataset(
        panels, lambda panel: enrich_audit(panel, stores, "store_id")
    )


def ingest_history_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new history lines into the typed ``records`` table and quarantine malformed lines."""
    target_dir = output_dir or new_scratch_path(spark, "ingest")
    lines = read_delivery(
        spark, data_dir, HISTORY_LINES, deliveries.next_line_id(spark, target_dir)
    )
    records = deliveries.load_lines(lines, HISTORY_SCHEMA, target_dir)
    return records.select("line_id", *HISTORY_SCHEMA.names)


def load_files_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load external CSV files into a data directory, regardless of column order and whitespace."""
    target_dir = output_dir or new_scratch_path(spark, "typed-inputs")
    return deliveries.load_by_header(read_deliveries(spark, data_dir), target_dir)


def publish_validated_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export at most one valid row per store-day; quarantine the rest with a rejection reason."""
    history = read_history(spark, data_dir)
    stores = read_stores(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "validated")
    return validation.publish_validated(history, stores, target_dir)


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location and rejection reason of each invalid line, for the data provider."""
    return deliveries.find_invalid_lines(read_deliveries(spark, data_dir)).drop("line")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types from all its lines, to detect schema drift."""
    return union_by_dataset(read_deliveries(spark, data_dir), infer_schemas)


def sorted_history_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number history rows by store and date, and export CSV files that sort in the same order."""
    history = read_history(spark, data_dir)
    numbered = number_rows(history, history.columns).select("ordinal", *history.columns)
    return _export(numbered, output_dir, SORTED_EXPORT)


def upsert_day_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest report per store-day into the history table and return the result."""
    target_dir = output_dir or new_scratch_path(spark, "stored-history")
    updates.init_history_table(read_history(spark, data_dir), target_dir)
    return updates.upsert_reports(read_reports(spark, data_dir), target_dir)


def refresh_history_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the enriched history for months affected by reports, and summarise all months."""
    target_dir = output_dir or new_scratch_path(spark, "monthly-export")
    stores = cleaned_store_list(spark, data_dir)
    updates.init_monthly_export(read_history(spark, data_dir), stores, target_dir)
    return updates.refresh_monthly_export(
        read_reports(spark, data_dir), stores, target_dir
    )
