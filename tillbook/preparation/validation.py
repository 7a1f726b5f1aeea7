"""Enforce data quality checks: publish valid rows and quarantine the rest with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null, nan_to_null
from tillbook.functions.retail import is_active_while_closed
from tillbook.functions.stats import total
from tillbook.operators.joins import lookup
from tillbook.operators.quality import split_duplicate_day_candidates
from tillbook.operators.reshape import stack
from tillbook.operators.skew import max_group_rows, spread
from tillbook.preparation.deliveries import QUARANTINE
from tillbook.preparation.inputs import clean_stores
from tillbook.schemas import HISTORY_SCHEMA, STORE_CODES, STORE_DAY, STORES_SCHEMA
from tillbook.sources.csv_files import csv_scan, csv_sink
from tillbook.sources.folders import publishing
from tillbook.sources.scratch import materialize

VALIDATED_EXPORT = "validated-history"
PUBLISHED = "published"

_STORE_ATTRIBUTES = STORES_SCHEMA.names[1:]


class RowCountMismatchError(RuntimeError):
    """Raised when the export and quarantine row counts do not add up to that of the history."""


def validate_history(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every row, and the cleaned store attributes to published rows.

    The first matching rule sets the verdict: ``missing_key``; ``copy``, for exact duplicates after
    the first; ``conflict``, if another row for the store-day differs; ``unlisted_store``;
    ``ambiguous_store``, if the store has conflicting records; ``closed_with_sales``;
    ``missing_value``; otherwise ``published``.
    """
    columns = HISTORY_SCHEMA.names
    history = history.select(*columns)
    # Only rows whose store-day key may be duplicated need to be compared with each other.
    candidates, unique_rows = split_duplicate_day_candidates(history, *STORE_DAY)
    versions = materialize(
        candidates.groupBy(columns).agg(F.count("*").alias("n_rows")), "versions"
    )
    version_counts = versions.groupBy(*STORE_DAY).agg(F.count("*").alias("n_versions"))
    conflicts = materialize(version_counts.filter(F.col("n_versions") > 1), "conflicts")
    deduplicated = lookup(versions.drop("n_rows"), conflicts, STORE_DAY)
    rows = stack([unique_rows, deduplicated, _explode_duplicates(versions)])
    verdict = (
        F.when(~all_not_null(*STORE_DAY), "missing_key")
        .when(F.col("copy") > 1, "copy")
        .when(F.col("n_versions") > 1, "conflict")
        .when(~all_not_null("n_listings"), "unlisted_store")
        .when(F.col("n_listings") > 1, "ambiguous_store")
        .when(is_active_while_closed(), "closed_with_sales")
        .when(~all_not_null(*columns), "missing_value")
        .otherwise(PUBLISHED)
    )
    enriched = lookup(
        rows, _summarise_store_listings(stores), ["store_id"], keys_like=history
    )
    attributes = (
        F.when(F.col("verdict") == PUBLISHED, F.col(name)).alias(name)
        for name in _STORE_ATTRIBUTES
    )
    return enriched.withColumn("verdict", verdict).select(
        *columns, *attributes, "verdict"
    )


def _explode_duplicates(versions: DataFrame) -> DataFrame:
    """Explode each row into duplicates with ``copy`` from 2 to ``n_rows``, in bounded chunks."""
    columns = HISTORY_SCHEMA.names
    chunk_size = max_group_rows(versions.sparkSession)
    n_rows = F.col("n_rows")
    chunk_start = F.col("first")
    chunk_starts = F.explode(F.sequence(F.lit(2), n_rows, F.lit(chunk_size)))
    chunks = versions.filter(n_rows > 1).withColumn("first", chunk_starts)
    n_duplicates = versions.agg(total(n_rows - 1)).first()[0]
    copy_no = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, n_rows))
    )
    return spread(chunks, [*columns, "first"], n_duplicates).select(
        *columns, copy_no.alias("copy")
    )


def _summarise_store_listings(stores: DataFrame) -> DataFrame:
    """Return each store's distinct record count before imputation, and its cleaned attributes."""
    raw_attributes = F.struct(*STORE_CODES, nan_to_null(stores, "competition_distance"))
    per_store = clean_stores(stores.withColumn("as_listed", raw_attributes)).groupBy(
        "store_id"
    )
    attributes = (F.min(name).alias(name) for name in _STORE_ATTRIBUTES)
    summary = per_store.agg(
        F.count_distinct("as_listed").alias("n_listings"), *attributes
    )
    return materialize(summary, "listings")


def publish_validated(history: DataFrame, stores: DataFrame, folder: str) -> DataFrame:
    """Export valid rows as CSV, quarantine the rest, and return all rows with their verdicts.

    The staged output is read back and replaces the previous output only if row counts reconcile.
    """
    spark = history.sparkSession
    validated = materialize(validate_history(history, stores), "verdicts")
    is_valid = F.col("verdict") == PUBLISHED
    export = validated.filter(is_valid).drop("verdict")
    with publishing(spark, folder) as staging:
        csv_sink(export, f"{staging}/{VALIDATED_EXPORT}")
        validated.filter(~is_valid).write.parquet(f"{staging}/{QUARANTINE}")
        staged = csv_scan(
            spark, f"{staging}/{VALIDATED_EXPORT}", export.schema, multi_line=True
        )
        written = staged.count() + spark.read.parquet(f"{staging}/{QUARANTINE}").count()
        if written != (expected := history.count()):
            raise RowCountMismatchError(
                f"{written} rows were written for a history of {expected}"
            )
    return validated
