"""Detect well-formed but suspicious values: misspelt store IDs and runs of constant sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analysis.store_days import compute_open_day_means
from tillbook.functions.missing import all_not_null, is_distinct_from
from tillbook.operators.skew import hot_key_condition, spread

_OUTER_WHITESPACE_PATTERN = r"\A[\t-\r\p{Z}]+|[\t-\r\p{Z}]+\z"


def _normalise_store_id() -> Column:
    """Strip any parenthesised suffix, trim whitespace, and collate to ignore case and accents."""
    trimmed = F.regexp_replace(
        F.substring_index("store_id", "(", 1), _OUTER_WHITESPACE_PATTERN, ""
    )
    return F.collate(trimmed, "UNICODE_CI_AI").alias("plain")


def find_id_variants(panel: DataFrame, stores: DataFrame) -> DataFrame:
    """Find IDs that match the store list only after normalisation, with their row counts.

    ``listed_id`` is the smallest matching ID in the store list; ``n_spellings`` counts the matches.
    """
    listed_ids = stores.select("store_id").filter(all_not_null("store_id")).distinct()
    spellings = listed_ids.groupBy(_normalise_store_id()).agg(
        F.min("store_id").alias("listed_id"), F.count("*").alias("n_spellings")
    )
    return (
        panel.groupBy("store_id")
        .agg(F.count("*").alias("n_rows"))
        .join(listed_ids, "store_id", "left_anti")
        .select("*", _normalise_store_id())
        .join(spellings, "plain")
        .drop("plain")
    )


def find_constant_sales_runs(history: DataFrame, min_days: int = 7) -> DataFrame:
    """Find each store's runs of at least ``min_days`` consecutive open days with identical sales.

    Closed and missing days neither count towards a run nor end it.
    """
    is_hot_key = hot_key_condition(history, ["store_id"])
    # Pre-aggregation barely reduces non-skewed stores, so shuffle their raw rows just once.
    non_skewed_rows = spread(history.filter(~is_hot_key), ["store_id"], history.count())
    runs = _find_equal_sales_runs(compute_open_day_means(non_skewed_rows)).unionByName(
        _find_equal_sales_runs(compute_open_day_means(history.filter(is_hot_key)))
    )
    return runs.filter(F.col("n_days") >= min_days)


def _find_equal_sales_runs(daily_sales: DataFrame) -> DataFrame:
    """Find all runs of equal sales from their boundary rows, avoiding per-run aggregation state."""
    store_window = Window.partitionBy("store_id").orderBy("date")
    boundaries = daily_sales.withColumns(
        {
            "place": F.row_number().over(store_window).cast("long"),
            "starts": is_distinct_from(
                F.col("sales"), F.lag("sales").over(store_window)
            ),
            "ends": is_distinct_from(
                F.col("sales"), F.lead("sales").over(store_window)
            ),
        }
    ).filter(F.col("starts") | F.col("ends"))

    def value_at_run_start(name: str) -> Column:
        return F.when(F.col("starts"), F.col(name)).otherwise(
            F.lag(name).over(store_window)
        )

    return (
        boundaries.select(
            "store_id",
            value_at_run_start("date").alias("start_date"),
            F.col("date").alias("end_date"),
            (F.col("place") - value_at_run_start("place") + 1).alias("n_days"),
            "sales",
            "ends",
        )
        .filter("ends")
        .drop("ends")
    )
