"""Sales segmented by store attributes.

A store with duplicate listings counts once per listing, as in the merged history. Listings are
counted before the join and applied as a weight to avoid join fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import make_struct
from tillbook.functions.missing import all_not_null, nan_to_null
from tillbook.functions.retail import is_trading_day
from tillbook.functions.stats import ratio
from tillbook.operators.correlation import joined_correlations
from tillbook.operators.joins import lookup, null_safe_join
from tillbook.operators.quantiles import MEDIAN, QUARTILES, column_summary, summarise
from tillbook.operators.reshape import aggregate_to_rows
from tillbook.schemas import STORE_CODES
from tillbook.sources.scratch import materialize

DISTANCE_COLUMN = "competition_distance"
SENTINEL_DISTANCE = -1.0


def _count_listings(stores: DataFrame, *attributes: Column | str) -> DataFrame:
    return stores.groupBy("store_id", *attributes).agg(F.count("*").alias("listings"))


def _listing_weight() -> Column:
    return F.coalesce("listings", F.lit(1))


def compute_segment_totals(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate open-day sales by store type, assortment and promotion, with all subtotals.

    ``totalled`` is the grouping ID: bits 4, 2 and 1 mark the respective columns as rolled up.
    """
    store_totals = (
        history.filter(is_trading_day())
        .groupBy("store_id", "promo")
        .agg(F.count("*").alias("n"), F.sum("sales").alias("sales"))
    )
    n_rows = F.sum(F.col("n") * _listing_weight())
    sales = F.sum(F.col("sales") * _listing_weight())
    cube = (
        null_safe_join(
            store_totals, _count_listings(stores, *STORE_CODES), ["store_id"]
        )
        .cube(*STORE_CODES, "promo")
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            n_rows.alias("n_rows"),
            F.count_distinct("store_id").alias("n_stores"),
            sales.alias("total_sales"),
            (sales / n_rows).alias("mean_sales"),
        )
    )
    return cube.select("totalled", *cube.drop("totalled").columns)


def distance_bands(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Summarise open-day sales by competitor distance quartile (``band`` 1-4, or 0 if missing)."""
    distance_stats = column_summary(stores, DISTANCE_COLUMN)
    distance = nan_to_null(stores, DISTANCE_COLUMN)
    band = sum(
        ((distance > distance_stats[name]).cast("int") for name in QUARTILES), F.lit(1)
    )
    bands = materialize(_count_listings(stores, band.alias("band")), "distance-bands")
    unmatched_defaults = {"band": 0, "listings": 1}

    trading_rows = history.filter(is_trading_day()).select("store_id", "sales")
    banded_rows = lookup(trading_rows, bands, ["store_id"]).fillna(unmatched_defaults)
    sales_stats = summarise(banded_rows, ["band"], "sales", MEDIAN, weight="listings")
    store_counts = (
        null_safe_join(trading_rows.select("store_id").distinct(), bands, ["store_id"])
        .fillna(unmatched_defaults)
        .groupBy("band")
        .agg(F.count("store_id").alias("n_stores"))
    )
    return sales_stats.join(store_counts, "band").select(
        "band",
        F.col("count").alias("n_rows"),
        "n_stores",
        F.col("mean").alias("mean_sales"),
        F.col("median").alias("median_sales"),
    )


def monthly_type_trend(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute monthly sales per store type, with year-over-year same-store growth."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("store_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    monthly_sales = (
        history.filter(all_not_null("store_id", "date", "sales"))
        .groupBy("store_id", F.trunc("date", "month").alias("month_start"))
        .agg(F.sum("sales").alias("sales"))
        .withColumn("earlier", F.max("sales").over(prior_year_window))
    )
    sales = F.col("sales") * _listing_weight()
    prior_year_sales = F.col("earlier") * _listing_weight()
    growth = ratio(
        F.sum(F.when(prior_year_sales.isNotNull(), sales)), F.sum(prior_year_sales)
    )
    return (
        monthly_sales.join(
            _count_listings(stores.filter(all_not_null("store_type")), "store_type"),
            "store_id",
        )
        .groupBy("store_type", "month_start")
        .agg(
            F.sum(sales).alias("total_sales"),
            F.count("*").alias("n_stores"),
            F.count("earlier").alias("n_comparable"),
            growth.alias("comparable_ratio"),
        )
    )


def compare_distance_imputations(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare imputation strategies by mean distance and the correlation of distance with sales."""
    distance_stats = column_summary(stores, DISTANCE_COLUMN, MEDIAN)
    fill_values = {
        "none": None,
        "median": distance_stats.median,
        "max": distance_stats.max,
        "special": SENTINEL_DISTANCE,
    }
    fill_exprs = {
        strategy: F.lit(value).cast("double") for strategy, value in fill_values.items()
    }
    imputed = stores.select(
        "store_id",
        *(
            F.coalesce(nan_to_null(stores, DISTANCE_COLUMN), fill).alias(name)
            for name, fill in fill_exprs.items()
        ),
    )
    imputation_stats = aggregate_to_rows(
        imputed,
        (
            make_struct(
                strategy=strategy,
                fill_value=fill,
                n_filled=F.count(strategy) - F.count("none"),
                mean_distance=F.avg(strategy),
            )
            for strategy, fill in fill_exprs.items()
        ),
    )
    correlations = joined_correlations(
        history, imputed, "store_id", [("sales", name) for name in fill_exprs]
    )
    return imputation_stats.join(
        correlations.select("col_y", "r").toDF("strategy", "r_sales"), "strategy"
    )
