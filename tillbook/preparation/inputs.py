"""Clean the inputs and join the store attributes onto the history and horizon panels.

History values are never modified. The horizon's ``customers`` stays null: it is unknown at
forecast time, so no model may rely on it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analysis.store_days import drop_null_keys
from tillbook.functions.dates import parse_date, weekday_no
from tillbook.functions.retail import is_closed, is_open
from tillbook.operators.cleaning import fill_where, impute_median
from tillbook.operators.joins import enrich, lookup
from tillbook.schemas import HISTORY, HORIZON, STORES
from tillbook.sources.scratch import materialize

# This store's horizon is known to lack the open status for days on which it normally opens.
FILL_STORE = "store_379"

HISTORY_EXPORT = "sales-meta"
HORIZON_EXPORT = "future-meta"


def clean_horizon(horizon: DataFrame, fill_store: str = FILL_STORE) -> DataFrame:
    """Fill missing ``open`` values with 1 for ``fill_store``; other stores are unchanged."""
    return fill_where(horizon, "open", 1, F.col("store_id") == fill_store)


def clean_stores(stores: DataFrame) -> DataFrame:
    """Impute missing competitor distances with the median, which is robust to their long tail."""
    return impute_median(stores, "competition_distance")


def clean_tables(
    inputs: Mapping[str, DataFrame], fill_store: str = FILL_STORE
) -> dict[str, DataFrame]:
    """Return the three cleaned inputs, keyed by table name."""
    return {
        HISTORY: inputs[HISTORY],
        HORIZON: clean_horizon(inputs[HORIZON], fill_store),
        STORES: clean_stores(inputs[STORES]),
    }


def prepare_forecast_inputs(
    history: DataFrame,
    horizon: DataFrame,
    stores: DataFrame,
    fill_store: str = FILL_STORE,
) -> tuple[DataFrame, DataFrame]:
    """Return the history and the cleaned horizon, each joined with the cleaned store attributes.

    Dates may be passed as strings, in which case a malformed date fails the job.
    """
    attributes = clean_stores(stores)

    def enrich_panel(panel: DataFrame) -> DataFrame:
        return enrich(
            panel.withColumn("date", parse_date(F.col("date"))), attributes, "store_id"
        )

    return enrich_panel(history), enrich_panel(clean_horizon(horizon, fill_store))


def impute_open_by_weekday_mode(horizon: DataFrame, history: DataFrame) -> DataFrame:
    """Impute missing ``open`` values with the mode per store and weekday, and flag ``was_filled``.

    The mode is computed from the history, and ties resolve to open.
    """
    modes = (
        drop_null_keys(history)
        .filter(is_open() | is_closed())
        .groupBy("store_id", weekday_no("date").alias("weekday"))
        .agg(
            (F.count_if(is_open()) >= F.count_if(is_closed())).cast("int").alias("open")
        )
    )
    has_status = F.col("open").isNotNull()
    missing = (
        horizon.filter(~has_status)
        .drop("open")
        .withColumn("weekday", weekday_no("date"))
    )
    imputed = lookup(
        missing, materialize(modes, "habits"), ["store_id", "weekday"]
    ).drop("weekday")
    unchanged = horizon.filter(has_status).withColumn("was_filled", F.lit(False))
    return unchanged.unionByName(imputed.withColumn("was_filled", has_status))
