"""Jobs that profile the input columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analysis.audits import first_rows
from tillbook.functions.stats import scale_round
from tillbook.operators import profile
from tillbook.operators.reshape import union_by_dataset
from tillbook.schemas import FLAGS, HISTORY, HORIZON, STORE_CODES, STORES
from tillbook.sources.tables import read_history, read_inputs, read_stores


def _existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the three inputs."""
    return union_by_dataset(read_inputs(spark, data_dir), profile.table_shape)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each input column with its data type and its non-null and null counts."""
    return union_by_dataset(read_inputs(spark, data_dir), profile.schema_profile)


def preview_history(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` history rows, ordered by date and store."""
    return first_rows(read_history(spark, data_dir), n)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev and five-number summary per numeric column, to spot anomalies."""
    tables = {
        HISTORY: read_history(spark, data_dir),
        STORES: read_stores(spark, data_dir),
    }
    return union_by_dataset(tables, profile.describe_numeric)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each string column in the history."""
    return profile.describe_categorical(read_history(spark, data_dir))


def named_store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct non-null store IDs in each input."""
    inputs = read_inputs(spark, data_dir)
    return union_by_dataset(inputs, lambda df: profile.distinct_count(df, "store_id"))


def distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum competitor distance."""
    return profile.column_range(read_stores(spark, data_dir), "competition_distance")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank flag and code values, including nulls only for the history's holiday code."""
    counts = union_by_dataset(
        read_inputs(spark, data_dir),
        lambda df: profile.value_counts(
            df, _existing_columns(df, *FLAGS, *STORE_CODES), False
        ),
    )
    is_history_holiday = (F.col("dataset") == HISTORY) & (
        F.col("column_name") == "state_holiday"
    )
    filtered_counts = counts.filter(F.col("value").isNotNull() | is_history_holiday)
    return profile.rank_by_frequency(filtered_counts, ["dataset", "column_name"])


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flag and store code proportions, showing the history's ``open`` as a percentage."""
    inputs = read_inputs(spark, data_dir)
    flags = ["open", "promo", "school_holiday"]
    shares = union_by_dataset(
        {
            HISTORY: profile.value_shares(inputs[HISTORY], flags),
            HORIZON: profile.value_shares(inputs[HORIZON], flags),
            STORES: profile.value_shares(inputs[STORES], STORE_CODES, digits=4),
        }
    )
    is_history_open = (F.col("dataset") == HISTORY) & (F.col("column_name") == "open")
    percentage = scale_round(F.col("share"), scale=100, digits=2)
    return shares.withColumn(
        "shown", F.when(is_history_open, percentage).otherwise(F.col("shown"))
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build integer label encodings for store IDs, holiday codes and store codes, per dataset."""
    categorical_columns = ("store_id", "state_holiday", *STORE_CODES)
    counts = union_by_dataset(
        read_inputs(spark, data_dir),
        lambda df: profile.value_counts(
            df, _existing_columns(df, *categorical_columns)
        ),
    )
    return profile.level_codes(counts, ["dataset", "column_name"])
