"""Read input tables from a data directory as ``<table_name>.parquet``, falling back to CSV."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.missing import named
from tillbook.schemas import (
    FILE_PATTERNS,
    HISTORY,
    HORIZON,
    INPUT_SCHEMAS,
    REPORTS,
    STORES,
)
from tillbook.sources.csv_files import csv_scan
from tillbook.sources.paths import exists, literal_path


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the table's Parquet path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def parquet_table_exists(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists as Parquet in ``data_dir``."""
    return exists(spark, get_table_path(data_dir, table_name))


def find_csv_paths(spark: SparkSession, data_dir: str, table_name: str) -> list[str]:
    """Recursively search ``data_dir`` for CSV files matching the table's file pattern."""
    pattern = FILE_PATTERNS[table_name]
    uris = spark.read.text(
        data_dir, pathGlobFilter=pattern, recursiveFileLookup=True
    ).inputFiles()
    if not uris:
        raise FileNotFoundError(
            f"{data_dir} holds neither {table_name}.parquet nor {pattern}"
        )
    return [literal_path(uri) for uri in uris]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from Parquet, falling back to its CSV files with the declared schema."""
    if table_name in INPUT_SCHEMAS and not parquet_table_exists(
        spark, data_dir, table_name
    ):
        schema = INPUT_SCHEMAS[table_name]
        df = csv_scan(spark, find_csv_paths(spark, data_dir, table_name), schema)
        return df.select(*schema.names, *map(named, df.drop(*schema.names).columns))
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history, which is expected to have one row per store and day."""
    return read_table(spark, data_dir, HISTORY)


def read_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plan for each store and day of the forecast horizon."""
    return read_table(spark, data_dir, HORIZON)


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stores table, which is expected to have one row per store."""
    return read_table(spark, data_dir, STORES)


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily reports received since the history was extracted."""
    return read_table(spark, data_dir, REPORTS)


def read_panels(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the history and horizon tables, in that order, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in (HISTORY, HORIZON)}


def read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the history, horizon and stores tables, in that order, keyed by table name."""
    return {
        name: read_table(spark, data_dir, name) for name in (HISTORY, HORIZON, STORES)
    }
