"""Read delivered CSV files as numbered raw lines for line-level validation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.records import with_headers
from tillbook.schemas import RECORD_SCHEMAS
from tillbook.sources.paths import absolute_path
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import find_csv_paths, parquet_table_exists, read_table


def read_delivery(
    spark: SparkSession, input_dir: str, dataset: str, first_id: int = 0
) -> DataFrame:
    """Read a dataset's lines from its Parquet table, falling back to its CSV files."""
    if parquet_table_exists(spark, input_dir, dataset):
        return read_table(spark, input_dir, dataset)
    return read_files(
        spark, find_csv_paths(spark, input_dir, dataset), input_dir, first_id
    )


def read_deliveries(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read the history, horizon and store lines, in that order, keyed by dataset."""
    return {
        dataset: read_delivery(spark, input_dir, dataset) for dataset in RECORD_SCHEMAS
    }


def read_files(
    spark: SparkSession, paths: list[str], input_dir: str, first_id: int = 0
) -> DataFrame:
    """Read and number the lines of files under ``input_dir``, allowing multiple tasks per file.

    Spark reads a large file in blocks, and ids are consecutive within a block. A line's number is
    its position in the block plus the line counts of the preceding blocks. Ids start at
    ``first_id``. Each line includes its file's ``header``, so column order may vary by file.
    """
    block_key = ["file_name", "block_start"]
    lines = materialize(
        spark.read.text(paths).select(
            (F.monotonically_increasing_id() + first_id).alias("line_id"),
            _relative_name(absolute_path(spark, input_dir)).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line"),
        ),
        "lines",
    )
    file_window = Window.partitionBy("file_name").orderBy("block_start")
    offsets = (
        lines.groupBy(block_key)
        .agg(F.count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .select(
            *block_key,
            (F.sum("n_lines").over(file_window) - F.col("last_id")).alias("shift")
        )
    )
    line_no = (F.col("line_id") + F.col("shift")).cast("int")
    joined = lines.join(materialize(offsets, "blocks"), block_key)
    return with_headers(
        joined.select("line_id", "file_name", line_no.alias("line_no"), "line")
    )


def _relative_name(base_dir: str) -> Column:
    encoded = F.parse_url("_metadata.file_path", F.lit("PATH"))
    path = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(base_dir.rstrip("/")) + 2))
