"""Read and write CSV files with headers as typed DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tillbook.functions.csv_text import (
    ALL_MISSING_TOKENS,
    SCIENTIFIC_NUMBER_PATTERN,
    inferred_type,
    null_if_missing,
    parse_value,
)
from tillbook.functions.missing import named
from tillbook.operators.reshape import stack
from tillbook.sources.paths import literal_path

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    missing: Sequence[str] = ALL_MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files expected to be well-formed; ``missing`` lists the tokens to read as null.

    Columns are matched by each file's header, so column order may differ between files. Columns
    not in ``schema`` remain strings, and a value that cannot be parsed as its type fails the job.
    Without a schema, one extra pass infers the types from all rows. ``multi_line`` allows line
    breaks inside quotes, but limits parallelism to one task per file. To quarantine malformed
    lines instead of failing, use ``sources.lines``.
    """
    dfs = [
        spark.read.csv(
            files,
            mode="FAILFAST",
            multiLine=multi_line,
            enforceSchema=False,
            **_CSV_OPTIONS,
        )
        for files in _files_by_header(spark, path)
    ]
    raw = stack(dfs)
    untyped = raw.select(
        *(null_if_missing(named(name), missing).alias(name) for name in raw.columns)
    )
    if schema is None:
        inferred = (
            inferred_type(named(name), SCIENTIFIC_NUMBER_PATTERN)
            for name in untyped.columns
        )
        types = dict(
            zip(untyped.columns, map(DataType.fromDDL, untyped.agg(*inferred).first()))
        )
    else:
        for df in dfs:
            if missing_columns := [
                name for name in schema.names if name not in df.columns
            ]:
                raise ValueError(
                    f"The header {df.columns} lacks the columns {missing_columns}"
                )
        types = {field.name: field.dataType for field in schema}
    return untyped.select(
        *(_convert(name, types.get(name, StringType())) for name in untyped.columns)
    )


def _files_by_header(
    spark: SparkSession, path: str | list[str]
) -> list[str | list[str]]:
    """Group files by header line, since Spark's CSV reader supports only one header per read."""
    lines = spark.read.text(path)
    if len(lines.inputFiles()) < 2:
        return [path]
    first_blocks = lines.filter(
        (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")
    )
    line_id = F.monotonically_increasing_id().alias("place")
    numbered = first_blocks.select("_metadata.file_path", "value", line_id)
    # Aggregating strings would sort all lines. Aggregating ids needs only one entry per file.
    header_ids = (
        numbered.groupBy("file_path").agg(F.min("place").alias("place")).select("place")
    )
    groups = (
        numbered.join(F.broadcast(header_ids), "place", "left_semi")
        .groupBy("value")
        .agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    )
    return sorted([*map(literal_path, group.files)] for group in groups.collect()) or [
        path
    ]


def _convert(name: str, data_type: DataType) -> Column:
    text = named(name)
    message = F.concat(
        F.lit(f"Malformed {data_type.simpleString()} in column {name}: "), text
    )
    error = F.when(text.isNotNull(), F.raise_error(message))
    return F.coalesce(
        parse_value(text, data_type, SCIENTIFIC_NUMBER_PATTERN), error
    ).alias(name)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header.

    Strings are written as is, nulls as empty fields and empty strings as ``""``. To replace an
    existing export, write to the staging path that ``folders.publishing`` yields.
    """
    df.write.csv(path, nullValue="", emptyValue='""', **_CSV_OPTIONS)
