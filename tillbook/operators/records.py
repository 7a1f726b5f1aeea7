"""Parse raw CSV lines into typed records, validating each line independently without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from tillbook.functions.csv_text import (
    MISSING_TOKENS,
    parse_header,
    inferred_type,
    null_if_missing,
    split_record,
    parse_value,
    unquote,
)
from tillbook.functions.labels import make_struct
from tillbook.operators.joins import lookup
from tillbook.schemas import LINES_SCHEMA
from tillbook.sources.scratch import materialize

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"
LINE_POSITION_COLUMNS = ("line_id", "file_name", "line_no")


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line") != "")


def _header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first ``line``, breaking ties by the lowest ``line_id``."""
    first_lines = lines.filter(F.col("line_no") == 1).groupBy("file_name")
    return first_lines.agg(F.min_by("line", "line_id").alias("line"))


def with_headers(lines: DataFrame) -> DataFrame:
    """Add a ``header`` column with each file's column names, unless it already exists."""
    if "header" in lines.columns:
        return lines
    headers = _header_lines(lines).select(
        "file_name", parse_header(F.col("line")).alias("header")
    )
    return lookup(lines, materialize(headers, "headers"), ["file_name"])


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    missing: Sequence[str] = MISSING_TOKENS,
    allow_short: bool = False,
) -> DataFrame:
    """Add each line's ``status``, its first validation error and the typed columns of ``schema``.

    If the lines have a ``header``, fields are matched by name, ignoring unknown names and later
    duplicates. Otherwise they are matched to ``schema`` by position. With ``allow_short``, missing
    trailing fields are null.

    Headers and empty lines are skipped. A rejected line's ``reason`` is ``header`` if its file's
    header lacks a schema column, or ``shape`` if it is not a single record with the expected
    number of fields. Otherwise ``column_name`` is its first invalid column, and the reason is
    ``date`` or ``number``.
    """
    passthrough_cols = LINES_SCHEMA.names
    header = F.col("header") if "header" in lines.columns else F.lit(schema.names)
    positions = [
        (F.array_position(header, name) - 1).cast("int") for name in schema.names
    ]
    text_cols = [F.col(f"_text_{i}") for i in range(len(schema))]
    extra_fields = F.array_size("_fields") - F.array_size(header)
    structure_checks = {
        "header": F.array_min(F.array(*positions)) >= 0,
        "shape": extra_fields <= 0 if allow_short else extra_fields == 0,
    }
    errors = [
        F.when(
            ~check.eqNullSafe(True),
            make_struct(reason=reason, column_name=F.lit(None).cast("string")),
        )
        for reason, check in structure_checks.items()
    ]
    for field, text in zip(schema, text_cols):
        if not isinstance(field.dataType, StringType):
            reason = "date" if isinstance(field.dataType, DateType) else "number"
            is_invalid = text.isNotNull() & F.col(field.name).isNull()
            errors.append(
                F.when(is_invalid, make_struct(reason=reason, column_name=field.name))
            )
    status = (
        F.when(~_is_data_line(), SKIPPED)
        .when(F.col("_fault").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        lines.withColumn("_fields", split_record(F.col("line")))
        .withColumns(
            {
                f"_text_{i}": unquote(F.get("_fields", pos))
                for i, pos in enumerate(positions)
            }
        )
        .withColumns(
            {
                f"_text_{i}": null_if_missing(text, missing)
                for i, text in enumerate(text_cols)
            }
        )
        .withColumns(
            {
                f.name: parse_value(text, f.dataType)
                for f, text in zip(schema, text_cols)
            }
        )
        .withColumn("_fault", F.when(_is_data_line(), F.coalesce(*errors)))
        # Generate the status with explode to block predicate pushdown. A filter on a regular column
        # would be pushed below these projections and repeat the parsing for each field.
        .select(
            *passthrough_cols,
            F.explode(F.array(status)).alias("status"),
            "_fault.*",
            *schema.names,
        )
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the source position and typed values of each accepted line."""
    return parsed.filter(F.col("status") == ACCEPTED).drop(
        "line", "status", "reason", "column_name"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the source position, first validation error and raw text of each rejected line."""
    return parsed.filter(F.col("status") == REJECTED).select(
        *LINE_POSITION_COLUMNS, "reason", "column_name", "line"
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return ``inferred_type``, ``n_records`` and ``n_missing`` per file and header field.

    Only well-formed lines with as many fields as the header count as records. A file without a
    well-formed header produces no rows. Lines are aggregated by file, field count and position
    before the join to the headers, so each task shuffles only a few rows regardless of file size.
    """
    field_keys = ["file_name", "width", "place"]

    def explode_fields(df: DataFrame) -> DataFrame:
        split_df = df.select("file_name", split_record(F.col("line")).alias("fields"))
        field_count = F.array_size("fields").alias("width")
        return split_df.select("file_name", field_count, "fields").select(
            "file_name", "width", F.posexplode_outer("fields").alias("place", "field")
        )

    headers = _header_lines(lines).filter(F.col("line") != "")
    field_stats = (
        explode_fields(lines.filter(_is_data_line()))
        .withColumn("text", null_if_missing(unquote(F.col("field"))))
        .groupBy(field_keys)
        .agg(
            inferred_type(F.col("text")).alias("inferred_type"),
            F.count("*").alias("n_records"),
            F.count_if(F.col("text").isNull()).alias("n_missing"),
        )
    )
    return (
        explode_fields(headers)
        .filter(F.col("place").isNotNull())
        .join(field_stats, field_keys, "left")
        .fillna({"inferred_type": "string", "n_records": 0, "n_missing": 0})
        .select(
            "file_name",
            (F.col("place") + 1).alias("ordinal"),
            unquote(F.col("field")).alias("column_name"),
            "inferred_type",
            "n_records",
            "n_missing",
        )
    )
