"""Ingest delivered CSV lines and quarantine the malformed ones."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.concurrency import run_in_parallel
from tillbook.functions.csv_text import ALL_MISSING_TOKENS
from tillbook.operators.records import (
    LINE_POSITION_COLUMNS,
    accepted_records,
    parse_lines,
    rejected_lines,
    with_headers,
)
from tillbook.operators.reshape import union_by_dataset
from tillbook.preparation.inputs import (
    FILL_STORE,
    HISTORY_EXPORT,
    HORIZON_EXPORT,
    prepare_forecast_inputs,
)
from tillbook.schemas import HISTORY_LINES, INPUT_SCHEMAS, LINES_SCHEMA, RECORD_SCHEMAS
from tillbook.sources.csv_files import csv_sink
from tillbook.sources.folders import (
    append_new,
    finish_publishing,
    publish_tables,
    publishing,
    read_published,
)
from tillbook.sources.scratch import materialize

RECORDS = "records"
QUARANTINE = "quarantine"


class MalformedDateError(ValueError):
    """Raised when a delivered line contains a date that cannot be parsed."""


def find_invalid_lines(lines: Mapping[str, DataFrame]) -> DataFrame:
    """Return the lines of each dataset that would be rejected, with their first error."""
    parsed = {
        dataset: parse_lines(df, RECORD_SCHEMAS[dataset])
        for dataset, df in lines.items()
    }
    return union_by_dataset(parsed, rejected_lines)


def _materialize_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse, keeping the raw text only for rejected lines."""
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line"))
    return materialize(parsed.withColumn("line", rejected_text), "parsed-lines")


def _materialize_by_kind(parsed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    tasks = {
        dataset: partial(_materialize_parsed_lines, df)
        for dataset, df in parsed.items()
    }
    return run_in_parallel(parsed[HISTORY_LINES].sparkSession, tasks)


def next_line_id(spark: SparkSession, folder: str) -> int:
    """Return an id greater than every line id that ``load_lines`` has written to ``folder``."""
    max_id = -1
    for name in (RECORDS, QUARANTINE):
        finish_publishing(spark, f"{folder}/{name}")
        ids = read_published(spark, f"{folder}/{name}", LINES_SCHEMA[:1])
        max_id = ids.agg(F.greatest(F.max("line_id"), F.lit(max_id))).first()[0]
    return max_id + 1


def load_lines(lines: DataFrame, schema: StructType, folder: str) -> DataFrame:
    """Append valid lines to ``records`` and the rest to ``quarantine``; return all typed records.

    Lines are keyed by file name, line number and a hash of their text, so reloading the same files
    is idempotent, while a new file that reuses an old name is still loaded.
    """
    parsed = _materialize_parsed_lines(
        parse_lines(lines, schema).withColumn("line_hash", F.xxhash64("line"))
    )
    line_key = ["file_name", "line_no"]
    append_new(rejected_lines(parsed), f"{folder}/{QUARANTINE}", [*line_key, "line"])
    return append_new(
        accepted_records(parsed), f"{folder}/{RECORDS}", [*line_key, "line_hash"]
    )


def load_by_header(lines: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Load the three deliveries into a data folder and return their records by ``dataset``.

    Parsing is lenient, to support files from other tools: it accepts any column order, all common
    missing-value tokens, and missing trailing fields. Lines that still fail go to ``quarantine``.
    """
    parse_lenient = partial(parse_lines, missing=ALL_MISSING_TOKENS, allow_short=True)
    parsed = _materialize_by_kind(
        {
            dataset: parse_lenient(with_headers(lines[dataset]), schema)
            for dataset, schema in RECORD_SCHEMAS.items()
        }
    )
    tables = {
        f"{name}.parquet": accepted_records(df).drop(*LINE_POSITION_COLUMNS)
        for name, df in zip(INPUT_SCHEMAS, parsed.values(), strict=True)
    }
    rejected = union_by_dataset(parsed, rejected_lines)
    publish_tables(rejected.sparkSession, {**tables, QUARANTINE: rejected}, folder)
    return union_by_dataset(parsed, accepted_records).drop("file_name", "line_no")


def export_deliveries(
    lines: Mapping[str, DataFrame],
    folder: str,
    strict: bool = False,
    fill_store: str = FILL_STORE,
) -> tuple[DataFrame, DataFrame]:
    """Parse, clean and join the three deliveries; export and return the history and the horizon.

    Both exports and the quarantine table replace the previous output in a single commit.
    With ``strict``, a malformed date fails the job before anything is written to ``folder``.
    """
    spark = lines[HISTORY_LINES].sparkSession
    parsed = _materialize_by_kind(
        {
            dataset: parse_lines(lines[dataset], schema)
            for dataset, schema in RECORD_SCHEMAS.items()
        }
    )
    rejected = union_by_dataset(parsed, rejected_lines)
    if strict:
        _raise_on_malformed_dates(rejected)
    tables = (
        accepted_records(df).drop(*LINE_POSITION_COLUMNS) for df in parsed.values()
    )
    history, horizon = prepare_forecast_inputs(*tables, fill_store)
    with publishing(spark, folder) as staging:
        writes = {
            HISTORY_EXPORT: partial(csv_sink, history, f"{staging}/{HISTORY_EXPORT}"),
            HORIZON_EXPORT: partial(csv_sink, horizon, f"{staging}/{HORIZON_EXPORT}"),
            QUARANTINE: partial(rejected.write.parquet, f"{staging}/{QUARANTINE}"),
        }
        run_in_parallel(spark, writes)
    return history, horizon


def _raise_on_malformed_dates(rejected: DataFrame) -> None:
    bad_row = (
        rejected.filter(F.col("reason") == "date")
        .orderBy("file_name", "line_no")
        .first()
    )
    if bad_row:
        raise MalformedDateError(
            f"Malformed date in {bad_row.file_name}, line {bad_row.line_no}: {bad_row.line}"
        )
