"""Names and schemas of the input tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

HISTORY = "store_days"
HORIZON = "future_days"
STORES = "store_meta"
REPORTS = "day_reports"

HISTORY_LINES = "history_lines"
HORIZON_LINES = "future_lines"
STORES_LINES = "meta_lines"

STORE_DAY = ("store_id", "date")
MEASURES = ("sales", "customers")
FLAGS = ("open", "promo", "state_holiday", "school_holiday")
STORE_CODES = ("store_type", "assortment")

# state_holiday codes: 0 = none, a = public holiday, b = spring festival, c = year-end holiday.
NO_HOLIDAY = "0"
STATE_HOLIDAYS = ("a", "b", "c")

HISTORY_SCHEMA = StructType(
    [
        StructField("store_id", StringType()),
        StructField("date", DateType()),
        StructField("sales", LongType()),
        StructField("customers", LongType()),
        StructField("open", IntegerType()),
        StructField("promo", IntegerType()),
        StructField("state_holiday", StringType()),
        StructField("school_holiday", IntegerType()),
    ]
)

HORIZON_SCHEMA = StructType(
    [field for field in HISTORY_SCHEMA if field.name != "sales"]
)

STORES_SCHEMA = StructType(
    [
        StructField("store_id", StringType()),
        StructField("store_type", StringType()),
        StructField("assortment", StringType()),
        StructField("competition_distance", DoubleType()),
    ]
)

# The history joined with the store attributes.
MERGED_SCHEMA = StructType([*HISTORY_SCHEMA, *STORES_SCHEMA[1:]])

REPORTS_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *HISTORY_SCHEMA,
    ]
)

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

INPUT_SCHEMAS = {
    HISTORY: HISTORY_SCHEMA,
    HORIZON: HORIZON_SCHEMA,
    STORES: STORES_SCHEMA,
}

# The schema used to parse each dataset's raw CSV lines.
RECORD_SCHEMAS = {
    HISTORY_LINES: HISTORY_SCHEMA,
    HORIZON_LINES: HORIZON_SCHEMA,
    STORES_LINES: STORES_SCHEMA,
}

# Glob patterns for the CSV files that can be read in place of each table.
FILE_PATTERNS = {
    **dict.fromkeys((HISTORY, HISTORY_LINES), "{history,sales}*.csv"),
    **dict.fromkeys((HORIZON, HORIZON_LINES), "future*.csv"),
    **dict.fromkeys((STORES, STORES_LINES), "{stores,meta}*.csv"),
}
