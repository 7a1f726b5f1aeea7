"""Column expressions for strict CSV parsing.

Spark's CSV reader tolerates stray quotes, trims numbers and does not report which field failed.
These expressions accept only RFC 4180 records and strictly formatted dates and numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StringType

# Tokens that represent a missing value in input files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")
# Also includes the tokens found in exports from spreadsheets, pandas and C libraries.
ALL_MISSING_TOKENS = (
    *MISSING_TOKENS,
    *("n/a", "nan", "-NaN", "-nan", "None", "<NA>", "#NA", "#N/A", "#N/A N/A"),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_WHOLE_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
SCIENTIFIC_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")


def split_record(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return null unless it is one well-formed record."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_header(line: Column) -> Column:
    """Return the column names in a header line, or null if the line is malformed."""
    return F.transform(split_record(line), unquote)


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*tokens), text)


def parse_value(
    text: Column, data_type: DataType, number_pattern: str = DECIMAL_PATTERN
) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid.

    ``1.0`` is a valid integer. Values of fractional types must match ``number_pattern``.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return F.when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        integer_part = F.substring_index(text, ".", 1)
        return F.when(
            text.rlike(_WHOLE_NUMBER_PATTERN), integer_part.try_cast(data_type)
        )
    if isinstance(data_type, NumericType):
        return F.when(text.rlike(number_pattern), text.try_cast(data_type))
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")


def inferred_type(text: Column, number_pattern: str = DECIMAL_PATTERN) -> Column:
    """Return an aggregate that selects the narrowest of ``INFERRED_TYPES`` fitting all values.

    Nulls represent missing values and require at least ``double``. Empty input yields ``string``.
    """
    type_rank = (
        F.when(text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), 1)
        .when(text.isNull() | text.rlike(number_pattern), 2)
        .otherwise(3)
    )
    return F.element_at(
        F.lit(list(INFERRED_TYPES)), F.coalesce(F.max(type_rank), F.lit(3))
    )
