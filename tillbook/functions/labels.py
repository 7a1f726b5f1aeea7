"""Expressions for labelling and reshaping values."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_values(column: Column, labels: Mapping[object, str]) -> Column:
    """Map each value to its label, casting unmapped values to string."""
    cases = [F.when(column == value, label) for value, label in labels.items()]
    return F.coalesce(*cases, column.cast("string"))


def make_struct(**fields: object) -> Column:
    """Build a struct from the given columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row per record, with one column per field."""
    return F.inline(F.array(*records))


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, avoiding the per-element JVM calls made by ``lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
