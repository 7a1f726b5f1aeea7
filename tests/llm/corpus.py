"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, sample_dir, tuples
from tillbook.functions.missing import named
from tillbook.llm.documents import WORD_PATTERN

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc id version start stop rows count spans tokens host line words group draw picks "
    "row copy tie key label _own_ _own_doc _salt _lots _lot _range a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` random words. Different seeds produce different words."""
    rng = random.Random(repr(seed))
    return " ".join("".join(rng.choices("abcdefghiñop", k=7)) for _ in range(n_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    df = make_df(
        spark, rows_with_source, "doc_id long, text string, source string"
    ).repartition(2)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, asserting that ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = tuples(df.select(*columns, *map(named, CONFLICTING_COLUMNS)))
    assert all(list(row[len(columns) :]) == CONFLICTING_COLUMNS for row in rows)
    return [row[: len(columns)] for row in rows]


def sorted_distinct_docs(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the distinct ``(doc_id, text)`` pairs, sorted by id with nulls last."""
    return sorted(
        {tuple(row[:2]) for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in the smallest sample dataset as tuples."""
    table = pq.read_table(
        f"{sample_dir('sf0.001')}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
