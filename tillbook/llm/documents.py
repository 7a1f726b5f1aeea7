"""Shared conventions and helpers for document operators.

A document table has an integer ``doc_id``, a ``text``, and any number of other columns.

- Null text is treated as empty, and long text is never truncated. Empty input yields empty output.
- Documents are ordered by id, nulls last. Different texts with the same id are distinct documents,
  in an arbitrary but deterministic order.
- Rows with the same id and text are one document, and each row gets that document's result.
- Other columns pass through regardless of name, unless an output column of that name replaces them.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_with_key_counts
from tillbook.operators.ordering import number_rows
from tillbook.operators.skew import max_group_rows, salt_hot_rows

# Word separators, and a regular expression that matches one word.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<id:long,version:long>"
# The two halves of a digest. A single 64-bit hash would collide across billions of values.
DIGEST_COLUMNS = ["digest_high", "digest_low"]

_MAX_DOC_ID = 2**63 - 1
# Far more salt values than range partitions, so identical rows can be split at any boundary.
_TIE_BREAKERS = 2**30

FactGetter = Callable[[str], Column]


def text_or_empty(name: str = "text") -> Column:
    """Return the named column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def count_words(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def digest_columns(*cols: Column | str) -> list[Column]:
    """Hash ``cols`` into the two ``DIGEST_COLUMNS``."""
    return [F.xxhash64(F.lit(name), *cols).alias(name) for name in DIGEST_COLUMNS]


def document_key(*extra_cols: Column) -> Column:
    """Build the ``doc`` key, which identifies and orders documents even with null or duplicate ids.

    Its ``version`` is a hash of the text and of any ``extra_cols`` that further distinguish rows.
    """
    doc_id = F.col("doc_id").cast("long")
    version = F.xxhash64(text_or_empty(), *extra_cols)
    sort_id = F.coalesce(doc_id, F.lit(_MAX_DOC_ID))
    # The type must exactly match a materialized key's, or Spark shuffles again after joining on it.
    return F.struct(sort_id, version).cast(KEY_TYPE).alias("doc")


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefix = "_own_"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix


def join_facts(
    docs: DataFrame,
    facts: DataFrame,
    derive_columns: Callable[[FactGetter], Mapping[str, Column]],
    join_key: Column | None = None,
) -> DataFrame:
    """Left join ``docs`` to ``facts`` and add the columns returned by ``derive_columns``.

    ``facts`` has at most one row per ``doc``. ``derive_columns`` receives a function that looks up
    a fact column by name, which is null for unmatched documents. Fact columns are prefixed so they
    cannot collide with the columns of ``docs``.

    Facts grow with the corpus, so they are never broadcast. They are far smaller than the texts, so
    they are the build side of a shuffle hash join that streams the texts without a sort or spill.
    """
    prefix = unused_column_prefix(docs)
    prefixed_facts = facts.toDF(*(prefix + name for name in facts.columns)).hint(
        "shuffle_hash"
    )
    keyed = docs.withColumn(
        prefix + "doc", document_key() if join_key is None else join_key
    )
    derived = derive_columns(lambda name: F.col(prefix + name))
    return (
        keyed.join(prefixed_facts, prefix + "doc", "left")
        .withColumns(derived)
        .drop(*prefixed_facts.columns)
    )


def join_facts_by_row(
    docs: DataFrame,
    facts: DataFrame,
    derive_columns: Callable[[FactGetter], Mapping[str, Column]],
    join_key: Column | None = None,
) -> DataFrame:
    """Like ``join_facts``, with an extra fact ``copy``: the 1-based row number within a document.

    ``facts`` is a materialized table with each document's row count in ``rows``. Sorting is skipped
    if there are no duplicate rows. If a document has too many rows for a single window partition,
    the rows are numbered with a range-partitioned sort instead.
    """
    max_rows_per_doc = facts.agg(F.max("rows")).first()[0] or 1
    if max_rows_per_doc == 1:
        return join_facts(
            docs, facts.withColumn("copy", F.lit(1)), derive_columns, join_key
        )
    keyed = docs.select(
        document_key() if join_key is None else join_key, F.struct("*").alias("row")
    )
    if max_rows_per_doc <= max_group_rows(docs.sparkSession):
        row_number = F.row_number().over(Window.partitionBy("doc").orderBy(F.lit(0)))
        joined = keyed.join(facts, "doc", "left").withColumn("copy", row_number)
    else:
        salted = salt_hot_rows(keyed, F.lit(True), _TIE_BREAKERS, "tie")
        numbered = number_rows(salted, ["tie"], ["doc"], "copy", unique=True)
        joined = lookup_with_key_counts(numbered, facts, ["doc"], "left")
    prefix = unused_column_prefix(docs)
    prefixed_names = {name: prefix + name for name in (*facts.columns, "copy")}
    flattened = joined.withColumnsRenamed(prefixed_names).select(
        "row.*", *prefixed_names.values()
    )
    return flattened.withColumns(
        derive_columns(lambda name: F.col(prefixed_names[name]))
    ).drop(*prefixed_names.values())
