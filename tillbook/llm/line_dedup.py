"""Removing runs of lines that the corpus has had before. Only built-in functions are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import indices, let, merge_spans, remove_lines
from tillbook.llm.documents import (
    ASCII_WHITESPACE,
    DIGEST_COLUMNS,
    FactGetter,
    join_facts,
    digest_columns,
    document_key,
    text_or_empty,
)
from tillbook.llm.steps import materialize_until_exit, working_tables
from tillbook.operators.joins import lookup_with_key_counts


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line covered by a window of consecutive lines that also occurs earlier.

    Earlier means in a document with a smaller id, or further up in the same one. Windows overlap
    and are judged on the input. Lines are compared without the blanks around them. Blank lines
    take no place in a window, and go only if they lie inside a removed one.

    Every row is returned, with ``text`` shortened, ``removed_lines`` as merged spans (``start``
    from 0, ``stop`` exclusive) and ``n_removed_lines``. A later copy is left without words. A text
    that is null, empty or shorter than a window stays as it is, and long ones are read whole. A
    null id comes last, repeated rows get the same result, other columns pass through, and an empty
    table stays empty; see ``documents``.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    place = F.struct("doc", "start")
    with working_tables(docs.sparkSession, "line-dedup") as store:
        keyed = docs.select(document_key(), "text")
        windows = store(keyed.select("doc", F.inline(_hash_line_windows(window))))
        counted = windows.groupBy(DIGEST_COLUMNS).agg(
            F.count("*").alias("rows"), F.min(place).alias("earliest")
        )
        repeated = store(counted.filter(F.col("rows") > 1))
        later = lookup_with_key_counts(windows, repeated, DIGEST_COLUMNS).filter(
            place != F.col("earliest")
        )
        spans = merge_spans(F.collect_set(F.struct("start", "stop")))
        covered = materialize_until_exit(
            later.groupBy("doc").agg(spans.alias("spans")), "repeated-lines"
        )
    return join_facts(docs, covered, _build_deduplicated_columns)


def _hash_line_windows(size: int) -> Column:
    """The windows of the row's text: the lines that each one spans, and its digest."""

    def numbered(line: Column, number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(ASCII_WHITESPACE)).alias("line"), number.alias("number")
        )

    def window(lines: Column, first: Column) -> Column:
        members = [F.get(lines, first + step) for step in range(size)]
        return F.struct(
            members[0].number.alias("start"),
            (members[-1].number + 1).alias("stop"),
            *digest_columns(*(member.line for member in members)),
        )

    every_line = F.transform(F.split(text_or_empty(), "\n"), numbered)
    return let(
        F.filter(every_line, lambda entry: entry.line != ""),
        lambda lines: F.transform(
            indices(F.size(lines) - size + 1), lambda i: window(lines, i)
        ),
    )


def _build_deduplicated_columns(fact: FactGetter) -> dict[str, Column]:
    spans = fact("spans")
    numbers = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.stop - 1))
    )
    return {
        "text": remove_lines(F.col("text"), numbers),
        "removed_lines": F.coalesce(spans, F.array()),
        "n_removed_lines": F.coalesce(F.array_size(numbers), F.lit(0)).cast("long"),
    }
