"""Quality rules that flag short or repetitive texts and remove per-host boilerplate lines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import named
from tillbook.llm.arrays import let, remove_lines
from tillbook.llm.batches import (
    Words,
    flatten_to_bytes,
    map_slices,
    lengths_to_offsets,
    split_words,
)
from tillbook.llm.documents import (
    WORD_PATTERN,
    FactGetter,
    join_facts,
    document_key,
    unused_column_prefix,
    text_or_empty,
)
from tillbook.llm.steps import materialize_until_exit, working_tables
from tillbook.operators.joins import lookup_with_key_counts, lookup

# The characters that count as symbols.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_WORD_METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for ``apply_quality_rules``.

    A line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents
    and in more than ``max_line_share`` of them. The count guards against false positives on small
    hosts, and the share does so on large ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.005
    max_boilerplate_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Remove each host's boilerplate lines and flag the documents that pass the quality rules.

    Lines are compared after lowercasing, normalising numbers and collapsing whitespace. Lines
    without words are unchanged. Exact duplicates of a text count as one document, so duplication
    alone does not make a text boilerplate. A null host is treated as a separate host.

    Returns every row with cleaned ``text``, the ``text_statistics`` of the input, and:

    - ``base_failed``: the text has too few words, or too many of them in repeated n-grams;
    - ``n_boilerplate_lines``, ``n_boilerplate_words``: the number of lines and words removed;
    - ``depleted``: more than the allowed share of its words was removed;
    - ``kept``: neither ``base_failed`` nor ``depleted`` is true.

    Null or empty texts have counts of 0 and fail, and long texts are processed in full. Null ids
    sort last, duplicate rows get the same result, other columns pass through, and empty input gives
    empty output; see ``documents``.
    """
    host_hash = F.xxhash64(named(host_column), named(host_column).isNull())
    doc_key = document_key(host_hash)
    boilerplate = _find_boilerplate_lines(
        docs.select(doc_key, host_hash.alias("host"), "text"), limits
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive

    def build_quality_columns(fact: FactGetter) -> dict[str, Column]:
        n_removed_words = F.coalesce(fact("words"), F.lit(0))
        exceeds_boilerplate_limit = (
            100 * n_removed_words > limits.max_boilerplate_percent * n_words
        )
        return {
            "text": remove_lines(F.col("text"), fact("numbers")),
            "base_failed": base_failed,
            "n_boilerplate_lines": F.coalesce(
                F.array_size(fact("numbers")), F.lit(0)
            ).cast("long"),
            "n_boilerplate_words": n_removed_words,
            "depleted": exceeds_boilerplate_limit,
            "kept": ~base_failed & ~exceeds_boilerplate_limit,
        }

    return join_facts(
        text_statistics(docs), boilerplate, build_quality_columns, doc_key
    )


def _find_boilerplate_lines(docs: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the boilerplate line ``numbers`` and their total ``words`` per affected ``doc``."""
    line_structs = F.transform(
        F.split(_normalise_text(text_or_empty()), "\n"), _make_line_struct
    )
    distinct_text_count = F.count_distinct("doc.version")
    with working_tables(docs.sparkSession, "line-frequency") as materialize:
        lines = materialize(
            docs.select("doc", "host", F.inline(line_structs)).filter(
                F.col("words") > 0
            )
        )
        line_counts = lines.groupBy("host", "line").agg(
            distinct_text_count.alias("texts"), F.count("*").alias("rows")
        )
        frequent_lines = materialize(
            line_counts.filter(F.col("texts") > limits.max_line_documents)
        )
        host_counts = lines.groupBy("host").agg(distinct_text_count.alias("host_texts"))
        large_hosts = materialize(
            host_counts.filter(F.col("host_texts") > limits.max_line_documents)
        )
        exceeds_max_share = F.col("texts") > limits.max_line_share * F.col("host_texts")
        boilerplate_lines = materialize(
            lookup(frequent_lines, large_hosts, ["host"]).filter(exceeds_max_share)
        )
        matched_lines = lookup_with_key_counts(
            lines, boilerplate_lines, ["host", "line"]
        ).select("doc", "number", "words")
        grouped_by_doc = matched_lines.distinct().groupBy("doc")
        return materialize_until_exit(
            grouped_by_doc.agg(
                F.collect_list("number").alias("numbers"), F.sum("words").alias("words")
            ),
            "boilerplate",
        )


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, replace each number with 0 and collapse whitespace within lines."""
    collapsed = F.regexp_replace(F.lower(text), r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    return F.regexp_replace(collapsed, "[0-9]+", "0")


def _make_line_struct(normalised: Column, number: Column) -> Column:
    line = F.trim(normalised)
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return F.struct(
        number.alias("number"),
        F.xxhash64(line).alias("line"),
        F.when(line != "", n_spaces + 1).otherwise(0).alias("words"),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the quality metrics that depend only on each document's own text.

    - ``n_words``, ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text;
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line.
    """
    temp_column = unused_column_prefix(docs)
    return_schema = ", ".join(f"{name} long" for name in _WORD_METRIC_COLUMNS)
    non_blank_lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    n_dup_lines = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return (
        docs.withColumn(
            temp_column, map_slices(text_or_empty(), _word_counts, return_schema)
        )
        .withColumns({name: F.col(temp_column)[name] for name in _WORD_METRIC_COLUMNS})
        .withColumn("n_dup_lines", n_dup_lines.cast("long"))
        .drop(temp_column)
    )


def _word_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    vocab_bytes, offsets = flatten_to_bytes(words.vocabulary)
    symbol_counts = np.diff(
        lengths_to_offsets(np.isin(vocab_bytes, list(_SYMBOLS)))[offsets]
    )
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_metrics = [
        None,
        lengths[words.codes],
        symbol_counts[words.codes],
        _repeated_ngram_mask(words),
    ]
    totals = [
        np.bincount(words.owners, metric, len(texts)).astype(np.int64)
        for metric in word_metrics
    ]
    return pa.StructArray.from_arrays(totals, _WORD_METRIC_COLUMNS)


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    Candidates are extended one word at a time and pruned as soon as their prefix is unique.
    """
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    prefix_ids = words.owners[starts]
    for offset in range(_REPEAT_WINDOW):
        prefix_keys = (
            prefix_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        prefix_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
