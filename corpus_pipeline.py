"""Pipeline from raw documents to a tokenized training mix. Part of ``tillbook.llm``.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of column names. Every stage processes long
texts without truncation, orders null ids last, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.missing import named
from tillbook.llm.documents import WORD_PATTERN, text_or_empty
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.jobs import with_production_mix, with_token_ids
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.mixing import repeat_rows
from tillbook.llm.quality import apply_quality_rules
from tillbook.llm.steps import materialize_until_exit, working_tables
from tillbook.sources.tables import read_table

# The columns that the operators read.
_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def _protect_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that operator outputs cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _OPERATOR_INPUT_COLUMNS else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from ``result`` and restore their original names."""
    return result.select(*map(named, _protect_passthrough_columns(docs).columns)).toDF(
        *docs.columns
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after text has been removed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or heavily stripped documents.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return _update_char_counts(
        _restore_columns(
            apply_quality_rules(_protect_passthrough_columns(docs)).filter("kept"), docs
        )
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line windows and drop documents left with no words.

    Null and empty texts pass through unchanged. Duplicate rows have the same lines removed.
    """
    emptied_by_dedup = (F.col("n_removed_lines") > 0) & ~text_or_empty().rlike(
        WORD_PATTERN
    )
    return _update_char_counts(
        _restore_columns(
            dedup_lines(_protect_passthrough_columns(docs)).filter(~emptied_by_dedup),
            docs,
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, linked by Jaccard similarity >= 0.8 on 5-word shingles.

    All rows with null or empty text are kept. Other duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix weights, emitting each row zero, one or two times.

    A null source is treated as a separate source. Null and empty texts appear only in full epochs.
    """
    return _restore_columns(
        repeat_rows(with_production_mix(_protect_passthrough_columns(docs))), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text, treating null as empty."""
    return with_token_ids(docs.select(*_OPERATOR_INPUT_COLUMNS)).select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with working_tables(spark, "pipeline") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_until_exit(
            final_stage(spark, docs, sf_dir), final_stage_name
        )
