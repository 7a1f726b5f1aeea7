"""Jobs that run the operators on the tables in a data directory with production settings.

Where the full output would be as large as the corpus, a job reports counts and SHA-256 digests
instead, which can be used to compare two runs or two implementations.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm import chat, mixing, secret_scan
from tillbook.llm.bpe.codec import build_codec
from tillbook.llm.html_text import extract_main_text
from tillbook.llm.jaccard import jaccard_join
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.quality import apply_quality_rules
from tillbook.llm.substring_dedup import dedup_substrings
from tillbook.llm.top_k import quantize, top_k
from tillbook.sources.tables import read_table

_TOKENIZER_FILE = "byte_bpe_50k.json"
_CONVERSATION_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


def with_token_ids(docs: DataFrame, tokenizer: str = "") -> DataFrame:
    """Add each text's token ``ids`` and the text ``decoded`` from them.

    ``tokenizer`` is the tokenizer file path. It defaults to the 50k vocabulary in
    ``TOKENIZER_DIR``.
    """
    codec = build_codec(
        docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    )
    tokenized = docs.withColumn("ids", codec.round_trip(F.col("text")))
    return tokenized.withColumns(
        {name: F.col("ids")[name] for name in ("ids", "decoded")}
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str = "") -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenized = with_token_ids(read_table(spark, data_dir, "documents"), tokenizer)
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, window: int = 3
) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"), window)
    return deduplicated.select("doc_id", "text", "n_removed_lines")


def deduplicated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Remove long duplicate substrings; report removal counts and a digest of the retained text."""
    deduplicated = dedup_substrings(read_table(spark, data_dir, "documents"), min_bytes)
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the length, repetition and per-source boilerplate rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_boilerplate_words",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, spans, and a digest of known-format spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(docs)
    )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ","
        )

    known_format_spans = F.filter("secrets", lambda span: span.kind != "random")
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(known_format_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def with_production_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 1.5x the corpus and at most 2 epochs."""
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    return mixing.mix_sources(docs, weights, budget_share=1.5, max_epochs=2, seed=seed)


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Report how many words each document adds to the mix, with its source's size and target."""
    mixed = with_production_mix(read_table(spark, data_dir, "documents"), seed)
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash their turns and loss text.

    SHA-256 cannot be partially aggregated, so each conversation's windows are hashed in order.
    """
    windows = chat.parse_windows(chat.format_chats(turns))
    turn_texts = F.transform(
        "new_turns", lambda t: F.concat_ws("", t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    digest_inputs = windows.select(
        F.col("conv_id").cast("long"),
        "first_turn",
        F.size("new_turns").alias("turns"),
        F.array_join(turn_texts, "").alias("spoken"),
        "loss_text",
        F.length("text").alias("chars"),
    )
    schema = to_arrow_schema(StructType.fromDDL(_CONVERSATION_DIGEST_SCHEMA))

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(digests, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    sorted_inputs = digest_inputs.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_inputs.mapInArrow(digest_batches, _CONVERSATION_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        turns_hash.update(window["spoken"].encode())
        loss_hash.update(window["loss_text"].encode())
        n_turns += window["turns"]
        loss_chars += len(window["loss_text"])
        formatted_chars += window["chars"]
        n_windows += 1
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with their loss masks."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``every``.

    All embeddings are quantized to steps of 1/256 before the search.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    corpus = vectors.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_k(corpus.where(F.col("vec_id") % every == 0), corpus, k)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (80% Jaccard similarity on 5-word shingles) and count their links."""
    joined = jaccard_join(read_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")
