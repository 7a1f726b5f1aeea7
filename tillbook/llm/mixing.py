"""Weighted source mixing that fills each source's budget as closely as document lengths allow."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.stats import total
from tillbook.llm.documents import (
    FactGetter,
    join_facts_by_row,
    count_words,
    document_key,
    unused_column_prefix,
    text_or_empty,
)
from tillbook.llm.steps import materialize_until_exit, working_tables
from tillbook.operators.joins import lookup, null_safe_join
from tillbook.operators.ordering import number_rows
from tillbook.operators.skew import row_fingerprint


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    ranked_sources = number_rows(
        docs.select("source").distinct(), ["source"], unique=True
    )
    weight_index = ((F.col("ordinal") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "source", F.get(F.lit([*map(float, weights)]), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute each row's repeat count so that every ``source`` is sampled by its ``weight``.

    The total budget is ``budget_share`` times the corpus size. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed to the others by weight. A
    source contributes as many full epochs as fit its target. For the remainder, its documents are
    counted by length, ``fit_budget`` sets a quota per length, and ``seed`` determines the sample.

    Returns every row with its ``size`` (in words by default), ``source_size``, ``target`` and
    ``repeats``. A source never exceeds its target, and any shortfall is smaller than every
    unselected document. The sample depends on the rows and the seed, not on row order.

    A null source is treated as a separate source. Sources without a positive weight are not
    sampled, and multiple weights for a source are summed. Null or empty texts have size 0, and long
    texts are never split. Duplicate rows all count and are sampled individually. Ids may be null,
    other columns pass through, and empty input gives empty output; see ``documents``.
    """
    length = F.greatest(
        count_words(text_or_empty()) if size is None else size, F.lit(0)
    )
    doc_key = document_key(row_fingerprint(docs))
    stratum_keys = ["source", "size"]
    with working_tables(docs.sparkSession, "mixing") as materialize:
        doc_sizes = materialize(
            docs.select(doc_key, "source", length.cast("long").alias("size"))
        )
        sources = materialize(_build_weighted_histograms(doc_sizes, weights))
        quotas = materialize(
            _compute_quotas(_with_targets(sources, budget_share, max_epochs), seed)
        )
        ranked_docs = number_rows(
            doc_sizes, [F.xxhash64(F.lit(seed), "doc"), "doc"], stratum_keys, "draw"
        )
        grouped_by_doc = lookup(ranked_docs, quotas, stratum_keys).groupBy(
            "doc", "size", "source_size", "target", "epochs"
        )
        sampled_count = F.count_if(F.col("draw") <= F.col("quota")).alias("picks")
        selections = materialize_until_exit(
            grouped_by_doc.agg(sampled_count, F.count("*").alias("rows")), "mix"
        )

    def build_mix_columns(fact: FactGetter) -> dict[str, Column]:
        return {
            **{name: fact(name) for name in ("size", "source_size", "target")},
            "repeats": fact("epochs") + (fact("copy") <= fact("picks")).cast("int"),
        }

    return join_facts_by_row(docs, selections, build_mix_columns, doc_key)


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Build the mixed dataset by emitting each row ``repeats`` times."""
    temp_column = unused_column_prefix(mixed)
    return mixed.withColumn(
        temp_column, F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
    ).drop(temp_column)


def _build_weighted_histograms(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per source with its total size, document length histogram and weight.

    Histograms stay small: a source with n tokens has fewer than 1 + sqrt(2n) distinct lengths.
    """
    histograms = (
        doc_sizes.groupBy("source", "size")
        .agg(F.count("*").alias("documents"))
        .groupBy("source")
        .agg(
            F.sum(F.col("size") * F.col("documents")).alias("source_size"),
            F.sort_array(F.collect_list(F.struct("size", "documents"))).alias(
                "histogram"
            ),
        )
    )
    weight = F.col("weight").cast("double")
    positive_weights = weights.filter((weight > 0) & ~F.isnan(weight))
    source_weights = positive_weights.groupBy("source").agg(
        F.sum(weight).alias("weight")
    )
    return null_safe_join(histograms, source_weights, ["source"]).fillna(
        {"weight": 0.0}
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``, allocated by water-filling.

    The tokens per unit of weight increase until the sources below their cap use up the budget.
    """
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        corpus_size, capped_size, uncapped_weight = sources.agg(
            total(F.col("source_size")),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level = next_level


def _compute_quotas(sources: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of extra documents per source and size."""

    @F.arrow_udf("array<long>")
    def fit_budget_udf(
        lengths: pa.Array, counts: pa.Array, budgets: pa.Array, phases: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (lengths, counts, budgets, phases))
        )
        return pa.array([fit_budget(*row) for row in rows], pa.list_(pa.int64()))

    target_tokens = F.floor("target")
    epoch_size = F.greatest("source_size", F.lit(1))
    phase = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**32)) / 2**32
    source_quotas = sources.withColumns(
        {
            "epochs": ((target_tokens - target_tokens % epoch_size) / epoch_size).cast(
                "int"
            ),
            "size": F.col("histogram.size"),
            "quota": fit_budget_udf(
                "histogram.size",
                "histogram.documents",
                target_tokens % epoch_size,
                phase,
            ),
        }
    )
    quota_per_size = F.inline(F.arrays_zip("size", "quota"))
    return source_quotas.select(
        "source", "source_size", "target", "epochs", quota_per_size
    )


def fit_budget(
    lengths: Sequence[int], counts: Sequence[int], budget: int, phase: float = 0.5
) -> np.ndarray:
    """Return the document count per length that fills ``budget`` without exceeding it.

    ``lengths`` must be ascending. A knapsack alone would be biased towards some lengths, and its DP
    table would grow with the source. Most of the budget is therefore filled by systematic sampling:
    every n-th document by length, starting at offset ``phase`` (0 to 1). That sample deviates from
    its target by less than the maximum length. The knapsack then fills the remainder.
    """
    lengths = np.asarray(lengths, np.int64)
    counts = np.asarray(counts, np.int64)
    fraction = max(budget - 2 * lengths[-1], 0) / max(lengths @ counts, budget, 1)
    sampled_counts = np.diff(
        np.floor(np.cumsum(counts) * fraction + phase).astype(np.int64), prepend=0
    )
    return sampled_counts + bounded_knapsack(
        lengths, counts - sampled_counts, budget - lengths @ sampled_counts
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the item count per length that maximises the total without exceeding ``budget``.

    Uses binary splitting: items of each length are grouped in bundles of 1, 2, 4 and so on, which
    can form any count. Each sum records the first bundle to reach it, which is enough to backtrack.
    """
    reachable = np.zeros(budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(budget + 1, np.int32)
    bundles = []
    for length_index in np.flatnonzero(lengths)[::-1]:
        remaining_items = min(counts[length_index], budget // lengths[length_index])
        bundle_size = 1
        while remaining_items and not reachable[budget]:
            bundle_size = min(bundle_size, remaining_items)
            weight = bundle_size * lengths[length_index]
            new_sums = weight + np.flatnonzero(
                reachable[:-weight] & ~reachable[weight:]
            )
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((length_index, bundle_size))
            remaining_items = remaining_items - bundle_size
            bundle_size = 2 * bundle_size
    selected_counts = np.zeros(len(lengths), np.int64)
    remaining_sum = np.flatnonzero(reachable)[-1]
    while remaining_sum:
        length_index, bundle_size = bundles[backpointers[remaining_sum]]
        selected_counts[length_index] += bundle_size
        remaining_sum -= bundle_size * lengths[length_index]
    return selected_counts
