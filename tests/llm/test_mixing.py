import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, results, read_sample_rows, words
from tests.support import assert_rows_equal, make_df, sample_dir, tuples
from tillbook.llm import jobs
from tillbook.llm.mixing import (
    bounded_knapsack,
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    repeat_rows,
)


def expected_targets(sizes, weights, budget_ratio=1.5, max_epochs=2):
    """Compute per-source targets, redistributing the excess until no source exceeds its cap."""
    targets, budget, remaining_sources = (
        {},
        budget_ratio * sum(sizes.values()),
        set(sizes),
    )
    while remaining_sources:
        per_weight = (budget - sum(targets.values())) / sum(
            weights[s] for s in remaining_sources
        )
        over_cap = {
            s
            for s in remaining_sources
            if per_weight * weights[s] > max_epochs * sizes[s]
        }
        targets |= {
            s: min(per_weight * weights[s], max_epochs * sizes[s])
            for s in over_cap or remaining_sources
        }
        remaining_sources -= targets.keys()
    return targets


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 30), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_bounded_knapsack_maximizes_sum_within_budget(histogram, budget):
    lengths, counts = np.array(sorted(histogram.items())).T
    sums = {
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    }
    selected_counts = bounded_knapsack(lengths, counts, budget)
    assert all(selected_counts <= counts)
    assert lengths @ selected_counts == max(total for total in sums if total <= budget)


def test_fit_budget_is_exact_and_preserves_length_distribution_for_large_source():
    lengths = np.arange(50, 20_000, 7)
    counts = 10**13 // lengths**2
    budget = lengths @ counts * 3 // 10 + 1
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 0.3, atol=1e-3)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in ("a", None, "é", "Z", "a", "")]
    )
    expected = [("", 3.0), ("Z", 1.0), ("a", 2.0), ("é", 3.0), (None, 1.0)]
    assert_rows_equal(assign_cyclic_weights(docs, (3, 1, 2)), expected)


@pytest.mark.usefixtures("large_data_routes")
def test_mix_sources_meets_targets_on_edge_cases_regardless_of_row_order(spark):
    rng = random.Random(0)
    rows = [
        (i, "w " * rng.randint(1, 40), rng.choice(["a", "a", "b", None]))
        for i in range(200)
    ]
    rows += [(None, "one", "copies")] * 900
    rows += [(-1, None, "a"), (-2, "", "blank"), (-3, "w w", "small")]
    rows += [(-4, "w " * 9_000, "unlisted")]
    weights = {
        "a": 4.0,
        "b": 0.5,
        None: 1.0,
        "copies": 1.0,
        "blank": 1.0,
        "small": 9.0,
        "unlisted": 0,
    }
    weight_rows = [*weights.items()][:-1] + [("absent", 5.0), ("a", None)]

    def run_mix(rows, seed):
        weights_df = make_df(spark, weight_rows, "source string, weight double")
        return mix_sources(documents(spark, rows), weights_df, 0.35, 2, seed)

    mixed_df = run_mix(rows, seed=1)
    actual = results(mixed_df, "doc_id", "source", "size", "target", "repeats")
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = expected_targets(sizes, weights, 0.35)
    for _, source, size, target, repeats in actual:
        assert target == pytest.approx(targets[source])
        assert 0 <= repeats <= 2
        sampled_sizes[source] += size * repeats
    assert len(actual) == len(rows)
    assert dict(sampled_sizes) == {
        source: int(target) for source, target in targets.items()
    }
    assert repeat_rows(mixed_df).count() == sum(row[-1] for row in actual)

    selection = Counter((row[0], row[-1]) for row in actual)
    assert (
        Counter(results(run_mix(rows[::-1], seed=1), "doc_id", "repeats")) == selection
    )
    assert Counter(results(run_mix(rows, seed=2), "doc_id", "repeats")) != selection


def test_empty_input_returns_no_rows(spark):
    assert jobs.with_production_mix(documents(spark, [])).isEmpty()


def test_job_is_within_one_document_of_each_target(spark):
    rows = read_sample_rows("documents", "doc_id", "text", "source")
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = expected_targets(
        sizes, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted(sizes))}
    )
    actual = tuples(jobs.source_mix(spark, sample_dir("sf0.001")))
    expected = [
        (i, len(words(text)), sizes[s], float(targets[s])) for i, text, s in rows
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for _, size, _, _, sampled_words, source, _ in actual:
        assert sampled_words in (0, size, 2 * size)
        sampled_sizes[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        0 <= targets[source] - sampled_sizes[source] < max_doc_sizes[source]
        for source in sizes
    )
