import random
import string
from itertools import combinations

import pytest

from tests.llm.corpus import documents, random_text, results, read_sample_rows, words
from tests.support import assert_rows_equal, make_df, sample_dir, tuples
from tillbook.llm import jaccard, jobs
from tillbook.llm.components import connected_components
from tillbook.llm.jaccard import drop_near_duplicates, jaccard_join
from tillbook.llm.steps import working_tables

COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, width=5, threshold_pct=80):
    word_lists = [
        words((text or "").translate(ASCII_LOWERCASE_TABLE)) for _, text in rows
    ]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in word_lists
    ]
    link_counts = [0] * len(rows)
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in components
    ]
    return [
        (row[0], len(shingles), *rest)
        for row, shingles, *rest in zip(rows, shingle_sets, component_ids, link_counts)
    ]


def make_near_duplicate_texts():
    """Generate texts by repeatedly applying small edits drawn from a small vocabulary.

    This puts many pairs on either side of the similarity threshold.
    """
    rng, texts = random.Random(0), []
    vocabulary = random_text("drift", 60).split()
    for _ in range(12):
        tokens = rng.sample(vocabulary, rng.randint(4, 24))
        for _ in range(20):
            tokens[rng.randrange(len(tokens))] = rng.choice(vocabulary)
            texts.append(" ".join(tokens))
    texts += [f"{random_text('crowd', 30)} own{n}" for n in range(70)] + [
        random_text("copies", 9)
    ] * 70
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_edge_case_rows_match_brute_force(spark):
    base_words = random_text("base", 14).split()
    long_text = random_text("long", 100_000)
    rows = [
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:12])),
        (3, " ".join(base_words[3:])),
        (None, "\t".join(base_words)),
    ]
    rows += [
        (5, None),
        (6, ""),
        *[(7, " \n")] * 2,
        (8, "Ab c"),
        (9, "aB  C"),
        (10, "É"),
        (11, "é"),
    ]
    rows += [*[(12, "twice the same")] * 2, (12, "another text"), (None, "all alone")]
    rows += [
        (-13, long_text),
        (14, f"{long_text} and more"),
        (15, long_text[: len(long_text) // 2]),
    ]
    assert_rows_equal(
        results(jaccard_join(documents(spark, rows)), *COLUMNS), brute_force(rows)
    )


@pytest.mark.usefixtures("large_data_routes")
def test_finds_all_links_across_small_groups(spark):
    rows = make_near_duplicate_texts()
    joined_df = jaccard_join(documents(spark, rows), width=1, group_size=4)
    assert_rows_equal(results(joined_df, *COLUMNS), brute_force(rows, width=1))


def test_keeps_one_row_per_component_despite_pruned_comparisons(spark):
    rows = make_near_duplicate_texts()
    expected = {(component_id,) for _, _, component_id, _ in brute_force(rows, width=1)}
    edge_case_rows = [
        (-1, None),
        (-1, None),
        (-2, "twice"),
        (-2, "twice"),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows + edge_case_rows), width=1, group_size=4
    )
    assert_rows_equal(
        results(deduped_df, "doc_id"), [*expected, (-1,), (-1,), (-2,), (None,)]
    )


@pytest.fixture
def paired(monkeypatch):
    """Capture the ``(token, group)`` rows on each side of the join that pairs candidate groups."""
    join_inputs, original_join = [], jaccard._meetings

    def record_join_inputs(left_df, right_df):
        join_inputs.extend(
            tuples(df.select("token", "group")) for df in (left_df, right_df)
        )
        return original_join(left_df, right_df)

    monkeypatch.setattr(jaccard, "_meetings", record_join_inputs)
    return join_inputs


def test_dissimilar_texts_with_shared_passage_are_not_paired(spark, paired):
    passage = [f"shared{n}" for n in range(30)]
    rows = [
        (n, " ".join([*passage, *(f"own{n}x{i}" for i in range(5))])) for n in range(60)
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows), width=1, group_size=4)
    assert_rows_equal(results(deduped_df, "doc_id"), [(n,) for n in range(60)])
    assert paired == [[], []]


def test_group_is_paired_once_per_token_regardless_of_component_count(spark, paired):
    rng = random.Random(0)
    vocabulary = [f"word{n}" for n in range(40)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(22, 32)))) for n in range(150)
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows), width=1, group_size=8)
    assert_rows_equal(
        results(deduped_df, "doc_id"), {(row[2],) for row in brute_force(rows, width=1)}
    )
    assert all(side and len(side) == len(set(side)) for side in paired)


@pytest.mark.usefixtures("large_data_routes")
def test_deduplicates_skewed_input_but_keeps_rows_without_words(spark):
    rows = (
        [(None, None)] * 60
        + [(2, random_text(0, 40))] * 300
        + [(3, f"{random_text(0, 40)} more")]
    )
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(results(deduped_df, "doc_id"), [(2,), *[(None,)] * 60])


@pytest.mark.parametrize("block_edges", [3, 1_000])
def test_long_chain_forms_one_connected_component(spark, block_edges):
    nodes = random.Random(0).sample(range(40), 40)
    edges_df = make_df(
        spark,
        [*zip(nodes, nodes[1:]), (50, 51), (51, 50), (60, 60)],
        "node int, other int",
    )
    with working_tables(spark, "test") as materialize:
        expected = [*((node, 0) for node in nodes), (50, 50), (51, 50)]
        assert_rows_equal(
            connected_components(edges_df, materialize, block_edges), expected
        )


def test_empty_input_returns_empty_output(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"))
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.similar_documents(spark, sample_dir("sf0.001")), expected)
