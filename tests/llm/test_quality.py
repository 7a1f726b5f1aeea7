import random
from collections import Counter

import pytest

from tests.llm.corpus import documents, random_text, results, read_sample_rows, words
from tests.support import assert_rows_equal, sample_dir, tuples
from tillbook.llm import jobs
from tillbook.llm.quality import QualityLimits, apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + i
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "\x1c",
        "\x85",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=3 * i))) for i in range(90)]
    rows += [
        (-1, None),
        (None, random_text(1, 50)),
        *[(-2, random_text(2, 49))] * 2,
        (-3, random_text(3, 200_000)),
    ]
    rows += [
        (-4, f"{random_text(4, 15)} {random_text(5, n)} {random_text(4, 15)}")
        for n in (29, 30)
    ]
    actual = results(
        apply_quality_rules(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
    )
    assert_rows_equal(actual, [(doc_id, *brute_force(text)) for doc_id, text in rows])


@pytest.mark.usefixtures("large_data_routes")
def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(spark):
    notice = random_text("notice", 60)
    rows = [
        (i, f"{random_text(i, 70)}\n\nPage {i} OF  9\n{notice}", "busy")
        for i in range(60)
    ]
    expected = [(i, f"{random_text(i, 70)}\n", 2, True) for i in range(60)]
    rows += [(60, f"just this\n {notice.upper()}", "busy")] * 2
    expected += [(60, "just this", 1, False)] * 2
    # Not boilerplate: the same document on another host, exact duplicates, and a line at the limit.
    unchanged_rows = [(60, f"just this\n {notice.upper()}", "quiet")]
    unchanged_rows += [(100 + i, random_text("copy", 70), "busy") for i in range(20)]
    unchanged_rows += [
        (200 + i, f"{random_text(-i - 1, 70)}\nrare", "busy") for i in range(3)
    ]
    expected += [(doc_id, text, 0, True) for doc_id, text, _ in unchanged_rows]
    rows += [(300 + i, f"{random_text(i, 70)}\nrare", None) for i in range(4)]
    expected += [(300 + i, random_text(i, 70), 1, True) for i in range(4)]
    result_df = apply_quality_rules(
        documents(spark, rows + unchanged_rows),
        limits=QualityLimits(max_line_documents=3),
    )
    assert_rows_equal(
        results(result_df, "doc_id", "text", "n_boilerplate_lines", "kept"), expected
    )


def test_keeps_lines_within_max_line_share_of_host(spark):
    rows = [
        (i, random_text(i, 60) + "\nfew" * (i < 4) + "\nmany" * (i < 5))
        for i in range(16)
    ]
    limits = QualityLimits(max_line_documents=1, max_line_share=0.25)
    actual = results(
        apply_quality_rules(documents(spark, rows), limits=limits), "doc_id", "text"
    )
    assert_rows_equal(actual, [(i, text.removesuffix("\nmany")) for i, text in rows])


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_and_keeps_nearly_all_documents_passing_base_rules(
    spark,
):
    actual = tuples(
        jobs.quality_verdicts(spark, sample_dir("sf0.001")).select(
            "doc_id", *METRIC_COLUMNS, "kept"
        )
    )
    expected = [
        (i, *brute_force(text))
        for i, text in read_sample_rows("documents", "doc_id", "text")
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    outcome_counts = Counter(row[-2:] for row in actual)
    assert not outcome_counts[True, True]
    assert outcome_counts[False, False] <= 0.01 * outcome_counts[False, True]
