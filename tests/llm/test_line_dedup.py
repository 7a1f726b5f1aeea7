import random
import re

import pytest

from tests.llm.corpus import documents, sorted_distinct_docs, results, read_sample_rows
from tests.support import assert_rows_equal, get_executed_plan, sample_dir
from tillbook.llm import jobs
from tillbook.llm.documents import ASCII_WHITESPACE
from tillbook.llm.line_dedup import dedup_lines


def brute_force(rows, window_size=3):
    seen_windows, results_by_doc = set(), {}
    for doc_id, text in sorted_distinct_docs(rows):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_lines = [
            (n, line.strip(ASCII_WHITESPACE))
            for n, line in enumerate(lines)
            if line.strip(ASCII_WHITESPACE)
        ]
        for start in range(len(nonblank_lines) - window_size + 1):
            line_indices, window = zip(*nonblank_lines[start : start + window_size])
            if window in seen_windows:
                removed_indices.update(range(line_indices[0], line_indices[-1] + 1))
            seen_windows.add(window)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results_by_doc[doc_id, text] = text and deduped_text, len(removed_indices)
    return [(doc_id, *results_by_doc[doc_id, text]) for doc_id, text in rows]


def test_overlapping_windows_merge_into_one_removed_span(spark):
    rows = [(2, "x\na\n\nb \nc\nd\ny\na\nb"), (1, "a\nb\nc\nd")]
    actual = results(
        dedup_lines(documents(spark, rows)), "doc_id", "text", "removed_lines"
    )
    assert_rows_equal(
        actual, [(1, "a\nb\nc\nd", []), (2, "x\ny\na\nb", [{"start": 1, "stop": 6}])]
    )


@pytest.mark.usefixtures("large_data_routes")
def test_edge_case_rows_and_high_frequency_window_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (i, "\n".join(rng.choices([*"abcdef", "", " a\r"], k=i % 12)))
        for i in range(100)
    ]
    rows += [(100 + i, f"own {i}\nsame\nold\nfooter") for i in range(200)]
    rows += [(-1, None), (-2, ""), (-3, "\n\n\n\n\n"), (None, "same\nold\nfooter\nnew")]
    rows += [(400, "p\nq\nr\np\nq\nr")] * 2
    rows += [(500, "\n".join(str(n % 70_000) for n in range(100_000)))]
    actual = results(
        dedup_lines(documents(spark, rows)), "doc_id", "text", "n_removed_lines"
    )
    assert_rows_equal(actual, brute_force(rows))


def test_shared_window_is_kept_once_for_texts_with_same_id(spark):
    docs = documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    assert_rows_equal(results(dedup_lines(docs), "n_removed_lines"), [(0,), (3,)])


def test_empty_input_returns_empty_output(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_without_python_udfs(spark):
    actual = jobs.deduplicated_lines(spark, sample_dir("sf0.001"))
    assert_rows_equal(
        actual, brute_force(read_sample_rows("documents", "doc_id", "text"))
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(actual))
