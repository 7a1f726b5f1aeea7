from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, results
from tests.support import assert_rows_equal, get_executed_plan
from tillbook.llm.documents import join_facts, join_facts_by_row, document_key
from tillbook.llm.steps import materialize_until_exit


def test_join_facts_uses_shuffled_hash_join_without_broadcast_or_sort(spark):
    docs = documents(spark, [(1, "known"), (1, "known"), (2, "unknown"), (None, None)])
    facts_df = (
        docs.filter("doc_id = 1")
        .select(document_key(), F.lit(7).alias("score"))
        .distinct()
    )
    scored_df = join_facts(
        docs,
        materialize_until_exit(facts_df, "scores"),
        lambda fact: {"score": fact("score")},
    )
    assert_rows_equal(
        results(scored_df, "doc_id", "score"), [(1, 7), (1, 7), (2, None), (None, None)]
    )
    plan = get_executed_plan(scored_df)
    assert "ShuffledHashJoin" in plan
    assert "Broadcast" not in plan and "Sort" not in plan


@pytest.mark.parametrize("copies", [1, 3])
def test_row_numbering_sorts_only_when_duplicates_exist(spark, copies):
    docs = documents(spark, [(1, "same")] * copies + [(1, "other"), (None, None)])
    facts_df = materialize_until_exit(
        docs.groupBy(document_key()).agg(F.count("*").alias("rows")), "rows"
    )
    numbered_df = join_facts_by_row(
        docs, facts_df, lambda fact: {"number": fact("copy")}
    )
    expected = [("same", n + 1) for n in range(copies)] + [("other", 1), (None, 1)]
    assert_rows_equal(results(numbered_df, "text", "number"), expected)
    assert ("Sort" in get_executed_plan(numbered_df)) == (copies > 1)


@pytest.mark.usefixtures("large_data_routes")
def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    docs = documents(spark, [(None, None)] * 2_000 + [(1, "twice")] * 2 + [(1, "once")])
    facts_df = materialize_until_exit(
        docs.groupBy(document_key()).agg(F.count("*").alias("rows")), "rows"
    )
    numbered_df = join_facts_by_row(
        docs,
        facts_df,
        lambda fact: {"number": fact("copy"), "task": F.spark_partition_id()},
    )
    actual = results(numbered_df, "text", "number", "task")
    expected = [(None, n + 1) for n in range(2_000)] + [
        ("twice", 1),
        ("twice", 2),
        ("once", 1),
    ]
    assert_rows_equal([row[:2] for row in actual], expected)
    assert (
        len(Counter(partition_id for text, _, partition_id in actual if text is None))
        > 1
    )
