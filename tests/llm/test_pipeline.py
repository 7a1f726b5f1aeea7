from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, random_text, results
from tests.support import sample_dir, tuples
from tillbook.llm.steps import materialize_until_exit


def _run_stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_until_exit(stage(spark, docs, "unused"), name)
        yield docs


def test_each_stage_processes_previous_stage_output(spark):
    lines = "\n".join(random_text(("line", n), 30) for n in range(3))
    clean_rows = [(i, f"{random_text(i, 60 + i)}\nsite footer", "a") for i in range(12)]
    clean_rows += [
        (20, lines, "b"),
        (21, random_text(21, 200), None),
        (None, random_text(22, 30_000), "b"),
    ]
    low_quality_rows = [(30, None), (31, ""), (32, "spam " * 99)]
    duplicate_rows = [
        (40, lines),
        (41, f"{lines}\nown words"),
        (42, f"{random_text(21, 200)} more"),
        clean_rows[0],
    ]
    docs = documents(spark, clean_rows + low_quality_rows + duplicate_rows)
    docs = docs.withColumns(
        {"n_chars": F.lit(0), **dict.fromkeys(["kept", "size"], F.lit("mine"))}
    )
    *filtered_dfs, tokens_df = _run_stages(spark, docs)

    stage_ids = []
    for stage_df in filtered_dfs:
        assert stage_df.columns == docs.columns
        rows = results(stage_df, "doc_id", "text", "n_chars", "kept", "size")
        assert all(
            row[2:] == (len(row[1]), "mine", "mine") and "footer" not in row[1]
            for row in rows
        )
        stage_ids.append(Counter(row[0] for row in rows))
    clean_ids = Counter(row[0] for row in clean_rows)
    assert stage_ids[:3] == [
        clean_ids + Counter(extra_ids)
        for extra_ids in ([0, 40, 41, 42], [0, 41, 42], [41])
    ]
    assert (41, "own words") in results(filtered_dfs[1], "doc_id", "text")
    assert (
        stage_ids[3].keys() <= stage_ids[2].keys() and max(stage_ids[3].values()) == 2
    )
    encoded = tuples(tokens_df.filter("round_trips AND n_tokens > 0").select("doc_id"))
    assert Counter(doc_id for (doc_id,) in encoded) == stage_ids[3]


def test_all_stages_handle_empty_input(spark):
    assert all(
        stage_df.isEmpty() for stage_df in _run_stages(spark, documents(spark, []))
    )


def test_all_stages_handle_null_and_empty_values(spark):
    docs = documents(spark, [(None, None, None), (None, None, None), (1, "", "a")])
    row_counts = [
        stage(spark, docs, "unused").count() for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 3, 3, 0, 3]


def test_token_ids_round_trip_on_sample_data(spark):
    actual = tuples(
        corpus_pipeline.run(spark, sample_dir("sf0.001")).select("round_trips")
    )
    assert len(actual) > 200 and set(actual) == {(True,)}
