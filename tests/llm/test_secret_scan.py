"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, results, read_sample_rows
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    sample_dir,
    tuples,
)
from tillbook.llm import jobs
from tillbook.llm.secret_scan import (
    SECRET_KINDS,
    generate_training_samples,
    scan_secrets,
    train_randomness_model,
)
from tillbook.sources.tables import read_table

# Maps each known format to (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


@pytest.fixture(scope="module")
def model(spark):
    docs = read_table(spark, sample_dir("sf0.001"), "documents")
    return train_randomness_model(
        generate_training_samples(docs.where("doc_id % 2 = 0"))
    )


def _collect_secret_spans(spark, model, rows):
    findings = results(scan_secrets(documents(spark, rows), model), "doc_id", "secrets")
    return [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in findings
    ]


def test_known_formats_match_brute_force_on_edge_cases(spark, model):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "0" * 8,
        "ab" * 8,
        "x",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(300)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "f" * 32),
        *[(-3, "token=secret= abcdefgh")] * 2,
    ]
    rows += [(-4, f"é secret={'a' * 32}\n" * 20_000)]
    actual = [
        (i, [s for s in spans if s[0] != "random"])
        for i, spans in _collect_secret_spans(spark, model, rows)
    ]
    assert_rows_equal(actual, [(doc_id, brute_force(text)) for doc_id, text in rows])
    assert not _collect_secret_spans(spark, model, [])


def test_model_detects_key_with_unknown_format(spark, model):
    text = (
        "é use zQ7xK2vB9pLw4RtY8mNc3Hs in the_other_interesting_thing 4668350087416800"
    )
    assert _collect_secret_spans(spark, model, [(1, text)]) == [
        (1, [("random", 6, 29)])
    ]


def test_held_out_keys_are_flagged_and_held_out_words_are_not(spark, model):
    rng = random.Random(0)
    base32 = string.ascii_uppercase + "234567"
    alphabets = string.ascii_letters + string.digits, string.hexdigits[:16], base32
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(200)
    ]
    held_out_text = " ".join(
        text for i, text in read_sample_rows("documents", "doc_id", "text") if i % 2
    )
    words = re.findall(r"\b[a-z]{3,}\b", held_out_text)
    non_secrets = [word for word in words if len(word) >= 16]
    non_secrets += [
        a + b.title() + c.title() for a, b, c in zip(words[:300], words[1:], words[2:])
    ]
    labeled_df = make_df(
        spark,
        [(k, True) for k in keys] + [(n, False) for n in non_secrets],
        "v string, key boolean",
    )
    flag_rates = dict(
        tuples(
            labeled_df.groupBy("key").agg(
                F.avg((model.score(F.col("v")) > 10).cast("int"))
            )
        )
    )
    assert flag_rates[True] > 0.97
    assert flag_rates[False] < 0.005


def test_score_is_log_likelihood_ratio_of_markov_chains(spark):
    rows = [("ab", True), ("aa", False), (None, True), ("", False), ("ab", None)]
    samples = make_df(spark, rows, "value string, is_random boolean")
    models = train_randomness_model(samples, smoothing=1), train_randomness_model(
        samples.limit(0)
    )
    scores = spark.range(1).select(
        *(m.score(F.lit(v)).alias(v) for m in models for v in ("ab", "aa"))
    )
    assert_rows_equal(
        [scores.first()], [(math.log(2), -math.log(2), 0.0, 0.0)], tolerance=1e-3
    )


def test_job_matches_brute_force_without_python_udf_or_shuffle(spark):
    def build_expected_row(doc_id, text):
        spans = brute_force(text)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    findings_df = jobs.secret_findings(spark, sample_dir("sf0.001"))
    expected = [
        build_expected_row(*row)
        for row in read_sample_rows("documents", "doc_id", "text")
    ]
    assert_rows_equal(findings_df.drop("spans", "n_random"), expected)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(findings_df))
