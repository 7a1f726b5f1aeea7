"""Secret detection by known patterns and randomness score, using only built-in Spark functions."""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import indices, let, prefix_sums
from tillbook.llm.documents import text_or_empty

# Span kinds, in tie-break order for spans with the same start.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Known formats: a value assigned to a sensitive name, a cloud access key, and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_STRING_PATTERN = "[0-9a-f]{32,}"

# Characters used in keys and identifiers. A Markov state is a one-based index into this string.
# State 0 is the start of a string, or any other character.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(_ALPHABET) + 1


def _transitions(value: Column) -> Column:
    """Encode each character of ``value`` as the index of its (previous, current) state pair."""

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    return let(
        F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(_ALPHABET))),
        encode_transitions,
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Two character-level Markov chains, stored as a log probability ratio per transition."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return the log-likelihood ratio of ``value``; positive means it is more likely random."""
        # One string is far cheaper to plan than thousands of literals, and is parsed only once.
        ratios_csv = ",".join(f"{ratio:.4f}" for ratio in self.log_ratios)
        ratios = F.split(F.lit(ratios_csv), ",").cast("array<double>")
        return F.aggregate(
            _transitions(value), F.lit(0.0), lambda acc, i: acc + F.get(ratios, i)
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit one Markov chain to the ``value`` of samples labelled ``is_random`` and one to the rest.

    ``smoothing`` is added to every transition count. Null or empty values are ignored; with no
    valid samples, the model scores all strings 0. Only transition counts are collected to the
    driver.
    """
    valid_samples = samples.filter(
        (F.col("value") != "") & F.col("is_random").isNotNull()
    )
    transitions = valid_samples.select(
        "is_random", F.explode(_transitions(F.col("value"))).alias("step")
    )
    counts = {
        label: [[smoothing] * _NUM_STATES for _ in range(_NUM_STATES)]
        for label in (True, False)
    }
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition // _NUM_STATES][transition % _NUM_STATES] += count

    def compute_log_probs(label: bool) -> list[float]:
        return [math.log(count / sum(row)) for row in counts[label] for count in row]

    return RandomnessModel(
        tuple(a - b for a, b in zip(compute_log_probs(True), compute_log_probs(False)))
    )


def generate_training_samples(
    docs: DataFrame, max_texts: int = 1_000, phrases_per_text: int = 30
) -> DataFrame:
    """Generate synthetic training samples (``value``, ``is_random``) from an unlabelled corpus.

    Up to ``phrases_per_text`` evenly spaced three-word phrases are taken from each of at most
    ``max_texts`` texts sampled by hash. Each phrase is formatted in common identifier styles, so
    the model learns the corpus's languages, and its digest is encoded in common key formats.
    """
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    smallest_hashes = texts.select("draw").distinct().orderBy("draw").limit(max_texts)
    sampled_texts = texts.filter(
        F.col("draw") <= smallest_hashes.agg(F.max("draw")).first()[0]
    ).distinct()

    def sample_phrases(words: Column) -> Column:
        n_phrases = F.least(F.floor(F.size(words) / 3), F.lit(phrases_per_text))
        stride = F.floor(F.size(words) / n_phrases)
        return F.transform(
            indices(n_phrases),
            lambda i: F.slice(words, (i * stride + 1).cast("int"), 3),
        )

    plain_words = F.regexp_extract_all(
        "text", F.lit(r"\b(?:[A-Za-z][a-z]*|[0-9]+)\b"), 0
    )
    phrases = sampled_texts.select(
        F.explode(let(plain_words, sample_phrases)).alias("words")
    )
    values_by_label = F.create_map(
        F.lit(False),
        _synthetic_identifiers(F.col("words")),
        F.lit(True),
        _synthetic_keys(F.col("words")),
    )
    labelled = phrases.select(F.explode(values_by_label).alias("is_random", "values"))
    return labelled.select(F.explode("values").alias("value"), "is_random")


def _synthetic_identifiers(words: Column) -> Column:
    """Format a phrase as one word, in camel, snake, constant and kebab case, and as a numbered path."""
    snake_case = F.lower(F.array_join(words, "_"))
    numeric_suffix = F.pmod(F.xxhash64(words), F.lit(10**10)).cast("string")
    return F.array(
        F.array_join(words, ""),
        F.array_join(F.transform(words, lambda word: F.initcap(word)), ""),
        snake_case,
        F.upper(snake_case),
        F.array_join(words, "-"),
        F.concat_ws("/", words, numeric_suffix),
    )


def _synthetic_keys(words: Column) -> Column:
    """Encode a phrase's digest as hex, standard and URL-safe base64, and single-case alphanumerics."""
    digest = F.sha2(F.array_join(words, " "), 256)
    hex_prefix = F.left(digest, F.lit(24))
    base64 = F.base64(F.unhex(F.right(digest, F.lit(36))))
    url_safe = F.translate(base64, "+/", "-_")
    alphanumeric = F.translate(base64, "+/", "")
    return F.array(
        hex_prefix,
        F.upper(hex_prefix),
        base64,
        url_safe,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 10.0,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``stop`` of each suspected secret in ``text``.

    Offsets are zero-based code point positions with ``stop`` exclusive. Spans are sorted by start,
    then in ``SECRET_KINDS`` order. Spans of the same kind never overlap, but different kinds may.

    - ``assign``: a name like ``password`` with a value of 8 or more characters, name included;
    - ``access``: an access key starting with ``AKIA``;
    - ``hex``: 32 or more lowercase hex digits;
    - ``random``: a run of ``min_length`` or more key characters that ``model`` scores above
      ``min_score``. This detects keys in formats that the patterns do not cover.

    Each row is scanned independently and in full, so ids and duplicates do not matter and there is
    no shuffle. Null or empty texts have no spans. An existing ``secrets`` column is overwritten,
    other columns pass through, and empty input gives empty output.
    """

    def has_min_value_length(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    findings = F.concat(
        _match_spans("assign", _ASSIGNMENT_PATTERN, has_min_value_length),
        _match_spans("access", _ACCESS_KEY_PATTERN),
        _match_spans("hex", _HEX_STRING_PATTERN),
        _match_spans(
            "random",
            f"{_KEY_CHARACTER_PATTERN}{{{min_length},}}",
            lambda v: model.score(v) > min_score,
        ),
    )
    return docs.withColumn(
        "secrets", F.transform(F.sort_array(findings), lambda entry: entry.span)
    )


def _match_spans(
    kind: str, pattern: str, predicate: Callable[[Column], Column] = F.isnotnull
) -> Column:
    """Return the sort keys and ``span`` of each match in the row's text that passes ``predicate``.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """
    text = text_or_empty()

    def build_entry(match: Column, stop: Column) -> Column:
        start = (stop - F.length(match)).alias("start")
        span = F.struct(F.lit(kind).alias("kind"), start, stop.alias("stop"))
        sortable_span = F.struct(
            start, F.lit(SECRET_KINDS.index(kind)).alias("rank"), span.alias("span")
        )
        return F.when(predicate(match), sortable_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        entries = F.filter(
            F.zip_with(matches, prefix_sums(segment_lengths), build_entry), F.isnotnull
        )
        return F.when(F.exists(matches, predicate), entries).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
