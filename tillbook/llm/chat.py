"""Format conversations as token-limited training windows with a loss mask.

Each turn is serialized as ``### Role: text</turn>`` followed by a newline. Within the text, a
backslash escapes every backslash, every ``#`` that follows another, and the slash in ``</turn>``.
This keeps text from being parsed as a delimiter, and unescaping restores the original.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import prefix_sums
from tillbook.llm.documents import count_words, text_or_empty
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import number_rows

_TURN_END = "</turn>\n"
_TURN_PATTERN = f"(?s)### ([^:]*): (.*?){_TURN_END}"
_STANDARD_ROLES = ("system", "user", "assistant")
_UNKNOWN_ROLE_LABEL = "Unknown"


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's token count and on the history it repeats as context."""

    max_tokens: int = 512
    history_turns: int = 2
    history_tokens: int = 128


def escape(text: Column) -> Column:
    """Escape backslashes and turn delimiters in ``text``."""
    return F.regexp_replace(text, r"\\|(?<=#)#|(?<=<)/(?=turn>)", r"\\$0")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def _role_to_label(role: Column) -> Column:
    custom_label = F.concat(F.lit('"'), F.url_encode(role), F.lit('"'))
    return F.coalesce(
        F.when(role.isin(*_STANDARD_ROLES), F.initcap(role)),
        custom_label,
        F.lit(_UNKNOWN_ROLE_LABEL),
    )


def _label_to_role(label: Column) -> Column:
    custom_role = F.url_decode(F.btrim(label, F.lit('"')))
    return F.when(label.startswith('"'), custom_role).when(
        label != _UNKNOWN_ROLE_LABEL, F.lower(label)
    )


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = count_words,
    block_turns: int = 512,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Each turn is new in exactly one window. Later windows start by repeating the system turn, if the
    conversation opens with one, and as much recent history as the budget allows. The loss mask
    selects only the text of new assistant turns, so each is trained on once. ``count_tokens`` is
    applied to each formatted turn. Long conversations are processed in parallel in blocks of
    ``block_turns`` turns, and a window never extends past the end of its block.

    The output has ``conv_id``, ``first_turn`` (zero-based position of the first new turn), the turn
    counts ``n_repeated`` and ``n_new``, ``n_tokens``, ``text``, and ``loss_spans`` in code points
    (zero-based ``start``, exclusive ``stop``).

    Text is never truncated: a turn that does not fit alongside the system turn gets an over-budget
    window. Null text is treated as empty. Rows with a null ``conv_id`` form one conversation. A
    null ``turn`` sorts last, ties are broken by role and text, and duplicate rows are kept. Every
    role, including null, round-trips. Other columns are ignored, and empty input yields no windows.
    """
    if not 0 <= budget.history_turns < block_turns:
        raise ValueError(
            "A block must have more turns than the history that is repeated"
        )
    normalized = turns.select(
        "conv_id", "turn", F.col("role").cast("string"), text_or_empty().alias("text")
    )
    role, position = F.col("role"), F.col("place")
    header, body = F.concat(F.lit("### "), _role_to_label(role), F.lit(": ")), escape(
        F.col("text")
    )
    formatted = (
        number_rows(normalized, ["turn", "role", "text"], ["conv_id"])
        .select(
            "conv_id",
            (F.col("ordinal") - 1).alias("place"),
            ((F.col("ordinal") == 1) & role.eqNullSafe("system")).alias("pinned"),
            F.concat(header, body, F.lit(_TURN_END)).alias("text"),
            F.when(role == "assistant", F.length(body)).alias("target_chars"),
        )
        .withColumns(
            {
                "tokens": count_tokens(F.col("text")),
                "block": F.floor(position / block_turns),
            }
        )
    )
    # Each block also needs the previous block's last turns and the system turn as context.
    trailing_turns = formatted.filter(
        position % block_turns >= block_turns - budget.history_turns
    )
    history = trailing_turns.filter(~F.col("pinned")).withColumn(
        "block", F.col("block") + 1
    )
    starts_later_block = (position > 0) & (position % block_turns == 0)
    later_blocks = formatted.filter(starts_later_block).select("conv_id", "block")
    system_turns = lookup(
        later_blocks, formatted.filter("pinned").drop("block"), ["conv_id"], "inner"
    )
    turn_struct = F.struct("place", "pinned", "text", "target_chars", "tokens")
    blocks = (
        formatted.unionByName(history)
        .unionByName(system_turns)
        .groupBy("conv_id", "block")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.count_if(position < F.col("block") * block_turns).alias("borrowed"),
        )
    )
    return _build_windows(blocks, budget)


def choose_windows(
    token_counts: Sequence[int], has_system_turn: bool, start: int, budget: WindowBudget
) -> list[tuple[int, int, int]]:
    """Return ``(history_start, start, stop)`` for the windows covering the turns from ``start`` on.

    If ``has_system_turn`` is true, turn 0 is a system turn and is included in every window.
    """
    offsets = [0, *accumulate(token_counts)]
    windows = []
    while start < len(token_counts):
        n_pinned = int(has_system_turn and start > 0)
        available_tokens = budget.max_tokens - offsets[n_pinned]
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - token_counts[start])
        )
        earliest = max(n_pinned, start - budget.history_turns)
        history_start = bisect_left(
            offsets, offsets[start] - history_budget, earliest, start
        )
        stop = max(
            start + 1,
            bisect_right(offsets, offsets[history_start] + available_tokens) - 1,
        )
        windows.append((history_start, start, stop))
        start = stop
    return windows


def _build_windows(blocks: DataFrame, budget: WindowBudget) -> DataFrame:
    fields = ("history", "first", "stop")

    @F.arrow_udf("array<struct<history:int,first:int,stop:int>>")
    def choose_windows_udf(
        token_counts: pa.Array, has_system_turn: pa.Array, starts: pa.Array
    ) -> pa.Array:
        rows = zip(
            token_counts.to_pylist(), has_system_turn.to_pylist(), starts.to_pylist()
        )
        return_type = pa.list_(pa.struct(dict.fromkeys(fields, pa.int32())))
        return pa.array([choose_windows(*row, budget) for row in rows], return_type)

    def build_window(span: Column) -> Column:
        window_turns = F.filter(
            "turns",
            lambda turn, i: turn.pinned | ((span.history <= i) & (i < span.stop)),
        )
        return F.struct(
            F.get("turns", span.first).place.alias("first_turn"),
            window_turns.alias("turns"),
        )

    def build_loss_span(turn: Column, end_offset: Column) -> Column:
        stop = end_offset - len(_TURN_END)
        span = F.struct((stop - turn.target_chars).alias("start"), stop.alias("stop"))
        return F.when(
            (turn.place >= F.col("first_turn")) & (turn.target_chars > 0), span
        )

    spans = choose_windows_udf("turns.tokens", F.col("turns")[0].pinned, "borrowed")
    windows = blocks.withColumn("spans", spans)
    windows = windows.select("conv_id", F.inline(F.transform("spans", build_window)))
    n_repeated = F.size(
        F.filter("turns", lambda turn: turn.place < F.col("first_turn"))
    )
    end_offsets = prefix_sums(F.transform("turns", lambda turn: F.length(turn.text)))
    return windows.select(
        "conv_id",
        "first_turn",
        n_repeated.alias("n_repeated"),
        (F.size("turns") - n_repeated).alias("n_new"),
        F.aggregate(
            "turns.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_tokens"),
        F.array_join("turns.text", "").alias("text"),
        F.filter(F.zip_with("turns", end_offsets, build_loss_span), F.isnotnull).alias(
            "loss_spans"
        ),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text into its ``new_turns`` and its unescaped ``loss_text``."""

    def parse_turn(label: Column, body: Column) -> Column:
        return F.struct(
            _label_to_role(label).alias("role"), unescape(body).alias("text")
        )

    def extract_span_text(span: Column) -> Column:
        start = (span.start + 1).cast("int")
        length = (span.stop - span.start).cast("int")
        return unescape(F.substring("text", start, length))

    labels, bodies = (
        F.regexp_extract_all("text", F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return windows.withColumns(
        {
            "new_turns": F.filter(
                F.zip_with(labels, bodies, parse_turn),
                lambda _, i: i >= F.col("n_repeated"),
            ),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    )
