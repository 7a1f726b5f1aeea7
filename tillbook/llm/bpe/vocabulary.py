"""A byte-level BPE vocabulary stored as flat arrays, with an exact BPE merge implementation."""

import heapq
import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
)

_NO_MERGE = 2**31 - 1
# The vectorised path merges one pair per word per iteration, which is too slow for longer words.
_MAX_VECTORISED_WORD_BYTES = 256


class Vocabulary(NamedTuple):
    """BPE tokens and merge rules.

    Rules are sorted by ``pairs``, which pack two token ids into one integer. ``merged`` maps a
    merge rank to the resulting token id.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    added_ids: np.ndarray
    spellings: np.ndarray
    spelling_offsets: np.ndarray

    def tokens(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        return to_binary_array(self.spellings, self.spelling_offsets)

    def added_tokens(self) -> list[bytes]:
        """Return the added tokens, which are never split, in the order of ``added_ids``."""
        return self.tokens().take(self.added_ids).to_pylist()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``_NO_MERGE`` if it has no merge rule."""
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs[:-1], pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE)

    def merge_words(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words by repeatedly merging the leftmost pair with the lowest rank."""
        data, offsets = flatten_to_bytes(words)
        ids = self.byte_ids[data]
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORISED_WORD_BYTES
        results = self._merge_in_step(
            ids[np.repeat(is_short, lengths)],
            lengths[is_short],
            np.flatnonzero(is_short),
        )
        for word_index in np.flatnonzero(~is_short):
            token_ids = self._merge_by_heap(
                ids[offsets[word_index] : offsets[word_index + 1]]
            )
            results.append((token_ids, np.full(len(token_ids), word_index)))
        merged_ids, word_indices = map(np.concatenate, zip(*results))
        return to_list_array(merged_ids.astype(np.int32), word_indices, len(words))

    def _merge_in_step(
        self, ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run vectorised merges, returning (token ids, row indices) arrays in completion order."""
        ranks = self.rank(ids, np.roll(ids, -1))
        results = [(ids[:0], rows[:0])]
        while len(rows):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            active = best_merges >> 32 != _NO_MERGE
            keep = np.repeat(active, lengths)
            results.append((ids[~keep], np.repeat(rows[~active], lengths[~active])))
            positions = best_merges[active] & 0xFFFFFFFF
            ids[positions] = self.merged[ranks[positions]]
            ranks[positions - 1] = self.rank(ids[positions - 1], ids[positions])
            ranks[positions] = self.rank(
                ids[positions], ids.take(positions + 2, mode="clip")
            )
            keep[positions + 1] = False
            ids = ids[keep]
            ranks = ranks[keep]
            lengths = lengths[active] - 1
            rows = rows[active]
        return results

    def _merge_by_heap(self, word: np.ndarray) -> np.ndarray:
        """Merge one word of any length in O(n log n), using a linked list and a heap of pairs."""
        ids, length = [*word.tolist(), -1], len(word)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 2))
        rank_cache: dict[tuple[int, int], int] = {}

        def get_rank(pos: int) -> int:
            pair = ids[pos], ids[next_pos[pos]]
            if pair not in rank_cache:
                rank_cache[pair] = int(self.rank(*pair))
            return rank_cache[pair]

        heap = sorted((get_rank(pos), pos) for pos in range(length))
        while heap and heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self.merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in {max(prev_pos[pos], 0), pos}:
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return np.array([token_id for token_id in ids if token_id >= 0])


def _byte_alphabet() -> dict[str, int]:
    """Map the characters used in vocabulary files to byte values.

    Printable non-space bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    others = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(others)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token.get(flag) for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported")


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a JSON file in the ``tokenizers`` library's format."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    ids = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    added = {token["id"]: token["content"].encode() for token in config["added_tokens"]}
    id_to_bytes = {
        i: bytes(map(alphabet.get, token)) for token, i in ids.items() if i not in added
    }
    id_to_bytes |= added
    tokens = pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
    )
    rules = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    ]
    pair_to_rank = {
        ids[left] << 32 | ids[right]: rank for rank, (left, right) in enumerate(rules)
    }
    # Append a sentinel pair that never matches, so binary search results stay in bounds.
    pairs, ranks = np.array(
        sorted({**pair_to_rank, 2**63 - 1: _NO_MERGE}.items())
    ).T.copy()
    return Vocabulary(
        np.array([ids[char] for char in sorted(alphabet, key=alphabet.get)]),
        pairs,
        ranks,
        np.array([ids[left + right] for left, right in rules], np.int64),
        np.array(list(added), np.int64),
        *flatten_to_bytes(tokens),
    )
