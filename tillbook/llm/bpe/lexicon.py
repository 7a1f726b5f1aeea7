"""A minimal acyclic finite-state transducer (FST) that maps words to token ids.

Each id is emitted as soon as it is common to all words reachable from a state. Words with the same
suffix then tend to have the same remaining output, so their suffixes can share states. See Mihov
and Maurel, "Direct construction of minimal acyclic subsequential transducers" (2001).
"""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import (
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    ranges,
)

# A byte's label is its value plus 1. Label 0 ends a word and leads to the only accepting state.
_END_OF_WORD = 0
_N_LABELS = 257
_ACCEPTING_STATE = 0

# (input label, output token ids, target state)
Arc = tuple[int, tuple[int, ...], int]


class Lexicon(NamedTuple):
    """An FST stored as flat arrays.

    Arcs are sorted by ``keys``, which pack the source state and label into one integer. The last
    state is the start state.
    """

    keys: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @property
    def start(self) -> int:
        """The start state of the transducer."""
        return int(self.keys[-1]) // _N_LABELS if len(self.keys) else _ACCEPTING_STATE

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or an empty list if it is not in the lexicon.

        The traversal is vectorised across all words.
        """
        data, offsets = flatten_to_bytes(words)
        labels = np.insert(data.astype(np.int64) + 1, offsets[1:], _END_OF_WORD)
        active = np.arange(len(words) if len(self.keys) else 0)
        positions = offsets[active] + active
        states = np.full(len(active), self.start)
        accepted = np.zeros(len(words), bool)
        emissions = [(active[:0], active[:0])]
        while len(active):
            search_keys = states * _N_LABELS + labels[positions]
            arcs = np.searchsorted(self.keys[:-1], search_keys)
            has_arc = self.keys[arcs] == search_keys
            has_output = has_arc & (
                self.output_offsets[arcs + 1] > self.output_offsets[arcs]
            )
            emissions.append((active[has_output], arcs[has_output]))
            states = self.targets[arcs].astype(np.int64)
            accepted[active[has_arc & (states == _ACCEPTING_STATE)]] = True
            pending = has_arc & (states != _ACCEPTING_STATE)
            active = active[pending]
            positions = positions[pending] + 1
            states = states[pending]
        word_indices, arcs = map(np.concatenate, zip(*emissions))
        word_indices, arcs = (
            word_indices[accepted[word_indices]],
            arcs[accepted[word_indices]],
        )
        output_lengths = self.output_offsets[arcs + 1] - self.output_offsets[arcs]
        ids = self.outputs[ranges(self.output_offsets[arcs], output_lengths)]
        return to_list_array(ids, np.repeat(word_indices, output_lengths), len(words))


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    length = 0
    for a, b in zip(left, right):
        if a != b:
            break
        length += 1
    return length


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> Lexicon:
    """Build the transducer in one pass over the sorted words, without building a full trie.

    Only the states on the previous word's path are mutable. When the next word diverges from that
    path, they are frozen deepest first: each pushes the common output prefix of its arcs onto its
    incoming arc, and is replaced by an equivalent state if one exists.
    """
    state_registry: dict[tuple[Arc, ...], int] = {(): _ACCEPTING_STATE}
    path: list[list[Arc]] = [[]]
    prev_word = b""

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            prefix = arcs[0][1]
            for _, ids, _ in arcs[1:]:
                prefix = prefix[: _common_prefix_length(prefix, ids)]
            state = tuple(
                [(label, ids[len(prefix) :], target) for label, ids, target in arcs]
            )
            state_id = state_registry.setdefault(state, len(state_registry))
            path[-1].append((prev_word[len(path) - 1] + 1, prefix, state_id))

    for word in sorted(entries):
        prefix_length = _common_prefix_length(prev_word, word)
        freeze_suffix(prefix_length)
        path.extend([] for _ in word[prefix_length:])
        path[-1].append((_END_OF_WORD, tuple(entries[word]), _ACCEPTING_STATE))
        prev_word = word
    freeze_suffix(0)

    states = [*state_registry, path[0]]
    arcs = list(chain.from_iterable(states))
    return Lexicon(
        np.array(
            [n * _N_LABELS + arc[0] for n, state in enumerate(states) for arc in state],
            np.int64,
        ),
        np.array([target for _, _, target in arcs], np.int32),
        lengths_to_offsets(np.array([len(ids) for _, ids, _ in arcs], np.int64)).astype(
            np.int32
        ),
        np.array([token_id for _, ids, _ in arcs for token_id in ids], np.int32),
    )
