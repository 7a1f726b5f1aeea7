r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Words are the matches of this pattern, computed for a whole batch at once from character classes::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from tillbook.llm.batches import to_binary_array, flatten_to_bytes, ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes from the pattern, without the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Each Unicode version adds letters, and Python, Java and ``tokenizers`` use different versions.
    Token ids must match ``tokenizers``, so the table is built with its regex engine.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        char_classes[_to_code_points(class_filter.normalize_str(all_chars))] = (
            char_class
        )
    return char_classes


def split_texts(
    texts: pa.Array, char_classes: np.ndarray, added_tokens: Sequence[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat binary array of words, and return it with each text's word offset.

    An added token is always a single word, and the text on either side is split independently.
    """
    data, offsets = flatten_to_bytes(texts)
    raw = data.tobytes()
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    added_spans = np.searchsorted(
        char_offsets, _find_added_token_spans(raw, offsets, added_tokens)
    )
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[added_spans] = (
        True
    )
    is_word_start = _mark_word_starts(
        _to_code_points(raw.decode()), char_classes, is_boundary
    )
    is_word_start[
        ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    word_offsets = char_offsets[np.flatnonzero(is_word_start)]
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_added_token_spans(
    raw: bytes, offsets: np.ndarray, added_tokens: Sequence[bytes]
) -> np.ndarray:
    present = sorted(
        (token for token in added_tokens if token in raw), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present)))
    bounds = pairwise(offsets.tolist()) if present else []
    spans = [
        match.span()
        for start, stop in bounds
        for match in pattern.finditer(raw, start, stop)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _mark_word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts and the end of input. Words always break at ``is_boundary``."""
    classes = char_classes.take(code_points)
    is_space = classes == _SPACE
    is_space_before_word = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_word_start = is_boundary.copy()
    # A word starts where the character class changes, but includes one preceding ASCII space.
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_space_before_word
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )
    return is_word_start
