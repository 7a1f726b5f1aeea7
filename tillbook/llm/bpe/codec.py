"""Encoding texts as token ids and back, with the results of the ``tokenizers`` library."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    flatten_to_bytes,
    map_slices,
    lengths_to_offsets,
    iter_slices,
)
from tillbook.llm.bpe.lexicon import Lexicon, compile_lexicon
from tillbook.llm.bpe.mapped import MappedArrays, share_arrays
from tillbook.llm.bpe.splitting import character_classes, split_texts
from tillbook.llm.bpe.vocabulary import Vocabulary, read_vocabulary
from tillbook.llm.steps import working_tables

_MAX_LEXICON_WORD_BYTES = 64


@dataclass(frozen=True)
class Codec:
    """A compiled tokenizer. It works on any text, for as long as the session that built it lives.

    Each row is handled whole and on its own, so ids, repeats and other columns do not matter.
    """

    arrays: MappedArrays

    def encode(self, text: Column) -> Column:
        """The ids of ``text``, with none added. An added token's string becomes that token.

        A null or empty text has no ids. Invalid UTF-8 is read as U+FFFD.
        """
        return map_slices(_to_valid_utf8(text), self.encode_batch, "array<int>")

    def decode(self, ids: Column) -> Column:
        """The text of ``ids``, added tokens included.

        Null gives the empty text. Null and unknown ids are skipped, and bytes that do not make a
        character become U+FFFD.
        """
        return map_slices(ids.cast("array<int>"), self.decode_batch, "string")

    def round_trip(self, text: Column) -> Column:
        """A struct of the ``ids`` of ``text`` and what they are ``decoded`` to.

        This takes one Python worker per task, where ``encode`` and then ``decode`` take two.
        """

        def both(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        return map_slices(_to_valid_utf8(text), both, "ids array<int>, decoded string")

    def _open(self) -> tuple[np.ndarray, Lexicon, Vocabulary]:
        classes, *arrays = self.arrays.open()
        border = len(Lexicon._fields)
        return classes, Lexicon(*arrays[:border]), Vocabulary(*arrays[border:])

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """What ``encode`` does inside a task. Each different word of the batch is handled once."""
        classes, lexicon, vocabulary = self._open()
        words, first_words = split_texts(texts, classes, vocabulary.added_tokens())
        coded = words.dictionary_encode()
        listed = lexicon.look_up(coded.dictionary)
        unseen = np.flatnonzero(listed.value_lengths().to_numpy() == 0)
        known = pa.concat_arrays(
            [listed, vocabulary.merge_words(coded.dictionary.take(unseen))]
        )
        entry_of = np.arange(len(listed))
        entry_of[unseen] = len(listed) + np.arange(len(unseen))
        per_word = known.take(entry_of[coded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            per_word.offsets.take(first_words), per_word.values
        )

    def decode_batch(self, lists: pa.ListArray) -> pa.Array:
        """What ``decode`` does inside a task."""
        tokens = self._open()[2].tokens()
        ids = lists.flatten().fill_null(-1).to_numpy()
        spelt = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        data, offsets = flatten_to_bytes(spelt.fill_null(b""))
        limits = offsets[
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            part.tobytes().decode(errors="replace")
            for part in np.split(data, limits[1:-1])
        )
        return pa.array(texts, pa.string())


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def build_codec(
    docs: DataFrame, tokenizer_path: str, lexicon_words: int = 100_000
) -> Codec:
    """Compile a tokenizer file with the ids of the commonest words of ``text`` in ``docs``.

    Words are counted over all rows. At most ``lexicon_words`` of them, of up to 64 bytes each,
    are collected and compiled. They only save work: any other word is merged to the same ids, so
    an empty table gives a working codec too. The file is read where this function is called.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    classes = character_classes()
    added = vocabulary.added_tokens()
    words = _find_most_frequent_words(docs, classes, added, lexicon_words)
    entries = dict(zip(words.to_pylist(), vocabulary.merge_words(words).to_pylist()))
    entries |= {
        token: [number] for token, number in zip(added, vocabulary.added_ids.tolist())
    }
    return Codec(
        share_arrays(
            docs.sparkSession, [classes, *compile_lexicon(entries), *vocabulary]
        )
    )


def _find_most_frequent_words(
    docs: DataFrame, classes: np.ndarray, added: list[bytes], most: int
) -> pa.Array:
    """The words above the lowest count that leaves at most ``most`` of them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch[0]):
                words, _ = split_texts(batch[0][part], classes, added)
                yield pa.record_batch(words.value_counts().flatten(), ["word", "uses"])

    uses = F.col("uses")
    with working_tables(docs.sparkSession, "word-counts") as store:
        repeated = store(
            docs.select(_to_valid_utf8(F.col("text")))
            .mapInArrow(counted, "word binary, uses long")
            .filter(F.length("word") <= _MAX_LEXICON_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum(uses).alias("uses"))
            .filter(uses > 1)
        )
        # Counts take few different values, so the cut is found without ranking the words.
        too_rare = 0
        for level, words in (
            repeated.groupBy("uses").count().orderBy(uses.desc()).take(most + 1)
        ):
            most -= words
            if most < 0:
                too_rare = level
                break
        return repeated.filter(uses > too_rare).toArrow()["word"].combine_chunks()
