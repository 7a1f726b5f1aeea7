import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_text, results, read_sample_rows
from tests.support import assert_rows_equal, make_df, sample_dir, tuples
from tillbook.llm import jobs
from tillbook.llm.bpe.codec import build_codec
from tillbook.llm.bpe.lexicon import Lexicon, compile_lexicon
from tillbook.llm.bpe.splitting import character_classes, split_texts
from tillbook.llm.bpe.vocabulary import read_vocabulary

TEXT_FRAGMENTS = [
    *"as tdm'!1é😀\n\t  \x1c\x00",
    "'re",
    "'ll",
    "'ve",
    "  ",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    )
)
WORDS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff"]), min_size=1, max_size=5
).map(b"".join)


@pytest.fixture(scope="module")
def path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return read_vocabulary(path)


def _merged(vocabulary, texts):
    pretokenized = split_texts(
        pa.array(texts, pa.string()), character_classes(), vocabulary.added_tokens()
    )
    words, offsets = pretokenized
    added_token_ids = dict(
        zip(vocabulary.added_tokens(), vocabulary.added_ids[:, None].tolist())
    )
    ids = list(
        map(
            added_token_ids.get,
            words.to_pylist(),
            vocabulary.merge_words(words).to_pylist(),
        )
    )
    return [
        [i for word_ids in ids[start:stop] for i in word_ids]
        for start, stop in zip(offsets, offsets[1:])
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_split_and_merge_match_reference_tokenizer(vocabulary, library, texts):
    assert _merged(vocabulary, texts) == [library.encode(text).ids for text in texts]


def test_all_unicode_planes_and_long_words_match_reference_tokenizer(
    vocabulary, library
):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 37) if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points),
        "a" * 30_001,
        " " * 999 + "x",
    ]
    texts += [random_text(1, 500).replace(" ", ""), "=-" * 700, "漢字" * 300]
    assert _merged(vocabulary, texts) == [library.encode(text).ids for text in texts]


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), min_size=1, max_size=3)),
    st.lists(WORDS),
)
def test_lexicon_returns_ids_only_for_known_words(entries, extra_words):
    query_words = [*entries, *extra_words]
    actual = compile_lexicon(entries).look_up(pa.array(query_words, pa.binary()))
    assert actual.to_pylist() == [entries.get(word, []) for word in query_words]


def test_lexicon_shares_states_for_common_suffixes():
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alked": 7, b"alking": 8}
    lexicon = compile_lexicon(
        {a + b: [prefixes[a], suffixes[b]] for a in prefixes for b in suffixes}
    )
    # Three initial letters, one copy each of "alk", "ed" and "ing", and the end-of-word marker.
    assert len(lexicon.keys) == 3 + 3 + 2 + 3 + 1


@pytest.mark.parametrize("lexicon_words", [0, 1_000])
def test_edge_case_rows_round_trip_regardless_of_lexicon_size(
    spark, path, library, lexicon_words
):
    long_text = random_text(2, 100) * 3_000
    rows = [
        (1, None),
        (2, ""),
        (None, " it's 1"),
        (4, "a<|endoftext|> b"),
        (5, long_text),
        *[(6, "é\n")] * 2,
    ]
    docs = documents(spark, rows)
    codec = build_codec(docs, path, lexicon_words)
    encoded_df = docs.withColumn("ids", codec.encode(F.col("text")))
    actual = results(
        encoded_df.withColumn("back", codec.decode(F.col("ids"))),
        "doc_id",
        "ids",
        "back",
    )
    assert_rows_equal(
        actual,
        [(doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows],
    )

    _, *arrays = codec.arrays.open()
    assert isinstance(arrays[0].base.base, np.memmap)
    frequent_word = pa.array([(" " + long_text.split()[1]).encode()])
    assert bool(Lexicon(*arrays[:4]).look_up(frequent_word)[0].as_py()) == bool(
        lexicon_words
    )


def test_codec_built_from_empty_input_decodes_arbitrary_ids(spark, path, library):
    empty_df = documents(spark, [])
    codec = build_codec(empty_df, path)
    assert not tuples(empty_df.select(codec.encode(F.col("text"))))
    rng = random.Random(0)
    id_lists = [rng.choices([*range(90, 256), 50_256, 60_000], k=20) for _ in range(50)]
    ids_df = make_df(
        spark, zip([*id_lists, None, [], [None, -1, 64]]), "ids array<int>"
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "", "a"]
    assert tuples(ids_df.select(codec.decode(F.col("ids")))) == list(zip(expected))


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(str(Path(path).with_name("word_bpe_49k.json")))


def test_job_digests_match_reference_tokenizer(spark, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = [
        compute_digests(*row) for row in read_sample_rows("documents", "doc_id", "text")
    ]
    assert_rows_equal(jobs.token_digests(spark, sample_dir("sf0.001")), expected)
