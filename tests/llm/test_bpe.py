"""Encoding against the tokenizers library, and decoding as an exact round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from yardsight.llm.bpe import BytePairCoder, decode_ids, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def coder():
    return BytePairCoder(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def same(coder, library, texts):
    found = coder.encode(texts)
    assert [ids.tolist() for ids in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [coder.decode(ids) for ids in found] == texts


def test_odd_texts(coder, library):
    # Made up, like all texts here: marks of the vocabulary, contractions, odd spaces and scripts.
    same(coder, library, ["", " ", "a", "aaa", "aaaa" * 9, "don't we'll 'S", " \n\n x\t\ty  ", "\x1c\x1d a\x1f b　 c",
                          "<|endoftext|>", "x <|endoftext|><|endoftext|> y", "<|endoftext|", "日本語 123٤٥ éé",
                          "\U0001f600\U0001f468‍\U0001f469 ok", "Ġthe Ċ"])


def test_random_texts(coder, library):
    rng = random.Random(7)
    pieces = ["the ", "ing", "'", "s", " ", "\n", "\t", "é", "ß", "1", "42", ".", ",,", "<|endoftext|>", "a", "b", "中", "\U0001f600"]
    same(coder, library, ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)])


def test_long_texts_and_long_words(coder, library):
    rng = random.Random(8)
    letters = "".join(rng.choices("abcdefgh", k=20_000))
    # Longer than what is split at once, with and without places to cut.
    same(coder, library, ["word and  more\n" * 200_000, "ab" * 1_100_000, letters])


def test_broken_characters_decode_as_in_the_library(coder, library):
    rng = random.Random(9)
    for _ in range(300):
        ids = [rng.randrange(50_257) for _ in range(rng.randint(1, 6))]
        assert coder.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_rows_without_text_or_id(spark, library):
    docs = spark.createDataFrame([(1, "two words", 5), (1, "two words", 6), (2, None, 7), (None, "x", 8), (3, "", 9)],
                                 "doc_id long, text string, ids int")
    coded = encode_texts(docs, PATH)
    found = sorted(((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in decode_ids(coded, PATH).collect()),
                   key=str)
    two = library.encode("two words").ids
    assert found == [(0, library.encode("x").ids, "x"), (1, two, "two words"), (1, two, "two words"), (2, [], ""), (3, [], "")]
    assert decode_ids(encode_texts(docs.limit(0), PATH), PATH).count() == 0
