import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyframe.llm import bpe
from tallyframe.llm.bpe import Encoder, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [" ", "  ", "\n", " \n", "\t", "\u00a0", "\x1c", "a", "Don't", "'s", "'", "42", "é", "<|endoftext|>", "!?", "the", "日本", "😀", "ing"]


def mixed(rng, most=30):
    """Odd texts: runs of one part between others."""
    return "".join(rng.choice(PARTS) * rng.choice([1, 1, 1, 2, 9]) for _ in range(rng.randint(1, most)))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def whole(tokenizer, texts):
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("sizes", [{}, {"CUT_CHARS": 5}, {"LONG_WORD": 12, "LEAF": 2}, {"LONG_WORD": 16, "LEAF": 7, "CUT_CHARS": 9}])
def test_ids_are_those_of_the_whole_text(sizes, tokenizer, monkeypatch):
    for name, size in sizes.items():
        monkeypatch.setattr(bpe, name, size)
    rng = random.Random(8)
    texts = ["", " ", *(mixed(rng) for _ in range(3000))]
    assert [x.tolist() for x in Encoder(PATH).encode(texts)] == whole(tokenizer, texts)


def test_added_tokens_keep_their_ids():
    assert Encoder(PATH).encode(["a <|endoftext|> b"])[0].tolist() == [64, 220, 50256, 275]


@pytest.mark.parametrize("run", ["\n", "\t", " ", "a", "ab", "=", "0", "語"])
def test_a_million_characters_without_a_split(run, tokenizer):
    text = "x" + run * 1_000_000 + " end"
    assert Encoder(PATH).encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_joined_halves_are_the_whole_stretch(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "LEAF", 3)
    encoder, rng = Encoder(PATH), random.Random(3)
    for _ in range(3000):
        stretch = "".join(rng.choice(["a", "b", "an", "na", "ing", "é", "t", "he"]) for _ in range(rng.randint(1, 60)))
        written = stretch.encode().decode("latin-1").translate(encoder.characters)
        assert encoder.halves(written) == [t.id for t in tokenizer.model.tokenize(written)]


def test_long_texts_are_encoded_in_parts(spark, tokenizer):
    rng = random.Random(5)
    texts = [None, "", "short", "short", *(mixed(rng, 60) for _ in range(300)), "\n" * 500 + "x", "b" * 999 + "\n\ny", "語" * 300 + "  z"]
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode(docs, PATH, part_chars=40)
    assert encoded.columns == ["doc_id", "ids"]
    found = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect())
    assert found == sorted((i % 7, ids) for i, ids in enumerate(whole(tokenizer, [t or "" for t in texts])))
    assert sorted((r.doc_id, r.text) for r in decode(encoded, PATH).collect()) == sorted((i % 7, t or "") for i, t in enumerate(texts))


def test_decoding_odd_ids(spark, tokenizer):
    rows = [[], [50256, 64], [220, 127, 200], [99_999, 64], None]
    encoded = spark.createDataFrame([(None if x is None else np.array(x, "<u4").tobytes(),) for x in rows], "ids binary")
    found = [r.text for r in decode(encoded, PATH).collect()]
    assert found == [tokenizer.decode(x or [], skip_special_tokens=False) for x in rows]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(none, PATH), PATH).collect() == []
