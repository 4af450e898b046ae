"""The byte-pair codec against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random
from array import array

import pytest

from aerodeck.llm import bpe_codec


@pytest.fixture(scope="module")
def vocabulary():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


def test_documents_match_the_library(documents, texts, empty, vocabulary, library):
    rows = bpe_codec.encode_texts(documents.union(documents), vocabulary, decoded="back").collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert array("I", bytes(r.ids)).tolist() == ids
        assert r.back == library.decode(ids, skip_special_tokens=False)
        assert (r.text, r._words, r.score) == (texts[r.doc_id], "w", 1.0)
    assert bpe_codec.encode_texts(empty, vocabulary).count() == 0


def test_odd_characters_and_special_tokens_match_the_library(vocabulary, library):
    # Corrupted on purpose: special tokens inside words, separators, marks and letters that change with case.
    rng = random.Random(1)
    odd = ["'", "s", "S", "Σ", " ", "\n", "\x1c", "́", "<|startoftext|>", "<|endoftext|>", "<|", "a", "1", "İ", "ß", " ", "\0", "ᄀ", "ᅡ"]
    codes = bpe_codec.Codec(vocabulary)
    for _ in range(3000):
        text = "".join(rng.choice(odd) if rng.random() < 0.8 else chr(rng.randrange(32, 0xD800)) for _ in range(rng.randrange(25)))
        assert array("I", codes.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_long_texts_are_encoded_window_by_window(vocabulary, library, monkeypatch):
    codes, text = bpe_codec.Codec(vocabulary), "some words, and more words " * 40 + "x" * 3000
    whole = codes.encode(text)
    monkeypatch.setattr(bpe_codec, "WINDOW", 50)
    monkeypatch.setattr(bpe_codec, "PIECES", 2)
    monkeypatch.setattr(bpe_codec, "WORDS", 2)
    assert codes.encode(text) == whole == array("I", library.encode(text, add_special_tokens=False).ids).tobytes()


def test_ids_decode_to_text(spark, documents, vocabulary):
    coded = bpe_codec.encode_texts(documents, vocabulary, ["doc_id"], decoded="back")
    assert all(r.text == r.back for r in bpe_codec.decode_ids(coded, vocabulary).collect())
    assert bpe_codec.decode_ids(spark.createDataFrame([(None,)], "ids binary"), vocabulary).first().text is None
