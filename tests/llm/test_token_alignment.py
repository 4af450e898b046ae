"""Alignment of two tokenizers against plain Python over the libraries' tokens, on made-up texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from aerodeck.llm import token_alignment
from aerodeck.llm.token_counts import byte_letters


@pytest.fixture(scope="module")
def files():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def expected(files):
    """Counts and groups of texts, by pairing all tokens whose byte ranges overlap."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, letters = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_letters()
    first.encode_special_tokens = True

    def tokens(text):
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        b = [(i, piece(i)) for i in second.encode(text)]
        whole = f" {text}".encode()
        return (a, b) if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])

    def spans(side):
        at = 0
        for i, raw in side:
            yield i, at, at + len(raw)
            at += len(raw)

    def aligned(texts):
        links, rows, documents = {}, {}, Counter()
        for n, text in enumerate(texts):
            a, b = (list(spans(side)) for side in tokens(text or ""))
            links[n] = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
            documents.update(set(links[n]))
            ends, groups = sorted({e for *_, e in a} & {e for *_, e in b}), []
            for start, end in zip([0, *ends], ends):
                groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            rows[n] = [len(a), len(b), len(groups), len(links[n]), ";".join(groups)]
        highest = defaultdict(int)
        for (i, _), count in documents.items():
            highest[i] = max(highest[i], count)
        return [(*rows[n], sum(documents[p] == highest[p[0]] for p in links[n]), sum(documents[p] for p in links[n])) for n in rows]

    return aligned


def rows(frame):
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in frame.collect()}


def test_documents_match_all_pairs(documents, texts, empty, files, expected):
    got = rows(token_alignment.align_tokens(documents, *files))
    assert got == dict(zip(texts, expected(texts.values())))
    twice = token_alignment.align_tokens(documents.union(documents), *files)
    assert twice.count() == 2 * len(texts) and {r._words for r in twice.collect()} == {"w"}
    assert token_alignment.align_tokens(empty, *files).count() == 0


def test_odd_texts_and_small_blocks_match_all_pairs(spark, files, expected, monkeypatch):
    # Corrupted on purpose: special tokens as text, doubled spaces, marks that one vocabulary can't give back.
    odd = ["  two  spaces ", "<|endoftext|> <s> </s> <unk>", "a▁b c", "▁", " ", "\n\nline\r\n\tx ", "don't stop", "日本語 テスト", "\x1c \x1c", "é é", "﻿x", "ﬁne 　 wide", "12345 67 8", "the the the the the"]
    monkeypatch.setattr(token_alignment, "WINDOW", 5)
    monkeypatch.setattr(token_alignment, "BLOCK_WORDS", 8)
    found = odd * 2
    aligner = token_alignment.Aligner(*files)
    for text, numbers in zip(found, aligner.numbers(found)):
        sizes = aligner.sizes[numbers].sum(axis=0)
        assert sizes[0] > 0 and expected([text])[0][0] == 0 or tuple(sizes[1:]) == expected([text])[0][:4], ascii(text)
    monkeypatch.setattr(token_alignment, "BATCH", 40)
    frame = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string").repartition(2)
    assert rows(token_alignment.align_tokens(frame, *files)) == dict(enumerate(expected(found)))
