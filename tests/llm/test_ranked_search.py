"""Ranked search against scoring every document in plain Python, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from aerodeck.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def best_documents(documents, items, count=10):
    """Rank, document and score for every item, by scoring all pairs."""
    held = [(i, Counter(terms(text))) for i, text in documents]
    held = [(i, t) for i, t in held if t]
    frequency, length = Counter(t for _, d in held for t in d), sum(sum(d.values()) for _, d in held)
    found = set()
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[t] + 1))) for t in set(terms(text))}
        scored = []
        for i, d in held:
            m = 10 + 90 * sum(d.values()) * len(held) // length
            score = sum(w * (1_000_000_000 * d[t] // (1000 * d[t] + 8 * m)) for t, w in weights.items() if t in d)
            scored += [(-score, i)] if score else []
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:count], 1)}
    return found


def rows(frame):
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in frame.collect())


def test_documents_match_scoring_all_pairs(spark, documents, texts, empty):
    items = [(1, texts[4]), (2, " ".join(texts[5].split()[:9]).upper()), (3, "nowhere 42"), (4, None), (5, "..."), (6, texts[2]), (7, "a B")]
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    expected = best_documents(texts.items(), items)
    assert len(expected) > 30
    assert rows(ranked_search.search_documents(documents, benchmark)) == sorted(expected)
    assert ranked_search.search_documents(empty, benchmark).count() == 0
    assert ranked_search.search_documents(documents, benchmark.where("item_id = 5")).count() == 0


@pytest.mark.parametrize("postings", [300, 10**6])
def test_many_blocks_copies_and_long_texts_change_nothing(spark, monkeypatch, postings):
    # Invented words of very different frequency; one text comes forty times, one is cut into parts.
    rng = random.Random(8)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    found = [(i, " ".join(word() for _ in range(rng.randint(1, 60)))) for i in range(500)]
    found += [(500 + i, found[7][1]) for i in range(40)] + [(600, " ".join(word() for _ in range(5000))), (601, None)]
    rng.shuffle(found)
    items = [(f"q{i}", " ".join(word() for _ in range(12))) for i in range(25)] + [("copy", found[7][1])]
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    monkeypatch.setattr(ranked_search, "LEADING", 20)
    frame = spark.createDataFrame(found, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(items, "item_id string, text string")
    assert rows(ranked_search.search_documents(frame, queries)) == sorted(best_documents(found, items))
    # The index itself, over shares of different size, with fewer documents than blocks to skip.
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    assert rows(ranked_search.search_documents(frame, queries, 3)) == sorted(best_documents(found, items, 3))


def test_items_are_searched_in_several_rounds(spark, documents, texts, monkeypatch):
    items = [(i, texts[i]) for i in range(12)]
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 1500)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows(ranked_search.search_documents(documents, benchmark)) == sorted(best_documents(texts.items(), items))


def test_long_texts_come_in_parts(monkeypatch):
    import pyarrow as pa

    from aerodeck.llm import text_arrays

    text = "ab cd " * 50 + "x" * 100 + " yz"
    parts = list(text_arrays.windows(pa.array(["a", text, None, "b c"]), text_arrays.WHITE_SPACE, 20))
    assert b"".join(d.tobytes() for _, d, _ in parts).decode() == f"a{text}b c"
    assert all(d.tobytes()[:1] == b" " for row, d, _ in parts[2:-1] if row == 1) and len(parts) > 10
