"""Corpus operators whose results can be stated exactly, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from aerodeck.llm import host_quality, repeated_passages, similarity_join, token_counts, warc_archives

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_tokens_match_the_tokenizer_library(documents, texts, empty):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_passages_that_occur_again_are_removed(documents, texts, empty):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[k : k + 200] for b in raw.values() for k in range(len(b) - 199))
    for r in repeated_passages.remove_repeats(documents, ["doc_id"]).collect():
        b = raw[r.doc_id]
        cut = {k + j for k in range(len(b) - 199) if counts[b[k : k + 200]] > 1 for j in range(200)}
        assert bytes(r.kept) == bytes(x for k, x in enumerate(b) if k not in cut)
        assert {k for span in r.removed for k in range(span.begin, span.end)} == cut
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_a_variant_of_very_many_copies_loses_the_passage(spark):
    # Invented texts: more copies than are judged at once, and for each letter a corpus with one longer variant.
    passage = "".join(chr(97 + k * k % 23) + str(k) for k in range(100))[:200]
    for letter in "ab":
        copies = spark.range(110_000).select(F.col("id").alias("doc_id"), F.lit(passage).alias("text"))
        variant = spark.createDataFrame([(-1, passage + letter)], "doc_id long, text string")
        sizes = repeated_passages.remove_repeats(copies.union(variant), ["doc_id"]).groupBy(F.col("doc_id") < 0, F.octet_length("kept")).count()
        assert {tuple(r) for r in sizes.collect()} == {(False, 0, 110_000), (True, 1, 1)}


def test_similar_documents_match_all_pairs(documents, texts, empty):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in words.items() if w}
    links, least = Counter(), {i: i for i in texts}
    pairs = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in texts:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_join.similarity_classes(documents).collect()}
    assert got == {i: (least[i], links[i]) for i in texts}
    assert similarity_join.similarity_classes(empty).count() == 0


def test_measures_and_verdicts(documents, texts, empty):
    rows = {r.doc_id: r for r in host_quality.judge_documents(documents).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        got = rows[i]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (got.n_symbols, got.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
        assert got.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert host_quality.judge_documents(empty).count() == 0


def test_a_bad_host_takes_its_documents_with_it_but_a_small_one_does_not(spark):
    rows = [(f"{host}{i}", host, failed) for host, n, bad in (("good", 200, 10), ("bad", 200, 190), ("tiny", 1, 1)) for i in range(n) for failed in [i < bad]]
    frame = spark.createDataFrame(rows + [(f"h{k}-{i}", f"h{k}", i < 2) for k in range(30) for i in range(40)], "id string, host string, failed boolean")
    rates = {r.host: r.host_rate for r in host_quality.host_rates(frame, "host", "failed").collect()}
    assert rates["bad"] > 0.9 and rates["good"] < 0.1 and rates["tiny"] < 1


def test_archive_dates_are_in_universal_time(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        warc_archives.write_archives(spark.createDataFrame([(1, None, "x")], "page_id long, url string, html string"), f"{scratch}/warc")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    date = re.search(r"WARC-Date: (\S+)", spark.read.text(f"{scratch}/warc", wholetext=True).first().value)[1]
    assert abs(datetime.fromisoformat(date) - datetime.now(UTC)) < timedelta(minutes=5)


def test_archives_round_trip(spark, scratch, texts):
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"http://x.example/{i} a\r\nb", t) for i, t in texts.items()], "page_id long, url string, html string")
    warc_archives.write_archives(pages, f"{scratch}/warc")
    last = {t or "": i for i, t in sorted(texts.items())}
    rows = warc_archives.read_archives(spark, f"{scratch}/warc").collect()
    assert len(rows) == len(texts)
    for r in rows:
        payload = (texts[r.page_id] or "").encode()
        original = last[texts[r.page_id] or ""]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
        assert r.payload is None if r.refers_to is not None else bytes(r.payload) == payload
    warc_archives.write_archives(pages.where(F.lit(False)), f"{scratch}/none")
    assert warc_archives.read_archives(spark, f"{scratch}/none").count() == 0
