"""Repeated rows, repeated ids and missing ids give whole results, never multiplied rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest

from aerodeck.llm import similarity_join, source_mixing, warc_archives


@pytest.fixture(scope="module")
def repeated(spark, texts):
    """Invented rows: one three times, one id with two texts, two rows without an id."""
    rows = [(i, texts[i], None, f"s{i % 2}", None) for i in range(20)]
    rows += [rows[3], rows[3], (4, texts[25], None, "s0", None), (None, texts[26], None, None, None), (None, texts[27], None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def test_classes_have_one_row_per_row(repeated):
    got = Counter(tuple(r) for r in similarity_join.similarity_classes(repeated).collect())
    assert got == Counter({(i, i, 2 if i == 3 else 0): 3 if i == 3 else 2 if i == 4 else 1 for i in range(20)} | {(None, None, 0): 2})


def test_one_of_repeated_rows_stays(spark, repeated):
    kept = corpus_pipeline.drop_near_copies(spark, repeated, "")
    assert kept.columns == repeated.columns
    assert Counter(map(tuple, kept.collect())) == Counter(set(map(tuple, repeated.collect())))


def test_mix_counts_each_row_by_itself(repeated):
    drawn, measured = source_mixing.draw_mixture(repeated)
    taken = {r.row: r.taken for r in drawn.groupBy("row").agg({"n_words": "sum"}).toDF("row", "taken").collect()}
    rows = measured.collect()
    assert len(rows) == 25 and all(taken.get(r.row, 0) <= 2 * r.size for r in rows)
    mixed = Counter(r.doc_id for r in source_mixing.mixture_texts(repeated).collect())
    assert max(mixed[i] for i in range(20) if i not in (3, 4)) <= 2 and mixed[3] <= 6 and mixed[None] > 0


def test_repeated_pages_give_one_record_each(spark, scratch):
    # Invented pages: one twice, and one id with two payloads.
    rows = [(1, "a", "same"), (1, "a", "same"), (2, "b", "same"), (2, "c", "other"), (None, "d", "same")]
    warc_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/repeated")
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc_archives.read_archives(spark, f"{scratch}/repeated").collect())
    assert got == {(1, 4, "revisit", 2): 2, (2, 4, "response", None): 1, (2, 5, "response", None): 1}
