"""Operators pass on columns that are named like their own intermediate ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerodeck.llm import bpe_codec, decontamination, host_quality, repeated_passages, source_mixing, token_alignment, token_counts, toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
NAMES = ["_text", "_words", "_row", "_key", "_host", "_found"]


@pytest.fixture(scope="module")
def named(documents):
    """The made-up documents with a number in each of the columns, and one text column of such a name."""
    frame = documents.select("doc_id", "text", "lang", "source")
    return frame.withColumns({n: F.col("doc_id") * 10 + i for i, n in enumerate(NAMES)}).withColumn("_lines", F.lit("x"))


@pytest.fixture(scope="module")
def operators(documents):
    labels = documents.select("doc_id", F.lit(0).alias("toxic"))
    model = toxicity.train(documents, labels)
    items = documents.where("doc_id < 3").select(F.col("doc_id").alias("item_id"), "text")
    return {
        "toxicity": lambda d: toxicity.score(d, model),
        "token counts": lambda d: token_counts.count_tokens(d, f"{FOLDER}/byte_bpe_50k.json"),
        "passages": repeated_passages.remove_repeats,
        "benchmark": lambda d: decontamination.find_items(d, items),
        "mixture": source_mixing.mixture_texts,
        "hosts": host_quality.judge_documents,
        "codec": lambda d: bpe_codec.encode_texts(d, f"{FOLDER}/word_bpe_49k.json"),
        "alignment": lambda d: token_alignment.align_tokens(d, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"),
    }


@pytest.mark.parametrize("name", ["toxicity", "token counts", "passages", "benchmark", "mixture", "hosts", "codec", "alignment"])
def test_values_come_back(named, operators, name):
    rows = operators[name](named).collect()
    assert len(rows) > 20
    for r in rows:
        assert [r[n] for n in NAMES] == [r.doc_id * 10 + i for i in range(len(NAMES))] and r["_lines"] == "x"
