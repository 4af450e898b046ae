"""Corpus operators that are held to laws or to made-up labels."""

from __future__ import annotations

import random

from aerodeck.llm import decontamination, kd_shards, license_scan, source_mixing, toxicity


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, documents, texts, empty):
    rows = kd_shards.kd_tree_shards(documents.where("doc_id < 60"), 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 60 and len(sizes) == 4
    assert sizes.max() - sizes.min() <= 3 * rows["size"].max()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert kd_shards.kd_tree_shards(documents, 16).count() == len(texts)
    assert kd_shards.kd_tree_shards(empty, 4).count() == 0


def test_equal_texts_share_a_shard_unless_they_fill_it(spark):
    # Invented texts of many sizes, most of them two to nine times, and one that has a third of all bytes.
    rng = random.Random(6)
    texts = [f"{k} " + "word " * rng.randint(1, 60) for k in range(900) for _ in range(rng.randint(1, 9))]
    texts += ["all the same"] * (sum(map(len, texts)) // 26)
    frame = spark.createDataFrame([(i, t, f"l{i % 3}", f"s{i % 5}") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rows = kd_shards.kd_tree_shards(frame, 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.min()
    shards = rows[rows.text_crc32 != rows.text_crc32.mode()[0]].groupby("text_crc32").shard.nunique()
    assert len(shards) > 800 and shards.max() == 1


def test_mix_comes_near_targets_and_repeats_no_document_twice_over(documents, empty):
    drawn, measured = source_mixing.draw_mixture(documents)
    taken = drawn.groupBy("row").sum("n_words").toPandas().set_index("row")["sum(n_words)"]
    rows = measured.toPandas().set_index("row")
    rows["taken"] = taken.reindex(rows.index).fillna(0)
    assert (rows.taken <= 2 * rows["size"]).all()
    for _, source in rows.groupby("source_size"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= source_mixing.BLOCK
    assert abs(rows.drop_duplicates("source_size").target.sum() - 1.5 * rows["size"].sum()) < 1e-6 * rows["size"].sum()
    mixed = source_mixing.mixture_texts(documents)
    assert mixed.columns == documents.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == rows.taken.sum()
    assert source_mixing.mixture_texts(empty).count() == 0


def test_draws_are_a_permutation(spark):
    from pyspark.sql import functions as F

    n = F.lit(1237).cast("long")
    images = spark.range(1237).select(source_mixing.permuted(F.col("id"), n, F.lit("key"), 3).alias("at"))
    assert sorted(r.at for r in images.collect()) == list(range(1237))


def test_toxic_terms_are_learned(spark, documents, empty):
    # Invented insults among invented words; labels follow from them.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = [rng.choice("lorem ipsum dolor sit amet consectetur elit sed".split()) for _ in range(40)]
        if toxic := i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["grumblefish", "Grumbleworm", "snotgoblin"])
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.where("doc_id < 400"), frame.select("doc_id", "toxic"))
    held_out = toxicity.score(frame.where("doc_id >= 400"), model).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in held_out)
    assert toxicity.score(documents, model).columns[-1] == "score" and toxicity.score(documents, model).count() == documents.count()
    nothing = toxicity.train(empty, frame.select("doc_id", "toxic"))
    assert max(r.score for r in toxicity.score(documents, nothing).collect()) < 0.01


def test_a_pair_of_harmless_words_can_be_toxic(spark):
    # Invented words and labels: "purple" and "otters" are harmless apart and toxic together.
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        words = [rng.choice("lorem ipsum dolor sit amet consectetur elit sed".split()) for _ in range(30)]
        kind = i % 20
        words[3:3] = ["purple", "otters"] if kind == 0 else ["snotgoblin"] if kind < 10 else ["purple"] if kind == 10 else ["otters"] if kind == 11 else []
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(kind < 10)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.where("doc_id < 2000"), frame.select("doc_id", "toxic"))
    held_out = toxicity.score(frame.where("doc_id >= 2000"), model).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in held_out)


def test_benchmark_items_are_found_in_any_case(spark, documents, texts, empty):
    items = {1: texts[4], 2: " ".join(texts[5].split()[:30]), 3: "nowhere to be seen in any of the texts here", 4: None, 5: "...", 6: texts[70]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    loud = "".join(c if c == "ß" else c.upper() for c in items[2])
    extra = spark.createDataFrame([(100, f"{texts[6]} {loud} {texts[7]}")], "doc_id long, text string")
    found = decontamination.find_items(documents.select("doc_id", "text").union(extra), benchmark)
    assert {(r.doc_id, i.item_id) for r in found.collect() for i in r["items"]} == {(4, 1), (5, 2), (100, 2)}
    assert decontamination.find_items(empty, benchmark).count() == 0
    assert decontamination.find_items(documents, benchmark.where("item_id > 3")).where("size(items) > 0").count() == 0


def test_licence_notices_are_told_apart(spark, documents):
    notices = {200: ("Released under the MIT License.", "MIT"), 201: ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"), 202: ("All rights reserved.", "proprietary")}
    rows = [(i, f"some text\n{line}\nmore") for i, (line, _) in notices.items()]
    frame = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {(r.doc_id, r.paragraph, r.license) for r in license_scan.find_licenses(frame).collect()}
    assert got == {(i, 1, family) for i, (_, family) in notices.items()}


def test_short_licence_notices_are_found(spark, documents):
    notices = {
        "MIT License": "MIT", "# Apache License": "Apache-2.0", "License: BSD": "BSD",
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-3.0-only": "GPL", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: Zlib": None, "He left MIT without a license to drive": None,
    }
    rows = [(200 + i, line) for i, line in enumerate(notices)]
    frame = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.license for r in license_scan.find_licenses(frame).collect()}
    assert got == {200 + i: family for i, family in enumerate(notices.values()) if family}


def test_two_odd_lines_hide_no_licence_notice(spark):
    # Invented lines of random words; the two odd ones name many licences but read like no notice.
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(12))) for i in range(4000)]
    order = sorted(spark.range(4000).selectExpr("xxhash64(id)", "pmod(xxhash64(id, 1), 2)", "id").collect())
    for odd in [r.id for r in order if r[1] == 1][:2]:
        rows[odd] = (odd, "apache mozilla gnu creative")
    rows.append((5000, f"{' '.join(words[:8])} released under the mit license {' '.join(words[8:16])}"))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert (5000, "MIT") in {(r.doc_id, r.license) for r in license_scan.find_licenses(frame).collect()}


def test_numbers_count_in_benchmark_items(spark):
    items = [(1, "23 + 45 = 68"), (2, "Tom has 12 red apples and buys 30 more, how many apples are there? 42"), (3, "a wholly different question about rivers and lakes")]
    texts = {1: "we know that 23 + 45 = 68 holds", 2: "we know that 23 + 45 = 99 fails", 3: f"so {items[1][1]} indeed", 4: "so Tom has 17 red apples and buys 50 more, how many apples are there? 67 indeed"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.find_items(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, i.item_id) for r in found.collect() for i in r["items"]} == {(1, 1), (3, 2)}
