"""Join documents whose sets of word shingles are alike, with Bayesian pruning of candidates.

Documents with equal shingles form one class. Classes that agree in a band of
MinHash values may be alike, and connected candidates are compared with each
other in blocks: MinHash values a few at a time, dropping a pair when the
posterior probability that it reaches the threshold is negligible, then the
shingles themselves for the pairs that remain. A large group of candidates
becomes many pairs of blocks; what leaves a block are counts and one link per
document, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm import text_arrays
from aerodeck.llm.connected_components import connected_components
from aerodeck.llm.staging import read_table, stage

SHINGLE = 5
#: With bands of three values, 20 of them miss a pair of similarity 0.8 with a chance below one in a million.
BANDS, ROWS = 20, 3
#: MinHash values are compared so many at a time.
STEP, HASHES = 16, 64
BLOCK = 256
_factors = np.random.default_rng(11).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: first row, the distinct shingle hashes by document, and where each document's begin."""
    for row, data, offsets in text_arrays.blocks(texts):
        starts, ends, document = text_arrays.words(data, offsets)
        hashes = text_arrays.span_hash(text_arrays.running_hash(data), starts, ends)
        shingles, document = text_arrays.shingle_hashes(hashes, document, SHINGLE)
        order = np.lexsort((shingles, document))
        shingles, document = shingles[order], document[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (document[1:] != document[:-1])
        yield row, shingles[new], np.searchsorted(document[new], np.arange(len(offsets)))


def min_hashes(shingles: np.ndarray, begins: np.ndarray, count: int = HASHES) -> np.ndarray:
    """``count`` MinHash values for each document that has shingles; ``begins`` are those documents' first ones."""
    return np.stack([np.minimum.reduceat(shingles * f, begins) for f in _factors[:count]], axis=1)


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, a hash of the whole shingle set, and the bands of MinHash values of every row.

    A row without words or without a doc_id has a null hash and no bands.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles, begins in shingle_sets(batch.column("text")):
                filled = np.diff(begins) > 0
                some, whole = np.flatnonzero(filled), np.zeros(len(filled), dtype=np.uint64)
                bands = np.zeros((0, BANDS), dtype=np.uint64)
                if len(some):
                    values = min_hashes(shingles, begins[some], BANDS * ROWS).reshape(len(some), BANDS, ROWS)
                    bands = text_arrays.mix((values * _factors[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                    whole[some] = np.add.reduceat(text_arrays.mix(shingles), begins[some])
                cuts = np.append(0, np.cumsum(filled) * BANDS)
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(bands.ravel().view(np.int64)))
                hashes = pa.array(whole.view(np.int64), mask=~filled)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(filled)), hashes, lists], ["doc_id", "shingles", "bands"])

    rows = documents.select(F.col("doc_id").cast("long"), F.when(F.col("doc_id").isNotNull(), F.col("text")).alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, shingles long, bands array<long>")


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared MinHash values, the matches below which a pair is dropped.

    With every similarity equally likely beforehand, the similarity after m
    matches of n has a beta distribution; a pair stays while the probability of
    reaching the threshold is at least ``tolerance``.
    """
    reaches = lambda m, n: sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
    return {n: next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(STEP, HASHES + 1, STEP)}


def similar_pairs(sets: list[np.ndarray], group: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, matches: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs from ``left`` x ``right`` (indices into ``sets``) in the same group whose Jaccard similarity reaches the threshold."""
    sizes = np.array([len(s) for s in sets])
    values = min_hashes(np.concatenate(sets), np.cumsum(sizes) - sizes)
    x, y = np.nonzero((group[left][:, None] == group[right]) & (left[:, None] < right))
    x, y = left[x], right[y]
    near = np.minimum(sizes[x], sizes[y]) >= threshold * np.maximum(sizes[x], sizes[y])
    x, y = x[near], y[near]
    found = np.zeros(len(x), dtype=np.int64)
    for n, least in matches.items():
        found += (values[x, n - STEP : n] == values[y, n - STEP : n]).sum(axis=1)
        x, y, found = x[found >= least], y[found >= least], found[found >= least]
    if not len(x):
        return x, y
    rows, cols = np.unique(x), np.unique(y)
    used = np.union1d(rows, cols)
    member = np.repeat(used, sizes[used])
    shingles, column, count = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    member, column = member[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(rows), len(cols)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):  # so many shingles at a time
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[member[part], column[part] - start] = 1
        common += present[rows] @ present[cols].T
    both = common[np.searchsorted(rows, x), np.searchsorted(cols, y)]
    alike = both >= threshold * (sizes[x] + sizes[y] - both) - 1e-6
    return x[alike], y[alike]


def roots(count: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``count`` indices by the pairs."""
    root = np.arange(count)
    while True:
        before = root.copy()
        np.minimum.at(root, x, before[y])
        np.minimum.at(root, y, root[x])
        root = root[root]
        if (root == before).all():
            return root


def similarity_classes(documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """doc_id, class_id and n_links of every row.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of ``threshold`` or more; ``class_id`` is the smallest doc_id
    that such links lead to. A text of fewer than five words is one shingle. A
    text without words, or a null one, is alone. ``doc_id`` is an integer; rows
    without one have a null class and no links. Repeated rows link to each
    other; different texts under one doc_id share their class and links.
    """
    sketched = stage(sketches(documents), "shingle-sketches")
    sets = sketched.where("shingles IS NOT NULL").groupBy("shingles").agg(F.min("doc_id").alias("member"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    sets = stage(sets, "shingle-classes")
    bands = sets.select("member", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("member").alias("least"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(bands.join(shared, "band").select("member", "least"))
    groups = stage(candidates.union(candidates.select("component", "component").distinct()), "candidate-groups")

    # Groups of up to a block share a unit of work with others; larger ones become pairs of blocks.
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    units = max(1, (groups.count() + BLOCK - 1) // BLOCK)
    member = groups.join(sizes, "component").join(sets.select(F.col("member").alias("node"), "shingles", "copies"), "node")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    member = member.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("a"), F.greatest("part", other).alias("b")))
    unit = F.when(F.col("parts") == 1, F.struct(F.pmod(F.xxhash64("component"), F.lit(units)).alias("of"), F.lit(-1).alias("a"), F.lit(-1).alias("b")))
    unit = unit.otherwise(F.struct(F.col("component").alias("of"), F.col("pair.a").alias("a"), F.col("pair.b").alias("b")))
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(member, "node")
    work = texts.withColumn("pair", F.explode(pairs)).select(unit.alias("unit"), "node", "shingles", "component", "copies", "part", "text")
    matches = least_matches(threshold, tolerance)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        sets = [s for _, all_sets, begins in shingle_sets(table.column("text").combine_chunks()) for s in np.split(all_sets, begins[1:-1])]
        # Where a doc_id is repeated, its rows may hold another text than the class, or the same once more.
        hashes = np.array([text_arrays.mix(s).sum(dtype=np.uint64) for s in sets]).view(np.int64)
        own = np.flatnonzero(hashes == table.column("shingles").to_numpy())
        own = np.sort(own[np.unique(hashes[own], return_index=True)[1]])
        table, sets = table.take(pa.array(own)), [sets[i] for i in own]
        node, part = table.column("node").to_numpy(), table.column("part").to_numpy()
        a, b = table.column("unit")[0].as_py()["a"], table.column("unit")[0].as_py()["b"]
        every = np.arange(len(node))
        sides = [(every, every)] if a == b else [(every[part == a], every[part == b]), (every[part == b], every[part == a])]
        found = [similar_pairs(sets, table.column("component").to_numpy(), left, right, threshold, matches) for left, right in sides]
        x, y = (np.concatenate(side) for side in zip(*found))
        copies = table.column("copies").to_numpy()
        links = np.bincount(x, copies[y], len(node)) + np.bincount(y, copies[x], len(node))
        kept = links > 0
        return pa.table({"node": node[kept], "root": node[roots(len(node), x, y)][kept], "links": links[kept].astype(np.int64)})

    links = stage(work.groupBy("unit").applyInArrow(compare, "node long, root long, links long"), "similar-documents")
    classes = connected_components(links.select("node", "root")).withColumnRenamed("node", "member")
    counts = links.groupBy(F.col("node").alias("member")).agg(F.sum("links").alias("links"))
    judged = sets.select("member", "shingles", "copies").join(classes, "member", "left").join(counts, "member", "left").select(
        "shingles",
        F.coalesce("component", "member").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    joined = sketched.select("doc_id", "shingles").join(judged, "shingles", "left")
    return joined.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class and the number of near copies of every document of ``root``."""
    return similarity_classes(read_table(spark, root, "documents"))
