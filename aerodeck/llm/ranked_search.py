"""Ranked lexical search: the best documents for each item of a query set, by BM25 in whole numbers.

The documents are reduced once to the terms that the items use. Every task then
indexes its share of them. A term's posting list is cut into geometric blocks:
its documents are clustered by the similarity of their weighted terms, and each
block stores a summary, the highest weight of every term among its documents.
What an item scores against the summary bounds what it can score against any
document of the block, so a block is skipped only if that exact bound stays
below the item's best documents so far.

A first pass scores the documents that hold an item's rarest terms. Over all
shares this gives a score that the result must reach, and the second pass, which
searches everything, starts from it. Shares return no more than the wanted number
of documents for an item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerodeck.llm import text_arrays
from aerodeck.llm.staging import read_table, stage

SEPARATOR = text_arrays.NOT_LETTER_OR_DIGIT
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of item text searched at once; more items are searched in several rounds.
ITEM_BYTES = 4 << 20
#: Postings in a task's index, documents in a block on average, and numbers that sketch a document for clustering.
SHARD_POSTINGS, BLOCK, SKETCH = 500_000, 64, 32
#: The first pass follows an item's rarest terms until they occur in so many documents.
LEADING = 200
NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Items as lists of terms. ``hashes`` is their sorted vocabulary; weights and floors follow from the corpus."""

    ids: pa.Array
    hashes: np.ndarray
    begins: np.ndarray
    terms: np.ndarray
    weights: np.ndarray | None = None
    #: Whether the first pass follows the term, and the score that an item's best documents reach.
    leading: np.ndarray | None = None
    floors: np.ndarray | None = None
    documents: int = 0
    length: int = 1
    block: int = BLOCK


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each part of the texts: first row, number of rows, and the hash and row of every term."""
    for row, data, offsets in text_arrays.windows(texts, SEPARATOR):
        data = LOWER[data]
        starts, ends, document = text_arrays.words(data, offsets, SEPARATOR)
        yield row, len(offsets) - 1, text_arrays.span_hash(text_arrays.running_hash(data), starts, ends), document + row


def read_queries(ids: pa.Array, texts: pa.Array) -> Queries:
    found = [(hashes, item) for _, _, hashes, item in text_terms(texts)]
    hashes, item = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    pairs = np.unique(item * max(len(vocabulary), 1) + term)
    item, term = np.divmod(pairs, max(len(vocabulary), 1))
    return Queries(ids, vocabulary, np.searchsorted(item, np.arange(len(ids) + 1)), term, block=BLOCK)


def term_vectors(documents: DataFrame, hashes: np.ndarray, key: str) -> DataFrame:
    """Every document's ``id``, number of terms ``n``, and the ``terms`` of the vocabulary it holds with their ``counts``."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(hashes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = vocabulary.value
        for batch in batches:
            n, found = np.zeros(len(batch), dtype=np.int64), [np.zeros(0, dtype=np.int64)]
            for row, rows, terms, document in text_terms(batch.column("text")):
                n[row : row + rows] += np.bincount(document - row, minlength=rows)
                at = np.minimum(np.searchsorted(hashes, terms), len(hashes) - 1)
                known = hashes[at] == terms
                found.append(document[known] * len(hashes) + at[known])
            pairs, counts = np.unique(np.concatenate(found), return_counts=True)
            document, term = np.divmod(pairs, len(hashes))
            begins = pa.array(np.searchsorted(document, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(begins, pa.array(values, pa.int32())) for values in (term, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), *lists], ["id", "n", "terms", "counts"])

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col("text").alias("text"))
    return rows.mapInArrow(counted, "id long, n long, terms array<int>, counts array<int>")


def weigh(queries: Queries, vectors: DataFrame) -> Queries:
    """Take the corpus statistics from the documents' vectors: a term's weight falls with the documents that hold it."""
    total = vectors.where("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(queries.hashes), dtype=np.int64)
    frequency[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * f + 1))) for f in frequency.tolist()], dtype=np.int64)
    # Terms in order of weight within each item; the first pass takes the rarest that some document holds.
    item = np.repeat(np.arange(len(queries.ids)), np.diff(queries.begins))
    order = np.lexsort((-weights[queries.terms], item))
    terms = queries.terms[order]
    held_by = np.cumsum(frequency[terms])
    before = held_by - frequency[terms]
    leading = before - np.append(0, held_by)[queries.begins[:-1]][item] < LEADING
    return replace(queries, terms=terms, weights=weights, leading=leading, floors=np.zeros(len(queries.ids), dtype=np.int64), documents=total.documents, length=total.length)


class Shard:
    """The index of one task's documents, given as lists of terms and counts."""

    def __init__(self, queries: Queries, ids: np.ndarray, n: np.ndarray, begins: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.ids, self.begins, self.terms, self.weights, self.block = ids, begins, terms, queries.weights, queries.block
        document = np.repeat(np.arange(len(ids)), np.diff(begins))
        # BM25 with k1 = 0.8 and b = 0.9 in whole numbers, without a term's weight: below a million.
        length = 10 + 90 * n * queries.documents // queries.length
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length[document])
        order = np.argsort(terms, kind="stable")
        self.held, first = np.unique(terms[order], return_index=True)
        self.lists = np.append(first, len(terms))
        self.postings = document[order]
        self.peaks = np.maximum.reduceat(self.impacts[order], first) if len(first) else first
        mixed = text_arrays.mix(terms.astype(np.uint64) + np.uint64(1))
        signs = np.where(mixed >> np.uint64(63), 1.0, -1.0) * self.weights[terms] * self.impacts
        cell = document * SKETCH + (mixed % np.uint64(SKETCH)).astype(np.int64)
        self.sketch = np.bincount(cell, signs, len(ids) * SKETCH).reshape(-1, SKETCH).astype(np.float32)
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1)
        self.blocked: dict[int, tuple[np.ndarray, ...]] = {}

    def blocks(self, place: int) -> tuple[np.ndarray, ...]:
        """The blocks of a posting list: its documents in order of block, where blocks begin, and the summaries.

        Documents join the representative they are most similar to. A summary
        has a key for every term that its documents hold, with the highest weight.
        """
        if place not in self.blocked:
            members = self.postings[self.lists[place] : self.lists[place + 1]]
            leaders = members[:: self.block]
            nearest = np.argmax(self.sketch[members] @ self.sketch[leaders].T, axis=1) if len(leaders) > 1 else np.zeros(len(members), dtype=np.int64)
            order = np.argsort(nearest, kind="stable")
            members, nearest = members[order], nearest[order]
            begins = np.flatnonzero(np.append(True, nearest[1:] != nearest[:-1]))
            block = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(members))))
            owner, entry = text_arrays.expand(self.begins, members)
            keys = block[owner] * len(self.weights) + self.terms[entry]
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            self.blocked[place] = members, np.append(begins, len(members)), keys, np.maximum.reduceat(self.impacts[entry][order], first)
        return self.blocked[place]

    def score(self, documents: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of documents that hold at least one term."""
        owner, entry = text_arrays.expand(self.begins, documents)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        return np.add.reduceat(weights[self.terms[entry]] * self.impacts[entry], first)

    def search(self, terms: np.ndarray, follow: np.ndarray, floor: int, count: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best documents for an item and their scores, of those that reach ``floor``.

        Only the lists of terms marked in ``follow`` are searched. ``weights`` has
        the weight of every term of the item and is zero elsewhere.
        """
        place = np.minimum(np.searchsorted(self.held, terms), len(self.held) - 1)
        held = self.held[place] == terms
        place, terms, follow = place[held], terms[held], follow[held]
        reach = weights[terms] * self.peaks[place]
        order = np.argsort(-reach, kind="stable")
        rest = np.cumsum(reach[order][::-1])[::-1]
        best, scores, seen = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(self.ids), dtype=bool)
        floor = max(floor, 1)
        for at, most in zip(order.tolist(), rest.tolist()):
            if most < floor:  # documents without any of the terms before can't reach it
                break
            if not follow[at]:
                continue
            members, begins, keys, highest = self.blocks(place[at])
            wanted = np.arange(len(begins) - 1)[:, None] * len(self.weights) + terms
            found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            bound = (np.where(keys[found] == wanted, highest[found], 0) * weights[terms]).sum(axis=1)
            blocks, size = np.argsort(-bound, kind="stable"), 1
            while len(blocks) and bound[blocks[0]] >= floor:
                part = blocks[:size]
                _, entry = text_arrays.expand(begins, part[bound[part] >= floor])
                documents = members[entry]
                documents = documents[~seen[documents]]
                seen[documents] = True
                if len(documents):
                    best, scores = np.append(best, documents), np.append(scores, self.score(documents, weights))
                    chosen = np.lexsort((self.ids[best], -scores))[:count]
                    chosen = chosen[scores[chosen] >= floor]
                    best, scores = best[chosen], scores[chosen]
                    if len(best) == count:
                        floor = int(scores[-1])
                blocks, size = blocks[size:], 2 * size
        return best, scores


def search_shards(vectors: DataFrame, queries: Queries, count: int, first_pass: bool) -> DataFrame:
    """For every task's share of the documents the best of each item: ``item``, ``shard``, ``id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, waiting, postings = shared.value, [], 0
        weights = np.zeros(len(queries.hashes), dtype=np.int64)

        def results() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting).combine_chunks()
            lists = table["terms"].combine_chunks()
            begins = lists.offsets.to_numpy().astype(np.int64)
            values = [table[c].combine_chunks().values.to_numpy()[begins[0] : begins[-1]].astype(np.int64) for c in ("terms", "counts")]
            ids = table["id"].fill_null(NO_ID).to_numpy()
            shard = Shard(queries, ids, table["n"].to_numpy(), begins - begins[0], *values)
            items, found, scores = [], [], []
            for item in range(len(queries.ids)):
                terms = slice(queries.begins[item], queries.begins[item + 1])
                weights[queries.terms[terms]] = queries.weights[queries.terms[terms]]
                follow = queries.leading[terms] if first_pass else np.ones(terms.stop - terms.start, dtype=bool)
                best, score = shard.search(queries.terms[terms], follow, queries.floors[item], count, weights)
                weights[queries.terms[terms]] = 0
                items.append(np.full(len(best), item, dtype=np.int32))
                found.append(ids[best])
                scores.append(score)
            found = np.concatenate(found)
            columns = [pa.array(np.concatenate(items)), pa.array(np.full(len(found), TaskContext.get().partitionId(), dtype=np.int32)), pa.array(found, mask=found == NO_ID), pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays(columns, ["item", "shard", "id", "score"])

        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings > SHARD_POSTINGS:
                yield from results()
                waiting, postings = [], 0
        if waiting:
            yield from results()

    return vectors.where(F.size("terms") > 0).mapInArrow(searched, "item int, shard int, id long, score long")


def rank_best(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of every item with their ``rank``, first among the shards of a group and then among all."""
    grouped = found.withColumn("group", F.pmod("shard", F.lit(1024)))
    for keys in (["item", "group"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
        grouped = grouped.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return grouped.select("item", "rank", "id", "score")


def search_documents(documents: DataFrame, items: DataFrame, count: int = 10, key: str = "doc_id") -> DataFrame:
    """The ``count`` best documents for each of ``items``: item_id, ``rank`` from 1, the document's ``key`` and ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
    A to Z in lower case. Equal scores are ranked by ``key``, a whole number, nulls
    last; documents that share no term with an item are left out. Every row of
    ``documents`` counts, repeated or not. Items with equal id and text count once.
    Null and empty texts have no terms. Other columns are not read.
    """
    spark = documents.sparkSession
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    rounds = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    results = [spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, {key} long, score long")]
    for part in range(rounds):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == part).orderBy("item_id", "text").toArrow().combine_chunks()
        queries = read_queries(chosen["item_id"].combine_chunks(), chosen["text"].combine_chunks()) if chosen.num_rows else None
        if queries is None or not len(queries.hashes):
            continue
        vectors = stage(term_vectors(documents, queries.hashes, key), "term-vectors")
        queries = weigh(queries, vectors)
        lowest = rank_best(search_shards(vectors, queries, count, True), count).where(F.col("rank") == count).select("item", "score").toArrow()
        queries.floors[lowest["item"].to_numpy()] = lowest["score"].to_numpy()
        best = rank_best(search_shards(vectors, queries, count, False), count)
        names = pa.table({"item": pa.array(np.arange(len(queries.ids), dtype=np.int32)), "item_id": queries.ids})
        results.append(best.join(spark.createDataFrame(names), "item").select("item_id", "rank", F.col("id").alias(key), "score"))
    found = results[0]
    for part in results[1:]:
        found = found.union(part)
    return found


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of ``root`` that score highest for each benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
