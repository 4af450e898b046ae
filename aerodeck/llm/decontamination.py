"""Find benchmark items inside training documents with a BM25 index.

The items are indexed once; the documents are the queries. Every passage of
every document is looked up, and all items whose score reaches the threshold
are retrieved. Most passages need no scores: for each block of items the index
knows the highest weight of every term, and a block is skipped when the terms
it shares with the passage can't add up to the threshold, as block-max WAND
does. What is retrieved counts only if the question and the answer part of
the item both occur in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm import text_arrays
from aerodeck.llm.staging import own_columns, read_table

K1, B = 1.2, 0.75
BLOCK = 16
#: Items in one index; a larger benchmark is searched index by index.
ITEMS_PER_INDEX = 20_000
OVERLAP_WORDS = 3


def plain_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of texts: first row, number of rows, and the hashes of runs of letters and digits with their documents."""
    for row, data, offsets in text_arrays.blocks(texts):
        starts, ends, document = text_arrays.words(data, offsets, text_arrays.NOT_LETTER_OR_DIGIT)
        yield row, len(offsets) - 1, text_arrays.span_hash(text_arrays.running_hash(data), starts, ends), document


class BlockMaxIndex:
    """BM25 weights of items by term, as shares of what an item scores on itself."""

    def __init__(self, ids: list, texts: pa.Array, threshold: float):
        self.ids, self.threshold = ids, threshold
        words, items = [np.concatenate(c) for c in zip(*[(w, d + row) for row, _, w, d in plain_words(texts)])]
        self.begins = np.searchsorted(items, np.arange(len(ids) + 1))
        self.words, lengths = words, np.diff(self.begins)
        self.longest = int(lengths.max())
        self.terms, term = np.unique(words, return_inverse=True)
        pairs, count = np.unique(term * len(ids) + items, return_counts=True)
        self.term, self.item = np.divmod(pairs, len(ids))
        frequency = np.bincount(self.term)
        idf = np.log(1 + (len(ids) - frequency + 0.5) / (frequency + 0.5))
        weight = idf[self.term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[self.item] / lengths.mean()))
        self.weight = weight / np.bincount(self.item, weight, len(ids))[self.item]
        # Frequent terms whose weights can't reach half the threshold in any item never start a search.
        order = np.argsort(-frequency, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        by_rank = np.lexsort((rank[self.term], self.item))
        sums = np.cumsum(self.weight[by_rank])
        first = np.searchsorted(self.item[by_rank], self.item[by_rank])
        over = sums - (sums - self.weight[by_rank])[first] >= threshold / 2
        self.rare = rank >= rank[self.term[by_rank]][over].min()
        self.rest = self.block_max(np.bincount(self.item, np.where(self.rare[self.term], 0, self.weight), len(ids)))
        # Highest weight by rare term and block.
        rare = self.rare[self.term]
        blocks = len(self.rest)
        self.block_keys, place = np.unique(self.term[rare] * blocks + self.item[rare] // BLOCK, return_inverse=True)
        self.block_weight = np.zeros(len(self.block_keys))
        np.maximum.at(self.block_weight, place, self.weight[rare])
        self.block_term = np.searchsorted(self.block_keys, np.arange(len(self.terms) + 1) * blocks)
        self.item_term = np.searchsorted(self.term, np.arange(len(self.terms) + 1))

    @staticmethod
    def block_max(values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, np.arange(0, len(values), BLOCK))

    @staticmethod
    def expand(begins: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry of ``terms`` its postings: the entry's index, and the posting's."""
        sizes = begins[terms + 1] - begins[terms]
        entry = np.repeat(np.arange(len(terms)), sizes)
        return entry, np.arange(len(entry)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[terms][entry]

    def search(self, passage: np.ndarray, term: np.ndarray, passages: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, item and score wherever the score reaches the threshold; (passage, term) pairs are sorted and distinct."""
        rare = self.rare[term]
        entry, posting = self.expand(self.block_term, term[rare])
        blocks = len(self.rest)
        key = passage[rare][entry] * blocks + self.block_keys[posting] % blocks
        order = np.argsort(key, kind="stable")
        key, first = np.unique(key[order], return_index=True)
        if not len(key):
            return key, key, np.zeros(0)
        bound = np.add.reduceat(self.block_weight[posting][order], first) + self.rest[key % blocks]
        key = key[bound >= self.threshold - 1e-9]
        wanted = np.zeros(passages, dtype=bool)
        wanted[key // blocks] = True
        passage, term = passage[wanted[passage]], term[wanted[passage]]
        entry, posting = self.expand(self.item_term, term)
        open_block = np.isin(passage[entry] * blocks + self.item[posting] // BLOCK, key)
        pair = passage[entry][open_block] * len(self.ids) + self.item[posting][open_block]
        pair, place = np.unique(pair, return_inverse=True)
        score = np.bincount(place, self.weight[posting][open_block], len(pair))
        found = score >= self.threshold - 1e-9
        return pair[found] // len(self.ids), pair[found] % len(self.ids), score[found]

    def overlap(self, item: int, passage: np.ndarray, question_share: float) -> tuple[float, float]:
        """Shares of the word triples of the item's question and answer that the passage holds."""
        words = self.words[self.begins[item] : self.begins[item + 1]]
        cut = max(1, min(len(words) - 1, round(len(words) * question_share)))
        triples = lambda w: text_arrays.shingle_hashes(w, np.zeros(len(w), dtype=np.int64), min(OVERLAP_WORDS, max(len(w), 1)))[0]
        shares = []
        for part in (words[:cut], words[cut:] if len(words) > 1 else words):
            size = min(OVERLAP_WORDS, len(part))
            held = text_arrays.shingle_hashes(passage, np.zeros(len(passage), dtype=np.int64), size)[0]
            shares.append(float(np.isin(triples(part), held).mean()))
        return shares[0], shares[1]


@own_columns
def find_items(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, threshold: float = 0.5, least_overlap: float = 0.5, question_share: float = 0.7) -> DataFrame:
    """Add ``items`` to every document: the benchmark items found in its ``text``.

    Each is a struct of item_id, score (BM25 as a share of the item's score on
    itself), question_overlap and answer_overlap, the best passage counting.
    ``benchmark`` has item_id and text; an item's first ``question_share`` of
    words is its question. Items and texts that are null or without letters and
    digits match nothing. The columns in ``keep`` (all by default) pass through.
    """
    kept = [c for c in keep or documents.columns if c != "items"]
    # Item ids stay text while searching, as they may be of any type.
    items = benchmark.select("item_id", F.lower("text").alias("text")).where(F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]") & F.col("item_id").isNotNull())
    kind = benchmark.schema["item_id"].dataType.simpleString()
    hit = f"array<struct<item_id: {kind}, score: double, question_overlap: double, answer_overlap: double>>"
    result = documents.select(*kept, F.lower("text").alias("_text"), F.expr(f"CAST(array() AS {hit})").alias("items"))
    indexes = -(-items.count() // ITEMS_PER_INDEX)
    for part in range(indexes):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(indexes)) == part).orderBy("item_id", "text").toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        index = documents.sparkSession.sparkContext.broadcast(BlockMaxIndex(chosen["item_id"].to_pylist(), chosen["text"].combine_chunks(), threshold))
        schema = result.withColumn("_found", F.col("items")).schema

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [hits for _, n, words, document in plain_words(batch.column("_text")) for hits in document_hits(index.value, n, words, document, least_overlap, question_share)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, batch.schema.field("items").type)], [*batch.schema.names, "_found"])

        result = result.mapInArrow(search, schema).withColumn("items", F.concat("items", "_found")).drop("_found")
    return result.drop("_text")


def document_hits(index: BlockMaxIndex, rows: int, words: np.ndarray, document: np.ndarray, least_overlap: float, question_share: float) -> list[list[dict]]:
    """The verified items of each document, searched in passages that overlap by the longest item."""
    hits: list[dict] = [{} for _ in range(rows)]
    stride = max(index.longest, 32)
    at = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[at] == words)
    begins = np.searchsorted(document, np.arange(rows + 1))
    chunks = -(-np.diff(begins) // stride)
    first = np.cumsum(chunks) - chunks
    # A passage is a chunk and the one after it, so any item lies whole within one.
    chunk = first[document[known]] + (known - begins[document[known]]) // stride
    before = chunk - 1
    inside = before >= first[document[known]]
    passages = int(chunks.sum())
    pairs = np.unique(np.concatenate([chunk, before[inside]]) * len(index.terms) + np.concatenate([at[known], at[known][inside]]))
    for passage, item, score in zip(*index.search(pairs // len(index.terms), pairs % len(index.terms), passages)):
        owner = int(np.searchsorted(first, passage, side="right")) - 1
        start = begins[owner] + (passage - first[owner]) * stride
        question, answer = index.overlap(item, words[start : min(start + 2 * stride, begins[owner + 1])], question_share)
        if min(question, answer) >= least_overlap and score > hits[owner].get(item, {"score": 0})["score"]:
            hits[owner][item] = {"item_id": index.ids[item], "score": float(score), "question_overlap": question, "answer_overlap": answer}
    return [list(h.values()) for h in hits]


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document of ``root``: doc_id, item_id, score and overlaps."""
    found = find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.inline("items"))
