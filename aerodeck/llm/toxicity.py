"""Toxicity scores from a factorization machine over hashed terms.

Terms are the letter runs of a text and their first bytes, so inflected forms
share terms; all are 64-bit hashes. A factorization machine gives each term a
weight and a short vector, and each pair of terms the product of their
vectors: an insult next to a group's name can weigh more than the two apart.
It is trained on a bounded sample of labelled documents, over the terms that
tell the labels apart best in that sample, alone or in a pair. Scoring reads
every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm import text_arrays
from aerodeck.llm.staging import own_columns, read_table

PREFIXES = (4, 5, 6)


def document_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of texts: first row, number of rows, and the terms with their documents."""
    for row, data, offsets in text_arrays.blocks(texts):
        starts, ends, document = text_arrays.words(data, offsets, text_arrays.NOT_LETTER)
        sums = text_arrays.running_hash(data)
        hashes, documents = [text_arrays.span_hash(sums, starts, ends)], [document]
        for n in PREFIXES:
            longer = ends - starts > n
            hashes.append(text_arrays.span_hash(sums, starts[longer], starts[longer] + n) + np.uint64(n))
            documents.append(document[longer])
        yield row, len(offsets) - 1, np.concatenate(hashes), np.concatenate(documents)


def in_telling_pairs(x: np.ndarray, labels: np.ndarray, least: float = 20.0, block: int = 512) -> np.ndarray:
    """Which columns of the 0-1 matrix ``x`` form a pair that goes with the label otherwise than either column alone.

    A pair tells something when its share of the label lies so far outside the
    range of its two columns' shares that chance explains it with at most exp(-``least``).
    """
    positive = x[labels > 0]
    share = positive.sum(0) / np.maximum(x.sum(0), 1)
    found = np.zeros(x.shape[1], dtype=bool)
    for begin in range(0, x.shape[1], block):
        part = slice(begin, begin + block)
        both = x[:, part].T @ x
        of_both = positive[:, part].T @ positive / np.maximum(both, 1)
        ours = share[part, None]
        nearest = np.clip(of_both, np.minimum(ours, share), np.maximum(ours, share))
        surprise = lambda p, q: p * np.log(np.maximum(p, 1e-9) / np.maximum(q, 1e-9))
        found |= (both * (surprise(of_both, nearest) + surprise(1 - of_both, 1 - nearest)) > least).any(axis=0)
    return found


class FactorizationMachine:
    """Second-order factorization machine for a yes-or-no label over present terms."""

    def __init__(self, terms: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.terms, self.bias, self.weights, self.factors = terms, bias, weights, factors

    def predict(self, hashes: np.ndarray, documents: np.ndarray, rows: int) -> np.ndarray:
        """Probability of the label for documents 0 to ``rows``, each a set of terms."""
        at = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
        known = self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), dtype=bool)
        pairs = np.unique(documents[known].astype(np.int64) * max(len(self.terms), 1) + at[known])
        document, term = np.divmod(pairs, max(len(self.terms), 1))
        add = lambda values: np.bincount(document, values, rows)
        score = self.bias + add(self.weights[term])
        for factor in self.factors.T:
            score += 0.5 * (add(factor[term]) ** 2 - add(factor[term] ** 2))
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    @classmethod
    def fit(cls, hashes: np.ndarray, documents: np.ndarray, labels: np.ndarray, most_terms: int = 1024, most_neutral: int = 2048,
            least_documents: int = 2, factors: int = 8, steps: int = 200, decay: float = 1e-4) -> FactorizationMachine:
        """Fit by Adam on the logistic loss, both labels weighing the same, over the terms most associated with the labels.

        Of the ``most_neutral`` most frequent other terms, those count that tell something in a pair.
        With fewer than two labels there is nothing to tell apart: every score
        is then the share of the label in the sample, or 0 without a sample.
        """
        share = labels.mean() if len(labels) else 0.0
        if share in (0.0, 1.0):
            return cls(np.zeros(0, np.uint64), 30.0 if share else -30.0, np.zeros(0), np.zeros((0, factors)))
        order = np.lexsort((documents, hashes))
        hashes, documents = hashes[order], documents[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (documents[1:] != documents[:-1])
        terms, column, count = np.unique(hashes[new], return_inverse=True, return_counts=True)
        documents = documents[new]
        positive = np.bincount(column, labels[documents], len(terms))
        strength = np.abs(positive - count * share) / np.sqrt(count * share * (1 - share))
        strength[count < least_documents] = 0
        chosen = np.sort(np.argsort(-strength, kind="stable")[:most_terms])
        alone = chosen[strength[chosen] > 3]
        others = np.argsort(-np.where((strength > 3) | (count < least_documents), 0, count), kind="stable")[:most_neutral]
        chosen = np.union1d(alone, others)
        place = np.full(len(terms), -1)
        place[chosen] = np.arange(len(chosen))
        x = np.zeros((len(labels), len(chosen)), dtype=np.float32)
        used = place[column] >= 0
        x[documents[used], place[column][used]] = 1
        telling = np.isin(chosen, alone) | in_telling_pairs(x, labels)
        chosen, x = chosen[telling], x[:, telling]
        balance = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
        random = np.random.default_rng(1)
        values = [np.zeros(1), np.zeros(len(chosen)), random.normal(0, 0.01, (len(chosen), factors))]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for step in range(1, steps + 1):
            bias, w, v = values
            xv = x @ v.astype(np.float32)
            score = bias[0] + x @ w + 0.5 * ((xv**2).sum(1) - x @ (v**2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) * balance
            by_term = x.T @ error
            slopes = [np.array([error.sum()]), by_term + decay * w, x.T @ (error[:, None] * xv) - by_term[:, None] * v + decay * v]
            for k, slope in enumerate(slopes):
                m, s = moments[k]
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                values[k] = values[k] - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return cls(terms[chosen], float(values[0][0]), values[1], values[2])


def train(documents: DataFrame, labels: DataFrame, most_documents: int = 1500) -> FactorizationMachine:
    """Fit on at most ``most_documents`` documents of either label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left
    out. The sample, and so what reaches the driver, has a fixed bound.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("_toxic")).dropna()
    by_hash = lambda toxic: known.where(F.col("_toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    sample = by_hash(0).union(by_hash(1))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("_toxic", F.lower("text").alias("text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, hashes, document in document_terms(batch.column("text")):
                pairs = np.unique(np.stack([document.astype(np.uint64), hashes]), axis=1) if len(hashes) else np.zeros((2, 0), np.uint64)
                cuts = np.searchsorted(pairs[0], np.arange(n + 1, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs[1].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("_toxic").slice(row, n), lists], ["toxic", "terms"])

    found = texts.mapInArrow(terms, "toxic int, terms array<long>").toArrow().combine_chunks()
    lists = found.column("terms").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, dtype=np.int64)
    values = lists.flatten().to_numpy().view(np.uint64) if len(lists) else np.zeros(0, np.uint64)
    return FactorizationMachine.fit(values, np.repeat(np.arange(len(sizes)), sizes), found.column("toxic").to_numpy().astype(float))


@own_columns
def score(documents: DataFrame, model: FactorizationMachine, keep: list[str] | None = None, out: str = "score") -> DataFrame:
    """Add ``out``, the probability from 0 to 1 that ``text`` is toxic, to every row.

    Null and empty texts get the score of a text without known terms. The
    columns in ``keep`` (all by default) pass through; one named like ``out``
    is replaced.
    """
    kept = [c for c in keep or documents.columns if c != out]
    schema = documents.select(*kept).withColumn(out, F.lit(0.0)).schema

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.predict(hashes, document, n) for _, n, hashes, document in document_terms(batch.column("_text"))]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate([np.zeros(0), *values]))], [*kept, out])

    return documents.select(*kept, F.lower("text").alias("_text")).mapInArrow(scores, schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of ``root``; a third of the ids is held out of the training.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.7).
    """
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(documents, labels.where(~held_out))
    short = documents.select("doc_id", "text").withColumn("held_out", held_out)
    return score(short, model, ["doc_id", "held_out"]).select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
