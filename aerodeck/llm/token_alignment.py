"""Alignment of two tokenizers over the same texts, with corpus-wide counts of token pairs.

Tokens of both vocabularies are laid over a text's bytes. Where both end, the
text falls into groups, and two tokens whose bytes overlap are linked. How well
a pair of ids belongs together shows in how many documents link it.

An inverted index answers that. For each pair of ids and block of documents it
holds compressed bitmaps, of which only bytes with a set bit are stored: one of
the documents that link the pair, and multiplicity planes with the binary
digits of how often each does so beyond once. Counting the bits of the first
gives the pair's documents. The bitmaps then serve as postings in the other
direction: they return each pair's score to the documents of their block.

Texts are aligned word by word, as neither vocabulary has a token that reaches
over a single space between two words, and each word of a partition only once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerodeck.llm import text_arrays
from aerodeck.llm.staging import read_table, stage
from aerodeck.llm.token_counts import byte_letters

CUT = re.compile(r"(?<=\S) (?=\S)")
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a text, and of all texts, that are split at once, and words remembered.
WINDOW, BATCH, REMEMBERED = 1 << 20, 2 << 20, 400_000
#: Bits of a pair that hold the second id.
ID_BITS = 24
#: What a block of documents holds at most: documents, and distinct words of documents from which it is closed.
BLOCK_DOCUMENTS, BLOCK_WORDS = 1 << 16, 400_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def sums_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the values of each."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(values[order], first)


class Aligner:
    """Aligns words and remembers the result of each.

    ``byte_vocabulary`` is a byte-level vocabulary file, ``piece_model`` a
    sentencepiece model that puts a space before every text.
    """

    def __init__(self, byte_vocabulary: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_vocabulary, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        merged = [model["vocab"][m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids in {byte_vocabulary} do not follow the order of its merges")
        self.a, self.b = Encoding(byte_vocabulary, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = [raw for raw, _ in sorted(ranks.items(), key=lambda r: r[1])]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.words_part = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each word: whether its tokens do not give back its bytes, then the counts.
        self.sizes = np.zeros((1 << 16, 1 + len(COUNTS)), dtype=np.int32)
        self.links, self.starts = array("q"), array("q", [0])

    def words(self, text: str) -> Iterator[list[str]]:
        """The text's words in order, window by window; white space other than a single space stays in them."""
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + WINDOW) if self.words_part else None
            yield CUT.split(text[at : cut.start() if cut else len(text)]) if self.words_part else [text]
            at = cut.end() if cut else len(text)

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet."""
        raw = [f" {word}".encode() for word in words]
        tokens = [list(map(self.a.encode_ordinary, (f" {word}" for word in words))), self.b.encode(words, num_threads=1)]
        given = [list(map(names.__getitem__, chain.from_iterable(ids))) for names, ids in zip((self.a_bytes, self.b_bytes), tokens)]
        bad = np.zeros(len(words), dtype=bool)
        if not b"".join(raw) == b"".join(given[0]) == b"".join(given[1]):
            for names, ids in zip((self.a_bytes, self.b_bytes), tokens):
                bad |= [b"".join(map(names.__getitem__, i)) != r for i, r in zip(ids, raw)]
            tokens = [[[] if b else i for b, i in zip(bad, ids)] for ids in tokens]
            given = [list(map(names.__getitem__, chain.from_iterable(ids))) for names, ids in zip((self.a_bytes, self.b_bytes), tokens)]
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), dtype=np.int64) for ids in tokens)
        a_end, b_end = (np.cumsum(np.fromiter(map(len, side), dtype=np.int64)) for side in given)
        # Every stretch between two neighbouring ends lies in one token of either side: a link.
        both = np.sort(np.concatenate([a_end, b_end]), kind="stable")
        again = np.append(False, both[1:] == both[:-1])[: len(both)]
        ends, shared = both[~again], both[again]
        links = a_ids[np.searchsorted(a_end, ends)] << ID_BITS | b_ids[np.searchsorted(b_end, ends)]
        n_a, n_b = (np.fromiter(map(len, ids), dtype=np.int64) for ids in tokens)
        last = np.append(0, a_end)[np.cumsum(n_a)]
        per_word = lambda at: np.diff(np.append(0, np.searchsorted(at, last, side="right")))
        n_groups, n_links = per_word(shared), per_word(ends)
        a_text, b_text = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        a_cut, b_cut = (np.append(0, np.searchsorted(end, shared, side="right")).tolist() for end in (a_end, b_end))
        joined = lambda names, cuts: [names[i] if j - i == 1 else ",".join(names[i:j]) for i, j in zip(cuts, cuts[1:])]
        texts = list(map("|".join, zip(joined(a_text, a_cut), joined(b_text, b_cut))))
        begin = len(self.known)
        while begin + len(words) > len(self.sizes):
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.sizes[begin : begin + len(words)] = np.stack([bad, n_a, n_b, n_groups, n_links], axis=1)
        at = 0
        for n in n_groups.tolist():
            self.groups.append(";".join(texts[at : at + n]))
            at += n
        self.starts.frombytes((self.starts[-1] + np.cumsum(n_links)).tobytes())
        self.links.frombytes(links.tobytes())
        self.known.update(zip(words, range(begin, begin + len(words))))

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the numbers of its words, in order."""
        found, waiting, size = [[np.zeros(0, dtype=np.int64)] for _ in texts], [], 0

        def settle() -> None:
            nonlocal size
            if new := [w for w in dict.fromkeys(chain.from_iterable(words for _, words in waiting)) if w not in self.known]:
                self.learn(new)
            for i, words in waiting:
                found[i].append(np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words)))
            waiting.clear()
            size = 0

        for i, text in enumerate(texts):
            for words in self.words(text):
                waiting.append((i, words))
                size += len(words)
                if size > BATCH // 4:
                    settle()
        settle()
        return [np.concatenate(numbers) for numbers in found]


def pair_bitmaps(aligner: Aligner, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The bitmaps of a block: pair, plane, and the places and values of the bytes that are not zero.

    ``keys`` holds the document's position in the block (high 32 bits) and a
    word (low 32 bits), ``counts`` how often the document has the word.
    """
    starts, links = np.frombuffer(aligner.starts, dtype=np.int64), np.frombuffer(aligner.links or b"", dtype=np.int64)
    document, word = keys >> 32, keys & 0xFFFFFFFF
    entry, place = text_arrays.expand(starts, word)
    found, times = sums_by_key(links[place] * BLOCK_DOCUMENTS + document[entry], counts[entry])
    plane, left = 0, times - 1
    chosen = np.ones(len(found), dtype=bool)
    while chosen.any():
        at = found[chosen]
        byte, bit = at >> 3, np.left_shift(1, at & 7).astype(np.uint8)
        first = np.flatnonzero(np.append(True, byte[1:] != byte[:-1]))
        bits, byte = np.bitwise_or.reduceat(bit, first), byte[first]
        owner = byte // (BLOCK_DOCUMENTS // 8)
        row = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        offsets = np.append(row, len(byte)).astype(np.int32)
        binary = lambda data, width: pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets * np.int32(width)), pa.py_buffer(data)])
        places = (byte % (BLOCK_DOCUMENTS // 8)).astype("<u2")
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner[row]), pa.array(np.full(len(row), plane, dtype=np.int32)), binary(places.tobytes(), 2), binary(bits.tobytes(), 1)],
            ["pair", "plane", "places", "bits"],
        )
        chosen = (left >> plane) & 1 == 1
        while not chosen.any() and (left >> plane).any():
            plane += 1
            chosen = (left >> plane) & 1 == 1
        plane += 1


_aligners: dict[tuple[str, str], Aligner] = {}


def link_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: str, keep: list[str]) -> DataFrame:
    """Rows of two kinds: documents with their counts and groups, and the pair bitmaps of each block.

    A document's row has its ``block`` and ``position`` there, the struct
    ``row`` of its columns in ``keep``, the counts and ``groups``. A bitmap's row
    has ``block``, ``pair``, ``plane``, ``places`` and ``bits``.
    """
    packed = documents.select(F.struct(*keep).alias("row"), F.col("text").alias("text"))
    null = lambda kind, name: F.lit(None).cast(kind).alias(name)
    schema = packed.select(
        null("long", "block"), null("int", "position"), F.when(F.lit(False), F.col("row")).alias("row"), *[null("long", c) for c in COUNTS], null("string", "groups"),
        null("long", "pair"), null("int", "plane"), null("binary", "places"), null("binary", "bits"),
    ).schema

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = byte_vocabulary, piece_model
        if files not in _aligners:
            _aligners[files] = Aligner(*files)
        aligner, types = _aligners[files], None
        block, position = TaskContext.get().partitionId() << 32, 0
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def rows(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(n, block))
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in types], [f.name for f in types])

        def count_words(new: list[np.ndarray]) -> None:
            nonlocal keys, counts
            joined = np.concatenate([keys, *new])
            keys, counts = sums_by_key(joined, np.concatenate([counts, np.ones(len(joined) - len(keys), dtype=np.int64)]))

        def bitmaps() -> Iterator[pa.RecordBatch]:
            for found in pair_bitmaps(aligner, keys, counts):
                yield rows(dict(zip(found.schema.names, found.columns)), len(found))

        for batch in batches:
            if types is None:
                kinds = {"row": batch.schema.field("row").type, "position": pa.int32(), "groups": pa.string(), "plane": pa.int32(), "places": pa.binary(), "bits": pa.binary()}
                types = [pa.field(name, kinds.get(name, pa.int64())) for name in schema.names]
            texts = batch.column("text")
            ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(batch):
                # A run of documents with texts of about BATCH bytes.
                most = min(len(batch), start + BLOCK_DOCUMENTS - position)
                stop = min(most, max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BATCH))))
                words = aligner.numbers([t or "" for t in texts.slice(start, stop - start).to_pylist()])
                sizes = np.array([aligner.sizes[w].sum(axis=0, dtype=np.int64) for w in words])
                words = [w[:0] if bad else w for w, bad in zip(words, sizes[:, 0])]
                sizes[sizes[:, 0] > 0] = 0
                columns = {"row": batch.column("row").slice(start, stop - start), "position": pa.array(np.arange(position, position + stop - start, dtype=np.int32))}
                columns |= {c: pa.array(np.ascontiguousarray(sizes[:, i])) for i, c in enumerate(COUNTS, 1)}
                columns["groups"] = pa.array([";".join(map(aligner.groups.__getitem__, w.tolist())) for w in words], pa.string())
                yield rows(columns, stop - start)
                count_words([np.int64(position + i) << 32 | w for i, w in enumerate(words)])
                position, start = position + stop - start, stop
                if len(keys) > BLOCK_WORDS or position == BLOCK_DOCUMENTS or len(aligner.known) > REMEMBERED:
                    yield from bitmaps()
                    keys, counts = keys[:0], counts[:0]
                    block, position = block + 1, 0
                    if len(aligner.known) > REMEMBERED:
                        aligner.forget()
        if position:
            yield from bitmaps()

    return packed.mapInArrow(linked, schema)


def return_scores(table: pa.Table) -> pa.Table:
    """For each document of a block, sum what its pairs score: links whose pair is best, and documents of the pair."""
    table = table.combine_chunks()
    flat = lambda name: b"".join(table[name].to_pylist())
    bits, places = np.frombuffer(flat("bits"), dtype=np.uint8), np.frombuffer(flat("places"), dtype="<u2")
    row = np.repeat(np.arange(len(table)), [len(b) for b in table["bits"].to_pylist()])
    at, bit = np.nonzero(np.unpackbits(bits, bitorder="little").reshape(-1, 8))
    position, row = places[at].astype(np.int64) * 8 + bit, row[at]
    times = np.left_shift(1, np.maximum(table["plane"].to_numpy().astype(np.int64) - 1, 0))
    sums = np.zeros((2, BLOCK_DOCUMENTS), dtype=np.int64)
    for total, score in zip(sums, ("best", "documents")):
        np.add.at(total, position, (times * table[score].to_numpy().astype(np.int64))[row])
    found = np.unique(position)
    block = pa.array(np.full(len(found), table["block"][0].as_py()))
    return pa.table([block, pa.array(found.astype(np.int32)), *[pa.array(total[found]) for total in sums]], ["block", "position", "n_best", "count_sum"])


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: str, keep: list[str] | None = None, groups: Column | None = None) -> DataFrame:
    """Add to every document how the tokens of two vocabularies align over its ``text``.

    New columns: ``n_a`` and ``n_b`` (tokens of either vocabulary), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is linked in as many documents as any
    pair of its first id), ``count_sum`` (over the links, the documents that
    link the pair) and ``groups``. The last lists ids by group, as in
    ``a1,a2|b1;a3|b2``; as it is several times as long as the text, ``groups``
    may be an expression over it that is stored in its place.

    Null and empty texts, and texts that either vocabulary can't give back
    unchanged, have no tokens. Every row is a document of its own, repeated or
    not. The columns in ``keep`` (all by default) pass through; one named like a
    new column is replaced. Both files are paths that every worker can open.
    """
    new = [*COUNTS, "n_best", "count_sum", "groups"]
    kept = [c for c in keep or documents.columns if c not in new]
    linked = link_tokens(documents, byte_vocabulary, piece_model, kept)
    linked = stage(linked if groups is None else linked.withColumn("groups", groups), "linked-tokens")
    bitmaps = linked.where("pair IS NOT NULL").select("block", "pair", "plane", "places", "bits")
    counted = bitmaps.where("plane = 0").groupBy("pair").agg(F.sum(F.bitmap_count("bits")).alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    scores = counted.withColumn("best", (F.col("documents") == highest).cast("int"))
    returned = bitmaps.join(scores, "pair").groupBy("block").applyInArrow(return_scores, "block long, position int, n_best long, count_sum long")
    rows = linked.where("position IS NOT NULL").select("block", "position", "row", *COUNTS, "groups")
    scored = rows.join(returned, ["block", "position"], "left")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return scored.select("row.*", *COUNTS, *zero, "groups")


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two public vocabularies align over every document of ``root``, with a digest of the groups.

    ``tokenizers`` is the folder of vocabulary files, by default the one named
    by the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    aligned = align_tokens(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", ["doc_id"], digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
