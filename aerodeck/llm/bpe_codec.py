"""Byte-pair encoding of texts to token ids, and back.

A word's symbols form a doubly linked list. A priority queue holds the rank of
every pair of neighbours that the vocabulary merges, lowest rank and leftmost
pair first. Each merge relinks the list and queues the two new pairs; entries
whose pair is gone are stale and skipped when they come up. Decoding looks up
each id's string and concatenates them.

The vocabulary file is that of the ``tokenizers`` library, with a splitting
rule that drops white space. Texts are therefore encoded piece by piece between
white space, and every piece of a partition only once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm.staging import read_table

#: Runs without white space; Python also counts four separator characters as white space, Unicode doesn't.
PIECE, BLANK = re.compile(r"[\S\x1c-\x1f]+"), re.compile(r"[^\S\x1c-\x1f]")
#: Characters of a text that are handled at once, bytes of ids in one result batch, and pieces and words remembered.
WINDOW, BATCH, PIECES, WORDS = 1 << 20, 4 << 20, 400_000, 1_200_000


class Codec:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        model = spec["model"]
        self.vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = self.vocabulary
        #: By pair of ids: the merge's rank, and in the low 32 bits the id it gives.
        self.merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        self.strings = {i: s for s, i in [*ids.items(), *self.special.items()]}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word's symbols, lowest rank first."""
        merge, end = self.merges.get, len(symbols)
        symbols.append(-1)  # follows the last symbol, precedes the first, and merges with nothing
        before, after = list(range(-1, end)), list(range(1, end + 1))
        queue = [found << 32 | at for at in range(end) if (found := merge((symbols[at], symbols[at + 1])))]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            at, found = entry & 0xFFFFFFFF, entry >> 32
            right = after[at]
            if merge((symbols[at], symbols[right])) != found:
                continue
            symbols[at], symbols[right] = found & 0xFFFFFFFF, -1
            left, after[at] = before[at], after[right]
            before[after[at]] = at
            if found := merge((symbols[at], symbols[after[at]])):
                heapq.heappush(queue, found << 32 | at)
            if found := merge((symbols[left], symbols[at])):
                heapq.heappush(queue, found << 32 | left)
        return [s for s in symbols if s >= 0]

    def encode_word(self, word: str) -> bytes:
        """Ids of one word of the splitting rule, whose bytes are written as printable characters."""
        if (known := self.words.get(word)) is None:
            letters = [*word[:-1], word[-1:] + self.suffix]
            known = self.words[word] = array("I", self.merge([self.vocabulary[c] for c in letters if c in self.vocabulary])).tobytes()
        return known

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces without white space; strings of special tokens become those tokens."""
        for piece in filter(self.cut.search, pieces):
            parts = [p for p in self.cut.split(piece) if p]
            self.learn([p for p in parts if p not in self.special])
            self.pieces[piece] = b"".join(array("I", [self.special[p]]).tobytes() if p in self.special else self.pieces[p] for p in parts)
        plain = [p for p in pieces if p not in self.pieces]
        text = self.normalizer.normalize_str(" ".join(plain))
        ends, found = [m.end() for m in PIECE.finditer(text)], [[] for _ in plain]
        at = 0
        for word, (start, _) in self.splitter.pre_tokenize_str(text):
            while start >= ends[at]:
                at += 1
            found[at].append(self.encode_word(word))
        self.pieces.update(zip(plain, map(b"".join, found)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as unsigned 32-bit integers, lowest byte first."""
        ids, at = [], 0
        while at < len(text):
            blank = BLANK.search(text, at + WINDOW)
            stop = blank.start() if blank else len(text)
            pieces = PIECE.findall(text, at, stop)
            self.learn(list(set(pieces).difference(self.pieces)))
            ids.append(b"".join(map(self.pieces.__getitem__, pieces)))
            if len(self.pieces) > PIECES:
                self.pieces.clear()
            if len(self.words) > WORDS:
                self.words.clear()
            at = stop
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of ``ids``, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I").tolist()))


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once in each process."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def encode_texts(documents: DataFrame, vocabulary: str, keep: list[str] | None = None, ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, and if named ``decoded``, the text they decode to.

    Ids are packed as unsigned 32-bit integers, lowest byte first, without begin
    or end tokens. Null and empty texts have none and decode to an empty text.
    The columns in ``keep`` (all by default) pass through, one named like a new
    column is replaced, and repeated rows stay. ``vocabulary`` is a path that
    every worker can open.
    """
    added = [c for c in (ids, decoded) if c]
    kept = [c for c in keep or documents.columns if c not in added]
    packed = documents.select(F.struct(*kept).alias("row"), F.col("text").alias("text"))
    schema = packed.select("row", F.lit(b"").alias("ids"), *([F.lit("").alias("decoded")] if decoded else [])).schema

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = codec(vocabulary)
        for batch in batches:
            start, size, found = 0, 0, []
            for n, text in enumerate(batch.column("text"), 1):
                found.append(codes.encode(text.as_py() or ""))
                size += len(found[-1])
                if size > BATCH or n == len(batch):
                    texts = [pa.array(map(codes.decode, found), pa.string())] if decoded else []
                    yield pa.RecordBatch.from_arrays([batch.column("row").slice(start, n - start), pa.array(found, pa.binary()), *texts], schema.names)
                    start, size, found = n, 0, []

    result = packed.mapInArrow(coded, schema)
    return result.select("row.*", F.col("ids").alias(ids), *([F.col("decoded").alias(decoded)] if decoded else []))


def decode_ids(frame: DataFrame, vocabulary: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """Add ``out``, the text that the packed token ids in column ``ids`` stand for; null ids give null."""
    kept = [c for c in frame.columns if c != out]
    packed = frame.select(F.struct(*kept).alias("row"), F.col(ids).alias("ids"))
    schema = packed.select("row", F.lit(None).cast("string").alias("text")).schema

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = codec(vocabulary)
        for batch in batches:
            texts = [None if i is None else codes.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], schema.names)

    return packed.mapInArrow(decoded, schema).select("row.*", F.col("text").alias(out))


def document_codes(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document of ``root``, with digests of its ids and of the text they decode to.

    ``tokenizers`` is the folder of vocabulary files, by default the one named
    by the environment variable TOKENIZER_DIR.
    """
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    coded = encode_texts(read_table(spark, root, "documents"), path, ["doc_id"], "ids", "decoded")
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
