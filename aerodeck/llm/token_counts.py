"""Token counts from a byte-pair vocabulary compiled to a finite-state transducer.

The transducer reads a text's bytes; each transition says by how much the
number of tokens changes. It is deterministic: the last token of every prefix
of a word follows from the bytes that can still be part of a longer token.
States are compiled when first reached.

Texts are cut into chunks where the vocabulary's split rule begins a new word.
There the transducer returns to its start state, so a chunk maps every entry
state to the same exit state and count: composing the maps of all chunks of a
column is a running sum, and a document's count is the difference of two of
its values. Equal chunks are run once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm import text_arrays
from aerodeck.llm.staging import own_columns, read_table

SPACE, BLANK, LETTER, NUMBER, OTHER = range(5)
#: English endings that form a word of their own after an apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point in the split rule: space, other white space, letter, number, other."""
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    classes[kinds == "L"], classes[kinds == "N"] = LETTER, NUMBER
    classes[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    classes[ord(" ")] = SPACE
    return classes


def byte_letters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Counts the tokens of words; ``special`` maps texts that are one token wherever they occur."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.history: dict[bytes, list[tuple[int, bytes, bytes]]] = {}
        for token in [*(bytes([b]) for b in range(256)), *(a + b for a, b in self.ranks)]:
            steps = self.merges(token)
            if len(steps) == 0 or steps[-1][1] == token:
                self.history[token] = steps
        self.prefixes = {t[:n] for t in self.history for n in range(len(t))}
        self.joined: dict[tuple[bytes, bytes], bool] = {}
        #: A state: the bytes that may still belong to a longer token, and each place in
        #: them where one may begin, with the token before it and the count relative to now.
        self.states = [(b"", ((0, b"", 0),))]
        self.numbers = {self.states[0]: 0}
        self.transitions: dict[int, tuple[int, int]] = {}

    def merges(self, word: bytes) -> list[tuple[int, bytes, bytes]]:
        """The merges that apply to a word, lowest rank first: rank, then first and last part after it."""
        parts, steps = [word[i : i + 1] for i in range(len(word))], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((rank, parts[0], parts[-1]))
        return steps

    def adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart when they follow each other.

        The merges inside both run in order of rank, the left one first when
        equal; the tokens join if the parts that meet ever merge before those.
        """
        if (left, right) in self.joined:
            return self.joined[left, right]
        never = (len(self.ranks), b"", b"")
        ours, theirs = iter(self.history[left]), iter(self.history[right])
        last, first, a, b = left[-1:], right[:1], next(ours, never), next(theirs, never)
        while True:
            rank = self.ranks.get((last, first), len(self.ranks))
            meets = rank < a[0] and rank <= b[0] and rank < len(self.ranks)
            if meets or a is never and b is never:
                self.joined[left, right] = not meets
                return not meets
            if a[0] <= b[0]:
                last, a = a[2], next(ours, never)
            else:
                first, b = b[1], next(theirs, never)

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition of ``state`` on ``byte``: the next state and the change in tokens."""
        pending, cuts = self.states[state]
        pending += bytes([byte])
        for at, last, count in cuts:
            token = pending[at:]
            if token in self.history and (not last or self.adjacent(last, token)):
                break
        change = count + 1
        cuts = [(a, t, c - change) for a, t, c in cuts if pending[a:] in self.prefixes] + [(len(pending), token, 0)]
        skip = cuts[0][0]
        key = (pending[skip:], tuple((a - skip, t, c) for a, t, c in cuts))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        self.transitions[state * 256 + byte] = self.numbers[key], change
        return self.transitions[state * 256 + byte]

    def count(self, word: bytes) -> int:
        """Tokens of one word of the split rule."""
        state = total = 0
        for byte in word:
            state, change = self.transitions.get(state * 256 + byte) or self.compile(state, byte)
            total += change
        return total


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the split rule begins a word; texts end at ``offsets``.

    The rule: an English ending after an apostrophe, or a run of letters, of
    numbers or of other characters with the space before it, or white space.
    """
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    kind = character_classes()[codes]
    opens = np.zeros(len(lead) + 1, dtype=bool)
    opens[np.searchsorted(lead, offsets)] = True
    blank = kind <= BLANK
    start = opens[:-1].copy()
    start[1:] |= np.where(blank[:-1], kind[:-1] == BLANK, kind[1:] != kind[:-1]) & ~blank[1:]
    followed = np.zeros(len(kind), dtype=bool)
    followed[:-1] = ~blank[1:] & ~opens[1:-1]
    start[1:] |= blank[1:] & (~blank[:-1] | followed[1:])
    quotes = np.flatnonzero(start & (codes == ord("'")))
    for ending in ENDINGS:
        at = quotes[quotes + len(ending) < len(codes)]
        for i, letter in enumerate(ending, 1):
            at = at[(codes[at + i] == ord(letter)) & ~opens[at + i]]
        start[at + 1] = False
        after = at + len(ending) + 1
        start[after[after < len(codes)]] = True
    return lead[start]


def token_counts(texts: pa.Array, transducer: Transducer, known: dict[int, int]) -> np.ndarray:
    """Tokens of each text; ``known`` keeps the counts of words by hash from call to call."""
    counts = [np.zeros(0, dtype=np.int64)]
    for _, data, offsets in text_arrays.blocks(texts):
        raw, ends, single = data.tobytes(), offsets, []
        for special in transducer.special:
            at = raw.find(special)
            while at >= 0:
                document = np.searchsorted(offsets, at, side="right")
                if at + len(special) <= offsets[document]:
                    single.append((at, at + len(special)))
                at = raw.find(special, at + (len(special) if single and single[-1][0] == at else 1))
        if single:
            ends = np.union1d(offsets, np.array(single).ravel())
        starts = word_starts(data, ends) if len(data) else np.zeros(0, dtype=np.int64)
        stops = np.append(starts[1:], len(data))[: len(starts)]
        hashes = text_arrays.span_hash(text_arrays.running_hash(data), starts, stops)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        values = []
        for word, start, stop in zip(distinct.tolist(), starts[first].tolist(), stops[first].tolist()):
            if (n := known.get(word)) is None:
                n = known[word] = transducer.count(raw[start:stop])
            values.append(n)
        emitted = np.array(values, dtype=np.int64)[place] if len(starts) else np.zeros(0, dtype=np.int64)
        for start, stop in single:
            inside = slice(*np.searchsorted(starts, [start, stop]))
            emitted[inside] = 0
            emitted[inside.start] = 1
        total = np.append(0, np.cumsum(emitted))
        counts.append(np.diff(total[np.searchsorted(starts, offsets)]))
        if len(known) > 1_000_000:
            known.clear()
    return np.concatenate(counts)


_compiled: dict[str, Transducer] = {}


@own_columns
def count_tokens(documents: DataFrame, vocabulary: str, keep: list[str] | None = None, out: str = "n_tokens") -> DataFrame:
    """Add ``out``, the number of tokens of ``text``, to every row; null and empty texts have none.

    ``vocabulary`` is the path of a byte-level vocabulary file that every worker
    can open. The columns in ``keep`` (all by default) pass through; one named
    like ``out`` is replaced.
    """
    kept = [c for c in keep or documents.columns if c != out]
    schema = documents.select(*kept).withColumn(out, F.lit(0).cast("long")).schema

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled.setdefault(vocabulary, None) or Transducer(vocabulary)
        _compiled[vocabulary] = transducer
        known: dict[int, int] = {}
        for batch in batches:
            counts = token_counts(batch.column("_text"), transducer, known)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(counts)], [*kept, out])

    return documents.select(*kept, F.col("text").alias("_text")).mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document of ``root``, and whether it exceeds ``limit`` tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the one named
    by the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = count_tokens(documents, f"{folder}/byte_bpe_50k.json", ["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
