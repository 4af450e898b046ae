"""Remove every passage of 200 bytes that occurs anywhere else in the corpus.

The suffixes of all texts are sorted as far as that takes, by induction from a
sample. The sample is chosen by content: of the 64-byte strings inside a
passage the one with the smallest hash, so equal passages have equal samples
at equal places. Then:

1. Sampled suffixes are named by their 64 bytes and sorted by name. A name that
   occurs once ends there; so does one whose surroundings are always the same,
   as all passages around it are repeated.
2. The rest are sorted by the bytes from the sample on, with the length of the
   prefix each shares with the one before it.
3. The order of the suffixes that begin further left is induced from these byte
   by byte, and neighbours with 200 bytes in common mark a repeated passage.

Sorts are Spark's, which spill to disk and merge, so a shard can be far larger
than memory. Only names and hashes of the corpus are sorted, and the bytes of
surroundings that differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm import text_arrays
from aerodeck.llm.staging import own_columns, read_table, stage

PASSAGE, SAMPLE = 200, 64
#: Passages that contain a sampled string begin at most so far to its left.
REACH = PASSAGE - SAMPLE
_POSITION_BITS = np.uint64(28)


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sample of a block of texts: name, hash of the surroundings, document and place.

    The surroundings are all passages with this sample; ``place`` packs where in
    the text the first of them begins, how far right of it the sample lies, and
    how many more passages follow.
    """
    counts = np.maximum(np.diff(offsets) - PASSAGE + 1, 0)
    document = np.repeat(np.arange(len(counts)), counts)
    if not len(document):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    passages = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts - offsets[:-1], counts)
    sums = text_arrays.running_hash(data)
    last = len(data) - SAMPLE + 1
    order = (sums[SAMPLE:] - sums[:last]) * text_arrays.inverse_powers(last) * np.uint64(0xD6E8FEB86659FD93)
    least = (order & ~((np.uint64(1) << _POSITION_BITS) - np.uint64(1))) | np.arange(last, dtype=np.uint64)
    width = 1
    while width <= REACH:  # the smallest of the strings in each passage, by doubling
        step = min(width, REACH + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least[passages] & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    more = np.diff(np.append(first, len(at))) - 1
    at, begin, document = at[first], passages[first], document[first]
    around = text_arrays.span_hash(sums, begin, begin + more + PASSAGE) + (at - begin).astype(np.uint64)
    place = (begin - offsets[document]) << 16 | (at - begin) << 8 | more
    return text_arrays.span_hash(sums, at, at + SAMPLE), around, document, place


def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_arrays.blocks(batch.column("text")):
            names, around, document, place = sampled_suffixes(data, offsets)
            rows = batch.column("_row").take(pa.array(document + row))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(around.view(np.int64)), rows, pa.array(place)], ["name", "around", "_row", "place"])


def by_name(apply: Callable[[pa.Table], pa.RecordBatch], most_rows: int | None = None) -> Callable:
    """Feed rows sorted by name to ``apply`` in tables of whole names.

    With ``most_rows`` a name with more rows may be cut; ``apply`` is then also told which names of the table are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        cuts: list[int] = []
        give = lambda parts: apply(pa.Table.from_batches(parts).combine_chunks(), *([cuts] if most_rows else []))
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column("name").to_numpy()
            cut = int(np.searchsorted(names, names[-1]))
            if cut == 0 and not (most_rows and sum(b.num_rows for b in held) > most_rows):
                held.append(batch)
                continue
            last = [] if cut else [int(names[0])]
            cuts += last
            yield give([*held, batch.slice(0, cut)])
            held, cuts = [batch.slice(cut)], last
        if held:
            yield give(held)

    return run


def repeated_names(table: pa.Table, cuts: list[int]) -> pa.RecordBatch:
    """Rows whose name occurs again, sorted by name and surroundings.

    ``copies`` is null where the same surroundings came before or are the only
    ones, as all passages in them are repeated. Else it says how often they occur
    in the table. Names in ``cuts`` have more rows elsewhere, so none of them is
    single, and their surroundings are never taken for the only ones.
    """
    name, around = table.column("name").to_numpy(), table.column("around").to_numpy()
    new_name = np.ones(len(name), dtype=bool)
    new_name[1:] = name[1:] != name[:-1]
    new = new_name.copy()
    new[1:] |= around[1:] != around[:-1]
    of = np.cumsum(new_name) - 1
    cut = np.isin(name, cuts)
    settled = ~new | (np.bincount(of, new)[of] == 1) & ~cut
    copies = np.zeros(len(name), dtype=np.int64)
    copies[new] = np.diff(np.append(np.flatnonzero(new), len(name)))
    keep = pa.array((np.bincount(of)[of] > 1) | cut)
    kept = table.append_column("copies", pa.array(copies, mask=settled)).filter(keep).combine_chunks()
    return kept.to_batches()[0] if kept.num_rows else pa.RecordBatch.from_pylist([], kept.schema)


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before a sample, last one first, and those from it on."""
    for batch in batches:
        found = []
        for text, suffixes in zip(batch.column("text"), batch.column("suffixes")):
            raw = text.as_buffer().to_pybytes()
            for s in suffixes.as_py():
                begin, at, more = s["place"] >> 16, s["place"] >> 8 & 255, s["place"] & 255
                found.append((s["name"], s["around"], s["copies"], raw[begin : begin + at][::-1], raw[begin + at : begin + more + PASSAGE]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["name", "around", "copies", "before", "after"])


def byte_matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A binary column as rows of ``width`` bytes, filled up with zeros, and the true lengths."""
    values = column.to_pylist()
    padded = b"".join(v[:width].ljust(width, b"\0") for v in values)
    return np.frombuffer(padded, dtype=np.uint8).reshape(len(values), width), np.array([len(v) for v in values])


def induce(table: pa.Table) -> pa.RecordBatch:
    """For each of the surroundings the repeated passages, as a bit for each distance of their begin to the sample.

    Rows are sorted by name and the bytes from the sample on.
    """
    name, copies = table.column("name").to_numpy(), table.column("copies").to_numpy()
    after, right = byte_matrix(table.column("after").combine_chunks(), PASSAGE)
    before, left = byte_matrix(table.column("before").combine_chunks(), REACH)
    differs = after[1:] != after[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), PASSAGE)
    common = np.append(-1, np.where(name[1:] == name[:-1], np.minimum(common, np.minimum(right[1:], right[:-1])), -1))
    repeated = np.zeros((len(name), REACH + 1), dtype=bool)
    rank = np.zeros(len(name), dtype=np.int64)
    for distance in range(REACH + 1):
        if distance:
            rank = np.unique(rank * 256 + before[:, distance - 1], return_inverse=True)[1]
        here = np.flatnonzero((left >= distance) & (right >= PASSAGE - distance))
        follows = np.cumsum(common < PASSAGE - distance)
        passage = np.unique(follows[here] * (len(name) + 1) + rank[here], return_inverse=True)[1]
        repeated[here, distance] = np.bincount(passage, copies[here])[passage] > 1
    bits = pa.array([row.tobytes() for row in np.packbits(repeated, axis=1)], pa.binary())
    around = table.column("around").to_numpy()
    distinct = np.unique(np.stack([name, around]), axis=1, return_index=True)[1] if len(name) else np.zeros(0, dtype=np.int64)
    columns = [pa.array(name), pa.array(around), bits]
    return pa.RecordBatch.from_arrays([c.take(pa.array(distinct)) for c in columns], ["name", "around", "passages"])


def repeated_ranges(length: int, places: np.ndarray, passages: list[bytes | None]) -> np.ndarray:
    """Begin and end of each run of bytes that repeated passages cover."""
    covers = np.zeros(length + 1, dtype=np.int64)
    for place, bits in zip(places.tolist(), passages):
        begin, at, more = place >> 16, place >> 8 & 255, place & 255
        if bits is None:
            covers[begin] += 1
            covers[begin + more + PASSAGE] -= 1
        else:
            starts = begin + at - np.flatnonzero(np.unpackbits(np.frombuffer(bits, dtype=np.uint8)))
            starts = starts[(starts >= begin) & (starts <= begin + more)]
            covers[starts] += 1
            covers[starts + PASSAGE] -= 1
    edges = np.diff(np.concatenate([[0], np.cumsum(covers) > 0, [0]]).astype(np.int8))
    return np.stack([np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)], axis=1)


@own_columns
def remove_repeats(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``removed``, the byte ranges of ``text`` whose passages occur again, and ``kept``, the bytes that remain.

    Overlaps count, also within a text; a passage is judged on the texts as they
    come in. ``kept`` is binary, as a cut may fall inside a character. Null texts
    are empty; texts under 200 bytes stay whole; of repeated rows every one loses
    its passages. The columns in ``keep`` (all by default) pass through.
    """
    kept = [c for c in keep or documents.columns if c not in ("removed", "kept")]
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(*kept, text.alias("_text"), F.xxhash64(*({"doc_id"} & set(documents.columns)), "text").alias("_row"))
    named = texts.select("_row", F.col("_text").alias("text")).mapInArrow(sample, "name long, around long, _row long, place long")
    suffixes = named.repartition("name").sortWithinPartitions("name", "around")
    again = stage(suffixes.mapInArrow(by_name(repeated_names, 100_000), "name long, around long, _row long, place long, copies long"), "repeated-samples")

    open_names = again.where("copies IS NOT NULL").groupBy("_row").agg(F.collect_list(F.struct("name", "around", "copies", "place")).alias("suffixes"))
    around = texts.join(open_names, "_row").select(F.col("_text").alias("text"), "suffixes").mapInArrow(surroundings, "name long, around long, copies long, before binary, after binary")
    induced = around.repartition("name").sortWithinPartitions("name", "after").mapInArrow(by_name(induce), "name long, around long, passages binary")

    settled = again.where("copies IS NULL").select("_row", "place", F.lit(None).cast("binary").alias("passages"))
    found = again.where("copies IS NOT NULL").join(induced, ["name", "around"]).select("_row", "place", "passages")
    ranges = settled.union(found).groupBy("_row").agg(F.collect_list("place").alias("_places"), F.collect_list(F.coalesce("passages", F.lit(b""))).alias("_passages"))
    schema = documents.select(*kept, F.expr("CAST(array() AS array<struct<begin: long, end: long>>)").alias("removed"), F.lit(b"").alias("kept")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, rest = [], []
            for text, places, passages in zip(batch.column("_text"), batch.column("_places"), batch.column("_passages")):
                raw = text.as_buffer().to_pybytes()
                spans = repeated_ranges(len(raw), np.array(places.as_py()), [p or None for p in passages.as_py()]).tolist() if places.is_valid else []
                removed.append([{"begin": a, "end": b} for a, b in spans])
                edges = [0, *(edge for span in spans for edge in span), len(raw)]
                rest.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            columns = [*[batch.column(c) for c in kept], pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(rest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "removed", "kept"])

    return texts.join(ranges, "_row", "left").mapInArrow(cut, schema)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes and spans every document of ``root`` loses, and a digest of what it keeps."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    cleaned = remove_repeats(documents.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")), ["doc_id", "n_bytes"])
    return cleaned.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
