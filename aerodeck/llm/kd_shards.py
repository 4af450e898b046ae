"""Shards of near-equal bytes from a k-d tree over document metadata.

The documents are split in two again and again: along the metadata dimension
over whose values a node's bytes spread most evenly, measured as entropy, at
the weighted median of their bytes, until every leaf holds one shard's bytes.
Documents that are alike so end up together, and equal texts in one shard
unless they fill a good part of one. Medians come from histograms that are
refined where the median lies, so only a fixed number of sums reaches the
driver for each node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm.running_sums import sum_before
from aerodeck.llm.staging import read_table, stage

BINS = 1024
#: Places of an order key: the coordinate, then a hash of the text, then one of the row.
COORDINATE_BITS, TEXT_BITS, ROW_BITS = 12, 32, 16
KEYS = ["_bytes", "_lang", "_source"]
#: Equal texts are divided over shards only if they have more than this share of a shard's bytes.
LARGEST_GROUP = 0.1


@dataclass
class Node:
    """The rows of the shards from ``first`` up to before ``end``, and where they are cut in two."""

    first: int
    end: int
    size: int
    dimension: int = 0
    low: int = 0
    high: int = 1 << (COORDINATE_BITS + TEXT_BITS + ROW_BITS)
    passed: int = 0
    cut: int | None = None
    halves: list[Node] | None = None

    @property
    def width(self) -> int:
        """Keys in a bin: whole groups of equal texts, until only one group is left."""
        span = self.high - self.low
        return max(1, -(-span // BINS), min(span, 1 << ROW_BITS) if span > 1 << ROW_BITS else 1)

    def narrow(self, sizes: dict[int, int], tolerance: float) -> None:
        """Set the cut from the bytes in each bin, or look only at the bin that holds it."""
        goal = self.size * ((self.end - self.first) // 2) / (self.end - self.first)
        for b in sorted(sizes):
            if self.passed + sizes[b] >= goal:
                break
            self.passed += sizes[b]
        else:
            self.cut = self.high
            return
        start, end = self.low + b * self.width, self.low + (b + 1) * self.width
        group = self.width == 1 << ROW_BITS and sizes[b] <= LARGEST_GROUP * self.size / (self.end - self.first)
        if self.width == 1 or sizes[b] <= tolerance or group:
            over = goal - self.passed > self.passed + sizes[b] - goal
            self.cut, self.passed = (end, self.passed + sizes[b]) if over else (start, self.passed)
        else:
            self.low, self.high = start, end


def order_keys(documents: DataFrame) -> DataFrame:
    """Size, text hash and, for each metadata dimension, a key that orders all rows along it.

    Dimensions are bytes, language and source. Documents with equal texts take
    the smallest language and source among them, so they lie together in every
    order.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    top = 1 << COORDINATE_BITS
    place = lambda c: F.pmod(F.xxhash64(F.coalesce(c.cast("string"), F.lit(""))), F.lit(top))
    rows = stage(documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"),
        place(F.col("lang")).alias("_lang"),
        place(F.col("source")).alias("_source"),
    ), "shard-metadata")
    texts = rows.groupBy("_text").agg(F.min("_lang").alias("_lang"), F.min("_source").alias("_source"))
    tie = F.pmod("_text", F.lit(1 << TEXT_BITS)) * (1 << ROW_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROW_BITS))
    key = lambda c: F.least(c.cast("long"), F.lit(top - 1)) * (1 << (TEXT_BITS + ROW_BITS)) + tie
    coordinates = {"_bytes": F.floor(F.log2("size") * (top / 64)), "_lang": F.col("_lang"), "_source": F.col("_source")}
    joined = rows.drop("_lang", "_source").join(texts, "_text")
    return joined.select("doc_id", "size", "text_crc32", *[key(c).alias(name) for name, c in coordinates.items()])


def leaf_of(node: Node, number: dict[int, int]) -> Column:
    """The number of the leaf under ``node`` that a row belongs to."""
    if node.halves is None:
        return F.lit(number.get(id(node), -1))
    left, right = (leaf_of(half, number) for half in node.halves)
    return F.when(F.col(KEYS[node.dimension]) < node.cut, left).otherwise(right)


def grow(rows: DataFrame, root: Node, tolerance: float) -> list[Node]:
    """Split ``root`` level by level until each leaf is one shard; returns the leaves.

    A cut lies between two texts where the bytes in between are at most
    ``tolerance``; only a larger group of equal texts is divided.
    """
    leaves = [root]
    while nodes := [n for n in leaves if n.end - n.first > 1]:
        at = rows.withColumn("_node", leaf_of(root, {id(n): i for i, n in enumerate(nodes)})).where("_node >= 0")
        places = F.posexplode(F.array(*[F.shiftright(k, TEXT_BITS + ROW_BITS) for k in KEYS])).alias("_dimension", "_place")
        held = at.select("_node", "size", places).groupBy("_node", "_dimension", "_place").agg(F.sum("size").alias("_held"))
        # The entropy of the bytes, but for the division by their sum, which a node's dimensions share.
        entropy = F.sum("_held") * F.ln(F.sum("_held")) - F.sum(F.col("_held") * F.ln("_held"))
        for number, widest in held.groupBy("_node", "_dimension").agg(entropy.alias("_width")).groupBy("_node").agg(F.max_by("_dimension", F.struct("_width", -F.col("_dimension")))).collect():
            nodes[number].dimension = widest
        while unsettled := [i for i, n in enumerate(nodes) if n.cut is None]:
            of_node = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("_node"))
            key = F.get(F.array(*KEYS), of_node([n.dimension for n in nodes]))
            inside = F.col("_node").isin(unsettled) & (key >= of_node([n.low for n in nodes])) & (key < of_node([n.high for n in nodes]))
            bins = F.floor((key - of_node([n.low for n in nodes])) / of_node([n.width for n in nodes])).cast("int")
            sums = at.where(inside).groupBy("_node", bins.alias("_bin")).agg(F.sum("size")).collect()
            for i in unsettled:
                nodes[i].narrow({b: size for number, b, size in sums if number == i}, tolerance)
        for n in nodes:
            middle = n.first + (n.end - n.first) // 2
            n.halves = [Node(n.first, middle, n.passed), Node(middle, n.end, n.size - n.passed)]
        leaves = [half for n in leaves for half in n.halves or [n]]
    return leaves


def kd_tree_shards(documents: DataFrame, shards: int = 16, tolerance: float = 0.002) -> DataFrame:
    """Give every row a shard from 0 and a gapless ``slot`` from 0 in it.

    Needs doc_id, text, lang and source, each of which may be null; returns
    doc_id, size (UTF-8 bytes and one more), text_crc32, shard and slot.
    Shards differ by about ``tolerance`` of a shard's bytes at each cut, or by
    a document where one is larger.
    """
    rows = stage(order_keys(documents), "shard-keys")
    total = rows.agg(F.sum("size")).first()[0] or 0
    root = Node(0, shards, total)
    leaves = grow(rows, root, tolerance * total / shards)
    shard = leaf_of(root, {id(n): n.first for n in leaves})
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"), F.lit(1).alias("_one"))
    return sum_before(placed, "shard", ["doc_id"], "_one", "slot").drop("_one")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents of ``root`` in 16 shards of near-equal bytes."""
    shards = kd_tree_shards(read_table(spark, root, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
