"""Mix sources to target weights by drawing fixed-length blocks of words.

The documents of a source lie end to end and are cut into blocks. Each source
gets as many draws as its target needs. A draw goes to an output shard at
random, which gives every shard multinomial source counts; a pseudorandom
permutation of the source's block numbers turns the draw's number into a
block. No block is drawn again before all others of its source were drawn as
often, and any draw can be recomputed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerodeck.llm.host_quality import words_of
from aerodeck.llm.running_sums import sum_before
from aerodeck.llm.staging import own_columns, read_table, stage

BLOCK = 128
ROUNDS = 12
DRAWS_PER_ROW = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target`` and its number ``_source``.

    Sources in code-point order, a null last, take the weights in turn and
    share ``share`` times all words. A target stops at ``most`` times its
    source; what it leaves goes to the others by weight. The window holds one
    row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_source") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_source", number).withColumn("_weight", weight)
    # Sources reach their limit in this order as the words per unit of weight grow.
    order = Window.orderBy(F.col("source_size") / F.col("_weight"), "_source")
    earlier, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    left = total - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    rates = sources.withColumn("_rate", left / open_weight)
    fits = F.col("_rate") * F.col("_weight") <= most * F.col("source_size")
    first = F.min(F.when(fits, F.struct(F.col("source_size") / F.col("_weight"), "_source", "_rate"))).over(everything)
    rate = first["_rate"]
    target = F.least(most * F.col("source_size"), F.coalesce(rate * F.col("_weight"), most * F.col("source_size")))
    return rates.select("source", "_source", "source_size", target.cast("double").alias("target"))


def permuted(index: Column, count: Column, key: Column, seed: int) -> Column:
    """The image of ``index`` under a pseudorandom permutation of 0 to ``count``, which ``key`` chooses.

    Each round pairs every number with another one and swaps the two or not.
    """

    def swap(value: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(F.lit(seed), key, turn) % count - value, count)
        return F.when(F.xxhash64(F.lit(-seed), key, turn, F.greatest(value, partner)) % 2 == 0, partner).otherwise(value)

    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), index, swap)


def text_key() -> Column:
    """A hash by which a document is found again, also without a doc_id."""
    return F.xxhash64("doc_id", "source", "text")


def draw_mixture(documents: DataFrame, shards: int = 64, seed: int = 17, **targets) -> tuple[DataFrame, DataFrame]:
    """The mix as ranges of words, and the sizes and targets behind it.

    Needs ``doc_id``, ``text`` and ``source``; a null text has no words, a null
    source is a source of its own. The first result has a row for each piece of
    a document in a drawn block: shard, turn (how often the source had been
    drawn in full), row, first_word (from 0) and n_words. The second has row,
    text_key, doc_id, size, source_size and target of every document. ``row``
    numbers the documents, so a doc_id may be null or repeated; ``text_key`` is
    a hash of doc_id, source and text. ``targets`` go to ``source_targets``.
    """
    size = F.size(words_of(F.col("text"))).cast("long").alias("size")
    sizes = stage(documents.select(F.monotonically_increasing_id().alias("row"), text_key().alias("text_key"), "doc_id", "source", size), "mixture-sizes")
    sources = stage(source_targets(sizes, **targets), "mixture-sources")
    same = sizes["source"].eqNullSafe(sources["source"])
    measured = sizes.join(sources, same).select("row", "text_key", "doc_id", "size", "_source", "source_size", "target")

    # Rows lie in the order of what they hold; the number only tells equal ones apart.
    laid = sum_before(measured.where("size > 0").select("row", "text_key", "size", "_source"), "_source", ["text_key", "size"], "size", "_start")
    end = F.col("_start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("_start") / BLOCK), F.floor((end - 1) / BLOCK))
    begins = F.greatest(F.col("_start"), F.col("_block") * BLOCK)
    pieces = laid.withColumn("_block", F.explode(blocks)).select(
        "_source", "_block", "row",
        (begins - F.col("_start")).alias("first_word"),
        (F.least(end, (F.col("_block") + 1) * BLOCK) - begins).alias("n_words"),
    )

    count = F.ceil(F.col("source_size") / BLOCK)
    whole = F.floor(F.col("target") / F.col("source_size"))
    draws = whole * count + F.round((F.col("target") - whole * F.col("source_size")) / BLOCK).cast("long")
    # Few rows become many draws, which Spark can't foresee: it would compute them in one task and broadcast them.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        sources.where("source_size > 0").select("_source", count.alias("_count"), draws.alias("_draws")).where("_draws > 0")
        .withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_draws") - 1, F.lit(DRAWS_PER_ROW)))).repartition(tasks, "_source", "_from")
        .withColumn("_draw", F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + DRAWS_PER_ROW, F.col("_draws")) - 1)))
    )
    turn = F.floor(F.col("_draw") / F.col("_count"))
    drawn = numbered.select(
        "_source",
        F.pmod(F.xxhash64(F.lit(seed), "_source", "_draw"), F.lit(shards)).cast("int").alias("shard"),
        turn.cast("int").alias("turn"),
        permuted(F.col("_draw") % F.col("_count"), F.col("_count"), F.struct("_source", turn), seed).alias("_block"),
    )
    return drawn.hint("merge").join(pieces, ["_source", "_block"]).drop("_source", "_block"), measured.drop("_source")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document of ``root``, repeats counted, and its source's target."""
    drawn, measured = draw_mixture(read_table(spark, root, "documents"))
    taken = drawn.groupBy("row").agg(F.sum("n_words").alias("taken"))
    joined = measured.join(taken, "row", "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


@own_columns
def mixture_texts(documents: DataFrame, **targets) -> DataFrame:
    """The documents of the mix, with the columns of ``documents``.

    A document whose source is drawn twice appears twice. Where only some of
    its blocks are drawn, ``text`` holds their words, and ``n_chars``, if there
    is one, their length; a document drawn in full keeps its text as it is.
    Repeated rows all get what is drawn for the first of them.
    """
    drawn, measured = draw_mixture(documents, **targets)
    ranges = F.sort_array(F.collect_list(F.struct("first_word", F.col("n_words").cast("int").alias("n_words"))))
    taken = drawn.groupBy("row", "turn").agg(ranges.alias("_ranges"), F.sum("n_words").alias("_taken"))
    first = measured.groupBy(F.col("text_key").alias("_key")).agg(F.min("row").alias("row"), F.min("size").alias("size"))
    taken = taken.join(first, "row").select("_key", "_ranges", (F.col("_taken") == F.col("size")).alias("_whole"))
    joined = documents.withColumn("_key", text_key()).join(taken, "_key").withColumn("_words", words_of(F.col("text")))
    words = F.flatten(F.transform("_ranges", lambda r: F.slice("_words", (r["first_word"] + 1).cast("int"), r["n_words"])))
    mixed = joined.withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(F.array_join(words, " ")))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(documents.columns)
