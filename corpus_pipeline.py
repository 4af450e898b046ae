"""From raw documents to training shards, in five stages.

Each stage takes the session, the documents the stage before it kept, and the
folder of the other corpus tables. Its result is written to shared storage and
read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm import decontamination, kd_shards, similarity_join, source_mixing, toxicity
from aerodeck.llm.staging import read_table, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below 0.7."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, out="_toxicity").where("_toxicity < 0.7").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Of rows that are repeated with their doc_id one stays. Rows without a doc_id all stay.
    """
    classes = similarity_join.similarity_classes(docs).where("doc_id IS NOT NULL")
    counts = classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count("*").alias("n"))
    marked = stage(counts.where("class_id != doc_id OR n > 1"), "near-copies")
    repeated = stage(marked.where("class_id = doc_id").select("doc_id"), "repeated-ids")
    single = docs.join(marked.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return single.union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct())


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    found = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("items") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its target weight asks for; a document taken twice appears twice."""
    return source_mixing.mixture_texts(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard of each document and its place in it."""
    return kd_shards.kd_tree_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_benchmark_items),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
