"""Quality rules for documents, with a verdict on the host they come from.

Rules on a document's own text fail it at once. Failures are also counted by
host: a host's failure rate is shrunk towards the corpus by a beta prior whose
two parameters fit the spread of rates between hosts, so a host with a few
documents isn't judged on them alone. Documents of a host with a high shrunk
rate are dropped with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm.staging import own_columns, read_table, stage

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SHINGLE = 5


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null."""
    parts = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda word: word != "")


def repeated_words(documents: DataFrame, out: str) -> DataFrame:
    """Add ``out``: how many words of ``_words`` lie in a window of five that the text holds twice or more.

    Arrays that later steps index are columns of their own, computed once a row.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)]),
    )
    # Equal hashes lie side by side once sorted; what they cover is summed in text order.
    ranked = F.sort_array(F.transform("_windows", lambda value, i: F.struct(value.alias("hash"), i.alias("at"))))
    some = (F.size("_words") > SHINGLE) & (F.size(F.array_distinct("_windows")) < F.size("_windows"))
    beside = lambda i, pair: F.get("_ranked", i)["hash"].eqNullSafe(pair["hash"])
    twice = F.filter("_ranked", lambda pair, i: beside(i - 1, pair) | beside(i + 1, pair))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda pair: pair["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(-SHINGLE).alias("last")),
        lambda sofar, at: F.struct(
            (sofar["words"] + F.least(F.lit(SHINGLE), at - sofar["last"])).alias("words"), at.alias("last")
        ),
        lambda sofar: sofar["words"],
    )
    steps = documents.withColumn("_windows", windows).withColumn("_ranked", F.when(some, ranked))
    return steps.withColumn(out, F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows", "_ranked")


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_measures(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = documents.withColumn("_words", words_of(F.col("text"))).withColumn("_lines", lines)
    columns = [c for c in documents.columns if c not in ("text", *MEASURES)]
    return repeated_words(counted, "n_repeat_words").select(
        *columns,
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", F.lit(0), lambda n, word: n + F.char_length(word)).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )


def host_rates(documents: DataFrame, host: str, failed: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate under an empirical beta prior.

    The prior's mean is the corpus rate, its weight follows from the variance of
    host rates beyond what chance gives. With equal rates everywhere each host
    gets the corpus rate; a null host is a host of its own.
    """
    hosts = documents.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("failures"))
    squares = F.sum(F.col("failures") * F.col("failures") / F.col("n"))
    n, failures, squares, count = hosts.agg(F.sum("n"), F.sum("failures"), squares, F.count("*")).first()
    mean = failures / n if n else 0.0
    chance = mean * (1 - mean)
    excess = max((squares / n - mean**2) - chance * count / n, 1e-9) if n else 1.0
    weight = max(chance / excess - 1, 1.0)
    return hosts.withColumn("host_rate", (F.col("failures") + mean * weight) / (F.col("n") + weight))


@own_columns
def judge_documents(documents: DataFrame, host: str = "source", most_failures: float = 0.5) -> DataFrame:
    """Measures, ``base_failed``, the host's shrunk failure rate and the verdict ``kept`` of every document.

    A document fails by itself with fewer than ten words, or with over a fifth
    of its words in repeated windows. ``text`` is dropped; all other columns
    stay, but for those named like a result.
    """
    results = ("base_failed", "host_rate", "kept")
    few, repeats = F.col("n_words") < 10, 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    rows = text_measures(documents.drop(*results)).withColumn("base_failed", few | repeats)
    rows = stage(rows, "quality-measures")
    rates = host_rates(rows, host, "base_failed").select(F.col(host).alias("_host"), "host_rate")
    judged = rows.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= most_failures))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of ``root`` by its text and by its source."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return judge_documents(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )
