"""Quality rules that judge whole hosts.

Each document is measured and checked against simple rules. Failures are
counted by host, each host's failure rate is shrunk towards the rate that is
usual among all hosts, and the host's verdict applies to its documents.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.tables import in_small_batches, saved, table

#: What ``bytes.split()`` splits on: the six ASCII white-space bytes.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_in_repeats(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def measured(texts: pa.Array) -> pa.Array:
    rows = []
    for text, chars in zip(texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist()):
        text, words = text or b"", (text or b"").split()
        spaces = len(text) - len(text.translate(None, WHITE_SPACE))
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        rows.append((len(words), (chars or 0) - spaces, symbols, repeated_lines(text), words_in_repeats(words)))
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * len(COUNTS), names=COUNTS)


def text_counts(text: Column) -> Column:
    """Word, symbol, line and repetition counts of each whole text; a null text has none of any.

    Marked as not deterministic only so that Spark computes it once where
    several columns or filters use it.
    """
    return measured.asNondeterministic()(text)


def base_failed(counts: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated passages."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def any_rule_failed(counts: Column) -> Column:
    """The base rules, and: a symbol for every second word, many repeated lines, or words of unusual length."""
    words = counts["n_words"]
    return (
        base_failed(counts)
        | (2 * counts["n_symbols"] > words)
        | (10 * counts["n_dup_lines"] > words)
        | ~counts["word_chars"].between(2 * words, 15 * words)
    )


def host_failure_rates(hosts: DataFrame) -> DataFrame:
    """``hosts`` (host, documents, failed) with ``failure_rate``, shrunk by an empirical beta prior.

    The prior has the mean of all documents and the spread that hosts show
    beyond chance. A host with few documents stays near the mean, a host with
    many keeps its own rate.
    """
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts")).first()
    if not total["n"]:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = total["failed"] / total["n"]
    chance = mean * (1 - mean)
    spread = hosts.agg(F.sum(F.col("documents") * F.pow(F.col("failed") / F.col("documents") - mean, F.lit(2))).alias("s")).first()["s"] / total["n"]
    beyond_chance = max(spread - chance * total["hosts"] / total["n"], chance / 10_000)
    weight = max(chance / beyond_chance - 1, 1.0) if chance else 1.0
    return hosts.withColumn("failure_rate", (F.col("failed") + weight * mean) / (F.col("documents") + weight))


def judge(documents: DataFrame, text: str = "text", host: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """Every document with its counts and verdict.

    Returns ``document`` (the row as it came, whatever its columns are called),
    ``counts``, ``failure_rate`` of its host, ``base_failed`` and ``kept``. A
    document is kept if it passes the base rules and its host's failure rate is
    at most ``max_failure_rate``. Null texts count as empty, documents without
    a host form one host of their own, and repeated rows count each time.

    Texts are measured twice, once to count failures by host and once for the
    verdicts, which costs less than moving or storing them.
    """
    counts = documents.select(F.col(host).alias("host"), text_counts(F.col(text)).alias("counts"))
    by_host = counts.groupBy("host").agg(F.count("*").alias("documents"), F.sum(any_rule_failed(F.col("counts")).cast("long")).alias("failed"))
    rates = host_failure_rates(saved(by_host, "host-failures")).select(F.col("host").alias("rated_host"), "failure_rate")
    rows = documents.select(F.struct("*").alias("document"), F.col(host).alias("host"), text_counts(F.col(text)).alias("counts"))
    return (
        rows.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left")
        .select("document", "counts", "failure_rate", base_failed(F.col("counts")).alias("base_failed"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("failure_rate") <= max_failure_rate))
    )


def kept_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(in_small_batches(documents)).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return judged.select("document.doc_id", "counts.*", "base_failed", "kept", "failure_rate")
