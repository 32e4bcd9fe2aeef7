"""Quality rules for documents, judged together with the record of their host.

A document that breaks a hard rule goes. Softer rules misfire on unusual but good
pages, so how many of them a document may break depends on its host: rule failures are
counted by host, each host's failure rate is shrunk towards a beta prior fitted to all
hosts, and the verdict on the host joins back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import SPACE_CLASS, stage

SYMBOLS = r"[#*$%&|<>]"


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice in the text."""
    windows = F.transform(
        F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"),
                     F.slice(words, 3, F.greatest(F.size(words), F.lit(1))).alias("c")),
        lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("i"), w["c"].isNotNull().alias("full")))
    ordered = F.array_sort(F.filter(windows, lambda w: w["full"]))
    # in hash order equal windows are neighbours: keep positions that equal the one before or after
    near = F.arrays_zip(ordered.alias("x"), F.slice(ordered, 2, F.greatest(F.size(words), F.lit(1))).alias("y"))
    pairs = F.filter(near, lambda p: p["x"]["h"] == p["y"]["h"])
    starts = F.array_distinct(F.flatten(F.transform(pairs, lambda p: F.array(p["x"]["i"], p["y"]["i"]))))
    covered = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
    return F.size(F.array_distinct(covered))


def measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every whole text."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE_CLASS + "+"), "")
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", F.col(host).alias("host"), "text", words.alias("words"), lines.alias("lines"))
    return split.select(
        "doc_id", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"))


def host_verdicts(judged: DataFrame, trusted_rate: float) -> DataFrame:
    """(of, failure_rate, allowed): shrunk failure rate of each host and the soft failures it may have.

    The prior comes from all hosts by the method of moments: its mean is the overall
    failure rate, its strength follows from how much the hosts' rates spread beyond chance.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.count_if(F.col("soft_failures") > 0).alias("failed"))
    hosts = stage(judged.sparkSession, hosts, "hosts")
    row = hosts.agg(F.sum("n"), F.sum("failed"), F.count("*"),
                    F.sum(F.pow(F.col("failed") / F.col("n"), 2) * F.col("n")), F.sum(F.lit(1.0) / F.col("n") * F.col("n"))).first()
    total, failed, count = row[0] or 0, row[1] or 0, row[2]
    mean = (failed + 1) / (total + 2)
    spread = (row[3] or 0.0) / max(total, 1) - (failed / max(total, 1)) ** 2
    chance = mean * (1 - mean) * count / max(total, 1)
    between = max(spread - chance, 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4)
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return stage(judged.sparkSession, hosts.select(F.col("host").alias("of"), rate.alias("failure_rate"),
                                                   F.when(rate <= trusted_rate, 1).otherwise(0).alias("allowed")), "verdicts")


def judge(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat: float = 0.5,
          max_symbols: float = 0.1, max_dup_lines: float = 0.3, word_length: tuple[float, float] = (2.0, 15.0),
          trusted_rate: float = 0.02) -> DataFrame:
    """One row per document with its measures, ``base_failed``, ``soft_failures``, ``failure_rate`` and ``kept``.

    Hard rules: fewer than ``min_words`` words, or more than ``max_repeat`` of them in
    repeated windows. Soft rules: symbols per word, repeated lines per word-bearing line
    (counted against ten words a line), mean word length. A document is kept if it breaks
    no hard rule and no more soft rules than its host may: one on hosts whose shrunk
    failure rate is at most ``trusted_rate``, none elsewhere. Documents that break no rule
    are always kept. Null texts are empty and fail; null is a host of its own.
    """
    n = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / n
    soft = ((F.col("n_symbols") > max_symbols * n).cast("int")
            + (F.col("n_dup_lines") * 10 > max_dup_lines * n).cast("int")
            + (~length.between(*word_length)).cast("int"))
    measured = measures(docs, host).withColumns({
        "base_failed": (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words")),
        "soft_failures": soft})
    judged = stage(docs.sparkSession, measured, "measures")
    verdicts = host_verdicts(judged, trusted_rate)
    return judged.join(verdicts, F.col("host").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "kept", ~F.col("base_failed") & (F.col("soft_failures") <= F.col("allowed")))
