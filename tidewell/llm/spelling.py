"""Spelling variants: rare words led back to the frequent word they differ from by one letter.

Every word gets an end mark and is turned round so that each letter comes last once. Two
words that differ by a replaced letter share the rotation without that last letter; a word
with one letter less has the same rotation as a whole. Sorted by these prefixes, the
variants of a word stand together, and one pass over each group finds every neighbour
without comparing pairs. A group holds one word for each letter that fits its gap, and
the shorter word, so its size is bounded by the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.common import stage, texts

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\n"  # marks where a word ends; no letter class holds it


def count_words(docs: DataFrame, letters: str = LATIN_LETTERS, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of all runs of ``letters``, with A-Z in lower case, that are long and frequent enough.

    ``letters`` is a regular expression for one letter. Null and empty texts have no words;
    a document stored twice counts twice.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{letters}{{{least_length},}}"), F.lit(0))
    spelt = texts(docs).select(F.explode(runs).alias("run")).groupBy("run").count()
    # few distinct spellings are left to be put into lower case
    return spelt.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n")).where(
        F.col("n") >= least_count)


def _rotations(words: DataFrame) -> DataFrame:
    """(word, n, prefix, gap, counted) for each turn of a word.

    ``gap`` tells that the turn's last letter is left out of the prefix. Where equal letters stand in a
    row, leaving out any of them gives the same shorter word: ``counted`` marks the first.
    """
    marked = F.concat("word", F.lit(END))
    turned = words.withColumn("at", F.explode(F.sequence(F.lit(1), F.length(marked))))
    front, back = F.substring(marked, F.lit(1), F.col("at")), F.substring(marked, F.col("at") + 1, F.length(marked))
    left = F.substring(marked, F.lit(1), F.col("at") - 1)
    first_of_run = ~F.endswith(left, F.substring(marked, F.col("at"), F.lit(1))) | (F.col("at") == 1)
    whole = F.struct(F.concat(back, front).alias("prefix"), F.lit(False).alias("gap"), F.lit(False).alias("counted"))
    cut = F.struct(F.concat(back, left).alias("prefix"), F.lit(True).alias("gap"), first_of_run.alias("counted"))
    turns = F.when(F.col("at") < F.length(marked), F.array(whole, cut)).otherwise(F.array(whole))
    return turned.select("word", "n", F.inline(turns))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n, n_near, near, near_n): how many of the ``words`` (word, n) are one edit away, and the most frequent.

    An edit inserts, deletes or replaces one code point. Of equally frequent neighbours the smallest in
    code-point order is taken; without any, ``near`` is null. Every word must occur once. A word of length L
    is sorted L times, so the work grows with the square of a word's length.
    """
    group = Window.partitionBy("prefix")
    best_first = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct((-F.col("n")).alias("rank"), "word")
    shorter = F.max((~F.col("gap")).cast("int")).over(group)
    near = F.when(F.col("gap"), F.sum(F.col("gap").cast("int")).over(group) - 1
                  + F.when(F.col("counted"), shorter).otherwise(0)).otherwise(
        F.sum(F.col("counted").cast("int")).over(group))
    scanned = _rotations(words).select(
        "word", "n", near.alias("near"), F.first(member).over(best_first).alias("first"),
        F.nth_value(member, 2).over(best_first).alias("second"))
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    return scanned.groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min(other).alias("best")).select(
        "word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.rank")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) end. Each round follows twice as many links as the one before."""
    spark = forms.sparkSession
    roots = stage(spark, forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("via"), F.col("root").alias("further"))
        moved = stage(spark, roots.join(onward, F.col("root") == F.col("via"), "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, letters: str = LATIN_LETTERS, least_length: int = 6, least_count: int = 5,
                    ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word of the texts.

    ``form`` is the word's most frequent neighbour if that occurs at least ``ratio`` times as often, else
    null; ``root`` is where following the forms ends, the word itself if it has none. Only doc_id and text are
    read; texts may be null, empty or of any length. An empty table gives an empty result.
    """
    is_variant: Column = F.col("near_n") >= ratio * F.col("n")
    words = stage(docs.sparkSession, count_words(docs, letters, least_length, least_count), "words")
    found = stage(docs.sparkSession, neighbours(words).select(
        "word", "n", "n_near", F.when(is_variant, F.col("near")).alias("form"),
        F.when(is_variant, F.col("near_n")).alias("form_n")), "neighbours")
    roots = _roots(found.where("form is not null")).withColumnRenamed("word", "of")
    return found.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
