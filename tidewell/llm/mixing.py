"""Mixing sources to target weights by entropy balancing.

Document rates stay as close as possible (in bounded relative entropy) to one copy each
while every source's words meet its target. The solution tilts rates exponentially in
the document's length, ``rate = most / (1 + (most - 1) * exp(-lambda * length))``; the
multiplier of each source solves a convex dual by Newton steps over length counts.
Rates are then rounded to whole copies by a hash of the document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import stage

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words; null texts have none."""
    return docs.select("doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def share_targets(totals: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, total, weight): ``share`` of all words split by weight.

    A target stops at ``most`` times its source's words; the excess is shared again by
    weight among the others until none is above.
    """
    row = totals.agg(F.sum("total")).first()
    wanted = share * (row[0] or 0)
    level, capped = 0.0, -1
    over = F.lit(False)
    while True:
        row = totals.agg(F.count_if(over), F.sum(F.when(over, F.col("total") * most).otherwise(0.0)),
                         F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, level = row[0], (wanted - row[1]) / row[2]
        over = F.col("weight") * level >= F.col("total") * most
    return totals.withColumn("target", F.least(F.col("weight") * level, F.col("total") * most)
                             if row[2] else F.col("total") * most)


def _rate(multiplier: Column, length: Column, most: float) -> Column:
    return F.lit(most) / (1 + (most - 1) * F.exp(-F.greatest(F.least(multiplier * length, F.lit(700.0)), F.lit(-700.0))))


def balance(sizes: DataFrame, targets: DataFrame, most: float = 2.0, tolerance: float = 1e-6,
            rounds: int = 60) -> DataFrame:
    """Solve the dual: (source, total, target, mean, multiplier) for (source, total, target).

    Each round is one aggregation over (source, length) counts. A Newton step that
    leaves the interval known to hold the solution is replaced by its middle.
    """
    spark = sizes.sparkSession
    cells = stage(spark, sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    means = cells.groupBy(F.col("source").alias("of")).agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = stage(spark, targets.join(means, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "total", "target", "mean", F.lit(0.0).alias("multiplier"),
        F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(1.0).alias("error")), "multipliers")
    length = F.col("size") / F.col("mean")
    rate = _rate(F.col("multiplier"), length, most)
    for _ in range(rounds):
        sums = cells.withColumnRenamed("source", "of").join(
            state, F.col("source").eqNullSafe(F.col("of"))
        ).groupBy("of").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.col("n") * F.col("size") * length * rate * (1 - rate / most)).alias("slope"))
        # a source at its limit takes every copy; no finite multiplier says so
        missing = F.when(F.col("target") >= most * F.col("total") * (1 - 1e-9), 0.0).otherwise(
            F.col("target") - F.col("words"))
        low = F.when(missing > 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(missing > 0, F.col("high")).otherwise(F.col("multiplier"))
        step = F.col("multiplier") + missing / F.nullif(F.col("slope"), F.lit(0.0))
        state = stage(spark, state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "total", "target", "mean",
            F.when(F.abs(missing) <= tolerance * F.col("target"), F.col("multiplier"))
            .when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("multiplier"),
            low.alias("low"), high.alias("high"),
            F.coalesce(F.abs(missing) / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0)).alias("error")), "multipliers")
        if (state.agg(F.max("error")).first()[0] or 0.0) <= tolerance:
            break
    return state.select("source", "total", "target", "mean", F.round("multiplier", 9).alias("multiplier"))


def mix(docs: DataFrame, weights, share: float = 1.5, most: int = 2) -> DataFrame:
    """One row per document: (doc_id, size, source_size, target, copies).

    ``weights`` maps (source, total) to the same rows with a ``weight``. The mix takes
    ``copies`` (0 to ``most``) of each document, so that every source's words come within
    about a document of its target. Null is a source of its own; texts without words are
    taken once. The draw is a hash of doc_id, so reruns agree; repeated rows of one doc_id
    are drawn alike. An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    sizes = stage(spark, sized(docs), "sizes")
    totals = stage(spark, weights(sizes.groupBy("source").agg(F.sum("size").alias("total"))), "totals")
    solved = balance(sizes, share_targets(totals, share, most), float(most))
    rate = F.when(F.col("target") >= F.col("total") * most * (1 - 1e-9), F.lit(float(most))).otherwise(
        _rate(F.col("multiplier"), F.col("size") / F.col("mean"), float(most)))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / float(1 << 52)
    whole = F.floor("rate")
    # the document's last copy is taken when this falls below the source's cut, near 0
    rated = sizes.withColumnRenamed("source", "of").join(
        solved, F.col("source").eqNullSafe(F.col("of"))
    ).select("doc_id", "source", "size", "total", "target", rate.alias("rate")).withColumns({
        "whole": whole,
        "at": F.when((F.col("size") > 0) & (whole < most), F.floor((draw - (F.col("rate") - whole)) * BINS).cast("int")),
    })
    bins = rated.groupBy("source", "target", "at").agg(
        F.sum(F.col("size") * F.col("whole")).alias("base"), F.sum("size").alias("words"))
    steps = bins.groupBy("source", "target").agg(
        F.sum("base").alias("base"),
        F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "words")))).alias("steps"))
    # walk up a source's bins (2 * BINS at most) while another bin brings its words nearer to the target
    walked = F.aggregate(
        "steps", F.struct(F.col("base").cast("double").alias("words"), F.lit(-BINS - 1).alias("cut"), F.lit(True).alias("on")),
        lambda s, x: F.when(s["on"] & (s["words"] + x["words"] / 2.0 <= F.col("target")),
                            F.struct((s["words"] + x["words"]).alias("words"), x["at"].alias("cut"), F.lit(True).alias("on")))
        .otherwise(F.struct(s["words"].alias("words"), s["cut"].alias("cut"), F.lit(False).alias("on"))))
    cuts = stage(spark, steps.select(F.col("source").alias("of"), walked["cut"].alias("cut")), "cuts")
    copies = F.when(F.col("size") == 0, 1).otherwise(
        F.col("whole") + F.coalesce((F.col("at") <= F.col("cut")).cast("int"), F.lit(0)))
    return rated.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", F.col("total").alias("source_size"), "target", copies.cast("int").alias("copies"))
