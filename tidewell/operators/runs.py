"""Training-run logs: epoch logs per experiment and per-run metric histories.

Per-run and per-experiment windows partition by the run, so each window task
holds one run's epochs (bounded by the training length, not by the data volume).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_METRICS = ("acc", "loss", "val_acc", "val_loss", "acc_train", "acc_val")
# Metric columns reported under another name.
METRIC_ALIASES = {"acc_train": "acc", "acc_val": "val_acc"}


def epoch_log_lines(logs: DataFrame) -> DataFrame:
    """(experiment, step, epoch, loss, val_loss, time): experiment from the folder name,
    step = 0-based rank by (epoch, time, loss, val_loss nulls first) within the experiment.

    The rank is computed in two levels so no task has to sort a whole experiment:
    lines per (experiment, epoch) give each epoch's offset (a small table, one row
    per logged epoch), and rows are numbered inside their (experiment, epoch).
    """
    # The folder between 'training_files/' and the log file ('loss.logg.json', or the
    # part files an appending Spark writer leaves).
    exp = F.regexp_extract("log_path", r"training_files/(.*)/[^/]*$", 1)
    staged = logs.select(exp.alias("experiment"), "epoch", "loss", "val_loss", "time")
    counts = staged.groupBy("experiment", "epoch").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("experiment").orderBy(F.col("epoch").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("experiment", "epoch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("experiment", "epoch").orderBy(
        F.col("time").asc_nulls_first(), F.col("loss").asc_nulls_first(), F.col("val_loss").asc_nulls_first(),
    )
    numbered = staged.withColumn("_rn", F.row_number().over(inner))
    joined = numbered.join(offsets, numbered["experiment"].eqNullSafe(offsets["experiment"])
                           & numbered["epoch"].eqNullSafe(offsets["epoch"]))
    return joined.select(
        numbered["experiment"], (F.col("_off") + F.col("_rn") - 1).cast("int").alias("step"),
        numbered["epoch"], "loss", "val_loss", "time",
    )


def epoch_durations(lines: DataFrame) -> DataFrame:
    """Per experiment: lines, mean and max gap between successive log times in step order.

    Successive lines are paired by an equi-join on (experiment, step + 1), which
    spreads an experiment over many tasks instead of one ordered window.
    """
    prev = lines.select("experiment", (F.col("step") + 1).alias("step"), F.col("time").alias("_prev"))
    gaps = lines.join(prev, ["experiment", "step"], "left").withColumn("gap", F.col("time") - F.col("_prev"))
    return gaps.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("gap").alias("mean_gap"), F.max("gap").alias("max_gap")
    )


def experiment_key(hidden, dropout, layers: int) -> Column:
    """Experiment folder name: 'hidden.dropout' repeated once per layer, joined by '.'."""
    unit = F.concat_ws(".", F.lit(hidden).cast("string"), F.lit(dropout).cast("string"))
    return F.array_join(F.array_repeat(unit, layers), ".")


def decode_experiment(name: Column) -> tuple[Column, Column, Column]:
    """(hidden, dropout, layers) from names like '512.0.7.512.0.7' (H.D repeated L times).

    A trailing '_<tag>' run suffix is ignored; other names give nulls.
    """
    base = F.regexp_extract(name, r"^([^_]*)", 1)
    pattern = r"^(\d+)\.(\d+\.\d+)(?:\.\1\.\2)*$"
    ok = base.rlike(pattern)
    hidden = F.regexp_extract(base, pattern, 1).try_cast("int")
    dropout = F.regexp_extract(base, pattern, 2).try_cast("double")
    unit_len = F.length(F.regexp_extract(base, pattern, 1)) + 1 + F.length(F.regexp_extract(base, pattern, 2))
    layers = ((F.length(base) + 1) / (unit_len + 1)).cast("int")
    return F.when(ok, hidden), F.when(ok, dropout), F.when(ok, layers)


def experiment_curves(lines: DataFrame) -> DataFrame:
    """Per (experiment, epoch): loss and val_loss of the latest logged line, settings decoded."""
    latest = lines.groupBy("experiment", "epoch").agg(
        F.max_by(F.struct("loss", "val_loss"), "step").alias("l")
    )
    hidden, dropout, layers = decode_experiment(F.col("experiment"))
    return latest.select(
        "experiment", "epoch", "l.loss", "l.val_loss",
        hidden.alias("hidden"), dropout.alias("dropout"), layers.alias("layers"),
    )


def compare_settings(curves: DataFrame, hidden: int = 512, dropout: float = 0.7, layers: int = 2) -> DataFrame:
    """Mean loss curves per value of one setting while the others stay at the base values.

    ``curves`` is the result of :func:`experiment_curves`. Names like 'p00_data_25pct_5' compare data
    sizes. Null and NaN losses are left out of the means.
    """
    parts = F.split(F.substring_index("experiment", "_", 1), r"\.")
    same = {"hidden": F.col("hidden") == hidden, "dropout": F.col("dropout") == dropout, "layers": F.col("layers") == layers}
    size = F.regexp_extract("experiment", r"^p\d+_data_(.+)_[^_]+$", 1)
    choices = [
        ("dropout", same["hidden"] & same["layers"], F.concat_ws(".", F.get(parts, 1), F.get(parts, 2))),
        ("layers", same["hidden"] & same["dropout"], F.col("layers").cast("string")),
        ("hidden units", same["dropout"] & same["layers"], F.get(parts, 0)),
        ("data", size != "", size),
    ]
    member = F.explode(F.array_compact(F.array(*[
        F.when(taken, F.struct(F.lit(name).alias("comparison"), value.alias("setting"))) for name, taken, value in choices])))
    return curves.select(member.alias("m"), "epoch", "loss", "val_loss").groupBy("m.comparison", "m.setting", "epoch").agg(
        F.count("*").alias("experiments"),
        *[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in ("loss", "val_loss")]).select(
        "comparison", "setting", "epoch", "experiments", "loss", "val_loss")


def rank_optimizers(rows: DataFrame) -> DataFrame:
    """Optimizers by the mean of their runs' best validation accuracy, with how soon runs reach it."""
    valid = rows.where((F.col("metric") == "val_acc") & ~F.isnan("value"))
    best = valid.groupBy("run_file", "optimizer").agg(
        F.max("value").alias("best"), F.max_by("epoch", F.struct("value", -F.col("epoch"))).alias("best_epoch"))
    means = best.groupBy("optimizer").agg(
        F.count("*").alias("runs"), F.round(F.avg("best"), 9).alias("mean_best"), F.max("best").alias("top_best"),
        F.avg("best_epoch").alias("mean_best_epoch"))
    place = F.row_number().over(Window.orderBy(F.desc("mean_best"), "optimizer"))  # one row per optimizer
    return means.select(place.alias("rank"), "optimizer", "runs", "mean_best", "top_best", "mean_best_epoch")


def checkpoint_epochs(lines: DataFrame, period: int = 5) -> DataFrame:
    """Lines where weights would be saved: a new lowest val_loss, or every ``period``-th epoch.

    The running minimum over earlier lines is split in two levels: the minimum of
    all earlier epochs (a prefix over the small per-epoch table) and the running
    minimum inside the line's own epoch.
    """
    valid = F.when(~F.isnan("val_loss"), F.col("val_loss"))
    staged = lines.withColumn("_v", valid)
    per_epoch = staged.groupBy("experiment", "epoch").agg(F.min("_v").alias("_em"))
    earlier = Window.partitionBy("experiment").orderBy(F.col("epoch").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_epoch.select(
        F.col("experiment").alias("_x"), F.col("epoch").alias("_e"), F.min("_em").over(earlier).alias("_pm"))
    inside = Window.partitionBy("experiment", "epoch").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_im", F.min("_v").over(inside)).join(
        prefix, F.col("experiment").eqNullSafe(F.col("_x")) & F.col("epoch").eqNullSafe(F.col("_e"))
    ).withColumn("_prev", F.least("_pm", "_im"))
    best = F.col("_v").isNotNull() & (F.col("_prev").isNull() | (F.col("_v") < F.col("_prev")))
    periodic = ((F.col("epoch") + 1) % period) == 0
    return staged.select(
        "experiment", "step", "epoch", "val_loss",
        F.coalesce(best, F.lit(False)).alias("best"), F.coalesce(periodic, F.lit(False)).alias("periodic"),
    ).where(F.col("best") | F.col("periodic"))


def optimizer_from_name(run_file: Column) -> Column:
    """Optimizer field of the run file name: field 2 after 'flowers_', else field 3."""
    parts = F.split(F.regexp_replace(run_file, r"\.json$", ""), "_")
    return F.when(F.get(parts, 0) == "flowers", F.get(parts, 1)).otherwise(F.get(parts, 2))


def run_history_rows(histories: DataFrame) -> DataFrame:
    """(run_file, optimizer, epoch, metric, value) for non-sweep runs, one row per non-null metric."""
    runs = histories.where(~F.col("run_file").startswith("sweep_"))
    stacked = runs.select(
        "run_file", (F.col("pos") + 1).cast("int").alias("epoch"),
        F.explode(F.array(*[
            F.struct(F.lit(METRIC_ALIASES.get(m, m)).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in HISTORY_METRICS
        ])).alias("m"),
    )
    return stacked.where(F.col("m.value").isNotNull()).select(
        "run_file", optimizer_from_name(F.col("run_file")).alias("optimizer"), "epoch",
        F.col("m.metric").alias("metric"), F.col("m.value").alias("value"),
    )


def normalize_runs(rows: DataFrame, max_epoch: int = 150) -> DataFrame:
    """Runs whose max acc exceeds 1 are in percent: acc / 100 and epochs > ``max_epoch`` dropped."""
    pct = rows.where(F.col("metric") == "acc").groupBy("run_file").agg(
        (F.max("value") > 1).alias("_pct")
    )
    staged = rows.join(pct, "run_file", "left").withColumn("_pct", F.coalesce("_pct", F.lit(False)))
    value = F.when(F.col("_pct") & (F.col("metric") == "acc"), F.col("value") / 100).otherwise(F.col("value"))
    return staged.where(~(F.col("_pct") & (F.col("epoch") > max_epoch))).select(
        "run_file", "optimizer", "epoch", "metric", value.alias("value")
    )


def metric_envelope(rows: DataFrame, metrics=("acc", "val_acc")) -> DataFrame:
    """Per (optimizer, metric, epoch): min and max across runs and the number of runs.

    (run_file, epoch, metric) is unique, so the number of rows is the number of runs.
    """
    return rows.where(F.col("metric").isin(list(metrics))).groupBy("optimizer", "metric", "epoch").agg(
        F.min("value").alias("low"), F.max("value").alias("high"),
        F.count(F.lit(1)).alias("runs"),
    )


def lr_sweep_curve(histories: DataFrame) -> DataFrame:
    """Sweep runs: (run_file, optimizer, step, lr, loss, is_min), is_min for every tied minimum."""
    sweeps = histories.where(F.col("run_file").startswith("sweep_"))
    parts = F.split(F.regexp_replace("run_file", r"\.json$", ""), "_")
    lows = sweeps.groupBy(F.col("run_file").alias("_rf")).agg(F.min("loss").alias("_low"))
    sweeps = sweeps.join(lows, sweeps["run_file"] == lows["_rf"])
    low = F.col("_low")
    return sweeps.select(
        "run_file", F.get(parts, 1).alias("optimizer"), F.col("pos").cast("int").alias("step"), "lr", "loss",
        F.coalesce(F.col("loss") == low, F.lit(False)).alias("is_min"),
    )


def plateau_events(rows: DataFrame, min_delta: float = 0.005, acc_patience: int = 3,
                   loss_patience: int = 5) -> DataFrame:
    """Replay learning-rate halving (val_acc) and early stopping (val_loss) per run.

    Each run's series is folded in epoch order with a (best, wait) state by
    ``aggregate``; the series of one run is bounded by its epochs.
    """
    series = rows.where(F.col("metric").isin("val_acc", "val_loss") & F.col("value").isNotNull()
                        & ~F.isnan("value"))
    per_run = series.groupBy("run_file", "metric").agg(
        F.array_sort(F.collect_list(F.struct("epoch", "value"))).alias("s")
    )
    init = F.struct(F.lit(None).cast("double").alias("best"), F.lit(0).alias("wait"),
                    F.lit(False).alias("stopped"), F.array().cast("array<struct<epoch:int,event:string>>").alias("ev"))

    def step(better, patience: int, event: str, once: bool):
        def fold(s, e):
            first = s["best"].isNull()
            improved = first | better(e["value"], s["best"])
            wait = F.when(improved, F.lit(0)).otherwise(s["wait"] + 1)
            fire = ~improved & (wait >= patience) & ~s["stopped"]
            new_ev = F.when(fire, F.concat(s["ev"], F.array(F.struct(e["epoch"].alias("epoch"), F.lit(event).alias("event"))))).otherwise(s["ev"])
            return F.struct(
                F.when(improved, e["value"]).otherwise(s["best"]).alias("best"),
                F.when(fire & F.lit(not once), F.lit(0)).otherwise(wait).alias("wait"),
                (s["stopped"] | (fire & F.lit(once))).alias("stopped"),
                new_ev.alias("ev"),
            )
        return fold

    halve = step(lambda v, b: v > b + min_delta, acc_patience, "halve", once=False)
    stop = step(lambda v, b: v < b - min_delta, loss_patience, "stop", once=True)
    events = per_run.select(
        "run_file",
        F.when(F.col("metric") == "val_acc", F.aggregate("s", init, halve)["ev"])
        .otherwise(F.aggregate("s", init, stop)["ev"]).alias("ev"),
    ).select("run_file", F.explode("ev").alias("e")).select("run_file", "e.epoch", "e.event")
    stops = events.where(F.col("event") == "stop").select("run_file", F.col("epoch").alias("_stop"))
    return events.join(stops, "run_file", "left").where(
        F.col("_stop").isNull() | (F.col("epoch") <= F.col("_stop"))
    ).select("run_file", "epoch", "event")
