"""Jobs over training logs: epoch logs per experiment and per-run metric histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import runs as R
from tidewell.sources.tables import read_table


def read_epoch_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All epoch log lines with the experiment from the folder name, in logged-epoch order."""
    return R.epoch_log_lines(read_table(spark, data_dir, "epoch_logs"))


def epoch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest time between successive log lines per experiment."""
    return R.epoch_durations(read_epoch_logs(spark, data_dir))


def experiment_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss per experiment and epoch, settings decoded from the name."""
    return R.experiment_curves(read_epoch_logs(spark, data_dir))


def compare_experiment_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss curves side by side for each dropout, layer count, hidden size and data size, all else equal."""
    return R.compare_settings(experiment_curves(spark, data_dir))


def optimizer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimizers ranked by the validation accuracy their runs reach."""
    return R.rank_optimizers(normalize_runs(spark, data_dir))


def checkpoint_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines where a run would save weights: new lowest val_loss or every fifth epoch."""
    return R.checkpoint_epochs(read_epoch_logs(spark, data_dir))


def read_run_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run metric histories as long rows with the optimizer from the file name."""
    return R.run_history_rows(read_table(spark, data_dir, "run_histories"))


def normalize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs logged in percent rescaled to fractions and capped at 150 epochs."""
    return R.normalize_runs(read_run_histories(spark, data_dir))


def metric_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per optimizer and epoch, the lowest and highest accuracy across runs."""
    return R.metric_envelope(normalize_runs(spark, data_dir))


def lr_sweep_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss against learning rate per sweep, step by step, with its minimum marked."""
    return R.lr_sweep_curve(read_table(spark, data_dir, "run_histories"))


def plateau_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs where the learning rate would halve and where training would stop early."""
    return R.plateau_events(normalize_runs(spark, data_dir))


# SQL statements of what these jobs return (DuckDB dialect, tables as views under their names), used in tests.
LR_SWEEP_CURVE_SQL = """
SELECT run_file, split_part(replace(run_file, '.json', ''), '_', 2) AS optimizer, pos AS step, lr, loss,
       coalesce(loss = min(loss) OVER (PARTITION BY run_file), false) AS is_min
FROM run_histories WHERE starts_with(run_file, 'sweep_')
"""

EPOCH_DURATIONS_SQL = """
WITH l AS (SELECT regexp_extract(log_path, 'training_files/(.*)/loss\\.logg\\.json', 1) AS experiment, epoch, loss, val_loss, time
           FROM epoch_logs),
s AS (SELECT experiment, time, row_number() OVER (PARTITION BY experiment
        ORDER BY epoch ASC NULLS FIRST, time ASC NULLS FIRST, loss ASC NULLS FIRST, val_loss ASC NULLS FIRST) AS step FROM l),
g AS (SELECT experiment, time - lag(time) OVER (PARTITION BY experiment ORDER BY step) AS gap FROM s)
SELECT experiment, count(*) AS lines, avg(gap) AS mean_gap, max(gap) AS max_gap FROM g GROUP BY experiment
"""

_HISTORY_ROWS = """
WITH r AS (SELECT *, regexp_replace(run_file, '[.]json$', '') AS name FROM run_histories
           WHERE NOT starts_with(run_file, 'sweep_')),
m AS (SELECT run_file, name, pos,
             unnest([{'metric': 'acc', 'value': acc}, {'metric': 'loss', 'value': loss},
                     {'metric': 'val_acc', 'value': val_acc}, {'metric': 'val_loss', 'value': val_loss},
                     {'metric': 'acc', 'value': acc_train}, {'metric': 'val_acc', 'value': acc_val}]) AS m
      FROM r),
h AS (SELECT run_file,
             CASE WHEN split_part(name, '_', 1) = 'flowers' THEN split_part(name, '_', 2) ELSE split_part(name, '_', 3) END
                 AS optimizer,
             (pos + 1)::INT AS epoch, m.metric AS metric, m.value AS value
      FROM m WHERE m.value IS NOT NULL)
"""

READ_RUN_HISTORIES_SQL = _HISTORY_ROWS + "SELECT * FROM h"

_NORMALIZED = _HISTORY_ROWS + """,
p AS (SELECT run_file, max(value) > 1 AS pct FROM h WHERE metric = 'acc' GROUP BY run_file),
n AS (SELECT h.run_file, optimizer, epoch, metric,
             CASE WHEN coalesce(pct, false) AND metric = 'acc' THEN value / 100 ELSE value END AS value
      FROM h LEFT JOIN p USING (run_file)
      WHERE NOT (coalesce(pct, false) AND epoch > 150))
"""

NORMALIZE_RUNS_SQL = _NORMALIZED + "SELECT * FROM n"

METRIC_ENVELOPE_SQL = _NORMALIZED + """
SELECT optimizer, metric, epoch, min(value) AS low, max(value) AS high, count(*) AS runs
FROM n WHERE metric IN ('acc', 'val_acc') GROUP BY optimizer, metric, epoch
"""

_EPOCH_LINES = """
WITH e AS (SELECT regexp_extract(log_path, 'training_files/(.*)/loss[.]logg[.]json', 1) AS experiment,
                  epoch, loss, val_loss, time FROM epoch_logs),
l AS (SELECT experiment,
             (row_number() OVER (PARTITION BY experiment ORDER BY epoch ASC NULLS FIRST, time ASC NULLS FIRST,
                                 loss ASC NULLS FIRST, val_loss ASC NULLS FIRST) - 1)::INT AS step,
             epoch, loss, val_loss, time
      FROM e)
"""

READ_EPOCH_LOGS_SQL = _EPOCH_LINES + "SELECT experiment, step, epoch, loss, val_loss, time FROM l"

CHECKPOINT_EPOCHS_SQL = _EPOCH_LINES + """,
v AS (SELECT *, CASE WHEN NOT isnan(val_loss) THEN val_loss END AS v FROM l),
p AS (SELECT *, min(v) OVER (PARTITION BY experiment ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prev FROM v),
f AS (SELECT experiment, step, epoch, val_loss,
             coalesce(v IS NOT NULL AND (prev IS NULL OR v < prev), false) AS best,
             coalesce((epoch + 1) % 5 = 0, false) AS periodic
      FROM p)
SELECT * FROM f WHERE best OR periodic
"""

EXPERIMENT_CURVES_SQL = _EPOCH_LINES + r""",
lt AS (SELECT experiment, epoch, arg_max({'loss': loss, 'val_loss': val_loss}, step) AS v FROM l GROUP BY 1, 2),
nm AS (SELECT DISTINCT experiment, split_part(experiment, '_', 1) AS base FROM l),
dec AS (SELECT experiment, base, string_split(base, '.') AS p FROM nm),
ok AS (SELECT experiment, p,
              regexp_matches(base, '^(\d+\.\d+\.\d+)(\.\d+\.\d+\.\d+)*$')
              AND base = array_to_string(list_transform(range(len(p) // 3), lambda i: p[1] || '.' || p[2] || '.' || p[3]), '.')
                  AS good
       FROM dec)
SELECT lt.experiment, lt.epoch, lt.v.loss AS loss, lt.v.val_loss AS val_loss,
       CASE WHEN good THEN TRY_CAST(p[1] AS INT) END AS hidden,
       CASE WHEN good THEN TRY_CAST(p[2] || '.' || p[3] AS DOUBLE) END AS dropout,
       CASE WHEN good THEN (len(p) // 3)::INT END AS layers
FROM lt JOIN ok USING (experiment)
"""

COMPARE_EXPERIMENT_SETTINGS_SQL = f"""
WITH c AS ({EXPERIMENT_CURVES_SQL}),
s AS (SELECT *, string_split(split_part(experiment, '_', 1), '.') AS p FROM c),
m AS (SELECT 'dropout' AS comparison, p[2] || '.' || p[3] AS setting, * FROM s WHERE hidden = 512 AND layers = 2
      UNION ALL SELECT 'layers', layers::VARCHAR, * FROM s WHERE hidden = 512 AND dropout = 0.7
      UNION ALL SELECT 'hidden units', p[1], * FROM s WHERE dropout = 0.7 AND layers = 2
      UNION ALL SELECT 'data', split_part(experiment, '_', 3), * FROM s
      WHERE regexp_matches(experiment, '^p[0-9]+_data_[^_]+_[^_]+$'))
SELECT comparison, setting, epoch, count(*) AS experiments, avg(loss) FILTER (WHERE NOT isnan(loss)) AS loss,
       avg(val_loss) FILTER (WHERE NOT isnan(val_loss)) AS val_loss
FROM m GROUP BY ALL
"""

OPTIMIZER_RANKING_SQL = _NORMALIZED + """,
v AS (SELECT * FROM n WHERE metric = 'val_acc' AND NOT isnan(value)),
t AS (SELECT run_file, max(value) AS best FROM v GROUP BY run_file),
b AS (SELECT run_file, optimizer, best, min(epoch) AS best_epoch FROM v JOIN t USING (run_file) WHERE value = best GROUP BY ALL),
o AS (SELECT optimizer, count(*) AS runs, round(avg(best), 9) AS mean_best, max(best) AS top_best,
             avg(best_epoch) AS mean_best_epoch FROM b GROUP BY optimizer)
SELECT row_number() OVER (ORDER BY mean_best DESC, optimizer NULLS FIRST)::INT AS rank, * FROM o
"""

PLATEAU_REPORT_SQL = _NORMALIZED.replace("WITH r AS", "WITH RECURSIVE r AS", 1) + """,
sq AS (SELECT run_file, metric, epoch, value,
              row_number() OVER (PARTITION BY run_file, metric ORDER BY epoch) AS rn
       FROM n WHERE metric IN ('val_acc', 'val_loss') AND value IS NOT NULL AND NOT isnan(value)),
rec AS (
    SELECT run_file, metric, rn, epoch, value AS best, 0 AS wait, false AS stopped, NULL::VARCHAR AS event
    FROM sq WHERE rn = 1
    UNION ALL
    SELECT q.run_file, q.metric, q.rn, q.epoch,
           CASE WHEN x.improved THEN q.value ELSE rec.best END,
           CASE WHEN x.fire AND q.metric = 'val_acc' THEN 0 ELSE x.w END,
           rec.stopped OR (x.fire AND q.metric = 'val_loss'),
           CASE WHEN x.fire THEN CASE q.metric WHEN 'val_acc' THEN 'halve' ELSE 'stop' END END
    FROM rec JOIN sq q ON q.run_file = rec.run_file AND q.metric = rec.metric AND q.rn = rec.rn + 1,
         LATERAL (SELECT imp AS improved, w, (NOT imp) AND w >= (CASE q.metric WHEN 'val_acc' THEN 3 ELSE 5 END)
                             AND NOT rec.stopped AS fire
                  FROM (SELECT (q.metric = 'val_acc' AND q.value > rec.best + 0.005)
                               OR (q.metric = 'val_loss' AND q.value < rec.best - 0.005) AS imp) i,
                       LATERAL (SELECT CASE WHEN i.imp THEN 0 ELSE rec.wait + 1 END AS w) ww) x
),
ev AS (SELECT run_file, epoch, event FROM rec WHERE event IS NOT NULL),
st AS (SELECT run_file, min(epoch) AS stop_epoch FROM ev WHERE event = 'stop' GROUP BY run_file)
SELECT ev.run_file, ev.epoch, ev.event FROM ev LEFT JOIN st USING (run_file)
WHERE st.stop_epoch IS NULL OR ev.epoch <= st.stop_epoch
"""
