"""Evaluation jobs over stored hold-out predictions (``model_predictions``).

Each job evaluates every model run at once, grouped by ``run_id``. Scores are
read from the stored arrays: the margin is ``raw_prediction[1]`` and the curve
score is ``probability[1]`` where the run has probabilities.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.functions.pickup import pickup_hour, wall_clock_time, week_start
from tripml.functions.scores import curve_score, margin, probability
from tripml.operators import compare, metrics, uncertainty
from tripml.operators.joins import join_null_safe
from tripml.plans.sqlparts import CURVE_SCORE, MARGIN, PICKUP_TIME, PROB, exact_auc
from tripml.schema import TRIP_KEY
from tripml.sources.sinks import write_csv
from tripml.sources.tables import read_table
from tripml.storage import new_run_dir

RUN = ["run_id"]


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions")


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs")


def margin_scored(preds: DataFrame) -> DataFrame:
    """run_id, label, score (the margin) and prediction of every prediction row."""
    return preds.select("run_id", "label", margin(preds).alias("score"), "prediction")


def curve_scored(preds: DataFrame) -> DataFrame:
    """run_id, label and the curve score (probability where present, else margin)."""
    return preds.select("run_id", "label", curve_score(preds).alias("score"))


def probability_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability of every prediction row that has probabilities."""
    p = predictions(spark, tables_dir)
    return p.where(F.col("probability").isNotNull()).select("pred_id", "run_id", "label", probability(p).alias("score"))


PROBABILITY_SCORE_SQL = f"SELECT pred_id, run_id, label, {PROB} AS score FROM model_predictions WHERE probability IS NOT NULL"


def margin_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 margin of every prediction row, whatever the model."""
    p = predictions(spark, tables_dir)
    return p.select("pred_id", "run_id", "label", margin(p).alias("score"))


MARGIN_SCORE_SQL = f"SELECT pred_id, run_id, label, {MARGIN} AS score FROM model_predictions"


def auc_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of every run, ranking by margin, ties half."""
    return metrics.auc_roc(margin_scored(predictions(spark, tables_dir)), RUN)


AUC_ROC_SQL = exact_auc(f"SELECT run_id, label, {MARGIN} AS score FROM model_predictions", "run_id")


def approx_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of every run from a ROC curve reduced to at most 1,000 points."""
    return metrics.binned_auc(margin_scored(predictions(spark, tables_dir)), RUN, n_bins=1000)


def accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each run's prediction rows that match the label."""
    return metrics.accuracy(predictions(spark, tables_dir), RUN)


ACCURACY_BY_MODEL_SQL = """
SELECT run_id, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM model_predictions GROUP BY 1
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positives and negatives of every run."""
    return metrics.confusion_matrix(predictions(spark, tables_dir), RUN)


_CELLS = """
count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
"""

CONFUSION_MATRIX_SQL = f"SELECT run_id, {_CELLS} FROM model_predictions GROUP BY 1"


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the positive class for every run."""
    return metrics.precision_recall_f1(predictions(spark, tables_dir), RUN)


PRECISION_RECALL_F1_SQL = f"""
WITH c AS (SELECT run_id, {_CELLS} FROM model_predictions GROUP BY 1),
m AS (SELECT run_id,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT run_id, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def confusion_at_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion cells of the probabilistic runs at cut-offs 0.1 to 0.9."""
    p = predictions(spark, tables_dir)
    scored = p.where(F.col("probability").isNotNull()).select("run_id", "label", probability(p).alias("score"))
    return metrics.confusion_at_thresholds(scored, RUN)


CONFUSION_AT_THRESHOLDS_SQL = f"""
WITH s AS (SELECT run_id, label, {PROB} AS p FROM model_predictions WHERE probability IS NOT NULL),
t AS (SELECT CAST(x AS DOUBLE) / 10 AS threshold FROM range(1, 10) r(x))
SELECT run_id, threshold,
       count(*) FILTER (WHERE label = 0 AND NOT p > threshold) AS tn,
       count(*) FILTER (WHERE label = 0 AND p > threshold) AS fp,
       count(*) FILTER (WHERE label = 1 AND NOT p > threshold) AS fn,
       count(*) FILTER (WHERE label = 1 AND p > threshold) AS tp
FROM s, t GROUP BY 1, 2
"""


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's accuracy against always predicting its majority class."""
    return metrics.majority_class_baseline(predictions(spark, tables_dir), RUN)


MAJORITY_CLASS_BASELINE_SQL = """
WITH a AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos,
                  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
           FROM model_predictions GROUP BY 1)
SELECT run_id, n, n_pos, greatest(n_pos, n - n_pos) / n AS baseline_accuracy, accuracy,
       accuracy - greatest(n_pos, n - n_pos) / n AS lift FROM a
"""


def roc_curve_all_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ROC point of every run, plus the origin."""
    return metrics.roc_curve(curve_scored(predictions(spark, tables_dir)), RUN)


_CURVE_COUNTS = f"""
s AS (SELECT run_id, label, {CURVE_SCORE} AS score FROM model_predictions),
g AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s WHERE label IN (0, 1) AND score IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp,
             sum(pos) OVER (PARTITION BY run_id) AS n_pos, sum(neg) OVER (PARTITION BY run_id) AS n_neg,
             row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS i,
             count(*) OVER (PARTITION BY run_id) AS k FROM g)
"""

ROC_CURVE_ALL_POINTS_SQL = f"""
WITH {_CURVE_COUNTS}
SELECT run_id, score AS threshold, CASE WHEN n_neg > 0 THEN fp / n_neg END AS fpr,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS tpr FROM c
UNION ALL SELECT DISTINCT run_id, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM c
"""


def roc_curve_thinned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of every run with collinear intermediate points dropped, plus the origin."""
    return metrics.roc_curve(curve_scored(predictions(spark, tables_dir)), RUN, drop_intermediate=True)


ROC_CURVE_THINNED_SQL = f"""
WITH {_CURVE_COUNTS},
d AS (SELECT *, lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next,
             lag(tp) OVER w AS tp_prev, lead(tp) OVER w AS tp_next
      FROM c WINDOW w AS (PARTITION BY run_id ORDER BY score DESC))
SELECT run_id, score AS threshold, CASE WHEN n_neg > 0 THEN fp / n_neg END AS fpr,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS tpr FROM d
WHERE i = 1 OR i = k OR fp_prev - 2 * fp + fp_next <> 0 OR tp_prev - 2 * tp + tp_next <> 0
UNION ALL SELECT DISTINCT run_id, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM c
"""


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of every run at every distinct score cut-off."""
    return metrics.precision_recall_curve(curve_scored(predictions(spark, tables_dir)), RUN)


PRECISION_RECALL_CURVE_SQL = f"""
WITH {_CURVE_COUNTS}
SELECT run_id, score AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS recall FROM c
"""


def auc_by_pickup_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of every run within each pickup hour (NULL hour for unreadable times)."""
    p = predictions(spark, tables_dir)
    scored = p.select(
        "run_id", pickup_hour(wall_clock_time("pickup_datetime")).alias("pickup_hour"),
        "label", margin(p).alias("score"),
    )
    by = ["run_id", "pickup_hour"]
    sizes = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    aucs = metrics.auc_roc(scored, by)
    return join_null_safe(sizes, aucs, by, "left").select(
        *by, "n", F.coalesce("n_pos", F.lit(0)).alias("n_pos"), "auc"
    )


AUC_BY_PICKUP_HOUR_SQL = f"""
WITH s AS (SELECT run_id, CAST(hour({PICKUP_TIME}) AS INTEGER) AS pickup_hour, label, {MARGIN} AS score
           FROM model_predictions),
a AS ({exact_auc("SELECT run_id, pickup_hour, label, score FROM s", "run_id, pickup_hour")}),
n AS (SELECT run_id, pickup_hour, count(*) AS n FROM s GROUP BY 1, 2)
SELECT n.run_id, n.pickup_hour, n.n, coalesce(a.n_pos, 0) AS n_pos, a.auc
FROM n LEFT JOIN a ON n.run_id = a.run_id AND n.pickup_hour IS NOT DISTINCT FROM a.pickup_hour
"""


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run: experiment, model, position, exact AUC, accuracy and fit time."""
    return compare.compare_models(margin_scored(predictions(spark, tables_dir)), runs(spark, tables_dir))


_RUN_METRICS = f"""
a AS ({exact_auc(f"SELECT run_id, label, {MARGIN} AS score FROM model_predictions", "run_id")}),
c AS (SELECT run_id, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM model_predictions GROUP BY 1),
m AS (SELECT r.run_id, r.experiment, r.model, r.position, a.auc, c.accuracy, r.training_time
      FROM model_runs r LEFT JOIN a USING (run_id) LEFT JOIN c USING (run_id))
"""

COMPARE_MODELS_SQL = f"WITH {_RUN_METRICS} SELECT * FROM m"


def best_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best model of each experiment by AUC, by accuracy and by fit time."""
    return compare.best_models(compare_models(spark, tables_dir))


BEST_MODELS_SQL = f"""
WITH {_RUN_METRICS},
l AS (SELECT experiment, 'auc' AS criterion, model, position, auc AS value, -auc AS k FROM m
      UNION ALL SELECT experiment, 'accuracy', model, position, accuracy, -accuracy FROM m
      UNION ALL SELECT experiment, 'training_time', model, position, training_time, training_time FROM m)
SELECT experiment, criterion, arg_min(model, (k, position)) AS model, arg_min(value, (k, position)) AS value
FROM l WHERE value IS NOT NULL GROUP BY 1, 2
"""


def probability_scored(preds: DataFrame) -> DataFrame:
    """run_id, label and class-1 probability of the rows that have probabilities."""
    return preds.where(F.col("probability").isNotNull()).select("run_id", "label", probability(preds).alias("score"))


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed high-fare rate in ten probability bins, per run."""
    return metrics.probability_calibration(probability_scored(predictions(spark, tables_dir)), RUN)


PROBABILITY_CALIBRATION_SQL = f"""
SELECT run_id, CAST(least(floor(p * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(p) AS mean_predicted,
       avg(CAST(label AS DOUBLE)) AS observed_rate
FROM (SELECT run_id, label, {PROB} AS p FROM model_predictions WHERE probability IS NOT NULL)
WHERE p IS NOT NULL AND NOT isnan(p) AND label IN (0, 1) GROUP BY 1, 2
"""


def probability_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log loss and Brier score of every run that gives probabilities."""
    return metrics.probability_loss(probability_scored(predictions(spark, tables_dir)), RUN)


PROBABILITY_LOSS_SQL = f"""
WITH s AS (SELECT run_id, CAST(label AS DOUBLE) AS y, {PROB} AS p FROM model_predictions
           WHERE probability IS NOT NULL AND label IN (0, 1)),
c AS (SELECT *, least(greatest(p, 1e-15), 1 - 1e-15) AS q FROM s WHERE p IS NOT NULL AND NOT isnan(p))
SELECT run_id, count(*) AS n, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss,
       avg((p - y) * (p - y)) AS brier FROM c GROUP BY 1
"""


def cumulative_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of high-fare trips captured by the top 10%, 20%, ... of each run's margins."""
    return metrics.cumulative_gains(margin_scored(predictions(spark, tables_dir)), RUN)


CUMULATIVE_GAINS_SQL = f"""
WITH s AS (SELECT run_id, label, {MARGIN} AS score FROM model_predictions WHERE label IN (0, 1)),
g AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS rows
      FROM s WHERE score IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, sum(rows) OVER (PARTITION BY run_id ORDER BY score DESC) AS at_or_above,
             sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
             sum(rows) OVER (PARTITION BY run_id) AS n_all, sum(pos) OVER (PARTITION BY run_id) AS p_all FROM g)
SELECT run_id, CAST(ceil(10 * at_or_above / n_all) AS INTEGER) AS depth_bin, CAST(sum(rows) AS BIGINT) AS n,
       CAST(sum(pos) AS BIGINT) AS n_pos, max(CASE WHEN p_all > 0 THEN tp / p_all END) AS gain
FROM c GROUP BY 1, 2
"""


def auc_by_pickup_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC and accuracy of every run per pickup week (Monday start; NULL for
    unreadable pickups), to see whether model quality drifts over time."""
    p = predictions(spark, tables_dir)
    scored = p.select(
        "run_id", week_start(wall_clock_time("pickup_datetime")).alias("week_start"),
        "label", margin(p).alias("score"), "prediction",
    )
    by = ["run_id", "week_start"]
    sizes = metrics.accuracy(scored, by)
    aucs = metrics.auc_roc(scored, by)
    return join_null_safe(sizes, aucs, by, "left").select(
        *by, "n", F.coalesce("n_pos", F.lit(0)).alias("n_pos"), "auc", "accuracy"
    )


AUC_BY_PICKUP_WEEK_SQL = f"""
WITH s AS (SELECT run_id, CAST(date_trunc('week', {PICKUP_TIME}) AS DATE) AS week_start, label,
                  {MARGIN} AS score, prediction FROM model_predictions),
a AS ({exact_auc("SELECT run_id, week_start, label, score FROM s", "run_id, week_start")}),
n AS (SELECT run_id, week_start, count(*) AS n,
             avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM s GROUP BY 1, 2)
SELECT n.run_id, n.week_start, n.n, coalesce(a.n_pos, 0) AS n_pos, a.auc, n.accuracy
FROM n LEFT JOIN a ON n.run_id = a.run_id AND n.week_start IS NOT DISTINCT FROM a.week_start
"""


RESULTS_CSV_DDL = "model string, auc double, accuracy double, training_time double, experiment string"


def export_results(preds: DataFrame, run_table: DataFrame, out_dir: str, mode: str = "errorifexists") -> str:
    """Write one CSV folder per experiment (header model,auc,accuracy,training_time,
    rows in position order) and the ROC points of every run beside them.

    The comparison has one row per run, so each experiment's rows are written by
    one task in position order; ROC points are partitioned by experiment and run.
    Existing output under ``out_dir`` is an error unless ``mode='overwrite'``
    asks a rerun to replace it."""
    results = compare.compare_models(margin_scored(preds), run_table)
    results_path = os.path.join(out_dir, "results")
    write_csv(
        results.repartition("experiment").sortWithinPartitions("experiment", "position")
        .select("model", "auc", "accuracy", "training_time", "experiment"),
        results_path, partition_by=["experiment"], mode=mode,
    )
    roc = metrics.roc_curve(curve_scored(preds), RUN, drop_intermediate=True)
    roc = roc.join(run_table.select("run_id", "experiment"), "run_id")
    write_csv(roc, os.path.join(out_dir, "roc_points"), partition_by=["experiment", "run_id"], mode=mode)
    return results_path


def auc_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How certain each run's AUC is, and how surely the best run of its experiment is better."""
    preds = predictions(spark, tables_dir)
    scored = preds.select("run_id", "label", margin(preds).alias("score"), *TRIP_KEY)
    return uncertainty.auc_intervals(scored, runs(spark, tables_dir), TRIP_KEY)


def model_results_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Export each experiment's comparison as CSV and return the rows as read back.

    With ``mode='overwrite'`` a rerun replaces what an earlier one left in ``out_dir``; without
    ``out_dir`` each run has its own folder."""
    path = export_results(predictions(spark, tables_dir), runs(spark, tables_dir),
                          out_dir or new_run_dir(spark, "model_results_export"), mode)
    back = spark.read.option("header", True).schema(RESULTS_CSV_DDL).csv(path)
    return back.select("experiment", "model", "auc", "accuracy", "training_time")


MODEL_RESULTS_EXPORT_SQL = f"WITH {_RUN_METRICS} SELECT experiment, model, auc, accuracy, training_time FROM m"
