"""How certain an AUC is when the scored rows come in groups, and whether two AUCs differ.

Each scored row moves the AUC by how well it ranks against the other class. These shares are added up
by unit (say a trip), because the rows of one unit are no independent evidence, and the variance of the
AUC is the sum of their squares.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripml.operators.metrics import auc_roc
from tripml.operators.ranking import cumulative_label_counts, score_cuts


def auc_intervals(scored: DataFrame, runs: DataFrame, unit) -> DataFrame:
    """``run_id, experiment, auc, standard_error, low, high, gap, gap_error`` of every run with scored rows.

    ``scored`` has ``run_id, label, score`` and the columns of ``unit``, ``runs`` has ``run_id, experiment,
    position``. The interval covers the AUC in 95 of 100 cases. ``gap`` is how far the run is behind the best
    one of its experiment, and ``gap_error`` its standard error, for which both runs are compared unit by
    unit. Runs that lack a class have NULL results."""
    unit, cuts = list(unit), score_cuts(scored)
    place = Window.partitionBy("experiment").orderBy(F.desc_nulls_last("auc"), "position", "run_id")
    ranked = runs.select("run_id", "experiment", "position").join(auc_roc(scored, ["run_id"], cuts=cuts), "run_id").withColumn(
        "best", F.row_number().over(place) == 1)

    points = cumulative_label_counts(scored, ["run_id"], cuts=cuts).where("n_pos > 0 AND n_neg > 0")
    points = points.join(ranked.select("run_id", "experiment", "best", "auc"), "run_id").select(
        "run_id", "experiment", "best", "score",
        (((F.col("neg_le") - F.col("neg") / 2) / F.col("n_neg") - F.col("auc")) / F.col("n_pos")).alias("of_positive"),
        (((F.col("n_pos") - F.col("pos_le") + F.col("pos") / 2) / F.col("n_pos") - F.col("auc")) / F.col("n_neg")).alias("of_negative"))
    excess = F.when(F.col("label") == 1, F.col("of_positive")).otherwise(F.col("of_negative"))
    units = scored.where(F.col("label").isin(0, 1)).join(points, ["run_id", "score"]).groupBy(
        "run_id", "experiment", "best", *unit).agg(F.sum(excess).alias("excess"))

    of_best = F.sum(F.when(F.col("best"), F.col("excess"))).over(Window.partitionBy("experiment", *unit))
    sums = units.withColumn("of_best", of_best).groupBy("run_id", "experiment", "best").agg(
        F.sum(F.col("excess") ** 2).alias("variance"), F.count("*").alias("n"),
        F.sum((F.coalesce("of_best", F.lit(0.0)) - F.col("excess")) ** 2).alias("apart"),
        F.sum(F.col("of_best") ** 2).alias("met"), F.count("of_best").alias("n_met"))
    # Units that only the best run has scored count in full.
    experiment = Window.partitionBy("experiment")
    most, n_most = (F.max(F.when(F.col("best"), F.col(c))).over(experiment) for c in ("variance", "n"))
    alone = F.when(F.col("n_met") == n_most, 0.0).otherwise(F.greatest(most - F.coalesce("met", F.lit(0.0)), F.lit(0.0)))
    errors = sums.select("run_id", F.sqrt("variance").alias("standard_error"), F.sqrt(F.col("apart") + alone).alias("gap_error"))
    reach = 1.96 * F.col("standard_error")
    return ranked.withColumn("gap", F.max("auc").over(experiment) - F.col("auc")).join(errors, "run_id", "left").select(
        "run_id", "experiment", "auc", "standard_error", F.when(reach.isNotNull(), F.greatest(F.col("auc") - reach, F.lit(0.0))).alias("low"),
        F.when(reach.isNotNull(), F.least(F.col("auc") + reach, F.lit(1.0))).alias("high"), "gap", "gap_error")
