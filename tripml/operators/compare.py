"""Side-by-side model comparison and winners per criterion.

The comparison is one grouped evaluation over the union of all models' scored
rows, joined to the run table; winners are one grouped ``min_by`` over the
unpivoted metrics. No metric is collected to pick a winner.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripml.operators.metrics import accuracy, auc_roc

CRITERIA = [
    # (criterion, column, higher is better)
    ("auc", "auc", True),
    ("accuracy", "accuracy", True),
    ("training_time", "training_time", False),
]


def model_metrics(scored: DataFrame, by, score="score", label="label", prediction="prediction") -> DataFrame:
    """(by..., n_pos, n_neg, auc, n, accuracy) for every group of scored rows."""
    return auc_roc(scored, by, score, label).join(accuracy(scored, by, prediction, label), list(by), "full")


def compare_models(scored: DataFrame, runs: DataFrame, run_key: str = "run_id") -> DataFrame:
    """One row per run: its descriptive columns, exact AUC, accuracy and fit time.

    Runs without scored rows keep NULL metrics (the run table drives the join)."""
    metrics = model_metrics(scored, [run_key]).select(run_key, "auc", "accuracy")
    return runs.join(metrics, run_key, "left").select(
        run_key, "experiment", "model", "position", "auc", "accuracy", "training_time"
    )


def best_models(results: DataFrame, group=("experiment",), criteria=CRITERIA,
                model_col="model", position_col="position") -> DataFrame:
    """Winner per (group, criterion): highest AUC and accuracy, lowest time.

    NULL metrics are skipped; a tie goes to the smallest position."""
    group = list(group)
    entries = F.array(*[
        F.struct(
            F.lit(name).alias("criterion"),
            F.col(col).cast("double").alias("value"),
            (-F.col(col).cast("double") if higher else F.col(col).cast("double")).alias("key"),
        )
        for name, col, higher in criteria
    ])
    long = results.select(*group, model_col, position_col, F.inline(entries)).where(F.col("value").isNotNull())
    best = long.groupBy(*group, "criterion").agg(
        F.min_by(F.struct(F.col(model_col).alias("model"), "value"),
                 F.struct("key", F.col(position_col))).alias("_best")
    )
    return best.select(*group, "criterion", F.col("_best.model").alias("model"), F.col("_best.value").alias("value"))
