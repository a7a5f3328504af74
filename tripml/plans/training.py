"""Training jobs on the prepared, hash-split trips table.

Training rows are the prepared rows with split 'train', test rows those with
split 'test'; features are the four trip features in model order.
"""

import itertools
import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.functions.scores import class_one
from tripml.operators import models
from tripml.operators.metrics import auc_roc, precision_recall_f1, recall_at_precision
from tripml.operators.split import hash_split
from tripml.plans.experiment import run_experiment
from tripml.plans.trips import prepared_trips
from tripml.schema import LABEL, LEARNERS, MODEL_NAMES, TRIP_KEY
from tripml.sources.tables import read_trips
from tripml.storage import checkpoint_dir, new_run_dir


def split_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared trips with ``split`` and the hash ``bucket`` it came from."""
    return hash_split(prepared_trips(spark, tables_dir), bucket_col="bucket")


def train_test(spark: SparkSession, tables_dir: str):
    """(training rows, test rows) of the split feature table.

    The table is checkpointed once to the session's checkpoint folder, so the
    fits, the class check and the evaluation read the narrow feature table
    instead of re-parsing raw trips, and lost executors recompute nothing."""
    checkpoint_dir(spark)
    rows = split_trips(spark, tables_dir).checkpoint(eager=True)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients (intercept first) of the unregularized logistic regression."""
    train, _ = train_test(spark, tables_dir)
    return models.coefficients(models.fit_logistic_regression(train), spark=spark)


def fit_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients (intercept first) of the linear hinge-loss classifier."""
    train, _ = train_test(spark, tables_dir)
    return models.coefficients(models.fit_linear_svm(train), spark=spark)


def fit_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by 20 boosted trees: margin, probability and predicted class."""
    train, test = train_test(spark, tables_dir)
    preds = models.predict(models.fit_gradient_boosting(train), test)
    margin = class_one("rawPrediction", preds.schema["rawPrediction"].dataType)
    return preds.select(
        *TRIP_KEY, LABEL, margin.alias("margin"),
        class_one("probability", preds.schema["probability"].dataType).alias("probability"),
        F.when(margin > 0, 1).otherwise(0).alias("prediction"),
    )


def predict_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by the logistic regression, with margin and probability arrays."""
    train, test = train_test(spark, tables_dir)
    preds = models.predict(models.fit_logistic_regression(train), test)
    return preds.select(
        *TRIP_KEY, LABEL,
        vector_to_array("rawPrediction").alias("raw_prediction"),
        vector_to_array("probability").alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def train_and_evaluate(spark: SparkSession, tables_dir: str, learner: str = "logistic_regression") -> DataFrame:
    """One learner fitted, timed, scored and evaluated on the hash split."""
    train, test = train_test(spark, tables_dir)
    run = models.train_and_evaluate(MODEL_NAMES[learner], models.make_learner(learner), train, test)
    return run.metrics


def fare_classifier_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               mode: str = "errorifexists") -> DataFrame:
    """The whole job: three classifiers trained on one split and compared.

    Results, winners per criterion and ROC points are CSV folders in ``out_dir`` (by default a new run folder)."""
    out_dir = out_dir or new_run_dir(spark, "fare_classifier_comparison")
    exp = run_experiment(read_trips(spark, tables_dir), out_dir, mode=mode)
    exp.unpersist()  # the results are already written; release the cached feature table
    return exp.results


def class_weighted_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic regression with and without weights against the rarity of high fares.

    One row per weighting: exact AUC, precision and recall where positive margins predict a high fare,
    and the highest recall of any cut-off that is right nine times in ten."""
    train, test = train_test(spark, tables_dir)
    scored = None
    for name, weight in (("plain", None), ("balanced", "weight")):
        rows = models.with_class_weights(train) if weight else train
        found = models.with_scores(models.predict(models.fit("logistic_regression", rows, weight=weight), test)).select(
            F.lit(name).alias("weighting"), LABEL, F.col("margin").alias("score"), F.when(F.col("margin") > 0, 1).otherwise(0).alias("prediction"))
        scored = found if scored is None else scored.unionByName(found)
    by = ["weighting"]
    return (scored.groupBy(by).agg(F.count("*").alias("n_test")).join(auc_roc(scored, by).select("weighting", "auc"), by)
            .join(precision_recall_f1(scored, by).drop("f1"), by)
            .join(recall_at_precision(scored, by, 0.9).withColumnRenamed("recall", "recall_at_90"), by)
            .select("weighting", "n_test", "auc", "precision", "recall", "recall_at_90"))


def gbt_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's share of the boosted trees' total impurity reduction."""
    train, _ = train_test(spark, tables_dir)
    return models.feature_importances(models.fit_gradient_boosting(train), spark=spark)


def cross_validated_auc(spark: SparkSession, tables_dir: str, n_folds: int = 3, learners=LEARNERS,
                        parallelism: int = 3) -> DataFrame:
    """Exact AUC of each learner on each hash fold of the training rows.

    Fold f is (hash bucket mod n_folds)."""
    train, _ = train_test(spark, tables_dir)
    rows = fold_rows(train, n_folds)
    by = ["learner", "fold"]
    try:
        scored = scored_folds(rows, [(name, models.make_learner(name, weightCol="weight")) for name in learners], n_folds, parallelism, "learner")
        sizes = scored.groupBy(*by).agg(F.sum("weight").alias("n_eval"))
        return sizes.join(auc_roc(scored, by, weight="weight"), by, "left").select(*by, "n_eval", "auc").checkpoint()
    finally:
        rows.unpersist()


def fold_rows(train: DataFrame, n_folds: int) -> DataFrame:
    """The rows of :func:`models.weighted_rows` per hash fold of the training rows."""
    return models.weighted_rows(train.withColumn("fold", (F.col("bucket") % n_folds).cast("int")), by=["fold"])


def scored_folds(rows: DataFrame, estimators, n_folds: int, parallelism: int, name_col: str) -> DataFrame:
    """(name_col, fold, label, score, weight): each fold scored by each (name, estimator) fitted on the others.

    Up to ``parallelism`` fits run concurrently as separate Spark jobs."""
    def fit_fold(task):
        (name, estimator), f = task
        preds = estimator.fit(rows.where(F.col("fold") != f)).transform(rows.where(F.col("fold") == f))
        margin = class_one("rawPrediction", preds.schema["rawPrediction"].dataType)
        return preds.select(F.lit(name).alias(name_col), F.lit(f).alias("fold"), F.col(LABEL).alias("label"),
                            margin.alias("score"), "weight")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(fit_fold, itertools.product(estimators, range(n_folds))))
    return reduce(DataFrame.unionByName, parts)


DEFAULT_GRID = {
    "logistic_regression": {"regParam": [0.0, 0.01], "elasticNetParam": [0.0]},
    "gradient_boosted_trees": {"maxDepth": [3, 5]},
}


def _candidates(grid):
    """(learner, settings) for every combination in the grid, in grid order."""
    out = []
    for learner, space in grid.items():
        names = list(space)
        for values in itertools.product(*[space[n] for n in names]):
            out.append((learner, dict(zip(names, values))))
    return out


def grid_search(train: DataFrame, test: DataFrame, grid=None, n_folds: int = 3, parallelism: int = 3):
    """Cross-validate every learner setting on hash folds of the training rows,
    refit the best on all training rows and score the test rows.

    Every (candidate, fold) fit runs as its own Spark job, ``parallelism`` at a
    time; all held-out folds are then scored with exact AUC in one grouped job,
    and only the mean per candidate (one number each) reaches the driver to
    pick the winner. Returns (table, best_model): one row per candidate with its
    mean fold AUC, and for the selected candidate its exact test AUC."""
    grid = grid or DEFAULT_GRID
    spark = train.sparkSession
    candidates = _candidates(grid)
    rows = fold_rows(train, n_folds)
    estimators = [(c, models.make_learner(learner, weightCol="weight", **settings)) for c, (learner, settings) in enumerate(candidates)]
    try:
        scored = scored_folds(rows, estimators, n_folds, parallelism, "candidate")
        means = {r.candidate: r.mean_auc for r in auc_roc(scored, ["candidate", "fold"], weight="weight")
                 .groupBy("candidate").agg(F.avg("auc").alias("mean_auc")).collect()}
    finally:
        rows.unpersist()
    best = max(range(len(candidates)), key=lambda c: (means.get(c) or float("-inf"), -c))
    learner, settings = candidates[best]
    best_model = models.fit(learner, train, **settings)

    preds = models.predict(best_model, test)
    scored = preds.select(F.lit(1).alias("g"), F.col(LABEL).alias("label"),
                          class_one("rawPrediction", preds.schema["rawPrediction"].dataType).alias("score"))
    test_auc = auc_roc(scored, ["g"]).select(F.col("auc").alias("test_auc"))
    rows = [(learner_, json.dumps(settings_, sort_keys=True), means.get(c), c == best)
            for c, (learner_, settings_) in enumerate(candidates)]
    table = spark.createDataFrame(rows, "learner string, params string, mean_cv_auc double, selected boolean")
    table = table.join(test_auc.withColumn("selected", F.lit(True)), "selected", "left").select(
        "learner", "params", "mean_cv_auc", "selected", "test_auc"
    )
    return table, best_model


def hyperparameter_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learner settings ranked by cross-validated AUC; the winner's exact test AUC."""
    train, test = train_test(spark, tables_dir)
    table, _ = grid_search(train, test)
    return table


def fitted_logistic_regression(spark: SparkSession, tables_dir: str):
    """The logistic regression fitted once on the training rows of the trips table."""
    train, _ = train_test(spark, tables_dir)
    return models.fit_logistic_regression(train)

