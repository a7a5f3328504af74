"""The whole fare-classifier job: raw trips to a three-model comparison.

Steps, each a distributed Spark job:

1. prepare the feature table (cleaning, pickup features, label) and add the
   hash split; write it once, narrow and partitioned for parallel fits, under
   the run folder, and read it back persisted. Every later step reads this
   table instead of rescanning the raw source;
2. report cleaning counts and the class distribution (also written as CSV);
3. fit each learner on the shared training rows, timing the fit alone;
4. score the shared test rows with every model and evaluate all models in
   one grouped job: exact AUC, accuracy, thinned ROC points;
5. join the fit times, pick the best model per criterion, and write the
   comparison, the winners and ROC points as CSV folders with a header.
"""

import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripml.functions.scores import class_one
from tripml.operators.cleaning import cleaning_report
from tripml.operators.compare import best_models
from tripml.operators.metrics import accuracy, auc_roc, roc_curve
from tripml.operators.models import (
    check_two_classes,
    fitting_rows,
    make_learner,
    timed_fit,
    training_table,
)
from tripml.operators.prepare import prepare_trips
from tripml.operators.ranking import score_cuts_for
from tripml.operators.profile import class_distribution
from tripml.operators.split import hash_split
from tripml.schema import FEATURES, LABEL, LEARNERS, MODEL_NAMES
from tripml.sources.sinks import write_csv, write_results_csv


def default_estimators():
    """(name, estimator) of the three learners, in comparison order."""
    return [(MODEL_NAMES[name], make_learner(name)) for name in LEARNERS]


@dataclass
class Experiment:
    """Outputs of one run; DataFrames stay lazy over the written feature table."""

    out_dir: str
    features: DataFrame
    cleaning: DataFrame
    classes: DataFrame
    results: DataFrame
    roc: DataFrame
    best: DataFrame
    models: dict = field(default_factory=dict)
    timings: dict = field(default_factory=dict)

    def unpersist(self):
        self.features.unpersist()


def write_feature_table(prepared: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the feature table once and read it back persisted."""
    prepared.write.mode(mode).parquet(path)
    spark = prepared.sparkSession
    return spark.read.parquet(path).persist(StorageLevel.MEMORY_AND_DISK)


def run_experiment(trips: DataFrame, out_dir: str, estimators=None, train: float = 0.8, seed: int = 42,
                   features=FEATURES, label: str = LABEL, mode: str = "errorifexists") -> Experiment:
    """Run the whole comparison, writing under ``out_dir``; existing output there
    is an error unless ``mode='overwrite'`` asks to replace an earlier run."""
    spark = trips.sparkSession
    estimators = estimators or default_estimators()
    feature_path = os.path.join(out_dir, "features")
    prepared = hash_split(prepare_trips(trips), train=train, seed=seed)
    table = write_feature_table(prepared, feature_path, mode)

    train_rows = table.where(F.col("split") == "train")
    test_rows = table.where(F.col("split") == "test")
    check_two_classes(train_rows, label)
    train_a = fitting_rows(train_rows, features, label)
    train_a.count()  # fills the cache, so that no fit is timed with the reading of its rows
    test_a = training_table(test_rows, features)

    models, timings, scored_parts = {}, {}, []
    try:
        for position, (name, estimator) in enumerate(estimators, start=1):
            model, seconds = timed_fit(estimator, train_a)
            models[name], timings[name] = model, seconds
            preds = model.transform(test_a)
            margin = class_one("rawPrediction", preds.schema["rawPrediction"].dataType)
            curve = margin
            if "probability" in preds.columns:
                curve = class_one("probability", preds.schema["probability"].dataType)
            scored_parts.append(preds.select(
                F.lit(name).alias("model"), F.lit(position).alias("position"),
                F.col(label).alias("label"), margin.alias("score"), curve.alias("curve_score"),
                F.col("prediction"),
            ))
    finally:
        train_a.unpersist()

    scored = scored_parts[0]
    for part in scored_parts[1:]:
        scored = scored.unionByName(part)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)

    times = spark.createDataFrame(
        [(name, pos, float(timings[name])) for pos, (name, _) in enumerate(estimators, start=1)],
        "model string, position int, training_time double",
    )
    # One pass gives the range cut points of both the margin and the curve score.
    cuts = score_cuts_for(scored, ["score", "curve_score"])
    metrics = auc_roc(scored, ["model"], cuts=cuts["score"]).join(accuracy(scored, ["model"]), "model")
    results = times.join(metrics, "model", "left").select("model", "position", "auc", "accuracy", "training_time")
    results_path = os.path.join(out_dir, "comparison")
    results.write.mode(mode).parquet(results_path)
    results = spark.read.parquet(results_path)

    roc = roc_curve(scored.select("model", "label", F.col("curve_score").alias("score")), ["model"],
                    drop_intermediate=True, cuts=cuts["curve_score"])
    roc_path = os.path.join(out_dir, "roc_points")
    roc.write.mode(mode).parquet(roc_path)
    roc = spark.read.parquet(roc_path)
    scored.unpersist()

    best = best_models(results, group=())
    write_results_csv(results, os.path.join(out_dir, "results_csv"), mode=mode)
    write_csv(best, os.path.join(out_dir, "best_models_csv"), single_file=True, mode=mode)
    write_csv(roc, os.path.join(out_dir, "roc_csv"), mode=mode)

    cleaning = cleaning_report(trips)
    classes = class_distribution(table, label_col=label)
    write_csv(cleaning, os.path.join(out_dir, "cleaning_report_csv"), single_file=True, mode=mode)
    write_csv(classes, os.path.join(out_dir, "class_distribution_csv"), single_file=True, mode=mode)

    return Experiment(
        out_dir=out_dir,
        features=table,
        cleaning=cleaning,
        classes=classes,
        results=results,
        roc=roc,
        best=best,
        models=models,
        timings=timings,
    )
