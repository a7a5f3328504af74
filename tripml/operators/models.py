"""Training and scoring with MLlib.

The three learners are MLlib's distributed estimators with the settings the
fare classifier has always used. Fits read an assembled, persisted training
table so that iterative solvers do not rescan the raw source on every pass.
Scoring is a lazy ``transform``; evaluation stays in DataFrames.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.functions.scores import class_one
from tripml.operators.metrics import accuracy, auc_roc
from tripml.operators.prepare import assemble_features
from tripml.schema import FEATURES, LABEL, MODEL_NAMES


def make_learner(learner: str, features_col: str = "features", label_col: str = LABEL, **params) -> Estimator:
    """An MLlib estimator for one of the three learners, with the default settings
    (100 iterations for the linear models; 20 depth-5 trees, 32 bins, step 0.1
    and seed 42 for boosting). Keyword params override them."""
    common = dict(featuresCol=features_col, labelCol=label_col)
    if learner == "logistic_regression":
        settings = dict(maxIter=100, regParam=0.0, elasticNetParam=0.0)
        return LogisticRegression(**common, **{**settings, **params})
    if learner == "linear_svm":
        settings = dict(maxIter=100, regParam=0.0)
        return LinearSVC(**common, **{**settings, **params})
    if learner == "gradient_boosted_trees":
        settings = dict(maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1, seed=42, lossType="logistic")
        return GBTClassifier(**common, **{**settings, **params})
    raise ValueError(f"unknown learner {learner!r}; expected one of {sorted(MODEL_NAMES)}")


def spread_for_fitting(df: DataFrame) -> DataFrame:
    """Training rows in as many partitions as ``spark.sql.shuffle.partitions`` says.

    A fit passes over its rows many times, so the caller sizes that setting to the cluster. The
    layout depends on nothing else: neither the number of rows nor that of cores changes a model."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def training_table(prepared: DataFrame, features=FEATURES) -> DataFrame:
    """Assembled rows ready for ``fit``: features vector plus every input column."""
    return assemble_features(prepared, features)


def check_two_classes(train: DataFrame, label: str = LABEL) -> None:
    """Fail clearly before fitting when the training rows hold fewer than two
    classes. The check is one aggregation returning two numbers."""
    row = train.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not row["p"] or not row["n"]:
        raise ValueError(
            f"training rows need both classes; found {row['p']} positive and {row['n']} negative"
        )


def fitting_rows(train: DataFrame, features=FEATURES, label: str = LABEL, weight: str | None = None) -> DataFrame:
    """Only what a fit reads, the features vector, the label and any weight, spread over the cluster and cached."""
    rows = training_table(train, features).select("features", label, *([weight] if weight else []))
    return spread_for_fitting(rows).persist(StorageLevel.MEMORY_AND_DISK)


def weighted_rows(train: DataFrame, features=FEATURES, label: str = LABEL, by=(), rows_each: int = 100_000) -> DataFrame:
    """Cached (by..., features, label, weight): rows that agree in all else are one, which weighs as many.

    Hours, weekdays and distances in hundredths of a mile agree often, so many fits cost far less on
    these rows. Small partitions would make their passes wait for the start of tasks."""
    groups = training_table(train.groupBy(*by, *features, label).agg(F.count(F.lit(1)).alias("weight")), features)
    groups = groups.select(*by, "features", label, "weight").persist(StorageLevel.MEMORY_AND_DISK)
    most = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        rows = groups.repartition(min(most, max(8, -(-groups.count() // rows_each)))).persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()
        return rows
    finally:
        groups.unpersist()


def with_class_weights(train: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Adds a weight under which both classes weigh the same and a row weighs one on average."""
    n = train.agg(F.count_if(F.col(label) == 1).alias("p"), F.count("*").alias("n")).first()
    rest = n["n"] - n["p"]
    return train.withColumn(out, F.when(F.col(label) == 1, n["n"] / (2 * max(1, n["p"]))).otherwise(n["n"] / (2 * max(1, rest))))


def fit(learner: str, train: DataFrame, features=FEATURES, weight: str | None = None, **params) -> Model:
    """Fit one learner on prepared training rows (features assembled here), by the column ``weight`` if given."""
    estimator = make_learner(learner, **params, **({"weightCol": weight} if weight else {}))
    check_two_classes(train)
    table = fitting_rows(train, features, weight=weight)
    try:
        return estimator.fit(table)
    finally:
        table.unpersist()


def fit_logistic_regression(train: DataFrame, max_iter: int = 100, **params) -> Model:
    return fit("logistic_regression", train, maxIter=max_iter, **params)


def fit_linear_svm(train: DataFrame, max_iter: int = 100, **params) -> Model:
    return fit("linear_svm", train, maxIter=max_iter, **params)


def fit_gradient_boosting(train: DataFrame, max_iter: int = 20, seed: int = 42, **params) -> Model:
    return fit("gradient_boosted_trees", train, maxIter=max_iter, seed=seed, **params)


def saved_model(spark: SparkSession, path: str, kind: type, fit_model: Callable[[], Model]) -> Model:
    """The model stored at ``path``, fitted and saved there first if there is none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "metadata/_SUCCESS")
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        fit_model().save(path)
    return kind.load(path)


def predict(model: Model, df: DataFrame, features=FEATURES) -> DataFrame:
    """Score rows: adds rawPrediction, prediction and, where the model has one, probability."""
    if "features" not in df.columns:
        df = training_table(df, features)
    return model.transform(df)


def with_scores(predictions: DataFrame) -> DataFrame:
    """Add plain ``margin`` (class-1 raw score) and ``p1`` (class-1 probability or NULL)."""
    out = predictions.withColumn("margin", class_one("rawPrediction", predictions.schema["rawPrediction"].dataType))
    if "probability" in predictions.columns:
        return out.withColumn("p1", class_one("probability", predictions.schema["probability"].dataType))
    return out.withColumn("p1", F.lit(None).cast("double"))


def coefficients(model: Model, features=FEATURES, spark=None) -> DataFrame:
    """(term, coefficient) of a linear model: intercept then one row per feature,
    on the original feature scales."""
    spark = spark or SparkSession.getActiveSession()
    rows = [("intercept", float(model.intercept))]
    rows += [(f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def feature_importances(model: Model, features=FEATURES, spark=None) -> DataFrame:
    """(feature, importance): each feature's share of the total impurity
    reduction over all splits of all trees."""
    spark = spark or SparkSession.getActiveSession()
    values = model.featureImportances.toArray()
    return spark.createDataFrame(
        [(f, float(v)) for f, v in zip(features, values)], "feature string, importance double"
    )


@dataclass
class Run:
    """One trained and evaluated model."""

    name: str
    model: Model
    predictions: DataFrame
    metrics: DataFrame
    training_time: float
    extra: dict = field(default_factory=dict)


def timed_fit(estimator: Estimator, train_assembled: DataFrame):
    """Fit and return (model, seconds of the fit alone)."""
    start = time.perf_counter()
    model = estimator.fit(train_assembled)
    return model, time.perf_counter() - start


def train_and_evaluate(name: str, estimator: Estimator, train: DataFrame, test: DataFrame,
                       features=FEATURES, label: str = LABEL) -> Run:
    """Fit any estimator on persisted training rows, time the fit alone, score
    the test rows and evaluate exact AUC (margin ranking) and accuracy.

    ``metrics`` is a one-row DataFrame (model, n_train, n_test, auc, accuracy,
    training_time); it stays lazy until the caller acts on it."""
    check_two_classes(train, label)
    train_a = fitting_rows(train, features, label)
    try:
        model, seconds = timed_fit(estimator, train_a)
    finally:
        train_a.unpersist()
    preds = with_scores(predict(model, test, features)).withColumn("model", F.lit(name))
    scored = preds.select("model", F.col(label).alias("label"), F.col("margin").alias("score"),
                          F.col("prediction"))
    n_train = train.groupBy().agg(F.count(F.lit(1)).alias("n_train")).withColumn("model", F.lit(name))
    metrics = (
        auc_roc(scored, ["model"]).select("model", "auc")
        .join(accuracy(scored, ["model"]).withColumnRenamed("n", "n_test"), "model")
        .join(n_train, "model")
        .select("model", "n_train", "n_test", "auc", "accuracy", F.lit(seconds).alias("training_time"))
    )
    return Run(name, model, preds, metrics, seconds)
