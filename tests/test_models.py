"""Fits with closed-form answers, optimality of the logistic fit, and quality floors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripml.operators import models
from tripml.operators.metrics import auc_roc
from tripml.plans import training


@pytest.fixture(scope="module")
def split_rows(spark, sf001):
    train, test = training.train_test(spark, sf001)
    return train.cache(), test.cache()


@pytest.fixture(scope="module")
def binary_train(split_rows):
    train, _ = split_rows
    return train.withColumn("x", (F.col("trip_distance") > 10).cast("double"))


def _group_rates(df):
    return {r.x: r.p for r in df.groupBy("x").agg(F.avg("label").alias("p")).collect()}


def _scores(model, df):
    preds = models.predict(model, df.select("x", "label").distinct(), features=["x"]).collect()
    return {r.x: r for r in preds}


def test_logistic_regression_closed_form(binary_train):
    rates = _group_rates(binary_train)
    model = models.fit("logistic_regression", binary_train, features=["x"], tol=1e-10)
    for x, r in _scores(model, binary_train).items():
        assert r.probability[1] == pytest.approx(rates[x], abs=1e-4)


def test_linear_svm_closed_form(binary_train):
    rates = _group_rates(binary_train)
    model = models.fit("linear_svm", binary_train, features=["x"])
    for x, r in _scores(model, binary_train).items():
        assert r.rawPrediction[1] == pytest.approx(1.0 if rates[x] > 0.5 else -1.0, abs=1e-3)


def test_boosting_closed_form(binary_train):
    rates = _group_rates(binary_train)
    model = models.fit("gradient_boosted_trees", binary_train, features=["x"], maxIter=1, maxDepth=1)
    for x, r in _scores(model, binary_train).items():
        assert r.rawPrediction[1] == pytest.approx(2 * rates[x] - 1, abs=1e-4)


def _log_loss(w, X, y):
    z = X @ w
    return float(np.mean(np.logaddexp(0, z) - y * z))


def test_logistic_coefficients_are_near_optimal(spark, sf001, split_rows):
    train, _ = split_rows
    coef = {r.term: r.coefficient for r in training.fit_logistic_regression(spark, sf001).collect()}
    feats = ["trip_distance", "passenger_count", "pickup_hour", "pickup_dayofweek"]
    data = np.array(train.select(*feats, "label").collect(), dtype=float)
    X = np.column_stack([np.ones(len(data)), data[:, :4]])
    y = data[:, 4]
    w = np.zeros(5)
    for _ in range(50):  # Newton's method for the exact minimum
        p = 1 / (1 + np.exp(-(X @ w)))
        H = X.T @ (X * (p * (1 - p))[:, None])
        w -= np.linalg.solve(H, X.T @ (p - y))
    ours = np.array([coef["intercept"]] + [coef[f] for f in feats])
    assert _log_loss(ours, X, y) <= _log_loss(w, X, y) * 1.001


def _baseline(test):
    scored = test.select(F.lit(1).alias("g"), "label", F.col("trip_distance").alias("score"))
    auc = auc_roc(scored, ["g"]).first().auc
    majority = test.agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]
    return auc, majority


def test_comparison_quality_floors(spark, sf001, split_rows):
    _, test = split_rows
    base_auc, majority = _baseline(test)
    rows = {r.model: r for r in training.fare_classifier_comparison(spark, sf001).collect()}
    assert [rows[m].position for m in ("Logistic Regression", "Support Vector Machine",
                                       "Gradient Boosting Trees")] == [1, 2, 3]
    for name, r in rows.items():
        slack = 0.03 if name == "Gradient Boosting Trees" else 0.01
        assert r.auc >= base_auc - slack
        assert r.accuracy >= majority
        assert r.training_time > 0


def test_feature_importances(spark, sf001):
    rows = {r.feature: r.importance for r in training.gbt_feature_importance(spark, sf001).collect()}
    assert all(v >= 0 for v in rows.values())
    assert sum(rows.values()) == pytest.approx(1.0, abs=1e-9)
    assert max(rows, key=rows.get) == "trip_distance"


def test_one_class_training_rows_fail_clearly(spark):
    df = spark.createDataFrame([(1.0, 0, 1, 1, 0)] * 5,
                               "trip_distance double, passenger_count int, pickup_hour int, pickup_dayofweek int, label int")
    with pytest.raises(ValueError, match="both classes"):
        models.train_and_evaluate("x", models.make_learner("linear_svm"), df, df)


def test_equal_rows_are_fitted_once_and_weigh_as_many(spark):
    df = spark.createDataFrame([(1.0, 0)] * 300 + [(1.0, 1)] * 100 + [(2.0, 1)] * 50, "x double, label int")
    rows = models.weighted_rows(df, features=["x"])
    assert sorted((r.features[0], r.label, r.weight) for r in rows.collect()) == [(1.0, 0, 300), (1.0, 1, 100), (2.0, 1, 50)]
    rows.unpersist()
