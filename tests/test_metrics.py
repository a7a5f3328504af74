"""Exact evaluation operators against brute-force versions and MLlib's evaluators."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tripml.operators import compare, metrics
from tripml.operators.ranking import cumulative_label_counts


def brute_auc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def brute_roc(pairs):
    P = sum(1 for l, _ in pairs if l == 1)
    N = sum(1 for l, _ in pairs if l == 0)
    pts = []
    for s in sorted({s for _, s in pairs}, reverse=True):
        tp = sum(1 for l, x in pairs if l == 1 and x >= s)
        fp = sum(1 for l, x in pairs if l == 0 and x >= s)
        pts.append((s, fp, tp))
    return P, N, pts


def random_scored(seed, groups=("a", "b", None), n=300):
    rng = random.Random(seed)
    rows = []
    for g in groups:
        for _ in range(n):
            label = 1 if rng.random() < 0.3 else 0
            # Rounding makes many ties; adding 0.0 turns -0.0 into 0.0, which MLlib's
            # evaluator would rank apart from 0.0 while SQL grouping treats them as tied.
            score = round(rng.gauss(label, 1.0), 1) + 0.0
            rows.append((g, label, score))
    rows.append(("a", 2, 0.0))  # other labels are ignored
    return rows


def test_hand_checked_auc(spark):
    pairs = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.4), (0, 0.3), (0, 0.2), (0, 0.1)]
    df = spark.createDataFrame([("m", l, s) for l, s in pairs], "g string, label int, score double")
    row = metrics.auc_roc(df, ["g"]).first()
    assert row.auc == pytest.approx(13.5 / 15, abs=1e-15)
    assert (row.n_pos, row.n_neg) == (3, 5)


@pytest.mark.parametrize("n_ranges", [1, 3, 16])
def test_auc_and_curves_match_brute_force(spark, n_ranges):
    rows = random_scored(7)
    df = spark.createDataFrame(rows, "g string, label int, score double")
    by_group = {}
    for g, l, s in rows:
        if l in (0, 1):
            by_group.setdefault(g, []).append((l, s))
    aucs = {r.g: r.auc for r in metrics.auc_roc(df, ["g"], n_ranges=n_ranges).collect()}
    for g, pairs in by_group.items():
        assert aucs[g] == pytest.approx(brute_auc(pairs), abs=1e-12)

    curve = metrics.roc_curve(df, ["g"], n_ranges=n_ranges).collect()
    thinned = metrics.roc_curve(df, ["g"], drop_intermediate=True, n_ranges=n_ranges).collect()
    pr = metrics.precision_recall_curve(df, ["g"], n_ranges=n_ranges).collect()
    for g, pairs in by_group.items():
        P, N, pts = brute_roc(pairs)
        want = [(s, fp / N, tp / P) for s, fp, tp in pts]
        got = sorted([(r.threshold, r.fpr, r.tpr) for r in curve if r.g == g and r.threshold is not None],
                     reverse=True)
        assert [(a, pytest.approx(b), pytest.approx(c)) for a, b, c in want] == got
        assert [(r.fpr, r.tpr) for r in curve if r.g == g and r.threshold is None] == [(0.0, 0.0)]
        keep = [i for i in range(len(pts)) if i in (0, len(pts) - 1)
                or pts[i - 1][1] - 2 * pts[i][1] + pts[i + 1][1] != 0
                or pts[i - 1][2] - 2 * pts[i][2] + pts[i + 1][2] != 0]
        got_thin = sorted([r.threshold for r in thinned if r.g == g and r.threshold is not None], reverse=True)
        assert got_thin == [pts[i][0] for i in keep]
        got_pr = {r.threshold: (r.precision, r.recall) for r in pr if r.g == g}
        for s, fp, tp in pts:
            assert got_pr[s] == (pytest.approx(tp / (tp + fp)), pytest.approx(tp / P))


def test_curve_runs_from_origin_to_corner(spark):
    df = spark.createDataFrame(random_scored(3, groups=("x",)), "g string, label int, score double")
    pts = sorted((r.fpr, r.tpr) for r in metrics.roc_curve(df, ["g"], n_ranges=8).collect())
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    assert all(b[0] >= a[0] and b[1] >= a[1] for a, b in zip(pts, pts[1:]))


def test_one_class_group_has_null_auc(spark):
    df = spark.createDataFrame([("g", 0, 0.1), ("g", 0, 0.2)], "g string, label int, score double")
    row = metrics.auc_roc(df, ["g"]).first()
    assert row.auc is None and row.n_pos == 0
    assert metrics.binned_auc(df, ["g"]).first().auc is None


def test_auc_and_accuracy_agree_with_mllib(spark):
    rows = [r for r in random_scored(11, groups=("a",), n=2000) if r[1] in (0, 1)]
    data = [(float(l), Vectors.dense([-s, s]), float(s > 0.5)) for _, l, s in rows]
    df = spark.createDataFrame(data, ["label", "rawPrediction", "prediction"])
    exact = BinaryClassificationEvaluator(numBins=0).evaluate(df)
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    scored = spark.createDataFrame([("a", l, s, float(s > 0.5)) for _, l, s in rows],
                                   "g string, label int, score double, prediction double")
    assert metrics.auc_roc(scored, ["g"]).first().auc == pytest.approx(exact, abs=1e-12)
    assert metrics.accuracy(scored, ["g"]).first().accuracy == pytest.approx(acc, abs=1e-12)
    assert metrics.binned_auc(scored, ["g"]).first().auc == pytest.approx(exact, abs=1e-3)


def test_confusion_cells_sum_and_reproduce_accuracy(spark):
    rows = [(g, l, s, float(s > 0.5)) for g, l, s in random_scored(5) if l in (0, 1)]
    df = spark.createDataFrame(rows, "g string, label int, score double, prediction double")
    cm = {r.g: r for r in metrics.confusion_matrix(df, ["g"]).collect()}
    acc = {r.g: r for r in metrics.accuracy(df, ["g"]).collect()}
    for g, r in cm.items():
        assert r.tn + r.fp + r.fn + r.tp == acc[g].n
        assert (r.tn + r.tp) / acc[g].n == pytest.approx(acc[g].accuracy)
    f1 = {r.g: r for r in metrics.precision_recall_f1(df, ["g"]).collect()}
    for g, r in cm.items():
        p, rc = r.tp / (r.tp + r.fp), r.tp / (r.tp + r.fn)
        assert f1[g].f1 == pytest.approx(2 * p * rc / (p + rc))


def test_confusion_at_thresholds(spark):
    df = spark.createDataFrame([("g", 1, 0.3), ("g", 0, 0.3), ("g", 1, 0.95), ("g", 0, 0.05)],
                               "g string, label int, score double")
    rows = {r.threshold: (r.tn, r.fp, r.fn, r.tp) for r in metrics.confusion_at_thresholds(df, ["g"]).collect()}
    assert sorted(rows) == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert rows[0.2] == (1, 1, 0, 2) and rows[0.3] == (2, 0, 1, 1) and rows[0.9] == (2, 0, 1, 1)


def test_running_counts_have_no_single_partition_exchange(spark):
    df = spark.createDataFrame(random_scored(1), "g string, label int, score double")
    plan = cumulative_label_counts(df, ["g"], n_ranges=8)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_best_models_ties_go_to_earliest_position(spark):
    results = spark.createDataFrame(
        [("e", "A", 1, 0.9, 0.95, 3.0), ("e", "B", 2, 0.9, 0.95, 1.0), ("e", "C", 3, None, 0.5, 1.0)],
        "experiment string, model string, position int, auc double, accuracy double, training_time double",
    )
    best = {r.criterion: (r.model, r.value) for r in compare.best_models(results).collect()}
    assert best == {"auc": ("A", 0.9), "accuracy": ("A", 0.95), "training_time": ("B", 1.0)}


def test_majority_baseline(spark):
    df = spark.createDataFrame([("g", 1, 1.0), ("g", 0, 0.0), ("g", 0, 1.0), ("g", 0, 0.0)],
                               "g string, label int, prediction double")
    r = metrics.majority_class_baseline(df, ["g"]).first()
    assert (r.n, r.n_pos, r.baseline_accuracy, r.accuracy) == (4, 1, 0.75, 0.75)
    assert r.lift == 0.0


def test_signed_zeros_tie(spark):
    df = spark.createDataFrame([("g", 1, 0.0), ("g", 0, -0.0)], "g string, label int, score double")
    assert metrics.auc_roc(df, ["g"]).first().auc == 0.5


def test_empty_input_gives_empty_results(spark):
    df = spark.createDataFrame([], "g string, label int, score double")
    assert metrics.auc_roc(df, ["g"]).count() == 0
    assert metrics.roc_curve(df, ["g"], drop_intermediate=True).count() == 0
    assert metrics.binned_auc(df, ["g"]).count() == 0


def test_run_without_predictions_keeps_null_metrics(spark):
    scored = spark.createDataFrame([(1, 1, 0.9, 1.0), (1, 0, 0.1, 0.0)],
                                   "run_id long, label int, score double, prediction double")
    runs = spark.createDataFrame(
        [(1, "e", "A", 1, 2.0), (2, "e", "B", 2, 1.0)],
        "run_id long, experiment string, model string, position int, training_time double")
    rows = {r.run_id: r for r in compare.compare_models(scored, runs).collect()}
    assert rows[1].auc == 1.0 and rows[1].accuracy == 1.0
    assert rows[2].auc is None and rows[2].accuracy is None and rows[2].training_time == 1.0
    best = {r.criterion: r.model for r in compare.best_models(compare.compare_models(scored, runs)).collect()}
    assert best == {"auc": "A", "accuracy": "A", "training_time": "B"}


def _trapezoid_area(points):
    pts = sorted(points)
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))


def test_curve_area_equals_exact_auc_with_and_without_thinning(spark, sf001):
    from tripml.plans.evaluation import margin_scored, predictions

    scored = margin_scored(predictions(spark, sf001))
    aucs = {r.run_id: r.auc for r in metrics.auc_roc(scored, ["run_id"]).collect()}
    for thin in (False, True):
        curve = metrics.roc_curve(scored, ["run_id"], drop_intermediate=thin).collect()
        for run, auc in aucs.items():
            area = _trapezoid_area([(r.fpr, r.tpr) for r in curve if r.run_id == run])
            assert area == pytest.approx(auc, abs=1e-9)


def test_exact_metrics_agree_with_mllib_on_real_predictions(spark, sf001):
    from pyspark.ml.functions import vector_to_array

    from tripml.operators.models import fit_logistic_regression, predict
    from tripml.plans.training import train_test

    train, test = train_test(spark, sf001)
    preds = predict(fit_logistic_regression(train), test).cache()
    exact = BinaryClassificationEvaluator(numBins=0).evaluate(preds)
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(preds)
    scored = preds.select(F.lit("lr").alias("g"), "label", vector_to_array("rawPrediction")[1].alias("score"),
                          "prediction")
    assert metrics.auc_roc(scored, ["g"]).first().auc == pytest.approx(exact, abs=1e-12)
    assert metrics.accuracy(scored, ["g"]).first().accuracy == pytest.approx(acc, abs=1e-12)
    preds.unpersist()


def test_small_run_beside_a_large_one_is_binned_by_its_own_scores(spark):
    small = spark.range(100).selectExpr("'small' AS g", "cast(id >= 50 AS int) AS label", "id / 1e9 AS score")
    large = spark.range(200_000).selectExpr("'large' AS g", "cast(id % 7 = 0 AS int) AS label",
                                            "10 + (id * 7919 % 200000) / 1e3 AS score")
    both = small.unionByName(large)
    exact = {r.g: r.auc for r in metrics.auc_roc(both, ["g"]).collect()}
    binned = {r.g: r.auc for r in metrics.binned_auc(both, ["g"]).collect()}
    assert exact["small"] == 1.0
    assert binned == pytest.approx(exact, abs=1e-3)


def test_runs_without_usable_rows_have_a_null_auc(spark):
    df = spark.createDataFrame(
        [("a", 1, 0.9), ("a", 0, 0.1), ("other", 2, 0.5), ("unscored", 1, None), ("nan", 1, float("nan")),
         ("nan", 0, float("nan"))], "g string, label int, score double")
    expected = {"a": 1.0, "other": None, "unscored": None, "nan": 0.5}
    assert {r.g: r.auc for r in metrics.auc_roc(df, ["g"]).collect()} == expected
    assert {r.g: r.auc for r in metrics.binned_auc(df, ["g"]).collect()} == expected
