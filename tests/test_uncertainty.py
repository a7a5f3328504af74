"""AUC intervals and recall at a precision against direct computation on small made-up scores."""

import math
import random
from collections import defaultdict

import pytest

from tripml.operators import models, uncertainty
from tripml.operators.metrics import recall_at_precision
from tripml.plans import evaluation


def by_hand(scored, runs):
    auc, excess = {}, defaultdict(lambda: defaultdict(float))
    for run in {r[0] for r in scored}:
        pos = [(s, u) for r, y, s, u in scored if r == run and y == 1]
        neg = [(s, u) for r, y, s, u in scored if r == run and y == 0]
        if not pos or not neg:
            auc[run] = None
            continue
        wins = {(i, j): (p > n) + (p == n) / 2 for i, (p, _) in enumerate(pos) for j, (n, _) in enumerate(neg)}
        auc[run] = sum(wins.values()) / len(wins)
        for i, (_, u) in enumerate(pos):
            excess[run][u] += (sum(wins[i, j] for j in range(len(neg))) / len(neg) - auc[run]) / len(pos)
        for j, (_, u) in enumerate(neg):
            excess[run][u] += (sum(wins[i, j] for i in range(len(pos))) / len(pos) - auc[run]) / len(neg)
    out = {}
    for run, experiment, _ in runs:
        if run not in auc:
            continue
        best = min((r for r in runs if r[1] == experiment and auc.get(r[0]) is not None), key=lambda r: (-auc[r[0]], r[2], r[0]), default=None)
        if auc[run] is None:
            out[run] = (None,) * 6
            continue
        error = math.sqrt(sum(e * e for e in excess[run].values()))
        apart = math.sqrt(sum((excess[best[0]].get(u, 0) - excess[run].get(u, 0)) ** 2 for u in {*excess[run], *excess[best[0]]}))
        out[run] = (auc[run], error, max(0, auc[run] - 1.96 * error), min(1, auc[run] + 1.96 * error), auc[best[0]] - auc[run], apart)
    return out


def test_intervals_and_gaps(spark):
    """Ties, repeated trips, a run that scored fewer trips, one with a single class and one without rows."""
    pick = random.Random(4)
    scored = [(run, y, float(pick.randint(0, 6) + y * (run + 1)), f"trip{i % 25}") for run in range(3)
              for i, y in enumerate(pick.choices([0, 1], k=40)) if run != 1 or i % 3]
    scored += [(3, 1, 1.0, "trip1"), (3, 1, 2.0, "trip2")]
    runs = [(0, "a", 1), (1, "a", 2), (2, "a", 3), (3, "b", 1), (4, "b", 2)]
    found = uncertainty.auc_intervals(spark.createDataFrame(scored, "run_id int, label int, score double, trip string"),
                                      spark.createDataFrame(runs, "run_id int, experiment string, position int"), ["trip"])
    want = by_hand(scored, runs)
    found = {r.run_id: tuple(r)[2:] for r in found.collect()}
    assert set(found) == set(want) == {0, 1, 2, 3}
    for run, values in want.items():
        assert found[run] == (values if values[0] is None else pytest.approx(values, abs=1e-12))


def test_recall_at_precision(spark):
    rows = [("a", 1, 9.0), ("a", 0, 8.0), ("a", 1, 7.0), ("a", 1, 6.0), ("a", 1, 5.0), ("a", 0, 5.0), ("b", 0, 1.0), ("b", 1, 0.0), ("c", 0, 1.0)]
    scored = spark.createDataFrame(rows, "run string, label int, score double")
    found = {least: {r.run: r.recall for r in recall_at_precision(scored, ["run"], least).collect()} for least in (0.9, 0.75)}
    assert found == {0.9: {"a": 0.25, "b": 0.0, "c": None}, 0.75: {"a": 0.75, "b": 0.0, "c": None}}


def test_class_weights_balance_the_classes(spark):
    rows = models.with_class_weights(spark.createDataFrame([(1,)] * 3 + [(0,)] * 9, "label int")).collect()
    assert sum(r.weight for r in rows if r.label) == pytest.approx(6) == sum(r.weight for r in rows if not r.label)


def test_a_second_export_replaces_the_first(spark, sf0001, scratch):
    out = f"{scratch}/export"
    first = evaluation.model_results_export(spark, sf0001, out).collect()
    second = evaluation.model_results_export(spark, sf0001, out, mode="overwrite").collect()
    assert sorted(first) == sorted(second) and len(second) == 6
