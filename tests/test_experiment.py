"""The end-to-end experiment: its written outputs and reports."""

import os

from tripml.plans.experiment import run_experiment
from tripml.sources.tables import read_trips


def test_experiment_outputs(spark, sf0001, scratch):
    exp = run_experiment(read_trips(spark, sf0001), os.path.join(scratch, "exp"))
    try:
        results = exp.results.orderBy("position").collect()
        assert [r.model for r in results] == ["Logistic Regression", "Support Vector Machine",
                                              "Gradient Boosting Trees"]
        csv_dir = os.path.join(exp.out_dir, "results_csv")
        part = [f for f in os.listdir(csv_dir) if f.endswith(".csv")]
        with open(os.path.join(csv_dir, part[0])) as f:
            lines = f.read().splitlines()
        assert lines[0] == "model,auc,accuracy,training_time"
        assert [ln.split(",")[0] for ln in lines[1:]] == [r.model for r in results]
        roc_models = {r.model for r in exp.roc.select("model").distinct().collect()}
        assert roc_models == {r.model for r in results}
        assert {r.criterion for r in exp.best.collect()} == {"auc", "accuracy", "training_time"}
        report = exp.cleaning.first()
        assert report.n_input == report.n_clean + report.n_removed
        classes = {r.label: r.n for r in exp.classes.collect()}
        assert sum(classes.values()) == exp.features.count()
        assert set(exp.timings) == {r.model for r in results}
    finally:
        exp.unpersist()
