"""Jobs whose output has no exact statement in SQL, checked by their defining properties."""

import pytest
from pyspark.sql import functions as F

from tripml.operators.feed import split_well_formed
from tripml.operators.metrics import auc_roc
from tripml.plans import evaluation, streams, training, trips


@pytest.fixture(scope="module")
def floors(spark, sf001):
    """Distance-only test AUC and the majority rate of the test rows."""
    _, test = training.train_test(spark, sf001)
    scored = test.select(F.lit(1).alias("g"), "label", F.col("trip_distance").alias("score"))
    auc = auc_roc(scored, ["g"]).first().auc
    majority = test.agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]
    return auc, majority


def test_distance_quantiles_within_rank_error(spark, sf001):
    q = trips.trip_distance_quantiles(spark, sf001).collect()
    d = sorted(r.trip_distance for r in trips.prepared_trips(spark, sf001).select("trip_distance").collect())
    n = len(d)
    assert sorted(r.q for r in q) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in q:
        below = sum(1 for x in d if x < r.distance)
        at_most = sum(1 for x in d if x <= r.distance)
        assert below <= (r.q + 0.001) * n and at_most >= (r.q - 0.001) * n
        assert r.distance in d


def test_binned_auc_close_to_exact_on_stored_predictions(spark, sf001):
    exact = {r.run_id: r.auc for r in evaluation.auc_roc(spark, sf001).collect()}
    binned = {r.run_id: r.auc for r in evaluation.approx_auc_binned(spark, sf001).collect()}
    assert set(exact) == set(binned)
    for run, auc in exact.items():
        assert (auc is None) == (binned[run] is None)
        if auc is not None:
            assert abs(auc - binned[run]) <= 0.001


def test_predict_trips(spark, sf001, floors):
    base_auc, _ = floors
    df = training.predict_trips(spark, sf001)
    rows = df.select("label", "raw_prediction", "probability", "prediction").collect()
    for r in rows[:200]:
        m = r.raw_prediction[1]
        assert r.raw_prediction[0] == -m and r.probability[1] == pytest.approx(1 / (1 + 2.718281828459045 ** -m))
        assert r.prediction == (1.0 if m > 0 else 0.0)
    scored = df.select(F.lit(1).alias("g"), "label", F.col("raw_prediction")[1].alias("score"))
    assert auc_roc(scored, ["g"]).first().auc >= base_auc - 0.01


def test_train_and_evaluate(spark, sf001, floors):
    base_auc, majority = floors
    r = training.train_and_evaluate(spark, sf001).first()
    assert r.model == "Logistic Regression" and r.n_train > r.n_test > 0
    assert r.auc >= base_auc - 0.01 and r.accuracy >= majority and r.training_time > 0


def test_cross_validated_auc(spark, sf001):
    rows = training.cross_validated_auc(spark, sf001).collect()
    assert len(rows) == 9
    train, _ = training.train_test(spark, sf001)
    folded = train.withColumn("fold", (F.col("bucket") % 3).cast("int"))
    sizes = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    base = {r.fold: r.auc for r in auc_roc(folded.select("fold", "label", F.col("trip_distance").alias("score")),
                                            ["fold"]).collect()}
    for r in rows:
        assert r.n_eval == sizes[r.fold]
        assert r.auc >= base[r.fold] - 0.03


def test_grid_search_selects_one_candidate(spark, sf001, floors):
    base_auc, _ = floors
    rows = training.hyperparameter_grid_search(spark, sf001).collect()
    chosen = [r for r in rows if r.selected]
    assert len(rows) == 4 and len(chosen) == 1
    assert chosen[0].mean_cv_auc == max(r.mean_cv_auc for r in rows)
    assert chosen[0].test_auc >= base_auc - 0.03
    assert all(r.test_auc is None for r in rows if not r.selected)


def test_live_scoring_stream(spark, sf001):
    scored = streams.live_fare_scoring_stream(spark, sf001)
    rows = scored.collect()
    ids = [r.msg_id for r in rows]
    assert len(ids) == len(set(ids))
    ingested = {r.msg_id for r in streams.trip_feed_stream_ingest(spark, sf001).select("msg_id").collect()}
    assert set(ids) <= ingested
    for r in rows:
        assert r.probability == pytest.approx(1 / (1 + 2.718281828459045 ** -r.margin))
        assert r.prediction == (1 if r.margin > 0 else 0)
    lines = spark.read.parquet(f"{sf001}/trip_feed.parquet")
    accepted, _ = split_well_formed(lines)
    distance = accepted.join(scored.select("msg_id"), "msg_id", "left_semi").select(
        F.lit(1).alias("g"), F.when(F.col("fare_amount") > 30, 1).otherwise(0).alias("label"),
        F.col("trip_distance").alias("score"))
    base = auc_roc(distance, ["g"]).first().auc
    live = auc_roc(scored.select(F.lit(1).alias("g"), "label", F.col("margin").alias("score")), ["g"]).first().auc
    assert live >= base - 0.01
