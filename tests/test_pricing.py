"""Fares, zones, forecasts and daily scores against simple rules on the same trips."""

import os

import pytest
from pyspark.sql import functions as F

from tripml.operators import fleet, zones
from tripml.operators.metrics import auc_roc
from tripml.operators.prepare import prepare_trips
from tripml.plans import pricing, streams
from tripml.sources.tables import read_trips


def _auc(rows, score):
    return auc_roc(rows.select(F.lit(1).alias("g"), "label", F.col(score).alias("score")), ["g"]).first().auc


def test_fares_are_closer_than_a_line_on_distance(spark, sf001):
    train, test = pricing._split(spark, sf001)
    line = train.agg(F.regr_slope("fare_amount", "trip_distance").alias("m"),
                     F.regr_intercept("fare_amount", "trip_distance").alias("c")).first()
    error = F.avg((F.col("guess") - F.col("fare_amount")) ** 2)
    ours = pricing.trip_fare_prediction(spark, sf001).withColumnRenamed("predicted_fare", "guess").agg(
        error, F.count("guess")).first()
    base = test.withColumn("guess", F.col("trip_distance") * line.m + line.c).agg(error, F.count("guess")).first()
    assert ours[0] <= base[0] and ours[1] == base[1]


def test_zones_hold_all_positions_around_their_centres(spark, sf001):
    rows = prepare_trips(read_trips(spark, sf001), keys=zones.PICKUP, keep_fare=True).where(zones.on_the_map())
    report = pricing.pickup_zone_clusters(spark, sf001).collect()
    assert sorted(r.zone for r in report) == list(range(10))
    assert sum(r.n_trips for r in report) == rows.count()
    assert sum(r.n_high for r in report) == rows.where("fare_amount > 30").count()


def test_clustering_passes_over_squares_and_ends_at_the_means_of_all_positions(spark, monkeypatch):
    fitted = []

    class Counting(zones.KMeans):
        def fit(self, dataset, params=None):
            fitted.append(dataset.count())
            return super().fit(dataset, params)

    monkeypatch.setattr(zones, "KMeans", Counting)
    # Made-up pickups around twelve corners, no two at the same place.
    corner = F.col("id") % 12
    rows = spark.range(60_000).select(
        (-74 + corner % 4 * 0.03 + F.rand(1) * 0.01).alias("pickup_longitude"),
        (40.7 + F.floor(corner / 4) * 0.03 + F.rand(2) * 0.01).alias("pickup_latitude")).cache()
    centres = zones.fit_zones(rows)
    assert len(centres) == 10 and max(fitted) < 10_000
    x, y = (F.col(c) for c in zones.PICKUP)
    means = rows.groupBy(zones.zone_of(centres).alias("zone")).agg(F.avg(x).alias("x"), F.avg(y).alias("y")).collect()
    assert len(means) == 10
    assert all(centres[r.zone] == pytest.approx((r.x, r.y), abs=2e-4) for r in means)
    nearest = F.least(*[(x - a) ** 2 + (y - b) ** 2 for a, b in centres])
    ours, spread = rows.agg(F.sum(nearest), F.count("*") * (F.var_pop(x) + F.var_pop(y))).first()
    assert ours <= 0.2 * spread


def test_forecast_beats_the_mean_of_the_same_weekdays_and_ignores_later_trips(spark, sf001):
    trips = read_trips(spark, sf001)
    rows = fleet.revenue_forecast(trips).cache()
    daily = fleet.trips_once(trips).groupBy("medallion", F.to_date("pickup_time").alias("day")).agg(
        F.sum("amount").alias("earned"))
    base = rows.select("medallion", "day", "forecast", "actual", F.explode(F.array(*map(F.lit, (7, 14, 21, 28)))).alias("ago"))
    earlier = daily.select("medallion", "earned", F.explode(F.array(*map(F.lit, (7, 14, 21, 28)))).alias("ago"), "day")
    earlier = earlier.select("medallion", "ago", F.expr("date_add(day, ago)").alias("day"), "earned")
    base = base.join(earlier, ["medallion", "day", "ago"], "left").groupBy("medallion", "day", "forecast", "actual").agg(
        (F.sum(F.coalesce("earned", F.lit(0.0))) / 4).alias("mean"))
    ours, simple = base.agg(F.avg((F.col("forecast") - F.col("actual")) ** 2),
                            F.avg((F.col("mean") - F.col("actual")) ** 2)).first()
    assert ours <= simple
    before = fleet.revenue_forecast(trips.where("pickup_datetime < '2013-03-25'"))
    assert before.agg(F.sum("forecast")).first()[0] == pytest.approx(rows.agg(F.sum("forecast")).first()[0])


def test_zone_models_rank_about_as_well_as_distance(spark, sf001):
    _, test = pricing._split(spark, sf001)
    rows = {r.feature_set: r for r in pricing.zone_fare_classifier(spark, sf001).collect()}
    assert rows["trip"].auc >= _auc(test, "trip_distance") - 0.01
    assert rows["trip_and_zones"].auc >= _auc(test, "trip_distance") - 0.03


def test_zone_flags_read_zones_that_were_found_once(spark):
    rows = spark.createDataFrame([(-74.0, 40.7, -73.9, 40.8), (-73.9, 40.8, 0.0, 0.0), (None, 40.7, -74.0, 40.7)],
                                 ", ".join(f"{c} double" for c in (*zones.PICKUP, *zones.DROPOFF)))
    flagged, flags = zones.with_zone_flags(rows, [(-74.0, 40.7), (-73.9, 40.8)])
    assert flags == ["pickup_zone_0", "pickup_zone_1", "dropoff_zone_0", "dropoff_zone_1"]
    assert sorted(map(tuple, flagged.select(*flags).collect())) == [(0, 0, 1, 0), (0, 1, 0, 0), (1, 0, 0, 1)]
    assert "least" not in flagged._jdf.queryExecution().optimizedPlan().toString()


def test_a_rerun_of_one_day_replaces_that_day_only(spark, sf001, scratch):
    scores = pricing.daily_batch_scoring(spark, sf001, out_dir=scratch)
    others = scores.where("pickup_date <> '2013-03-05'").count()
    trips = prepare_trips(read_trips(spark, sf001))
    assert scores.count() == trips.where("trim(pickup_datetime) >= '2013-03-01'").count()
    assert _auc(scores, "margin") >= _auc(trips.where("trim(pickup_datetime) >= '2013-03-01'"), "trip_distance") - 0.01
    model = pricing.LogisticRegressionModel.load(os.path.join(scratch, "model"))
    pricing.score_days(trips.where("trim(pickup_datetime) LIKE '2013-03-05%'").limit(3), model,
                       os.path.join(scratch, "scores"))
    again = pricing.scored_days(spark, os.path.join(scratch, "scores"))
    assert again.where("pickup_date = '2013-03-05'").count() == 3
    assert again.where("pickup_date <> '2013-03-05'").count() == others


def test_live_scoring_resumes_with_its_own_model_and_repeats_nothing(spark, sf0001, scratch):
    first = streams.live_fare_scoring_stream(spark, sf0001, scratch).toPandas()
    again = streams.live_fare_scoring_stream(spark, sf0001, scratch).toPandas()
    assert len(first) and first.sort_values("msg_id").reset_index(drop=True).equals(
        again.sort_values("msg_id").reset_index(drop=True))
