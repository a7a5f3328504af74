"""Jobs that train on trips for pricing: fares, zones and daily scoring."""

import os
import time

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.functions.pickup import wall_clock_time
from tripml.functions.scores import class_one
from tripml.operators import models, routes, segments, zones
from tripml.operators.metrics import auc_roc
from tripml.operators.prepare import prepare_trips
from tripml.operators.split import hash_split
from tripml.schema import TRIP_KEY
from tripml.sources.tables import read_trips
from tripml.storage import checkpoint_dir, new_run_dir

SCORES_DDL = (
    "pickup_date date, medallion string, hack_license string, pickup_datetime string, label int, "
    "margin double, probability double, prediction int, run bigint"
)


def _split(spark: SparkSession, tables_dir: str, *columns: str, drop=()) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) of the feature table, with the fare and further trip columns, without those in ``drop``."""
    checkpoint_dir(spark)
    prepared = prepare_trips(read_trips(spark, tables_dir), keys=[*TRIP_KEY, *columns], keep_fare=True)
    rows = hash_split(prepared).drop(*drop).checkpoint()
    return rows.where("split = 'train'"), rows.where("split = 'test'")


def trip_fare_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test trips with the fare that boosted regression trees expect from distance and time."""
    train, test = _split(spark, tables_dir)
    rows = models.fitting_rows(train, label="fare_amount")
    try:
        model = GBTRegressor(labelCol="fare_amount", maxIter=20, maxDepth=5, seed=42).fit(rows)
    finally:
        rows.unpersist()
    return models.predict(model, test).select(*TRIP_KEY, "fare_amount", F.col("prediction").alias("predicted_fare"))


def pickup_zone_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten pickup zones with their centres, trips and high-fare trips."""
    rows = prepare_trips(read_trips(spark, tables_dir), keys=zones.PICKUP, keep_fare=True)
    rows = rows.select(*zones.PICKUP, "fare_amount").persist()
    try:
        return zones.zone_report(rows, zones.fit_zones(rows)).checkpoint()
    finally:
        rows.unpersist()


def zone_fare_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-fare classifier with and without the zones of pickup and dropoff, on one split."""
    train, test = _split(spark, tables_dir, *zones.PICKUP, *zones.DROPOFF, drop=[*TRIP_KEY, "fare_amount"])
    areas = zones.fit_zones(train)
    (train, flags), (test, _) = zones.with_zone_flags(train, areas), zones.with_zone_flags(test, areas)
    learner = models.make_learner("logistic_regression")
    plain = models.train_and_evaluate("trip", learner, train, test)
    zoned = models.train_and_evaluate("trip_and_zones", learner, train, test, [*models.FEATURES, *flags])
    return plain.metrics.unionByName(zoned.metrics).select(
        F.col("model").alias("feature_set"), "n_train", "n_test", "auc", "accuracy")


def score_days(trips: DataFrame, model: Model, path: str) -> None:
    """Score prepared trips into one folder per pickup day of a new run below ``path``."""
    scored = models.predict(model, trips)
    margin = class_one("rawPrediction", scored.schema["rawPrediction"].dataType)
    scored.select(
        F.to_date(wall_clock_time("pickup_datetime")).alias("pickup_date"), *TRIP_KEY, "label", margin.alias("margin"),
        (1 / (1 + F.exp(-margin))).alias("probability"), F.when(margin > 0, 1).otherwise(0).alias("prediction"),
    ).write.partitionBy("pickup_date").parquet(os.path.join(path, f"run={time.time_ns()}"))


def scored_days(spark: SparkSession, path: str) -> DataFrame:
    """Every pickup day as its newest run scored it: a rerun of one day replaces that day only."""
    scores = spark.read.schema(SCORES_DDL).parquet(path)
    newest = scores.groupBy("pickup_date").agg(F.max("run").alias("run"))
    return scores.join(newest, ["pickup_date", "run"]).drop("run")


def daily_batch_scoring(spark: SparkSession, tables_dir: str, first_day: str = "2013-03-01",
                        out_dir: str | None = None) -> DataFrame:
    """Trips from ``first_day`` on, scored per day by a saved model of the trips before it.

    A model that ``out_dir`` already holds is used again; without ``out_dir`` each run has its own folder."""
    out_dir = out_dir or new_run_dir(spark, "daily_batch_scoring")
    prepared = prepare_trips(read_trips(spark, tables_dir))
    later = wall_clock_time("pickup_datetime") >= F.lit(first_day).cast("timestamp_ntz")
    model = models.saved_model(spark, os.path.join(out_dir, "model"), LogisticRegressionModel,
                               lambda: models.fit_logistic_regression(prepared.where(~later)))
    path = os.path.join(out_dir, "scores")
    score_days(prepared.where(later), model, path)
    return scored_days(spark, path)


def zone_route_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest fare between any two squares of the map that trips join, with changes on the way."""
    trips = prepare_trips(read_trips(spark, tables_dir), keys=[*zones.PICKUP, *zones.DROPOFF], keep_fare=True)
    legs = routes.grid_legs(trips).checkpoint()
    return routes.cheapest_routes(legs).join(legs.withColumnRenamed("cost", "direct_fare"), ["start", "stop"], "left").select(
        *routes.x_and_y("start", "from"), *routes.x_and_y("stop", "to"), "direct_fare", F.col("cost").alias("route_fare"))


def driver_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's trips, mean fare and share of night trips, and which of four segments they are in."""
    trips = prepare_trips(read_trips(spark, tables_dir), keys=["hack_license"], keep_fare=True)
    return segments.with_segment(segments.driver_profiles(trips)).select("hack_license", *segments.PROFILE, "segment")


def promoted_model(spark: SparkSession, out_dir: str) -> LogisticRegressionModel:
    """The model that the newest run of :func:`retrain_and_promote` in ``out_dir`` chose for scoring."""
    newest = spark.read.schema("run long, path string").parquet(os.path.join(out_dir, "promotions")).orderBy(F.desc("run")).first()
    return LogisticRegressionModel.load(newest.path)


def retrain_and_promote(spark: SparkSession, tables_dir: str, known_until: str = "2013-02-01", now: str = "2013-03-01",
                        out_dir: str | None = None) -> DataFrame:
    """Train on the trips before ``known_until`` and again on those before ``now``; promote the better model.

    Both are saved, loaded again and compared by exact AUC on the trips from ``now`` on. The retrained one
    needs the higher AUC. A later run in the same ``out_dir`` takes the place of an earlier promotion."""
    out_dir = out_dir or new_run_dir(spark, "retrain_and_promote")
    checkpoint_dir(spark)
    run = time.time_ns()
    trips = prepare_trips(read_trips(spark, tables_dir)).withColumn("picked_up", wall_clock_time("pickup_datetime")).checkpoint()
    later = trips.where(F.col("picked_up") >= F.lit(now).cast("timestamp_ntz"))
    paths, scored, sizes = {}, [], []
    for name, end in (("champion", known_until), ("challenger", now)):
        earlier = trips.where(F.col("picked_up") < F.lit(end).cast("timestamp_ntz"))
        paths[name] = os.path.join(out_dir, "models", f"run={run}", name)
        models.fit_logistic_regression(earlier).save(paths[name])
        predicted = models.predict(LogisticRegressionModel.load(paths[name]), later)
        scored.append(models.with_scores(predicted).select(F.lit(name).alias("model"), "label", F.col("margin").alias("score")))
        sizes.append((name, earlier.count(), later.count()))
    aucs = {r.model: r.auc for r in auc_roc(scored[0].unionByName(scored[1]), ["model"]).collect()}
    champion, challenger = aucs.get("champion"), aucs.get("challenger")
    better = "challenger" if None not in (champion, challenger) and challenger > champion else "champion"
    spark.createDataFrame([(run, paths[better])], "run long, path string").write.mode("append").parquet(os.path.join(out_dir, "promotions"))
    return spark.createDataFrame([(*size, aucs.get(size[0]), size[0] == better) for size in sizes],
                                 "model string, n_train long, n_eval long, auc double, promoted boolean")
