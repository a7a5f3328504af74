"""Drivers grouped by how they work."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = ("n_trips", "mean_fare", "night_share")


def driver_profiles(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and share of trips between 20:00 and 06:00 of every driver."""
    night = (F.col("pickup_hour") >= 20) | (F.col("pickup_hour") < 6)
    return trips.groupBy("hack_license").agg(
        F.count("*").alias("n_trips"), F.avg("fare_amount").alias("mean_fare"), F.avg(night.cast("double")).alias("night_share"))


def with_segment(profiles: DataFrame, n_segments: int = 4, seed: int = 42) -> DataFrame:
    """Adds the ``segment`` of every profile: k-means on its values, each over its standard deviation.

    A value that is the same for all does not count. The centres move until they stand still."""
    rows = profiles.persist()
    try:
        if rows.isEmpty():
            return profiles.withColumn("segment", F.lit(0))
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(PROFILE), outputCol="_profile"), StandardScaler(inputCol="_profile", outputCol="_scaled"),
            KMeans(k=n_segments, seed=seed, maxIter=300, tol=1e-6, featuresCol="_scaled", predictionCol="segment")]).fit(rows)
    finally:
        rows.unpersist()
    return model.transform(profiles).drop("_profile", "_scaled")
