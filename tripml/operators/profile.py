"""Descriptive reports over cleaned and prepared trips.

Each report is a grouped aggregation with a small, bounded number of groups
(labels, hours, weekdays, distance bands, thresholds), so partial aggregation
collapses the data inside each task and only a handful of rows shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripml.operators.cleaning import clean_trips
from tripml.schema import FEATURES, HIGH_FARE_THRESHOLD, LABEL


def class_distribution(clean: DataFrame, label_col: str = None, fare="fare_amount",
                       threshold=HIGH_FARE_THRESHOLD) -> DataFrame:
    """Rows per class and their percentage of all rows.

    With ``label_col`` the existing label is used; otherwise the label is the
    fare strictly above ``threshold``."""
    label = F.col(label_col) if label_col else F.when(F.col(fare) > threshold, 1).otherwise(0)
    counts = clean.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # The window spans only the class rows (two at most), never the data.
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("pct", 100.0 * F.col("n") / total)


def rate_by(prepared: DataFrame, keys, positive) -> DataFrame:
    """n_trips, n_high and high_rate per group of ``keys``."""
    return (
        prepared.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_trips"), F.count_if(positive).alias("n_high"))
        .withColumn("high_rate", F.col("n_high") / F.col("n_trips"))
    )


def high_fare_rate_by_hour_weekday(prepared: DataFrame) -> DataFrame:
    return rate_by(prepared, ["pickup_dayofweek", "pickup_hour"], F.col(LABEL) == 1)


def high_fare_rate_by_distance_band(prepared: DataFrame) -> DataFrame:
    """Rates per whole-mile band floor(trip_distance)."""
    banded = prepared.withColumn("distance_band", F.floor("trip_distance").cast("int"))
    return rate_by(banded, ["distance_band"], F.col(LABEL) == 1)


def label_share_by_fare_threshold(trips: DataFrame, thresholds=(10, 20, 30, 40, 50, 52, 60)) -> DataFrame:
    """Share of valid trips above each candidate high-fare threshold.

    One pass: each threshold is one conditional count in the same aggregation,
    then the single result row is unpivoted."""
    clean = clean_trips(trips)
    aggs = [F.count(F.lit(1)).alias("n_valid")]
    aggs += [F.count_if(F.col("fare_amount") > float(t)).alias(f"above_{i}") for i, t in enumerate(thresholds)]
    wide = clean.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"above_{i}").alias("n_above"))
          for i, t in enumerate(thresholds)]
    )
    return (
        wide.select("n_valid", F.inline(pairs))
        .select("threshold", "n_valid", "n_above", (F.col("n_above") / F.col("n_valid")).alias("share"))
    )


def feature_stats_by_label(prepared: DataFrame, features=FEATURES, label=LABEL) -> DataFrame:
    """n, mean, sample stddev, min and max of each feature per label.

    Features are unpivoted into (feature, value) rows before one grouped
    aggregation, so there is one shuffle whatever the number of features."""
    long = prepared.select(
        F.col(label).alias("label"),
        F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
        ])),
    )
    return long.groupBy("label", "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(df: DataFrame, col: str, probs=DEFAULT_QUANTILES, accuracy: int = 10000,
                     value_name: str = "value") -> DataFrame:
    """Approximate quantiles as rows (q, value), from one mergeable sketch per task.

    With accuracy A the rank error is at most n / A."""
    probs = [float(p) for p in probs]
    sketch = df.agg(F.percentile_approx(col, probs, accuracy).alias("v"))
    return sketch.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("v").alias(value_name)))
    )
