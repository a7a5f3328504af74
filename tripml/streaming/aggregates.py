"""Running aggregates over streams.

* feed cleaning counts: one global running count, updated per micro-batch;
* hourly high-fare windows over ingested trips: counts per clock hour and batch, summed
  when read, so that the stream keeps no hours and no pickup time can close another hour;
* accuracy per run and pickup day over a stream of stored predictions.

Each writes rows per micro-batch through :class:`~tripml.streaming.runner.BatchVersions`;
the current result is the latest version per key, or the sum of its counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.functions.pickup import as_instant, as_wall_clock, pickup_date, wall_clock_time
from tripml.functions.trips import valid_trip
from tripml.operators.feed import micros_between, parse_feed_lines
from tripml.streaming.feed import INGESTED_SCHEMA
from tripml.streaming.runner import BatchVersions, latest_versions, run_available, stream_paths, summed_counts

CLEANING_COUNTS_DDL = "n_input bigint, n_clean bigint, n_removed bigint"
WINDOWS_DDL = "window_start timestamp_ntz, window_end timestamp_ntz, n_trips bigint, n_high_fare bigint"
ACCURACY_DDL = "run_id bigint, pickup_date date, n bigint, n_correct bigint, accuracy double"


def _run_versions(df: DataFrame, base: str, name: str, keys, schema: str, snapshot_every: int = 100) -> str:
    path, ckpt = stream_paths(base, name)
    sink = BatchVersions(path, keys, schema, snapshot_every)
    run_available(df.writeStream.outputMode("update").option("checkpointLocation", ckpt).foreachBatch(sink))
    return path


def cleaning_counts(feed: DataFrame) -> DataFrame:
    """Global running counts of parsed lines and of those passing the range checks."""
    parsed = parse_feed_lines(feed, keep=())
    return parsed.agg(
        F.count(F.lit(1)).alias("n_input"), F.count_if(valid_trip()).alias("n_clean")
    ).withColumn("n_removed", F.col("n_input") - F.col("n_clean"))


def stream_cleaning_counts(spark: SparkSession, feed: DataFrame, base: str, snapshot_every: int = 100) -> DataFrame:
    schema = f"_k int, {CLEANING_COUNTS_DDL}"
    path = _run_versions(cleaning_counts(feed).withColumn("_k", F.lit(0)), base, "cleaning_counts", ["_k"], schema,
                         snapshot_every)
    return latest_versions(spark, path, ["_k"], schema).drop("_k")


def high_fare_windows(trips: DataFrame, max_delay_seconds: int = 86400) -> DataFrame:
    """Valid trips received within a day of pickup, counted per clock hour of pickup."""
    pickup = wall_clock_time("pickup_datetime")
    counted = trips.withColumn("pickup_time", pickup).where(
        valid_trip()
        & F.col("pickup_time").isNotNull()
        & (micros_between(F.col("received_at"), F.col("pickup_time")) <= F.lit(max_delay_seconds * 1_000_000))
    )
    return (
        counted.withColumn("_event", as_instant("pickup_time"))
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_trips"), F.count_if(F.col("fare_amount") > 30).alias("n_high_fare"))
        .select(
            as_wall_clock("w.start").alias("window_start"),
            as_wall_clock("w.end").alias("window_end"),
            "n_trips",
            "n_high_fare",
        )
    )


def stream_high_fare_windows(spark: SparkSession, trips_path: str, base: str, snapshot_every: int = 100) -> DataFrame:
    trips = spark.readStream.schema(INGESTED_SCHEMA).parquet(trips_path)
    keys = ["window_start", "window_end"]
    path, ckpt = stream_paths(base, "high_fare_windows")
    sink = BatchVersions(path, keys, WINDOWS_DDL, snapshot_every, current=summed_counts, of=high_fare_windows)
    run_available(trips.writeStream.option("checkpointLocation", ckpt).foreachBatch(sink))
    return summed_counts(spark, path, keys, WINDOWS_DDL)


def accuracy_by_pickup_day(preds: DataFrame) -> DataFrame:
    """Running n, n_correct and accuracy per (run_id, pickup_date)."""
    dated = preds.withColumn("pickup_date", pickup_date(wall_clock_time("pickup_datetime")))
    hit = F.coalesce(F.col("prediction").cast("double") == F.col("label").cast("double"), F.lit(False))
    return dated.groupBy("run_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("n_correct")
    ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def stream_accuracy_by_pickup_day(spark: SparkSession, preds: DataFrame, base: str,
                                  snapshot_every: int = 100) -> DataFrame:
    keys = ["run_id", "pickup_date"]
    path = _run_versions(accuracy_by_pickup_day(preds), base, "accuracy_by_pickup_day", keys, ACCURACY_DDL,
                         snapshot_every)
    return latest_versions(spark, path, keys, ACCURACY_DDL)
