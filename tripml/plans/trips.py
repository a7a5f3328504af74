"""Cleaning, feature-table and profiling jobs over the raw trips table.

Each job takes a session and the folder that holds ``taxi_trips.parquet`` and
returns a lazy DataFrame. The ``*_SQL`` constants beside them state the same
results in DuckDB SQL over a ``taxi_trips`` view, as reference queries for tests.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tripml.operators import cleaning, duplicates, prepare, profile
from tripml.plans.sqlparts import PICKUP_TIME, PREPARED, VALID
from tripml.schema import PREPARED_COLUMNS, TRIP_COLUMNS
from tripml.sources.tables import read_trips
from tripml.storage import new_run_dir

_COLS = ", ".join(TRIP_COLUMNS)


def prepared_trips(spark: SparkSession, tables_dir: str, keep_fare: bool = False) -> DataFrame:
    return prepare.prepare_trips(read_trips(spark, tables_dir), keep_fare=keep_fare)


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips that pass the range and presence checks, unchanged."""
    return cleaning.clean_trips(read_trips(spark, tables_dir))


CLEAN_TRIPS_SQL = f"SELECT {_COLS} FROM taxi_trips WHERE {VALID}"


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after cleaning, and how many were removed."""
    return cleaning.cleaning_report(read_trips(spark, tables_dir))


CLEANING_REPORT_SQL = f"""
SELECT count(*) AS n_input, count(*) FILTER (WHERE {VALID}) AS n_clean,
       count(*) - count(*) FILTER (WHERE {VALID}) AS n_removed
FROM taxi_trips
"""


def cleaning_report_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning report per pickup date."""
    return cleaning.cleaning_report_by_day(read_trips(spark, tables_dir))


CLEANING_REPORT_BY_DAY_SQL = f"""
SELECT CAST({PICKUP_TIME} AS DATE) AS pickup_date, count(*) AS n_input,
       count(*) FILTER (WHERE {VALID}) AS n_clean,
       count(*) - count(*) FILTER (WHERE {VALID}) AS n_removed
FROM taxi_trips GROUP BY 1
"""


def pickup_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup timestamp, hour and weekday of every raw trip."""
    return cleaning.pickup_time_features(read_trips(spark, tables_dir))


PICKUP_TIME_FEATURES_SQL = f"""
SELECT medallion, hack_license, pickup_datetime, CAST(pt AS TIMESTAMP) AS pickup_time,
       CAST(hour(pt) AS INTEGER) AS pickup_hour, CAST(dayofweek(pt) + 1 AS INTEGER) AS pickup_dayofweek
FROM (SELECT *, {PICKUP_TIME} AS pt FROM taxi_trips)
"""


def prepare_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature table: trip key, four features and the high-fare label.

    It is written once, as ``features`` in ``out_dir`` (by default a new run folder), for all later steps."""
    path = os.path.join(out_dir or new_run_dir(spark, "prepare_trips"), "features")
    prepared_trips(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


PREPARE_TRIPS_SQL = f"SELECT {', '.join(PREPARED_COLUMNS)} FROM ({PREPARED})"


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input without identifying columns."""
    return prepare.select_features(prepared_trips(spark, tables_dir))


SELECT_FEATURES_SQL = f"SELECT trip_distance, passenger_count, pickup_hour, pickup_dayofweek, label FROM ({PREPARED})"


def assemble_feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features packed into one unscaled vector (shown as array<double>) beside the label."""
    return prepare.assembled_as_array(prepared_trips(spark, tables_dir))


ASSEMBLE_FEATURE_VECTOR_SQL = f"""
SELECT [CAST(trip_distance AS DOUBLE), CAST(passenger_count AS DOUBLE), CAST(pickup_hour AS DOUBLE),
        CAST(pickup_dayofweek AS DOUBLE)] AS features, label
FROM ({PREPARED})
"""


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per class (fare above 30 dollars or not) and their share."""
    return profile.class_distribution(cleaning.clean_trips(read_trips(spark, tables_dir)))


CLASS_DISTRIBUTION_SQL = f"""
SELECT CAST(CASE WHEN fare_amount > 30 THEN 1 ELSE 0 END AS INTEGER) AS label, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM taxi_trips WHERE {VALID} GROUP BY 1
"""


def high_fare_rate_by_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-fare rate per weekday and hour of pickup."""
    return profile.high_fare_rate_by_hour_weekday(prepared_trips(spark, tables_dir))


HIGH_FARE_RATE_BY_HOUR_WEEKDAY_SQL = f"""
SELECT pickup_dayofweek, pickup_hour, count(*) AS n_trips, count(*) FILTER (WHERE label = 1) AS n_high,
       count(*) FILTER (WHERE label = 1) / count(*) AS high_rate
FROM ({PREPARED}) GROUP BY 1, 2
"""


def high_fare_rate_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-fare rate per whole-mile distance band."""
    return profile.high_fare_rate_by_distance_band(prepared_trips(spark, tables_dir))


HIGH_FARE_RATE_BY_DISTANCE_BAND_SQL = f"""
SELECT CAST(floor(trip_distance) AS INTEGER) AS distance_band, count(*) AS n_trips,
       count(*) FILTER (WHERE label = 1) AS n_high, count(*) FILTER (WHERE label = 1) / count(*) AS high_rate
FROM ({PREPARED}) GROUP BY 1
"""


def label_share_by_fare_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share of valid trips for several high-fare thresholds."""
    return profile.label_share_by_fare_threshold(read_trips(spark, tables_dir))


LABEL_SHARE_BY_FARE_THRESHOLD_SQL = f"""
SELECT CAST(t AS DOUBLE) AS threshold, count(*) AS n_valid,
       count(*) FILTER (WHERE fare_amount > t) AS n_above, count(*) FILTER (WHERE fare_amount > t) / count(*) AS share
FROM taxi_trips, (SELECT unnest([10, 20, 30, 40, 50, 52, 60]) AS t)
WHERE {VALID} GROUP BY t
"""


def feature_stats_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each feature per label."""
    return profile.feature_stats_by_label(prepared_trips(spark, tables_dir))


FEATURE_STATS_BY_LABEL_SQL = f"""
WITH p AS ({PREPARED}),
l AS (
  SELECT label, 'trip_distance' AS feature, CAST(trip_distance AS DOUBLE) AS v FROM p
  UNION ALL SELECT label, 'passenger_count', CAST(passenger_count AS DOUBLE) FROM p
  UNION ALL SELECT label, 'pickup_hour', CAST(pickup_hour AS DOUBLE) FROM p
  UNION ALL SELECT label, 'pickup_dayofweek', CAST(pickup_dayofweek AS DOUBLE) FROM p)
SELECT label, feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM l GROUP BY 1, 2
"""


def trip_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distance quantiles of the feature table (rank error at most n / 10000)."""
    return profile.approx_quantiles(prepared_trips(spark, tables_dir), "trip_distance", value_name="distance")


def exact_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that occur more than once, with their number of copies."""
    return duplicates.exact_duplicate_trips(read_trips(spark, tables_dir))


EXACT_DUPLICATE_TRIPS_SQL = f"""
SELECT {_COLS}, count(*) AS n_copies FROM taxi_trips GROUP BY ALL HAVING count(*) > 1
"""


def trip_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys shared by records that differ in other fields."""
    return duplicates.trip_key_collisions(read_trips(spark, tables_dir))


TRIP_KEY_COLLISIONS_SQL = f"""
WITH r AS (SELECT {_COLS}, count(*) AS c FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT medallion, hack_license, pickup_datetime, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM r GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw trips that cannot enter the feature table, with the first failed check.

    They are written as ``quarantine`` beside the ``features`` of the valid ones."""
    out_dir = out_dir or new_run_dir(spark, "quarantine_invalid_trips")
    prepare_trips(spark, tables_dir, out_dir)
    path = os.path.join(out_dir, "quarantine")
    cleaning.quarantine_invalid_trips(read_trips(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


_REASON = f"""
CASE WHEN pickup_datetime IS NULL THEN 'missing_pickup'
     WHEN ({PICKUP_TIME}) IS NULL THEN 'bad_pickup'
     WHEN NOT COALESCE(trip_distance > 0 AND trip_distance < 100, false) THEN 'bad_distance'
     WHEN NOT COALESCE(fare_amount > 0 AND fare_amount < 200, false) THEN 'bad_fare'
     ELSE 'valid' END
"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT * FROM (SELECT {_COLS}, {_REASON} AS reason FROM taxi_trips) WHERE reason <> 'valid'
"""


def invalid_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per first failed check, valid rows included."""
    return cleaning.invalid_reason_counts(read_trips(spark, tables_dir))


INVALID_REASON_COUNTS_SQL = f"SELECT {_REASON} AS reason, count(*) AS n_rows FROM taxi_trips GROUP BY 1"

