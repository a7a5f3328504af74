"""Streaming jobs over the live feed and stored predictions.

Each job reads its source table as a stream, runs (or resumes) the streams
until all available input is processed, and returns the table the streams
wrote. Tables and checkpoints live under ``base``: a later call with the same folder
resumes there. By default each call starts anew in a run folder of its own.
"""

import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tripml.operators.models import saved_model
from tripml.plans.feed import FEED_FIELDS_QUERY, KEPT_DELIVERIES_QUERY, PARSE_TRIP_FEED_LINES_SQL, TYPED_FIELDS
from tripml.plans.sqlparts import PICKUP_TIME, VALID
from tripml.plans.training import fitted_logistic_regression
from tripml.sources.tables import stream_table
from tripml.storage import new_run_dir
from tripml.streaming import aggregates, scoring
from tripml.streaming.feed import FEED_SCHEMA, ingest_stream, read_ingested

PREDICTIONS_DDL = (
    "pred_id bigint, run_id bigint, medallion string, hack_license string, pickup_datetime string, "
    "label int, raw_prediction array<double>, probability array<double>, prediction double"
)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "trip_feed", FEED_SCHEMA)


def trip_feed_stream_ingest(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Kept, well-formed feed lines as typed trips, written by the ingest stream."""
    base = base or new_run_dir(spark, "trip_feed_stream_ingest")
    trips_path, _ = ingest_stream(_feed(spark, tables_dir), base)
    return read_ingested(spark, trips_path)


_KEPT_TRIPS = f"""
SELECT msg_id, source, received_at, {TYPED_FIELDS} FROM ({FEED_FIELDS_QUERY})
WHERE msg_id IN ({KEPT_DELIVERIES_QUERY})
"""

TRIP_FEED_STREAM_INGEST_SQL = _KEPT_TRIPS


def stream_cleaning_counts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Running cleaning counts over every parsed feed line."""
    base = base or new_run_dir(spark, "stream_cleaning_counts")
    return aggregates.stream_cleaning_counts(spark, _feed(spark, tables_dir), base)


STREAM_CLEANING_COUNTS_SQL = f"""
WITH x AS ({PARSE_TRIP_FEED_LINES_SQL})
SELECT count(*) AS n_input, count(*) FILTER (WHERE {VALID}) AS n_clean,
       count(*) - count(*) FILTER (WHERE {VALID}) AS n_removed FROM x
"""


def stream_high_fare_windows(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Trips and high-fare trips per pickup hour from the ingested feed."""
    base = base or new_run_dir(spark, "stream_high_fare_windows")
    trips_path, _ = ingest_stream(_feed(spark, tables_dir), base)
    return aggregates.stream_high_fare_windows(spark, trips_path, base)


STREAM_HIGH_FARE_WINDOWS_SQL = f"""
WITH k AS ({_KEPT_TRIPS}),
p AS (SELECT *, {PICKUP_TIME} AS pt FROM k)
SELECT date_trunc('hour', pt) AS window_start, date_trunc('hour', pt) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_trips, count(*) FILTER (WHERE fare_amount > 30) AS n_high_fare
FROM p WHERE {VALID} AND pt IS NOT NULL AND date_diff('microsecond', pt, received_at) <= 86400000000
GROUP BY 1, 2
"""


def stream_accuracy_by_pickup_day(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Running accuracy per run and pickup day over streamed predictions."""
    base = base or new_run_dir(spark, "stream_accuracy_by_pickup_day")
    preds = stream_table(spark, tables_dir, "model_predictions", PREDICTIONS_DDL)
    return aggregates.stream_accuracy_by_pickup_day(spark, preds, base)


STREAM_ACCURACY_BY_PICKUP_DAY_SQL = f"""
SELECT run_id, CAST({PICKUP_TIME} AS DATE) AS pickup_date, count(*) AS n,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM model_predictions GROUP BY 1, 2
"""


def live_fare_scoring_stream(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Feed trips scored live by the logistic regression fitted once on the trips table and kept under ``base``."""
    base = base or new_run_dir(spark, "live_fare_scoring_stream")
    model = saved_model(spark, os.path.join(base, "model"), LogisticRegressionModel,
                        lambda: fitted_logistic_regression(spark, tables_dir))
    trips_path, _ = ingest_stream(_feed(spark, tables_dir), base)
    return scoring.stream_scores(spark, trips_path, model, base)
