"""Jobs on vehicles, drivers and traffic over time, with reference SQL beside them."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.operators import fleet
from tripml.operators.feed import split_well_formed
from tripml.plans.feed import TRIP_CSV_INGEST_SQL, feed_lines
from tripml.plans.sqlparts import PICKUP_TIME, VALID
from tripml.schema import PREPARED_COLUMNS, TRIP_COLUMNS, TRIP_KEY
from tripml.sources.tables import read_trips
from tripml.storage import new_run_dir

DROPOFF_TIME = PICKUP_TIME.replace("pickup_datetime", "dropoff_datetime")

_TRIPS_ONCE = f"""
SELECT medallion, hack_license, pt, coalesce(max(total_amount) FILTER (WHERE NOT isnan(total_amount)), 0) AS amount
FROM (SELECT *, {PICKUP_TIME} AS pt FROM taxi_trips) WHERE pt IS NOT NULL GROUP BY 1, 2, 3
"""


def driver_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts of every driver, split where four hours pass without a pickup."""
    return fleet.driver_shifts(read_trips(spark, tables_dir))


DRIVER_SHIFT_REPORT_SQL = f"""
WITH t AS ({_TRIPS_ONCE}),
g AS (SELECT *, lag(pt) OVER (PARTITION BY hack_license ORDER BY pt) AS before FROM t),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR pt > before + INTERVAL 4 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY hack_license ORDER BY pt) AS shift FROM g)
SELECT hack_license, min(pt) AS shift_start, max(pt) AS last_pickup, count(*) AS n_trips,
       count(DISTINCT medallion) AS n_vehicles, sum(amount) AS revenue
FROM s GROUP BY hack_license, shift
"""


def vehicle_overlap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with their trips that run at the same time as another."""
    return fleet.vehicle_overlaps(read_trips(spark, tables_dir))


VEHICLE_OVERLAP_AUDIT_SQL = f"""
WITH t AS (SELECT DISTINCT medallion, hack_license, p, d
           FROM (SELECT *, {PICKUP_TIME} AS p, {DROPOFF_TIME} AS d FROM taxi_trips) WHERE d > p),
n AS (SELECT row_number() OVER () AS i, * FROM t),
o AS (SELECT a.i, a.medallion, count(b.i) AS others, count(b.i) FILTER (WHERE b.p < a.p OR (b.p = a.p AND b.i < a.i)) AS running
      FROM n a LEFT JOIN n b ON a.medallion = b.medallion AND a.i <> b.i AND b.p < a.d AND b.d > a.p GROUP BY 1, 2)
SELECT medallion, count(*) AS n_trips, count(*) FILTER (WHERE others > 0) AS n_overlapping,
       max(running) + 1 AS max_concurrent
FROM o GROUP BY 1
"""


def recent_traffic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with the last hour's traffic, written for training and read back."""
    path = os.path.join(new_run_dir(spark, "recent_traffic_features"), "features")
    fleet.with_recent_traffic(read_trips(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


RECENT_TRAFFIC_FEATURES_SQL = f"""
WITH p AS (SELECT *, {PICKUP_TIME} AS pt FROM taxi_trips),
v AS (SELECT medallion, hack_license, pickup_datetime, trip_distance,
             CAST(CASE WHEN trip_time_in_secs > 0 THEN 1 ELSE 0 END AS INTEGER) AS passenger_count,
             CAST(hour(pt) AS INTEGER) AS pickup_hour, CAST(dayofweek(pt) + 1 AS INTEGER) AS pickup_dayofweek,
             CAST(CASE WHEN fare_amount > 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
             CAST(epoch(pt) AS BIGINT) AS sec, trip_time_in_secs AS secs
      FROM p WHERE {VALID} AND pt IS NOT NULL),
r AS (SELECT sec + secs AS done, trip_distance, secs FROM v WHERE secs BETWEEN 1 AND 10800),
a AS (SELECT q.sec, count(r.done) AS n_recent, sum(r.trip_distance) / (sum(r.secs) / 3600) AS recent_mph
      FROM (SELECT DISTINCT sec FROM v) q LEFT JOIN r ON r.done <= q.sec AND r.done > q.sec - 3600 GROUP BY 1)
SELECT {', '.join(PREPARED_COLUMNS)}, n_recent, recent_mph FROM v JOIN a USING (sec)
"""


def fleet_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's revenue forecast for the last week of March 2013, beside what it earned."""
    return fleet.revenue_forecast(read_trips(spark, tables_dir))


def feed_trips_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received trips per day that the trips table holds unchanged, holds with other values, or lacks.

    The status of every message is written, one folder per status, and counted from there."""
    path = os.path.join(new_run_dir(spark, "feed_trips_reconciliation"), "messages")
    received, _ = split_well_formed(feed_lines(spark, tables_dir))
    fleet.reconcile_feed(received, read_trips(spark, tables_dir)).write.partitionBy("status").parquet(path)
    written = spark.read.schema("msg_id bigint, received_at timestamp_ntz, status string").parquet(path)
    return written.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("matched", "changed", "missing")])


def _same(columns) -> str:
    return " AND ".join(f"t.{c} IS NOT DISTINCT FROM x.{c}" for c in columns)


FEED_TRIPS_RECONCILIATION_SQL = f"""
WITH x AS ({TRIP_CSV_INGEST_SQL}),
s AS (SELECT received_at,
             EXISTS (SELECT 1 FROM taxi_trips t WHERE {_same(TRIP_COLUMNS)}) AS same,
             EXISTS (SELECT 1 FROM taxi_trips t WHERE {_same(TRIP_KEY)}) AS known FROM x)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS n_lines, count(*) FILTER (WHERE same) AS n_matched,
       count(*) FILTER (WHERE known AND NOT same) AS n_changed, count(*) FILTER (WHERE NOT known) AS n_missing
FROM s GROUP BY 1
"""
