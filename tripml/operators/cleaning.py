"""Cleaning and data-quality operators over raw trips.

Every operator is one lazy plan over the input. Counts are computed in a
single aggregation (partial counts per task, one tiny final merge) instead of
one scan per number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripml.functions.pickup import pickup_date, pickup_dayofweek, pickup_hour, wall_clock_time
from tripml.functions.trips import invalid_reason, valid_trip
from tripml.schema import DISTANCE_RANGE, FARE_RANGE, TRIP_COLUMNS


def clean_trips(trips: DataFrame, distance_range=DISTANCE_RANGE, fare_range=FARE_RANGE) -> DataFrame:
    """Rows whose distance and fare lie strictly inside their ranges and whose
    pickup text is present. A present but unreadable pickup text still passes."""
    return trips.where(valid_trip(distance_range=distance_range, fare_range=fare_range))


def cleaning_report(trips: DataFrame, distance_range=DISTANCE_RANGE, fare_range=FARE_RANGE) -> DataFrame:
    """One row: n_input, n_clean and n_removed, from one aggregation."""
    ok = valid_trip(distance_range=distance_range, fare_range=fare_range)
    return trips.agg(
        F.count(F.lit(1)).alias("n_input"), F.count_if(ok).alias("n_clean")
    ).withColumn("n_removed", F.col("n_input") - F.col("n_clean"))


def cleaning_report_by_day(trips: DataFrame) -> DataFrame:
    """The cleaning report per pickup date; unreadable or missing pickups form
    the NULL date group."""
    return (
        trips.select(
            pickup_date(wall_clock_time("pickup_datetime")).alias("pickup_date"),
            valid_trip().alias("ok"),
        )
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("n_input"), F.count_if("ok").alias("n_clean"))
        .withColumn("n_removed", F.col("n_input") - F.col("n_clean"))
    )


def with_invalid_reason(trips: DataFrame, col: str = "reason") -> DataFrame:
    return trips.withColumn(col, invalid_reason())


def quarantine_invalid_trips(trips: DataFrame) -> DataFrame:
    """Raw trips that cannot enter the feature table, each with the first check it fails."""
    return with_invalid_reason(trips).where(F.col("reason") != "valid").select(*TRIP_COLUMNS, "reason")


def invalid_reason_counts(trips: DataFrame) -> DataFrame:
    """Rows per first failed check, with 'valid' for rows that pass them all."""
    return with_invalid_reason(trips).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def pickup_time_features(trips: DataFrame) -> DataFrame:
    """Pickup timestamp, hour and weekday of every raw trip."""
    ts = wall_clock_time("pickup_datetime")
    return trips.select(
        "medallion",
        "hack_license",
        "pickup_datetime",
        ts.alias("pickup_time"),
        pickup_hour(ts).alias("pickup_hour"),
        pickup_dayofweek(ts).alias("pickup_dayofweek"),
    )
