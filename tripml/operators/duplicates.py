"""Repeated and conflicting trip records.

Whole-record equality treats NULL as equal to NULL and NaN as equal to NaN,
which is exactly Spark's grouping semantics, so both reports are one grouped
aggregation. A hot group (say one record repeated a billion times) costs one
partial count per task, because counting combines on the map side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripml.schema import TRIP_COLUMNS, TRIP_KEY


def exact_duplicate_trips(trips: DataFrame, columns=TRIP_COLUMNS) -> DataFrame:
    """One row per record that occurs more than once, with n_copies."""
    return (
        trips.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def trip_key_collisions(trips: DataFrame, key=TRIP_KEY, columns=TRIP_COLUMNS) -> DataFrame:
    """Keys shared by two or more different records.

    First collapse identical records (map-side combined), then count records
    per key: two aggregations, and no key's rows are ever gathered in one task."""
    records = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        records.groupBy(*key)
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_distinct") > 1)
    )
