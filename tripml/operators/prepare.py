"""The feature table: raw trips to model-ready rows.

``prepare_trips`` is one lazy plan (filter and projections only, no shuffle)
that keeps the trip key so later steps can split by key and trace predictions
back to trips. ``select_features`` is the model input without the key, and
``assemble_features`` packs the features into one MLlib vector.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripml.functions.pickup import pickup_dayofweek, pickup_hour, wall_clock_time
from tripml.functions.trips import duration_flag, threshold_label, valid_trip
from tripml.schema import (
    DISTANCE_RANGE,
    FARE_RANGE,
    FEATURES,
    HIGH_FARE_THRESHOLD,
    LABEL,
    TRIP_KEY,
)


def prepare_trips(
    trips: DataFrame,
    keys=TRIP_KEY,
    threshold=HIGH_FARE_THRESHOLD,
    distance_range=DISTANCE_RANGE,
    fare_range=FARE_RANGE,
    keep_fare: bool = False,
) -> DataFrame:
    """Valid trips with a readable pickup time, as key, features and label.

    ``keep_fare`` also keeps fare_amount for reports that need the raw fare; it
    is never a model feature."""
    ts = wall_clock_time("pickup_datetime")
    cols = [
        *keys,
        F.col("trip_distance"),
        duration_flag("trip_time_in_secs").alias("passenger_count"),
        pickup_hour(ts).alias("pickup_hour"),
        pickup_dayofweek(ts).alias("pickup_dayofweek"),
        threshold_label("fare_amount", threshold).alias(LABEL),
    ]
    if keep_fare:
        cols.append(F.col("fare_amount"))
    return trips.where(
        valid_trip(distance_range=distance_range, fare_range=fare_range) & ts.isNotNull()
    ).select(*cols)


def select_features(prepared: DataFrame, features=FEATURES, label=LABEL) -> DataFrame:
    """The features and the label, in model order, without identifying columns."""
    return prepared.select(*features, label)


def assemble_features(
    df: DataFrame, features=FEATURES, output="features", handle_invalid="error"
) -> DataFrame:
    """Add an unscaled MLlib vector of the features; other columns are kept."""
    return VectorAssembler(
        inputCols=list(features), outputCol=output, handleInvalid=handle_invalid
    ).transform(df)


def assembled_as_array(df: DataFrame, features=FEATURES, label=LABEL) -> DataFrame:
    """The assembled features as a plain array<double> beside the label.

    The assembler may emit dense or sparse vectors; the array form is the same
    either way, which makes results comparable across engines."""
    return assemble_features(df, features).select(
        vector_to_array("features").alias("features"), label
    )
