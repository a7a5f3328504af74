"""Declared schemas and names shared by all operators.

Nothing is inferred: raw trips always carry these 17 nullable columns in this
order, whether they come from Parquet, CSV files or a live CSV feed.
"""

from pyspark.sql import types as T

# The raw trip record, in file order.
TRIPS = T.StructType(
    [
        T.StructField("medallion", T.StringType(), True),
        T.StructField("hack_license", T.StringType(), True),
        T.StructField("pickup_datetime", T.StringType(), True),
        T.StructField("dropoff_datetime", T.StringType(), True),
        T.StructField("trip_time_in_secs", T.IntegerType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("pickup_longitude", T.DoubleType(), True),
        T.StructField("pickup_latitude", T.DoubleType(), True),
        T.StructField("dropoff_longitude", T.DoubleType(), True),
        T.StructField("dropoff_latitude", T.DoubleType(), True),
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("surcharge", T.DoubleType(), True),
        T.StructField("mta_tax", T.DoubleType(), True),
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("tolls_amount", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIPS.fields]

# Columns that loosely identify a trip; raw trip records carry no key.
TRIP_KEY = ["medallion", "hack_license", "pickup_datetime"]

# Model features, in the order they are packed into the feature vector.
FEATURES = ["trip_distance", "passenger_count", "pickup_hour", "pickup_dayofweek"]

LABEL = "label"

# Accepted ranges used by the cleaning step (bounds are strict on both sides).
DISTANCE_RANGE = (0.0, 100.0)
FARE_RANGE = (0.0, 200.0)

# A fare strictly above this many dollars is a high fare (label 1).
HIGH_FARE_THRESHOLD = 30.0

# Display names of the three learners, in comparison order.
MODEL_NAMES = {
    "logistic_regression": "Logistic Regression",
    "linear_svm": "Support Vector Machine",
    "gradient_boosted_trees": "Gradient Boosting Trees",
}
LEARNERS = list(MODEL_NAMES)

# Prepared feature table: trip key, features and label.
PREPARED_COLUMNS = TRIP_KEY + FEATURES + [LABEL]
