"""Cheapest routes between the squares of a map grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripml.operators.zones import DROPOFF, PICKUP, on_the_map
from tripml.storage import checkpoint_dir

#: More than the squares of 0.02 degrees from pole to pole, so that one number names a square.
ROWS = 10_000


def grid_square(position) -> Column:
    """The number of the square of 0.02 degrees that holds a position, exact to six decimals."""
    x, y = (F.floor(F.col(c).cast("decimal(12,6)") * 50).cast("long") for c in position)
    return (x + ROWS) * ROWS + y + ROWS // 2


def x_and_y(square: str, name: str) -> list[Column]:
    """The column and row of a square, counted from the zero meridian and the equator."""
    return [(F.floor(F.col(square) / ROWS) - ROWS).cast("int").alias(f"{name}_x"),
            (F.col(square) % ROWS - ROWS // 2).cast("int").alias(f"{name}_y")]


def grid_legs(trips: DataFrame) -> DataFrame:
    """``start, stop, cost``: the mean fare from one square to another that some trip joins."""
    placed = trips.where(on_the_map(PICKUP) & on_the_map(DROPOFF))
    return placed.select(grid_square(PICKUP).alias("start"), grid_square(DROPOFF).alias("stop"), "fare_amount").where(
        "start <> stop").groupBy("start", "stop").agg(F.avg("fare_amount").alias("cost"))


def cheapest_routes(legs: DataFrame) -> DataFrame:
    """``start, stop, cost`` of the cheapest chain of legs between any two places that one joins.

    Each pass adds a leg to the routes that the pass before found or made cheaper, and ends when there
    are none. Costs are positive. What is known so far is written between passes."""
    checkpoint_dir(legs.sparkSession)
    legs = legs.where("start <> stop").groupBy("start", "stop").agg(F.min("cost").alias("cost")).checkpoint()
    step = legs.select(F.col("start").alias("via"), F.col("stop").alias("next"), F.col("cost").alias("more"))
    known = legs.withColumn("changed", F.lit(True))
    while True:
        longer = known.where("changed").withColumnRenamed("stop", "via").join(step, "via").where("start <> next").groupBy(
            "start", F.col("next").alias("stop")).agg(F.min(F.col("cost") + F.col("more")).alias("found"))
        # Sums of the same legs in another order differ in their last digits; that is no cheaper route.
        cheaper = F.col("cost").isNull() | (F.col("found") < F.col("cost") * (1 - 1e-12))
        known = known.drop("changed").join(longer, ["start", "stop"], "full").select(
            "start", "stop", F.when(F.col("found").isNotNull() & cheaper, F.col("found")).otherwise(F.col("cost")).alias("cost"),
            (F.col("found").isNotNull() & cheaper).alias("changed")).checkpoint()
        if known.where("changed").isEmpty():
            return known.drop("changed")
