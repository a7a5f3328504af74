"""Areas of the city found by clustering positions."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripml.storage import checkpoint_dir

Centre = tuple[float, float]
PICKUP = ("pickup_longitude", "pickup_latitude")
DROPOFF = ("dropoff_longitude", "dropoff_latitude")


def on_the_map(position=PICKUP) -> Column:
    """Both coordinates are given, within the globe and not 0, which stands for no reading."""
    longitude, latitude = (F.col(c) for c in position)
    return F.coalesce(longitude.between(-180, 180) & latitude.between(-90, 90) & (longitude != 0) & (latitude != 0),
                      F.lit(False))


def fit_zones(rows: DataFrame, n_zones: int = 10, seed: int = 42, side: float = 0.0005, still: float = 1e-4) -> list[Centre]:
    """Centres of the k-means clusters of the pickup positions of ``rows``, which are read a few times.

    Clustering takes many passes, so it first runs over squares of ``side`` degrees, each as the mean of
    its positions and with their number as its weight: a city has a bounded number of squares, however many
    trips. From there the centres move to the means of all their positions until none moves by over ``still`` degrees."""
    checkpoint_dir(rows.sparkSession)
    longitude, latitude = PICKUP
    positions = rows.where(on_the_map()).select(*PICKUP)
    squares = positions.groupBy(F.round(F.col(longitude) / side), F.round(F.col(latitude) / side)).agg(
        F.avg(longitude).alias(longitude), F.avg(latitude).alias(latitude), F.count("*").alias("weight"))
    squares = VectorAssembler(inputCols=list(PICKUP), outputCol="position").transform(squares)
    model = KMeans(k=n_zones, seed=seed, maxIter=200, tol=1e-5, featuresCol="position", weightCol="weight").fit(
        squares.select("position", "weight").checkpoint())
    centres, moved = [(float(x), float(y)) for x, y in model.clusterCenters()], math.inf
    while moved > still:
        means = {r.zone: (r.x, r.y) for r in positions.groupBy(zone_of(centres).alias("zone")).agg(
            F.avg(longitude).alias("x"), F.avg(latitude).alias("y")).collect()}
        before, centres = centres, [means.get(zone, centre) for zone, centre in enumerate(centres)]
        moved = max(map(math.dist, before, centres))
    return centres


def zone_of(centres: list[Centre], position=PICKUP) -> Column:
    """The nearest zone of a position, NULL for one that is not on the map."""
    longitude, latitude = (F.col(c) for c in position)
    nearest = F.least(*[
        F.struct(((longitude - x) * (longitude - x) + (latitude - y) * (latitude - y)).alias("distance"), F.lit(zone).alias("zone"))
        for zone, (x, y) in enumerate(centres)
    ]) if len(centres) > 1 else F.struct(F.lit(0).alias("zone"))
    return F.when(on_the_map(position), nearest["zone"])


def zone_report(rows: DataFrame, centres: list[Centre], high_fare: float = 30.0) -> DataFrame:
    """Per zone: its centre, the pickups nearest to it and those with a high fare."""
    zones = rows.sparkSession.createDataFrame(
        [(zone, x, y) for zone, (x, y) in enumerate(centres)],
        "zone int, centre_longitude double, centre_latitude double")
    counts = rows.where(on_the_map()).groupBy(zone_of(centres).alias("zone")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if(F.col("fare_amount") > high_fare).alias("n_high"))
    return zones.join(counts, "zone", "left").fillna(0, ["n_trips", "n_high"])


def with_zone_flags(rows: DataFrame, centres: list[Centre]) -> tuple[DataFrame, list[str]]:
    """Adds one 0/1 column per zone for pickup and dropoff; a position off the map has none set.

    The zones are checkpointed, so that they are found once and not for every flag and reader."""
    checkpoint_dir(rows.sparkSession)
    zoned = rows.withColumns({"pickup_zone": zone_of(centres, PICKUP), "dropoff_zone": zone_of(centres, DROPOFF)}).checkpoint()
    flags = {
        f"{end}_{zone}": F.coalesce((F.col(end) == zone).cast("int"), F.lit(0))
        for end in ("pickup_zone", "dropoff_zone") for zone in range(len(centres))
    }
    return zoned.withColumns(flags), list(flags)
