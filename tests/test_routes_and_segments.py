"""Routes against a search over all chains, driver segments by their defining property, and promotion of models."""

import random

from pyspark.sql import functions as F

from tripml.operators import routes, segments
from tripml.plans import pricing


def test_cheapest_routes(spark):
    pick = random.Random(9)
    legs = {(pick.randrange(10), pick.randrange(10)): pick.choice([2.5, 3.0, 7.25, 20.0]) for _ in range(30)}
    legs |= {(i, i + 1): 1.0 for i in range(20, 27)}  # a chain of seven legs, apart from the rest
    legs = {k: c for k, c in legs.items() if k[0] != k[1]}
    best, places = dict(legs), {p for k in legs for p in k}
    for via in places:
        for a in places:
            for b in places:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), 1e9), best[a, via] + best[via, b])
    found = routes.cheapest_routes(spark.createDataFrame([(*k, c) for k, c in legs.items()], "start long, stop long, cost double"))
    assert {(r.start, r.stop): r.cost for r in found.collect()} == best
    assert routes.cheapest_routes(spark.createDataFrame([], "start long, stop long, cost double")).count() == 0


def test_squares_of_the_grid(spark):
    rows = [(-73.98, 40.76), (-73.980001, 40.759999), (0.01, -0.01), (-180.0, -90.0), (180.0, 90.0)]
    placed = spark.createDataFrame(rows, "x double, y double").select(routes.grid_square(("x", "y")).alias("square"))
    assert [tuple(r) for r in placed.select(*routes.x_and_y("square", "at")).collect()] == [
        (-3699, 2038), (-3700, 2037), (0, -1), (-9000, -4500), (9000, 4500)]


def test_drivers_are_nearest_to_their_own_segment(spark, sf001):
    rows = pricing.driver_segments(spark, sf001).toPandas()
    values = rows[list(segments.PROFILE)] / rows[list(segments.PROFILE)].std()
    means = values.groupby(rows["segment"]).mean()
    away = {s: ((values - means.loc[s]) ** 2).sum(axis=1) ** 0.5 for s in means.index}
    own = sum(away[s].where(rows["segment"] == s, 0) for s in means.index)
    assert len(means) == 4 and all((own <= 1.05 * d + 1e-9).all() for d in away.values())
    assert (own ** 2).sum() <= 0.6 * ((values - values.mean()) ** 2).to_numpy().sum()


def test_a_later_promotion_takes_the_place_of_an_earlier_one(spark, sf001, scratch):
    first = pricing.retrain_and_promote(spark, sf001, out_dir=scratch).collect()
    assert [r.promoted for r in first] == [first[0].auc >= first[1].auc, first[1].auc > first[0].auc]
    before = pricing.promoted_model(spark, scratch)
    again = pricing.retrain_and_promote(spark, sf001, "2013-01-10", "2013-01-20", out_dir=scratch)
    assert again.where(F.col("promoted")).count() == 1
    assert list(pricing.promoted_model(spark, scratch).coefficients) != list(before.coefficients)
