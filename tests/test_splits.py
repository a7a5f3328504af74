"""Hash, random and stratified splits."""

import hashlib
import math

from pyspark.sql import functions as F

from tripml.operators import split
from tripml.plans.trips import prepared_trips


def test_hash_split_ignores_partitioning(spark, sf001):
    p = prepared_trips(spark, sf001)
    a = split.hash_split(p).groupBy("split").count().collect()
    b = split.hash_split(p.repartition(7).orderBy(F.rand(3))).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    keyed = split.hash_split(p).groupBy("medallion", "hack_license", "pickup_datetime").agg(
        F.countDistinct("split").alias("k"))
    assert keyed.where("k > 1").count() == 0


def test_hash_bucket_is_md5_of_seeded_key(spark):
    df = spark.createDataFrame([("A", "B", "2013-01-01 00:00:00")], "medallion string, hack_license string, pickup_datetime string")
    row = split.hash_split(df, bucket_col="bucket").first()
    digest = hashlib.md5(b"42:A|B|2013-01-01 00:00:00").hexdigest()
    assert row.bucket == int(digest[:8], 16) % 10000
    assert row.split == ("train" if row.bucket < 8000 else "test")


def test_random_split_covers_rows_and_share(spark, sf001):
    p = prepared_trips(spark, sf001)
    s = split.random_split(p)
    n = p.count()
    assert s.count() == n
    share = s.where("split = 'train'").count() / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)
    assert sorted(s.drop("split").collect()) == sorted(p.collect())


def _brute_stratified(rows, train=0.8):
    out = []
    for label in {r[-1] for r in rows}:
        cls = [r for r in rows if r[-1] == label]
        cls.sort(key=lambda r: (hashlib.md5(f"42:{r[0]}|{r[1]}|{r[2]}".encode()).hexdigest(), r[:-1]))
        cut = math.floor(train * len(cls))
        out += [r + ("train" if i < cut else "test",) for i, r in enumerate(cls)]
    return sorted(out)


def test_stratified_split_with_a_hot_straddling_group(spark):
    # A made-up table where one identical record holds a third of all rows.
    rows = [(f"M{i % 37}", f"H{i % 11}", f"2013-01-01 00:{i % 60:02d}:00", float(i % 5), i % 2, 0, 1, i % 3 // 2)
            for i in range(400)]
    rows += [("HOT", "H", "2013-01-01 00:00:00", 1.0, 1, 0, 1, 0)] * 200
    schema = ("medallion string, hack_license string, pickup_datetime string, trip_distance double, "
              "passenger_count int, pickup_hour int, pickup_dayofweek int, label int")
    df = spark.createDataFrame(rows, schema).repartition(5)
    got = sorted(tuple(r) for r in split.stratified_split(df, n_ranges_hex=1).collect())
    want = _brute_stratified(rows)
    assert got == want
    counts = {}
    for r in got:
        counts.setdefault(r[-2], [0, 0])[0 if r[-1] == "train" else 1] += 1
    for label, (tr, te) in counts.items():
        assert tr == math.floor(0.8 * (tr + te))


def test_split_leakage(spark):
    # Made-up rows: key A appears three times, key B once.
    rows = [("A", "H", "t", "train"), ("A", "H", "t", "test"), ("A", "H", "t", "test"), ("B", "H", "t", "train")]
    df = spark.createDataFrame(rows, "medallion string, hack_license string, pickup_datetime string, split string")
    got = [(r.medallion, r.n_train, r.n_test) for r in split.split_leakage(df).collect()]
    assert got == [("A", 1, 2)]


def test_hash_split_never_leaks(spark, sf001):
    assert split.split_leakage(split.hash_split(prepared_trips(spark, sf001))).count() == 0


def test_train_test_split_by_keys_or_rows(spark, sf001):
    from tripml.schema import TRIP_KEY

    p = prepared_trips(spark, sf001)
    keyed = split.train_test_split(p, keys=TRIP_KEY).groupBy("split").count().collect()
    assert sorted(keyed) == sorted(split.hash_split(p).groupBy("split").count().collect())
    rows = split.train_test_split(p).groupBy("split").count().collect()
    assert sorted(rows) == sorted(split.random_split(p).groupBy("split").count().collect())
