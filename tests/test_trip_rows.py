"""Boundary rows for cleaning, pickup features, flags and labels, and whole-record duplicates."""

import math

import pytest
from pyspark.sql import functions as F

from tripml.functions.pickup import wall_clock_time
from tripml.operators import cleaning, duplicates, prepare
from tripml.schema import TRIPS


def trips_df(spark, rows):
    """Rows of (pickup, seconds, distance, fare) padded to the full trip schema."""
    full = []
    for i, (pickup, secs, dist, fare) in enumerate(rows):
        full.append((f"M{i}", f"H{i}", pickup, None, secs, dist, None, None, None, None, "CSH", fare,
                     None, None, None, None, None))
    return spark.createDataFrame(full, TRIPS)


BOUNDARY = [
    ("2013-01-06 00:00:00", 600, 2.0, 10.0, (1, 0, 1, 0)),
    ("2013-01-07 23:59:59", 600, 9.0, 30.0, (1, 23, 2, 0)),
    ("2013-01-12 12:00:00", 0, 9.5, 30.01, (0, 12, 7, 1)),
    ("2013-01-08 08:15:00", None, 99.99, 199.99, (0, 8, 3, 1)),
    ("2013-01-08 08:15:00", 600, 0.0, 10.0, None),
    ("2013-01-08 08:15:00", 600, 100.0, 10.0, None),
    ("2013-01-08 08:15:00", 600, 2.0, 0.0, None),
    ("2013-01-08 08:15:00", 600, 2.0, 200.0, None),
    (None, 600, 2.0, 10.0, None),
    ("2013-01-08 08:15:00", 600, None, 10.0, None),
    ("2013-01-08 08:15:00", 600, math.nan, 10.0, None),
    ("junk", 600, 2.0, 10.0, "passes cleaning only"),
]


def test_boundary_rows_clean_and_prepare(spark):
    df = trips_df(spark, [r[:4] for r in BOUNDARY])
    clean_ids = {r.medallion for r in cleaning.clean_trips(df).collect()}
    prepared = {r.medallion: (r.passenger_count, r.pickup_hour, r.pickup_dayofweek, r.label)
                for r in prepare.prepare_trips(df).collect()}
    for i, row in enumerate(BOUNDARY):
        expected = row[4]
        if expected is None:
            assert f"M{i}" not in clean_ids
            assert f"M{i}" not in prepared
        elif expected == "passes cleaning only":
            assert f"M{i}" in clean_ids
            assert f"M{i}" not in prepared
        else:
            assert prepared[f"M{i}"] == expected


def test_cleaning_report_counts_null_predicates_as_removed(spark):
    df = trips_df(spark, [r[:4] for r in BOUNDARY])
    row = cleaning.cleaning_report(df).first()
    assert (row.n_input, row.n_clean, row.n_removed) == (12, 5, 7)


def test_invalid_reasons_in_order(spark):
    df = trips_df(spark, [
        (None, 1, -1.0, -1.0),
        (" 2013-02-30 14:10:00", 1, 2.0, 10.0),
        ("2013-01-09 24:05:00", 1, 2.0, 10.0),
        ("2013-01-09 10:05:00", 1, 100.0, 500.0),
        ("2013-01-09 10:05:00", 1, 2.0, math.nan),
        (" 2013-01-09 10:05:00  ", 1, 2.0, 10.0),
    ])
    got = [r.reason for r in cleaning.with_invalid_reason(df).orderBy("medallion").collect()]
    assert got == ["missing_pickup", "bad_pickup", "bad_pickup", "bad_distance", "bad_fare", "valid"]


@pytest.mark.parametrize("text,expected", [
    ("2013-03-10 02:30:00", (2013, 3, 10, 2, 30, 0)),
    ("  2013-01-09 10:05:00 ", (2013, 1, 9, 10, 5, 0)),
    ("2013-02-30 14:10:00", None),
    ("2013-01-09 24:05:00", None),
    ("01/15/2013 08:12", None),
    ("0000-00-00 00:00:00", None),
    ("2013-1-9 10:05:00", None),
    ("NULL", None),
    ("", None),
])
def test_wall_clock_reading(spark, text, expected):
    ts = spark.createDataFrame([(text,)], "s string").select(wall_clock_time("s").alias("t")).first().t
    if expected is None:
        assert ts is None
    else:
        assert (ts.year, ts.month, ts.day, ts.hour, ts.minute, ts.second) == expected


def test_wall_clock_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2013-03-10 02:30:00",)], "s string")
        row = prepare.prepare_trips(trips_df(spark, [("2013-03-10 02:30:00", 60, 1.0, 5.0)])).first()
        assert row.pickup_hour == 2
        assert df.select(F.hour(wall_clock_time("s"))).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_exact_duplicates_match_null_and_nan(spark):
    base = ("M", "H", "2013-01-01 00:00:00", None, None, math.nan, None, None, None, None, "CSH", 5.0,
            None, None, None, None, None)
    other = base[:11] + (6.0,) + base[12:]
    df = spark.createDataFrame([base, base, base, other], TRIPS)
    rows = duplicates.exact_duplicate_trips(df).collect()
    assert len(rows) == 1 and rows[0].n_copies == 3 and math.isnan(rows[0].trip_distance)
    coll = duplicates.trip_key_collisions(df).collect()
    assert [(r.n_rows, r.n_distinct) for r in coll] == [(4, 2)]


def test_instants_ignore_session_time_zone(spark):
    from tripml.functions.pickup import as_instant, as_wall_clock, hour_start, wall_clock_micros

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2013-03-10 01:30:00", "2013-03-10 02:30:00", "2013-03-10 03:30:00", "2013-11-03 01:30:00"]
        df = spark.createDataFrame([(t,) for t in texts], "s string").withColumn("t", wall_clock_time("s"))
        rows = df.select(
            "s", wall_clock_micros("t").alias("us"), as_wall_clock(as_instant("t")).alias("back"),
            hour_start("t").alias("h"),
        ).collect()
        us = [r.us for r in rows]
        assert us[1] - us[0] == 3_600_000_000 and us[2] - us[1] == 3_600_000_000
        assert [r.back.strftime("%Y-%m-%d %H:%M:%S") for r in rows] == texts
        assert [r.h.strftime("%Y-%m-%d %H:%M:%S") for r in rows] == [t[:14] + "00:00" for t in texts]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
