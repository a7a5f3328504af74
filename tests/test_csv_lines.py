"""The CSV field grammar and structural checks, on made-up lines."""

import pytest
from pyspark.sql import functions as F

from tripml.functions.csvline import line_kind, unquoted_fields
from tripml.operators.feed import feed_redelivery_dedup, parse_feed_lines, split_well_formed

GOOD = "M1,H1,2013-01-01 00:11:13,2013-01-01 00:14:42,209,0.32,-73.99,40.76,-73.99,40.78,CRD,4.00,0.50,0.50,0.80,0.00,5.80"


def fields_of(**changes):
    parts = GOOD.split(",")
    for i, v in changes.items():
        parts[int(i[1:])] = v
    return ",".join(parts)


@pytest.mark.parametrize("line,kind", [
    ("", "blank"),
    ("medallion,hack_license,pickup_datetime", "header"),
    (" MEDALLION ," + ",".join(["x"] * 16), "header"),
    ("a,b,c", "short"),
    (GOOD + ",x,y,z", "long"),
    (fields_of(f4="12.5"), "bad_value"),
    (fields_of(f4="abc"), "bad_value"),
    (fields_of(f4="1e3"), "bad_value"),
    (fields_of(f4="-"), "bad_value"),
    (fields_of(f4="9999999999"), "bad_value"),
    (fields_of(f11="$12.50"), "bad_value"),
    (fields_of(f11="twelve"), "bad_value"),
    (fields_of(f11=" 14.5 "), "ok"),
    (fields_of(f5="NaN"), "ok"),
    (fields_of(f5="1e3"), "ok"),
    (fields_of(f10='"CRD"'), "ok"),
    (fields_of(f4=""), "ok"),
    (GOOD, "ok"),
])
def test_line_kinds(spark, line, kind):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(line_kind("line")).first()[0] == kind


def test_quoted_commas_stay_in_one_field(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ('a,"b,c',), ('x,,y,',)], "line string")
    got = [r[0] for r in df.select(unquoted_fields("line")).collect()]
    assert got == [["a", "b,c", "d"], ["a", "b,c"], ["x", "", "y", ""]]


def test_typed_parse(spark):
    lines = [(1, fields_of(f4="12.5", f11=" 14.5 ", f10='"CRD"')), (2, "a,b,c"), (3, ""), (4, GOOD + ",x")]
    df = spark.createDataFrame(lines, "msg_id long, line string")
    rows = {r.msg_id: r for r in parse_feed_lines(df).collect()}
    assert set(rows) == {1, 2, 4}
    assert rows[1].trip_time_in_secs is None and rows[1].fare_amount == 14.5 and rows[1].payment_type == "CRD"
    assert rows[2].medallion == "a" and rows[2].pickup_datetime == "c" and rows[2].trip_distance is None
    assert rows[4].total_amount == 5.8


def test_well_formed_split(spark):
    import datetime as dt
    t = dt.datetime(2013, 1, 1)
    lines = [(1, "s", t, GOOD), (2, "s", t, "a,b"), (3, "s", t, ""), (4, "s", t, "medallion,x")]
    df = spark.createDataFrame(lines, "msg_id long, source string, received_at timestamp_ntz, line string")
    acc, quar = split_well_formed(df)
    assert [r.msg_id for r in acc.collect()] == [1]
    assert sorted((r.msg_id, r.reason) for r in quar.collect()) == [(2, "short"), (4, "header")]


def test_redelivery_dedup_keeps_first(spark):
    import datetime as dt
    t = dt.datetime(2013, 1, 1)
    lines = [(5, "b", t + dt.timedelta(minutes=5), GOOD), (9, "a", t, GOOD), (7, "c", t, GOOD),
             (8, "a", t, "x"), (10, "a", t, "")]
    df = spark.createDataFrame(lines, "msg_id long, source string, received_at timestamp_ntz, line string")
    rows = {r.line: r for r in feed_redelivery_dedup(df).collect()}
    assert set(rows) == {GOOD, "x"}
    g = rows[GOOD]
    assert (g.msg_id, g.source, g.deliveries) == (7, "c", 3)
    assert g.last_received_at == t + dt.timedelta(minutes=5)
    assert df.where(F.col("line") == "").count() == 1
