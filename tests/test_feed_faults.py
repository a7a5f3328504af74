"""Feed lines and training rows that once broke or misled a job. All lines here are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from tripml.functions.csvline import unquoted_fields
from tripml.functions.pickup import wall_clock_time
from tripml.operators import models
from tripml.plans import streams
from tripml.schema import FEATURES, LABEL
from tripml.streaming import aggregates
from tripml.streaming.feed import FEED_SCHEMA, ingest_feed_stream, read_ingested

START = datetime.datetime(2013, 1, 7, 8)


def trip_line(number, pickup=START):
    return f"M{number},H{number},{pickup},{pickup},600,2.5,0,0,0,0,CRD,31,0,0.5,0,0,31.5"


def write_lines(spark, path, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_second_sixty_and_a_trailing_line_feed_are_no_pickup_time(spark):
    texts = [("2013-01-09 23:59:60",), ("2013-01-09 23:59:59\n",), (" 2013-01-09 23:59:59 ",)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(wall_clock_time("t")).collect()]
    assert got == [None, None, datetime.datetime(2013, 1, 9, 23, 59, 59)]


def test_many_quotes_split_in_linear_time(spark):
    lines = [('"' * 20_000,), ('a,"b,c",d',), ('a,"b,c',), ("",), ('"a""b",c',)]
    got = [r[0] for r in spark.createDataFrame(lines, "line string").select(unquoted_fields("line")).collect()]
    assert got == [[""], ["a", "b,c", "d"], ["a", "b,c"], [""], ["ab", "c"]]


@pytest.mark.parametrize("learner", ["logistic_regression", "linear_svm", "gradient_boosted_trees"])
def test_one_class_is_an_error_before_the_fit(spark, learner):
    rows = spark.range(20).select(*[F.col("id").cast("double").alias(f) for f in FEATURES], F.lit(0).alias(LABEL))
    with pytest.raises(ValueError, match="both classes"):
        models.fit(learner, rows)


def test_streams_read_a_table_in_part_files(spark, sf0001, scratch):
    for name in ("trip_feed", "model_predictions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.trip_feed_stream_ingest, streams.stream_cleaning_counts, streams.stream_accuracy_by_pickup_day):
        one, many = job(spark, sf0001), job(spark, scratch)
        assert one.count() == many.count() > 0
        assert one.exceptAll(many.select(one.columns)).isEmpty()


def test_a_slow_channel_loses_no_line(spark, scratch):
    def rows(first, minutes, source):
        return [(first + i, source, START + datetime.timedelta(minutes=minutes, seconds=i), trip_line(first + i)) for i in range(30)]

    write_lines(spark, f"{scratch}/feed", rows(0, 60, "fast"))
    ingest_feed_stream(spark, f"{scratch}/feed", f"{scratch}/out")
    again = [(100, "fast", START + datetime.timedelta(minutes=70), trip_line(0))]
    write_lines(spark, f"{scratch}/feed", rows(30, 30, "slow") + again)
    trips, _ = ingest_feed_stream(spark, f"{scratch}/feed", f"{scratch}/out")
    assert sorted(r.msg_id for r in read_ingested(spark, trips).collect()) == list(range(60))


def test_a_future_pickup_closes_no_hour(spark, scratch):
    future = datetime.datetime(2031, 1, 1)
    for first, pickup in ((0, future), (1, START)):
        write_lines(spark, f"{scratch}/feed", [(first, "a", START + datetime.timedelta(minutes=5), trip_line(first, pickup))])
        trips, _ = ingest_feed_stream(spark, f"{scratch}/feed", f"{scratch}/out")
        hours = aggregates.stream_high_fare_windows(spark, trips, f"{scratch}/out")
    assert {r.window_start: r.n_trips for r in hours.collect()} == {future: 1, START: 1}
