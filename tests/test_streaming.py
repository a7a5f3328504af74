"""Streaming jobs: exact results however the feed is cut into batches, and resumption."""

import os

import duckdb
import pandas as pd
import pytest

from helpers import norm_rows
from tripml.operators.cleaning import cleaning_report
from tripml.operators.feed import parse_feed_lines, split_well_formed
from tripml.streaming import aggregates
from tripml.streaming.feed import ingest_feed_stream, read_feed_stream, read_ingested


def brute_force_kept(feed: pd.DataFrame, well_formed_ids, window_s=3600):
    rows = feed[feed.msg_id.isin(well_formed_ids)].sort_values(["received_at", "msg_id"])
    last, keep = {}, set()
    for r in rows.itertuples():
        if r.line not in last or (r.received_at - last[r.line]).total_seconds() > window_s:
            keep.add(r.msg_id)
            last[r.line] = r.received_at
    return keep


@pytest.fixture(scope="module")
def feed_parts(sf001, tmp_path_factory):
    """The feed cut into three files by arrival time, as it would land in a folder."""
    feed = pd.read_parquet(os.path.join(sf001, "trip_feed.parquet")).sort_values(["received_at", "msg_id"])
    folder = tmp_path_factory.mktemp("feed_parts")
    cuts = [0, len(feed) // 3, 2 * len(feed) // 3, len(feed)]
    parts = [feed.iloc[a:b] for a, b in zip(cuts, cuts[1:])]
    return feed, parts, str(folder)


@pytest.fixture(scope="module")
def resumed_ingest(spark, feed_parts, tmp_path_factory):
    feed, parts, folder = feed_parts
    base = str(tmp_path_factory.mktemp("ingest"))
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)
        trips_path, quarantine_path = ingest_feed_stream(spark, folder, base)
    # One more start with nothing new must not repeat anything.
    ingest_feed_stream(spark, folder, base)
    return base, trips_path, quarantine_path


def test_ingest_resumes_without_loss_or_repeats(spark, sf001, feed_parts, resumed_ingest):
    feed, _, _ = feed_parts
    _, trips_path, _ = resumed_ingest
    accepted, _ = split_well_formed(spark.read.parquet(os.path.join(sf001, "trip_feed.parquet")))
    ok_ids = {r.msg_id for r in accepted.select("msg_id").collect()}
    got = [r.msg_id for r in read_ingested(spark, trips_path).select("msg_id").collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force_kept(feed, ok_ids)


def test_redelivery_out_of_order_is_dropped(spark, sf001, tmp_path):
    """Invented arrivals of one line: a copy of the first delivery comes after a later delivery was kept."""
    line = next(r.line for r in split_well_formed(spark.read.parquet(os.path.join(sf001, "trip_feed.parquet")))[0]
                .select("msg_id").join(spark.read.parquet(os.path.join(sf001, "trip_feed.parquet")), "msg_id").take(1))
    folder, base = tmp_path / "feed", str(tmp_path / "ingest")
    folder.mkdir()
    for part, minutes in enumerate([[0, 10], [120], [30, 90, 181], [190]]):
        pd.DataFrame({"msg_id": [part * 1000 + m for m in minutes], "source": "a", "line": line,
                      "received_at": pd.to_datetime([f"2013-03-01 {m // 60:02}:{m % 60:02}:00" for m in minutes]).astype("datetime64[us]"),
                      }).to_parquet(folder / f"part-{part}.parquet", index=False)
        trips_path, _ = ingest_feed_stream(spark, str(folder), base)
    assert sorted(r.msg_id for r in read_ingested(spark, trips_path).collect()) == [0, 1120, 2181]


def test_high_fare_windows_add_up_over_restarts(spark, sf001, feed_parts, tmp_path):
    _, parts, _ = feed_parts
    folder, base = tmp_path / "feed", str(tmp_path / "base")
    folder.mkdir()
    for i, part in enumerate(parts):
        part.to_parquet(folder / f"part-{i}.parquet", index=False)
        trips_path, _ = ingest_feed_stream(spark, str(folder), base)
        streamed = aggregates.stream_high_fare_windows(spark, trips_path, base, snapshot_every=1)
    assert norm_rows(streamed.collect()) == norm_rows(aggregates.high_fare_windows(read_ingested(spark, trips_path)).collect())


def test_ingested_rows_are_the_parsed_lines(spark, sf001, resumed_ingest):
    _, trips_path, _ = resumed_ingest
    ingested = read_ingested(spark, trips_path)
    accepted, _ = split_well_formed(spark.read.parquet(os.path.join(sf001, "trip_feed.parquet")))
    joined = accepted.join(ingested.select("msg_id"), "msg_id", "left_semi")
    assert norm_rows(ingested.collect()) == norm_rows(joined.select(*ingested.columns).collect())


def test_quarantine_holds_each_malformed_line_once(spark, sf001, resumed_ingest):
    _, _, quarantine_path = resumed_ingest
    _, quarantined = split_well_formed(spark.read.parquet(os.path.join(sf001, "trip_feed.parquet")))
    got = spark.read.parquet(quarantine_path).select("msg_id", "reason").collect()
    assert sorted(got) == sorted(quarantined.select("msg_id", "reason").collect())


def test_high_fare_windows_match_batch(spark, resumed_ingest):
    base, trips_path, _ = resumed_ingest
    streamed = aggregates.stream_high_fare_windows(spark, trips_path, base)
    trips = read_ingested(spark, trips_path).toPandas()
    con = duckdb.connect()
    con.register("t", trips)
    want = con.execute("""
        WITH p AS (SELECT *, CASE WHEN regexp_full_match(trim(pickup_datetime),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trim(pickup_datetime), '%Y-%m-%d %H:%M:%S') END AS pt FROM t)
        SELECT date_trunc('hour', pt) AS ws, date_trunc('hour', pt) + INTERVAL 1 HOUR AS we,
               count(*) AS n, count(*) FILTER (WHERE fare_amount > 30) AS h
        FROM p WHERE trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 200
          AND pt IS NOT NULL AND date_diff('microsecond', pt, received_at) <= 86400000000
        GROUP BY 1, 2""").fetchall()
    assert norm_rows(streamed.collect()) == norm_rows(want)


def test_cleaning_counts_resume(spark, feed_parts, tmp_path_factory):
    feed, parts, _ = feed_parts
    folder = str(tmp_path_factory.mktemp("feed_counts"))
    base = str(tmp_path_factory.mktemp("counts"))
    for i, part in enumerate(parts):
        part.to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)
        result = aggregates.stream_cleaning_counts(spark, read_feed_stream(spark, folder), base, snapshot_every=1)
    got = result.first()
    whole = cleaning_report(parse_feed_lines(spark.createDataFrame(feed))).first()
    assert (got.n_input, got.n_clean, got.n_removed) == (whole.n_input, whole.n_clean, whole.n_removed)


@pytest.mark.parametrize("snapshot_every", [100, 1])
def test_accuracy_by_pickup_day_resumes(spark, sf001, tmp_path_factory, snapshot_every):
    from tripml.plans.streams import PREDICTIONS_DDL, STREAM_ACCURACY_BY_PICKUP_DAY_SQL

    preds = pd.read_parquet(os.path.join(sf001, "model_predictions.parquet"))
    folder = str(tmp_path_factory.mktemp("preds"))
    base = str(tmp_path_factory.mktemp("acc"))
    third = len(preds) // 3
    for i, part in enumerate([preds.iloc[:third], preds.iloc[third:2 * third], preds.iloc[2 * third:]]):
        part.to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)
        stream = spark.readStream.schema(PREDICTIONS_DDL).parquet(folder)
        result = aggregates.stream_accuracy_by_pickup_day(spark, stream, base, snapshot_every=snapshot_every)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW model_predictions AS SELECT * FROM '{os.path.join(sf001, 'model_predictions.parquet')}'")
    want = con.execute(STREAM_ACCURACY_BY_PICKUP_DAY_SQL).fetchall()
    assert norm_rows(result.collect()) == norm_rows(want)
