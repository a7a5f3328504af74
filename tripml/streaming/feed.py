"""Streaming ingest of the live CSV trip feed.

Lines are checked and parsed exactly as the batch ingest does. A well-formed
line is a redelivery, and dropped, when a line with the same text was kept at
most ``window`` earlier. The rule is sequential per text, so it runs as state in
``applyInPandasWithState``: texts fall into a fixed number of hash buckets, and
each bucket's state holds its texts kept lately and every time at which one was kept. Each
call handles one bucket's rows of a micro-batch with numpy. The state knows a text
by its digest and forgets it once a line of the bucket is newer by the window and an
allowance for slow channels. No line is ever dropped for being late: a copy later than
the allowance is kept twice instead.

Kept lines are appended to a typed trips table through Spark's file sink, which
commits each micro-batch exactly once; malformed lines go to a quarantine table
from a second, stateless query on the same source. Both resume from their
checkpoints after a stop.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tripml.functions.csvline import typed_columns, unquoted_fields
from tripml.operators.feed import with_fields
from tripml.schema import TRIPS
from tripml.streaming.runner import run_available, stream_paths

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

_FEED_DDL = "msg_id bigint, source string, received_at timestamp_ntz, line string"

INGESTED_SCHEMA = T.StructType(FEED_SCHEMA.fields[:3] + TRIPS.fields)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """The feed as a stream of the Parquet files in a folder (declared schema, nothing inferred)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


_STATE_DDL = "digests array<string>, kept_us array<long>, newest_us long"


def _keep_first_per_window(window_us: int, lag_us: int):
    """The per-bucket state function. It is self-contained (numpy and pandas
    only) so that Python workers can run it without this package installed."""

    def chain(times):
        """Indexes kept from sorted delivery times: each kept copy is the first one
        more than the window after the previous kept copy."""
        kept, i = [], 0
        while i < len(times):
            kept.append(i)
            i = int(np.searchsorted(times, times[i] + window_us, side="right"))
        return np.array(kept, dtype=np.int64)

    def near_kept(lines, times, old_lines, old_times):
        """Whether a copy of each line was kept in an earlier batch, at most the window before or after it."""
        codes = pd.factorize(np.concatenate([old_lines, lines]))[0]
        all_times, n_old = np.concatenate([old_times, times]), len(old_lines)
        order = np.lexsort((all_times, codes))
        codes, at, old = codes[order], all_times[order], order < n_old
        place = np.arange(len(order))
        near = np.zeros(len(order), dtype=bool)
        before = np.maximum.accumulate(np.where(old, place, -1))
        after = np.minimum.accumulate(np.where(old, place, len(order))[::-1])[::-1]
        for other, known in ((before, before >= 0), (after, after < len(order))):
            other = np.where(known, other, 0)
            near |= known & (codes[other] == codes) & (np.abs(at - at[other]) <= window_us)
        found = np.empty(len(order), dtype=bool)
        found[order] = near
        return found[n_old:]

    def keep(key, frames, state):
        digests, kept_us, newest = state.get if state.exists else ([], [], 0)
        digests, kept_us = np.array(digests, dtype=object), np.array(kept_us, dtype=np.int64)
        frames = [f for f in frames if len(f)]
        out = None
        if frames:
            rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
            times = rows["received_at"].values.astype("datetime64[us]").astype(np.int64)
            lines = rows["_digest"].to_numpy(dtype=object)
            newest = max(newest, int(times.max()))
            fresh = np.flatnonzero(~near_kept(lines, times, digests, kept_us))
            order = fresh[np.lexsort((rows["msg_id"].values[fresh], times[fresh], lines[fresh]))]
            rows, times, lines = rows.iloc[order], times[order], lines[order]
            starts = np.flatnonzero(np.r_[True, lines[1:] != lines[:-1]]) if len(lines) else np.array([], dtype=np.int64)
            ends = np.r_[starts[1:], len(lines)] if len(lines) else starts
            kept = np.zeros(len(rows), dtype=bool)
            kept[starts] = True
            # Several deliveries: walk the chain of kept copies.
            several = ends - starts > 1
            for s_, e_ in zip(starts[several], ends[several]):
                kept[s_ + chain(times[s_:e_])] = True
            if kept.any():
                digests, kept_us = np.concatenate([digests, lines[kept]]), np.concatenate([kept_us, times[kept]])
                out = rows.loc[kept, ["msg_id", "source", "received_at", "line"]]
        recent = kept_us + window_us + lag_us >= newest
        state.update((digests[recent].tolist(), kept_us[recent].tolist(), newest))
        if out is not None:
            yield out

    return keep


def drop_redeliveries(well_formed: DataFrame, window_us: int = 3_600_000_000,
                      lag_us: int = 21_600_000_000, n_buckets: int = 256) -> DataFrame:
    """Drop lines whose text was kept at most ``window_us`` earlier.

    State is kept per hash bucket of the text: digests of the texts kept within the
    last window and ``lag_us``, by which a channel may be behind, and when. Each call handles one bucket's rows of a micro-batch with
    vectorized numpy, so the number of Python calls per batch is bounded by
    ``n_buckets``, not by the number of distinct texts. The bucket count is part
    of the state key: keep it fixed for the life of a checkpoint."""
    return (
        well_formed.select(
            "msg_id", "source", "received_at", "line", F.md5(F.col("line").cast("binary")).alias("_digest"),
            F.pmod(F.xxhash64("line"), F.lit(n_buckets)).alias("_bucket"),
        )
        .groupBy("_bucket")
        .applyInPandasWithState(
            _keep_first_per_window(window_us, lag_us),
            outputStructType=_FEED_DDL,
            stateStructType=_STATE_DDL,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def kept_trips(feed: DataFrame) -> DataFrame:
    """Typed trip rows of the well-formed, non-redelivered lines of a feed stream."""
    checked = with_fields(feed)
    kept = drop_redeliveries(checked.where(F.col("kind") == "ok"))
    return kept.select("msg_id", "source", "received_at", *typed_columns(unquoted_fields("line"), TRIPS))


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """Non-empty lines that are not well formed, with the reason."""
    checked = with_fields(feed)
    return checked.where(~F.col("kind").isin("ok", "blank")).select(
        "msg_id", "source", "received_at", "line", F.col("kind").alias("reason")
    )


def ingest_stream(feed: DataFrame, base: str):
    """Run (or resume) the ingest of a feed stream over everything that has arrived.

    Returns the paths of the trips and quarantine tables."""
    paths = []
    for name, rows in (("trips", kept_trips(feed)), ("quarantine", quarantined_lines(feed))):
        path, checkpoint = stream_paths(base, name)
        run_available(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                      .outputMode("append").option("path", path))
        paths.append(path)
    return tuple(paths)


def ingest_feed_stream(spark: SparkSession, feed_path: str, base: str, max_files_per_trigger: int = None):
    """:func:`ingest_stream` for the Parquet files in a folder."""
    return ingest_stream(read_feed_stream(spark, feed_path, max_files_per_trigger), base)


def read_ingested(spark: SparkSession, trips_path: str) -> DataFrame:
    """The trips table written by the ingest stream (committed files only)."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(trips_path)
