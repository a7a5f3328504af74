"""Batch jobs over the raw CSV trip feed (``trip_feed``)."""

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.functions.csvline import typed_columns
from tripml.operators import feed
from tripml.schema import TRIPS
from tripml.sources.tables import read_table
from tripml.storage import new_run_dir


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_feed")


def parse_trip_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty feed line parsed by position into the typed trip columns."""
    return feed.parse_feed_lines(feed_lines(spark, tables_dir))


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines per structural kind (blank, header, short, long, bad_value, ok)."""
    return feed.malformed_line_report(feed_lines(spark, tables_dir))


@dataclass
class IngestResult:
    """Where an ingest run wrote its tables, and its counts."""

    trips_path: str
    quarantine_path: str
    counts: DataFrame


def ingest_trip_lines(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> IngestResult:
    """Validate raw CSV lines, write well-formed ones as a typed trips table and
    the other non-empty lines to a quarantine table with their reason.

    The checked lines are persisted once so both outputs and the counts come
    from one parse of the input. Existing output at ``out_dir`` is an error
    unless ``mode='overwrite'`` asks a rerun to replace it."""
    checked = feed.with_fields(lines.select("msg_id", "source", "received_at", "line")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        present = checked.where(F.col("line") != "")
        accepted = present.where(F.col("kind") == "ok").select(
            "msg_id", "source", "received_at", *typed_columns(F.col("_fields"), TRIPS)
        )
        quarantined = present.where(F.col("kind") != "ok").select(
            "msg_id", "source", "received_at", "line", F.col("kind").alias("reason")
        )
        trips_path = os.path.join(out_dir, "trips")
        quarantine_path = os.path.join(out_dir, "quarantine")
        accepted.write.mode(mode).parquet(trips_path)
        quarantined.write.mode(mode).parquet(quarantine_path)
        row = checked.agg(
            F.count(F.lit(1)).alias("n_input"),
            F.count_if(F.col("kind") == "blank").alias("n_blank"),
            F.count_if(F.col("kind") == "ok").alias("n_accepted"),
            F.count_if(~F.col("kind").isin("ok", "blank")).alias("n_quarantined"),
        ).first()
    finally:
        checked.unpersist()
    spark = lines.sparkSession
    counts = spark.createDataFrame([row.asDict()], "n_input bigint, n_blank bigint, n_accepted bigint, n_quarantined bigint")
    counts.write.mode(mode).parquet(os.path.join(out_dir, "counts"))
    return IngestResult(trips_path, quarantine_path, counts)


def trip_csv_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Run the batch ingest into ``out_dir`` (by default a new run folder) and return the written trips
    table; the quarantine and the counts lie beside it."""
    result = ingest_trip_lines(feed_lines(spark, tables_dir), out_dir or new_run_dir(spark, "trip_csv_ingest"), mode)
    return spark.read.parquet(result.trips_path)


def feed_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line text, described by its first delivery."""
    return feed.feed_redelivery_dedup(feed_lines(spark, tables_dir))


FEED_REDELIVERY_DEDUP_SQL = """
SELECT arg_min(msg_id, (received_at, msg_id)) AS msg_id, arg_min(source, (received_at, msg_id)) AS source,
       line, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS deliveries
FROM trip_feed WHERE line <> '' GROUP BY line
"""


def feed_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines that arrived more than a day after the trip's pickup."""
    return feed.feed_late_arrivals(feed_lines(spark, tables_dir))


# Reference SQL for the parser: split each line at every comma, then glue parts
# back together while an odd number of quotes precedes the comma.
_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"
_DOUBLE = (
    "CASE WHEN regexp_full_match({x}, '[ \t]*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)[ \t]*') "
    "THEN TRY_CAST(trim({x}, ' \t') AS DOUBLE) END"
)


def _typed_sql(i: int, f) -> str:
    x = f"NULLIF(f[{i + 1}], '')"
    if f.dataType.typeName() == "integer":
        return _INT.format(x=x)
    if f.dataType.typeName() == "double":
        return _DOUBLE.format(x=x)
    return x


def _bad_sql(i: int, f) -> str:
    x = f"NULLIF(f[{i + 1}], '')"
    return f"({x} IS NOT NULL AND ({_typed_sql(i, f)}) IS NULL)"


TYPED_FIELDS = ",\n       ".join(f"{_typed_sql(i, f)} AS {f.name}" for i, f in enumerate(TRIPS.fields))
_NUMERIC = [(i, f) for i, f in enumerate(TRIPS.fields) if f.dataType.typeName() in ("integer", "double")]
_ANY_BAD = " OR ".join(_bad_sql(i, f) for i, f in _NUMERIC)

# Every feed line with its unquoted fields ``f`` and its structural ``kind``.
FEED_FIELDS_QUERY = """
WITH l AS (SELECT msg_id, source, received_at, line FROM trip_feed),
p AS (SELECT msg_id, unnest(string_split(line, ',')) AS part,
             unnest(generate_series(1, len(string_split(line, ',')))) AS i FROM l),
q AS (SELECT *, coalesce(sum(length(part) - length(replace(part, '"', ''))) OVER
              (PARTITION BY msg_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
      FROM p),
s AS (SELECT *, sum(CASE WHEN i = 1 OR quotes_before % 2 = 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY msg_id ORDER BY i) AS field_no FROM q),
fl AS (SELECT msg_id, field_no, replace(string_agg(part, ',' ORDER BY i), '"', '') AS text FROM s GROUP BY 1, 2),
fa AS (SELECT msg_id, list(text ORDER BY field_no) AS f FROM fl GROUP BY 1)
SELECT l.msg_id, l.source, l.received_at, l.line, fa.f,
       CASE WHEN l.line = '' THEN 'blank'
            WHEN lower(trim(fa.f[1])) = 'medallion' THEN 'header'
            WHEN len(fa.f) < 17 THEN 'short'
            WHEN len(fa.f) > 17 THEN 'long'
            WHEN {any_bad} THEN 'bad_value'
            ELSE 'ok' END AS kind
FROM l JOIN fa USING (msg_id)
""".replace("{any_bad}", _ANY_BAD.replace("f[", "fa.f["))

PARSE_TRIP_FEED_LINES_SQL = f"""
WITH x AS ({FEED_FIELDS_QUERY})
SELECT msg_id, {TYPED_FIELDS} FROM x WHERE line <> ''
"""

MALFORMED_LINE_REPORT_SQL = f"WITH x AS ({FEED_FIELDS_QUERY}) SELECT kind, count(*) AS n_lines FROM x GROUP BY 1"

TRIP_CSV_INGEST_SQL = f"""
WITH x AS ({FEED_FIELDS_QUERY})
SELECT msg_id, source, received_at, {TYPED_FIELDS} FROM x WHERE kind = 'ok'
"""

FEED_LATE_ARRIVALS_SQL = f"""
WITH x AS ({FEED_FIELDS_QUERY}),
t AS (SELECT msg_id, received_at,
             CASE WHEN regexp_full_match(trim(f[3]), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(trim(f[3]), '%Y-%m-%d %H:%M:%S') END AS pickup_time
      FROM x WHERE kind = 'ok')
SELECT msg_id, pickup_time, received_at,
       CAST(floor(date_diff('microsecond', pickup_time, received_at) / 1000000) AS BIGINT) AS delay_seconds
FROM t WHERE pickup_time IS NOT NULL AND date_diff('microsecond', pickup_time, received_at) > 86400000000
"""


def feed_source_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed channel and arrival hour: lines, blank, malformed, redelivered and late lines."""
    return feed.feed_health(feed_lines(spark, tables_dir))


FEED_SOURCE_HEALTH_SQL = f"""
WITH x AS ({FEED_FIELDS_QUERY}),
first AS (SELECT line, arg_min(msg_id, (received_at, msg_id)) AS first_msg FROM trip_feed WHERE line <> ''
          GROUP BY line),
t AS (SELECT x.source, date_trunc('hour', x.received_at) AS arrival_hour, x.kind,
             (first.first_msg IS NOT NULL AND x.msg_id <> first.first_msg) AS redelivered,
             (x.kind = 'ok' AND pt IS NOT NULL AND date_diff('microsecond', pt, x.received_at) > 86400000000) AS late
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(f[3]),
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   THEN try_strptime(trim(f[3]), '%Y-%m-%d %H:%M:%S') END AS pt FROM x) x
      LEFT JOIN first ON x.line = first.line)
SELECT source, arrival_hour, count(*) AS n_lines, count(*) FILTER (WHERE kind = 'blank') AS n_blank,
       count(*) FILTER (WHERE kind NOT IN ('ok', 'blank')) AS n_malformed,
       count(*) FILTER (WHERE redelivered) AS n_redelivered, count(*) FILTER (WHERE late) AS n_late
FROM t GROUP BY 1, 2
"""


# Kept deliveries under the redelivery rule, stated recursively: per text the
# first well-formed delivery is kept, then each first delivery more than an
# hour after the previous kept one (the smallest msg_id at a tied time).
KEPT_DELIVERIES_QUERY = f"""
WITH RECURSIVE ok AS (SELECT msg_id, received_at, line FROM ({FEED_FIELDS_QUERY}) WHERE kind = 'ok'),
chain(line, t) AS (
  SELECT line, min(received_at) FROM ok GROUP BY line
  UNION ALL
  SELECT c.line, (SELECT min(o.received_at) FROM ok o WHERE o.line = c.line AND o.received_at > c.t + INTERVAL 1 HOUR)
  FROM chain c WHERE c.t IS NOT NULL
)
SELECT min(ok.msg_id) AS msg_id FROM chain JOIN ok ON ok.line = chain.line AND ok.received_at = chain.t
GROUP BY chain.line, chain.t
"""
