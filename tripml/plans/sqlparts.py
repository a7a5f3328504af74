"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

Each job module keeps the reference SQL of its queries beside their code; these
fragments spell out the common rules (validity, wall-clock pickup reading,
hash split) once, in DuckDB's dialect.
"""

# Valid raw trip: strict ranges (NULL or NaN fails) and a present pickup text.
VALID = (
    "COALESCE(trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 200 "
    "AND pickup_datetime IS NOT NULL, false)"
)

# Wall-clock pickup time, blanks trimmed; anything unreadable is NULL.
PICKUP_TIME = (
    "CASE WHEN regexp_full_match(trim(pickup_datetime), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(trim(pickup_datetime), '%Y-%m-%d %H:%M:%S') END"
)

# Prepared feature rows: key, features, label (and the fare for reports).
PREPARED = f"""
SELECT medallion, hack_license, pickup_datetime, trip_distance,
       CAST(CASE WHEN trip_time_in_secs > 0 THEN 1 ELSE 0 END AS INTEGER) AS passenger_count,
       CAST(hour(pt) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(pt) + 1 AS INTEGER) AS pickup_dayofweek,
       CAST(CASE WHEN fare_amount > 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
       fare_amount
FROM (SELECT *, {PICKUP_TIME} AS pt FROM taxi_trips)
WHERE {VALID} AND pt IS NOT NULL
"""

# Hash bucket of the trip key under seed 42.
BUCKET = (
    "CAST(CAST('0x' || substr(md5('42:' || medallion || '|' || hack_license || '|' || pickup_datetime), 1, 8)"
    " AS BIGINT) % 10000 AS INTEGER)"
)

SPLIT = f"CASE WHEN {BUCKET} < 8000 THEN 'train' ELSE 'test' END"

# Margin and curve score of a model_predictions row (arrays are 1-based in DuckDB).
MARGIN = (
    "CASE WHEN len(raw_prediction) >= 2 THEN raw_prediction[2] "
    "WHEN len(raw_prediction) = 1 THEN raw_prediction[1] END"
)
PROB = (
    "CASE WHEN len(probability) >= 2 THEN probability[2] WHEN len(probability) = 1 THEN probability[1] END"
)
CURVE_SCORE = f"CASE WHEN probability IS NOT NULL THEN {PROB} ELSE {MARGIN} END"


def exact_auc(scored: str, by: str) -> str:
    """Exact AUC per group of ``scored`` (columns: by, label, score), ties half; NULL without both classes."""
    return f"""
WITH s AS ({scored}),
k AS (SELECT {by}, label, CASE WHEN label IN (0, 1) THEN score END AS score FROM s),
g AS (SELECT {by}, score, sum(CASE WHEN label = 1 AND score IS NOT NULL THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label = 0 AND score IS NOT NULL THEN 1 ELSE 0 END) AS neg
      FROM k GROUP BY {by}, score),
u AS (SELECT *, sum(neg) OVER (PARTITION BY {by} ORDER BY score) AS neg_le FROM g)
SELECT {by}, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
         CAST(sum(CAST(pos AS HUGEINT) * (2 * neg_le - neg)) AS DOUBLE)
         / CAST(2 * CAST(sum(pos) AS HUGEINT) * sum(neg) AS DOUBLE) END AS auc
FROM u GROUP BY {by}
"""
