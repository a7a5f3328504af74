"""Row-level trip predicates, flags, labels and split hashing.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and push down to the scan where Catalyst can.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripml.functions.pickup import wall_clock_time
from tripml.schema import DISTANCE_RANGE, FARE_RANGE, HIGH_FARE_THRESHOLD, TRIP_KEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_open_range(c, bounds) -> Column:
    """lo < c < hi; NULL and NaN fail (NaN sorts above every number)."""
    lo, hi = bounds
    c = _col(c)
    return (c > F.lit(lo)) & (c < F.lit(hi))


def valid_trip(
    distance="trip_distance",
    fare="fare_amount",
    pickup="pickup_datetime",
    distance_range=DISTANCE_RANGE,
    fare_range=FARE_RANGE,
) -> Column:
    """The cleaning predicate: distance and fare strictly inside their ranges and
    a pickup text present.

    A NULL distance or fare makes it NULL, which filters and ``count_if`` treat
    as false; it is left unwrapped so Catalyst can push it into the scan."""
    return (
        in_open_range(distance, distance_range)
        & in_open_range(fare, fare_range)
        & _col(pickup).isNotNull()
    )


def duration_flag(secs="trip_time_in_secs") -> Column:
    """1 when the recorded duration is positive, else 0 (NULL gives 0).

    It is kept under the historical column name ``passenger_count``."""
    return F.when(_col(secs) > 0, 1).otherwise(0)


def threshold_label(c="fare_amount", threshold=HIGH_FARE_THRESHOLD) -> Column:
    """1 when the value is strictly above the threshold, else 0."""
    return F.when(_col(c) > F.lit(threshold), 1).otherwise(0)


INVALID_REASONS = ["missing_pickup", "bad_pickup", "bad_distance", "bad_fare", "valid"]


def invalid_reason(
    distance="trip_distance",
    fare="fare_amount",
    pickup="pickup_datetime",
    distance_range=DISTANCE_RANGE,
    fare_range=FARE_RANGE,
) -> Column:
    """The first check a raw trip fails, in the order of INVALID_REASONS."""
    p = _col(pickup)
    return (
        F.when(p.isNull(), "missing_pickup")
        .when(wall_clock_time(p).isNull(), "bad_pickup")
        .when(~F.coalesce(in_open_range(distance, distance_range), F.lit(False)), "bad_distance")
        .when(~F.coalesce(in_open_range(fare, fare_range), F.lit(False)), "bad_fare")
        .otherwise("valid")
    )


# Text that stands for a NULL part of a split key, so that NULL parts never
# make the whole key NULL.
NULL_KEY_PART = "\\N"


def split_key(cols=TRIP_KEY) -> Column:
    """The trip key as text: parts joined by '|', NULL parts written as \\N."""
    return F.concat_ws("|", *[F.coalesce(_col(c), F.lit(NULL_KEY_PART)) for c in cols])


def key_digest(seed=42, cols=TRIP_KEY) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), split_key(cols)))


def hash_bucket(seed=42, cols=TRIP_KEY, n_buckets=10000) -> Column:
    """First 8 hex digits of the seeded key digest, as an unsigned integer, mod n."""
    head = F.substring(key_digest(seed, cols), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(n_buckets)).cast("int")
