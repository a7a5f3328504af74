"""Operators over a raw CSV line feed (msg_id, source, received_at, line).

Structure checks, parsing, redelivery collapse and lateness are all built-in
expressions and grouped aggregations; the feed is never gathered anywhere.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripml.functions.csvline import line_kind, typed_columns, unquoted_fields
from tripml.functions.pickup import hour_start, wall_clock_micros, wall_clock_time
from tripml.schema import TRIPS

FEED_KEEP = ["msg_id", "source", "received_at"]


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (unquoted field texts) and ``kind`` (structural check)."""
    fields = unquoted_fields(line_col)
    return lines.withColumn("_fields", fields).withColumn("kind", line_kind(F.col(line_col), F.col("_fields")))


def parse_feed_lines(lines: DataFrame, keep=("msg_id",), line_col: str = "line") -> DataFrame:
    """One typed trip row per non-empty line, whatever its structure."""
    fields = unquoted_fields(line_col)
    return lines.where(F.col(line_col) != "").select(*keep, *typed_columns(fields, TRIPS))


def malformed_line_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(kind, n_lines): lines per structural kind; the counts sum to the input rows."""
    return with_fields(lines, line_col).groupBy("kind").agg(F.count(F.lit(1)).alias("n_lines"))


def split_well_formed(lines: DataFrame, keep=FEED_KEEP, line_col: str = "line"):
    """(accepted, quarantined): typed rows of well-formed lines, and the other
    non-empty lines with their text and the reason they were set aside."""
    checked = with_fields(lines.where(F.col(line_col) != ""), line_col)
    accepted = checked.where(F.col("kind") == "ok").select(*keep, *typed_columns(F.col("_fields"), TRIPS))
    quarantined = checked.where(F.col("kind") != "ok").select(
        "msg_id", F.col(line_col).alias("line"), F.col("kind").alias("reason")
    )
    return accepted, quarantined


def feed_redelivery_dedup(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct line text, described by its first delivery.

    The first delivery is the earliest (received_at, msg_id); ``min`` of that
    struct is a combinable aggregate, so a text delivered a million times is
    reduced inside each task before the shuffle."""
    first = F.min(F.struct("received_at", "msg_id", "source"))
    return (
        lines.where(F.col(line_col) != "")
        .groupBy(F.col(line_col).alias("line"))
        .agg(first.alias("_first"), F.max("received_at").alias("last_received_at"),
             F.count(F.lit(1)).alias("deliveries"))
        .select(
            F.col("_first.msg_id").alias("msg_id"),
            F.col("_first.source").alias("source"),
            "line",
            F.col("_first.received_at").alias("first_received_at"),
            "last_received_at",
            "deliveries",
        )
    )


def micros_between(later, earlier):
    """Microseconds from ``earlier`` to ``later`` (zone-less timestamps, no daylight-saving shifts)."""
    return wall_clock_micros(later) - wall_clock_micros(earlier)


def feed_late_arrivals(lines: DataFrame, max_delay_seconds: int = 86400) -> DataFrame:
    """Well-formed lines received more than ``max_delay_seconds`` after the trip's pickup."""
    accepted, _ = split_well_formed(lines)
    pickup = wall_clock_time("pickup_datetime")
    delayed = accepted.select("msg_id", pickup.alias("pickup_time"), "received_at").where(
        F.col("pickup_time").isNotNull()
    )
    micros = micros_between(F.col("received_at"), F.col("pickup_time"))
    return delayed.where(micros > F.lit(max_delay_seconds * 1_000_000)).withColumn(
        "delay_seconds", F.floor(micros / F.lit(1_000_000)).cast("bigint")
    )


def feed_health(lines: DataFrame, max_delay_seconds: int = 86400, line_col: str = "line") -> DataFrame:
    """Per channel and arrival hour: lines, blank lines, malformed lines,
    redeliveries (a non-empty text already delivered at an earlier
    (received_at, msg_id)) and late lines (well formed, received more than
    ``max_delay_seconds`` after pickup).

    The first delivery of each text comes from a combinable ``min`` and is
    joined back on the text; a text delivered very often is a skewed join key
    that adaptive execution splits."""
    checked = with_fields(lines, line_col)
    first = (
        lines.where(F.col(line_col) != "")
        .groupBy(line_col)
        .agg(F.min(F.struct("received_at", "msg_id")).getField("msg_id").alias("_first_msg"))
    )
    pickup = wall_clock_time(F.get(F.col("_fields"), 2))
    micros = micros_between(F.col("received_at"), pickup)
    flagged = checked.join(first, line_col, "left").select(
        "source",
        hour_start("received_at").alias("arrival_hour"),
        F.col("kind"),
        (F.col("_first_msg").isNotNull() & (F.col("msg_id") != F.col("_first_msg"))).alias("redelivered"),
        ((F.col("kind") == "ok") & pickup.isNotNull() & (micros > F.lit(max_delay_seconds * 1_000_000))).alias("late"),
    )
    return flagged.groupBy("source", "arrival_hour").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "blank").alias("n_blank"),
        F.count_if(~F.col("kind").isin("ok", "blank")).alias("n_malformed"),
        F.count_if("redelivered").alias("n_redelivered"),
        F.count_if("late").alias("n_late"),
    )
