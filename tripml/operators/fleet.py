"""What vehicles and drivers did over time: shifts, overlaps, traffic, revenue, feed reconciliation.

One vehicle or driver may own a large share of all trips, so nothing orders all trips of one key
in one task. Rows are ordered within a key's day (or within an hour); what a day needs to know
of earlier ones is carried over a small table with one row per key and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripml.functions.pickup import wall_clock_micros, wall_clock_time
from tripml.operators.joins import join_null_safe
from tripml.operators.prepare import prepare_trips
from tripml.schema import PREPARED_COLUMNS, TRIP_COLUMNS, TRIP_KEY


def trips_once(trips: DataFrame) -> DataFrame:
    """Each (vehicle, driver, readable pickup time) once, worth its largest total amount (0 without one)."""
    amount = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    return (
        trips.select("medallion", "hack_license", wall_clock_time("pickup_datetime").alias("pickup_time"),
                     amount.alias("amount"))
        .where(F.col("pickup_time").isNotNull())
        .groupBy("medallion", "hack_license", "pickup_time")
        .agg(F.coalesce(F.max("amount"), F.lit(0.0)).alias("amount"))
    )


def _before(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def driver_shifts(trips: DataFrame, gap_hours: int = 4) -> DataFrame:
    """One row per driver and shift; a pickup more than ``gap_hours`` after the previous one opens a new shift.

    ``opened`` is the start of the latest shift opened earlier on the same day. Trips before the
    day's first such start belong to the shift that the day began with."""
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    in_day = Window.partitionBy("hack_license", "day").orderBy("pickup_time")
    late = F.col("pickup_time") > F.lag("pickup_time").over(in_day) + gap
    pieces = (
        trips_once(trips).withColumn("day", F.to_date("pickup_time"))
        .withColumn("opened", F.when(late, F.col("pickup_time")))
        .withColumn("opened", F.max("opened").over(in_day))
        .groupBy("hack_license", "day", "opened", "medallion")
        .agg(F.min("pickup_time").alias("first"), F.max("pickup_time").alias("last"),
             F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    by_day = Window.partitionBy("hack_license").orderBy("day")
    previous = F.lag("last_of_day").over(by_day)
    days = (
        pieces.groupBy("hack_license", "day")
        .agg(F.min("first").alias("first_of_day"), F.max("last").alias("last_of_day"),
             F.max("opened").alias("last_opened"))
        .withColumn("fresh", F.when(previous.isNull() | (F.col("first_of_day") > previous + gap), F.col("first_of_day")))
        .withColumn("carried", F.last(F.coalesce("last_opened", "fresh"), ignorenulls=True).over(_before(by_day)))
        .select("hack_license", "day", F.coalesce("fresh", "carried").alias("began_with"))
    )
    return (
        join_null_safe(pieces, days, ["hack_license", "day"])
        .groupBy("hack_license", F.coalesce("opened", "began_with").alias("shift_start"))
        .agg(F.max("last").alias("last_pickup"), F.sum("n").alias("n_trips"),
             F.count_distinct(F.struct("medallion")).alias("n_vehicles"), F.sum("amount").alias("revenue"))
    )


def vehicle_overlaps(trips: DataFrame) -> DataFrame:
    """Per vehicle: its trips, those that run together with another one, and the most at one moment.

    In order of pickup, a trip meets an earlier one if any of those ends after it starts, and a
    later one if the next starts before it ends."""
    runs = (
        trips.select("medallion", "hack_license", wall_clock_time("pickup_datetime").alias("start"),
                     wall_clock_time("dropoff_datetime").alias("end"))
        .where(F.col("end") > F.col("start")).distinct().withColumn("day", F.to_date("start"))
    )
    in_day = Window.partitionBy("medallion", "day").orderBy("start", "end")
    by_day = Window.partitionBy("medallion").orderBy("day")
    days = (
        runs.groupBy("medallion", "day").agg(F.max("end").alias("day_end"), F.min("start").alias("day_start"))
        .select("medallion", "day", F.max("day_end").over(_before(by_day)).alias("ended_before"),
                F.lead("day_start").over(by_day).alias("starts_after"))
    )
    meets = (
        (F.greatest("ended_earlier", "ended_before") > F.col("start"))
        | (F.least("starts_next", "starts_after") < F.col("end"))
    )
    placed = runs.withColumn("ended_earlier", F.max("end").over(_before(in_day))).withColumn(
        "starts_next", F.lead("start").over(in_day))
    counts = join_null_safe(placed, days, ["medallion", "day"]).groupBy("medallion").agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if(meets).alias("n_overlapping"))
    return join_null_safe(counts, _most_at_once(runs), ["medallion"])


def _most_at_once(runs: DataFrame) -> DataFrame:
    """The most trips of each vehicle that run at one moment: running sums of starts less ends."""
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    steps = (
        runs.select("medallion", F.explode(ends).alias("e")).select("medallion", "e.*")
        .groupBy("medallion", F.to_date("at").alias("day"), "at").agg(F.sum("step").alias("step"))
    )
    running = F.sum("step").over(Window.partitionBy("medallion", "day").orderBy("at"))
    by_day = Window.partitionBy("medallion").orderBy("day")
    return (
        steps.withColumn("running", running)
        .groupBy("medallion", "day").agg(F.max("running").alias("most"), F.sum("step").alias("left"))
        .withColumn("most", F.col("most") + F.coalesce(F.sum("left").over(_before(by_day)), F.lit(0)))
        .groupBy("medallion").agg(F.max("most").alias("max_concurrent"))
    )


def _seconds(ts) -> Column:
    return F.floor(wall_clock_micros(ts) / F.lit(1_000_000)).cast("bigint")


def with_recent_traffic(trips: DataFrame, window: int = 3600, longest: int = 10_800) -> DataFrame:
    """The feature table with the trips that ended in the ``window`` seconds up to each pickup.

    Trips are summed per second of their end, and time is cut into stretches of one window. What a
    pickup looks back on is the start of its own stretch and the rest of the one before: two running
    sums, so that a second costs the same however many seconds of the window are busy. Miles are
    summed as decimals, which gives the same sum in any order."""
    rows = prepare_trips(trips, keys=[*TRIP_KEY, "trip_time_in_secs"]).withColumn(
        "at", _seconds(wall_clock_time("pickup_datetime")))
    secs = F.when(F.col("trip_time_in_secs").between(1, longest), F.col("trip_time_in_secs"))
    pickup = F.struct("at", F.lit(True).alias("pickup"), F.lit(None).cast("decimal(17,15)").alias("miles"), F.lit(None).cast("int").alias("secs"))
    end = F.struct((F.col("at") + secs).alias("at"), F.lit(False).alias("pickup"), F.col("trip_distance").cast("decimal(17,15)").alias("miles"), secs.alias("secs"))
    seconds = (
        rows.select(F.inline(F.array(pickup, end))).where(F.col("at").isNotNull())
        .groupBy("at").agg(F.max("pickup").alias("pickup"), F.count("secs").alias("n"), F.sum("miles").alias("miles"), F.sum("secs").alias("secs"))
    )
    stretch, offset = F.floor(F.col("at") / F.lit(window)), F.pmod("at", F.lit(window))
    own = F.struct(stretch.alias("stretch"), F.lit(True).alias("own"))
    following = F.struct((stretch + 1).alias("stretch"), F.lit(False).alias("own"))
    placed = seconds.withColumn("offset", offset).select(
        "*", F.inline(F.when(F.col("n") > 0, F.array(own, following)).otherwise(F.array(own))))
    by_offset = Window.partitionBy("stretch")
    started = by_offset.orderBy("offset").rangeBetween(Window.unboundedPreceding, 0)
    rest = by_offset.orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, -1)

    def recent(column: str) -> Column:
        value = F.col(column)
        return (F.coalesce(F.sum(F.when(F.col("own"), value)).over(started), F.lit(0))
                + F.coalesce(F.sum(F.when(~F.col("own"), value)).over(rest), F.lit(0)))

    traffic = (
        placed.select("at", "own", "pickup", *[recent(c).alias(c) for c in ("n", "miles", "secs")])
        .where(F.col("own") & F.col("pickup"))
        .select("at", F.col("n").alias("n_recent"), F.when(F.col("n") > 0, F.col("miles").cast("double") / (F.col("secs") / 3600)).alias("recent_mph"))
    )
    return rows.join(traffic, "at").select(*PREPARED_COLUMNS, "n_recent", "recent_mph")


def revenue_forecast(trips: DataFrame, first_day: str = "2013-03-25", days: int = 7, weeks: int = 4) -> DataFrame:
    """Per vehicle and day from ``first_day``: forecast and actual revenue.

    The forecast is the vehicle's mean daily revenue over the last ``weeks`` weeks, times how the
    fleet's revenue on that day of the week compares with its average day."""
    start = F.lit(first_day).cast("date")
    daily = trips_once(trips).groupBy("medallion", F.to_date("pickup_time").alias("day")).agg(
        F.sum("amount").alias("actual"))
    past = daily.where(F.col("day") < start)
    recent = past.where(F.col("day") >= F.date_sub(start, 7 * weeks))
    means = past.groupBy("medallion").agg(
        F.coalesce(F.sum(F.when(F.col("day") >= F.date_sub(start, 7 * weeks), F.col("actual"))), F.lit(0.0)).alias("total"))
    everyday = Window.partitionBy(F.lit(0))  # over seven rows
    weekdays = recent.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("actual").alias("fleet")).select(
        "weekday", (7 * F.col("fleet") / F.sum("fleet").over(everyday)).alias("factor"))
    asked = means.withColumn("day", F.explode(F.sequence(start, F.date_add(start, days - 1)))).withColumn(
        "weekday", F.dayofweek("day"))
    forecast = F.col("total") / (7 * weeks) * F.coalesce("factor", F.lit(0.0))
    return join_null_safe(asked.join(weekdays, "weekday", "left"), daily, ["medallion", "day"], "left").select(
        "medallion", "day", forecast.alias("forecast"), F.coalesce("actual", F.lit(0.0)).alias("actual"))


def reconcile_feed(received: DataFrame, trips: DataFrame) -> DataFrame:
    """(msg_id, received_at, status) of typed feed trips against the trips table.

    'matched' when a table row equals the trip in every column, 'changed' when one only shares its
    vehicle, driver and pickup text, else 'missing'. NULL equals NULL and NaN equals NaN."""
    records = trips.select(*TRIP_COLUMNS).distinct().withColumn("same", F.lit(True))
    keys = trips.select(*TRIP_KEY).distinct().withColumn("known", F.lit(True))
    found = join_null_safe(join_null_safe(received, records, TRIP_COLUMNS, "left"), keys, TRIP_KEY, "left")
    status = F.when(F.col("same"), "matched").when(F.col("known"), "changed").otherwise("missing")
    return found.select("msg_id", "received_at", status.alias("status"))
