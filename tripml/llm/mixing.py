"""Mixing sources to target weights by entropy balancing.

Every word of a source may be taken a fractional number of times. Of all rates that meet the
word targets, the balanced ones stay closest to the natural corpus in relative entropy, and
so have the form ``exp(sum of the multipliers of the constraints a document is under)``. The
multipliers minimise a convex dual by Newton steps, for which Spark sums slope and curvature.
Sources, targets and multipliers are tables, however many there are. The rates are then rounded
into whole copies of documents.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripml.llm.tables import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    blank = F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     "))
    return F.when(blank == "", 0).otherwise(F.size(F.split(blank, " +"))).cast("long")


def in_order(groups: DataFrame, column: str) -> DataFrame:
    """``groups``, one row per value of a column, with ``place``: their place from 0 in code point order, NULL last.

    Rows are sorted in ranges, so that no task sees all of them."""
    last = F.col(column).asc_nulls_last()
    rows = saved(groups.repartitionByRange(last).sortWithinPartitions(last).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.withColumn("part", part).join(offsets, "part").withColumn(
        "place", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).drop("at", "part", "before")


def capped_targets(groups: DataFrame, share: float, most: float) -> DataFrame:
    """``groups``, which have ``size`` and ``weight``, with ``target``: their part of ``share`` times all sizes by weight.

    No target is above ``most`` times the group's size; the others get what is left over by
    weight. The words for each unit of weight rise until no further group reaches its limit."""
    limit, level = F.col("size") * float(most), 0.0
    total = share * (groups.agg(F.sum("size")).first()[0] or 0)
    while True:
        full = limit <= F.col("weight") * level
        found = groups.where("size > 0").agg(F.sum(F.when(full, limit)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not found["open"] or (higher := (total - (found["full"] or 0.0)) / found["open"]) <= level * (1 + 1e-12):
            break
        level = higher
    return groups.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def balanced_rates(docs: DataFrame, targets: dict[str, DataFrame], steps: int = 200, precision: float = 1e-9) -> DataFrame:
    """The rates under which the words of ``docs`` meet the targets: one row per combination of the columns, with ``rate``.

    ``docs`` has ``words`` and the columns of ``targets``; ``targets[column]`` has that column and
    ``target``, the words wanted of each value. NULL is a value too, and one without a target is
    free. A Newton step moves the multipliers of one column, among which the dual's curvature is
    diagonal: every value's slope and curvature are sums over the words as they are now tilted.
    Columns take turns until all targets hold; if they contradict each other, ``steps`` ends it."""
    rates = saved(docs.groupBy(*targets).agg(F.sum("words").alias("words")).withColumn("tilt", F.lit(0.0)))
    tilted = F.col("words") * F.exp("tilt")
    met = 0
    for step in range(steps):
        column = list(targets)[step % len(targets)]
        now = rates.groupBy(F.col(column).alias("value")).agg(F.sum(tilted).alias("now"))
        goal = targets[column].select(F.col(column).alias("of"), "target")
        # Far from the solution, full steps overshoot.
        by = F.when(F.col("target") <= 0, F.lit(float("-inf"))).when(
            F.col("now") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.col("target") - F.col("now")) / F.col("now"))))
        moves = saved(now.join(goal, F.col("value").eqNullSafe(F.col("of"))).select(
            "value", F.coalesce(by, F.lit(0.0)).alias("by"), F.when(F.col("now") > 0, F.abs(F.col("now") - F.col("target"))).alias("gap"), "target"))
        worst = moves.agg(F.max("gap").alias("gap"), F.max("target").alias("target")).first()
        met = met + 1 if (worst["gap"] or 0.0) <= precision * max(1.0, worst["target"] or 0.0) else 0
        if met == len(targets):
            break
        rates = saved(rates.join(moves.select("value", "by"), F.col(column).eqNullSafe(F.col("value")), "left").withColumn(
            "tilt", F.col("tilt") + F.coalesce("by", F.lit(0.0))).drop("value", "by"))
    return rates.select(*targets, F.exp("tilt").alias("rate"))


def whole_copies(rows: DataFrame, rates: Column, most: float) -> DataFrame:
    """``rows`` with ``copies``: every rate rounded down or up so that the words of a group add up.

    Within a group, documents of one size are a stratum. From the longest to the shortest,
    each stratum takes as many extra copies as bring the group nearest to its words so far, so
    the group ends within about one short document of its sum. Which documents get them is
    settled by a hash of the id, in slots that keep even a huge stratum apart."""
    slots = int(np.ceil(np.sqrt(max(1, rows.count()))))
    rows = rows.withColumns({"slot": F.pmod("pick", F.lit(slots)), "rate": F.least(rates, F.lit(float(most)))})

    def spread(strata: pd.DataFrame) -> pd.DataFrame:
        strata = strata.sort_values("size", ascending=False)
        owed, extra = 0.0, []
        for size, rate, n in zip(strata["size"], strata["rate"], strata["n"], strict=True):
            owed += (rate - np.floor(rate)) * n * size
            extra.append(int(min(n, max(0, round(owed / size)))) if size else 0)
            owed -= extra[-1] * size
        return strata.assign(extra=extra)[["group", "size", "extra"]]

    # One row per distinct size: a group of W words has at most sqrt(2 W) of them.
    strata = rows.groupBy("group", "size").agg(F.first("rate").alias("rate"), F.count("*").alias("n"))
    extra = strata.groupBy("group").applyInPandas(spread, "group string, size long, extra long")
    before = Window.partitionBy("group", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    room = (rows.groupBy("group", "size", "slot").agg(F.count("*").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .join(extra, ["group", "size"])
            .select("group", "size", "slot", (F.col("extra") - F.col("before")).alias("room")))
    order = Window.partitionBy("group", "size", "slot").orderBy("pick", "id")
    return rows.withColumn("place", F.row_number().over(order)).join(room, ["group", "size", "slot"]).withColumn(
        "copies", (F.floor("rate") + (F.col("place") <= F.col("room")).cast("int")).cast("int"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2,
                pick: Column | None = None) -> DataFrame:
    """How often to take each document: ``id_col, size, source_size, target, copies, taken``.

    Sizes are words. Sources in code point order, NULL last, get ``weights`` in turn and share
    ``share`` times all words; no source and no document is taken more than ``most`` times.
    Documents without words take part with size 0. The choice depends on the hash ``pick``, by
    default of the id, so reruns agree; rows that repeat an id count as documents of their own."""
    rows = saved(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.to_json(F.struct(F.col(source_col).alias("source"))).alias("group"), (F.xxhash64(F.col(id_col)) if pick is None else pick).alias("pick")))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = in_order(rows.groupBy("source").agg(F.sum("size").alias("size")), "source").withColumn(
        "weight", F.get(cycle, (F.col("place") % len(weights)).cast("int")))
    facts = saved(capped_targets(sources, share, most).select("source", F.col("size").alias("source_size"), "target"))
    rates = balanced_rates(rows.withColumnRenamed("size", "words"), {"source": facts})
    rates = rates.join(facts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rated = rows.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")
    return whole_copies(rated, F.col("rate"), most).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
